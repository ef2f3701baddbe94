"""Input tables and their expected schemas.

Each table is stored as ``<name>.parquet`` in the data directory, either as a file or a directory. In event tables,
all columns except the IDs and ``received_at`` are nullable, and rows with the same ID are exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources.files import Location

SCHEMAS = {
    "order_headers": (
        "order_id bigint, shopper_id bigint, order_date timestamp_ntz, payment string, status string, "
        "received_at timestamp_ntz"
    ),
    "order_lines": (
        "order_id bigint, line_no int, product_id bigint, quantity int, amount_cents bigint, "
        "received_at timestamp_ntz"
    ),
    "products": "product_id bigint, sku string, product_name string, leaf string, price_cents bigint",
    "taxonomy": "leaf string, parent string",
    "status_changes": (
        "change_id bigint, order_id bigint, status string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "web_checkouts": (
        "checkout_id bigint, shopper_id bigint, checkout_at timestamp_ntz, payment string, "
        "cart array<struct<sku string, quantity int>>, received_at timestamp_ntz"
    ),
    "receipt_feed": "message_id bigint, payload string, received_at timestamp_ntz",
    "itemset_archive": "run_id bigint, line_no int, study string, itemsets string, support double",
}


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its expected schema."""


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and return its expected columns after checking them with ``validate_schema``."""
    location = table_location(spark, data_dir, name)
    if not location.exists():
        raise SchemaError(f"unusable input: {location.path} is missing")
    return validate_schema(spark.read.parquet(location.path), name)


def validate_schema(table: DataFrame, name: str) -> DataFrame:
    """Select the expected columns, or raise ``SchemaError`` listing every missing column and type mismatch.

    Reading with an explicit schema would fill missing columns with nulls and silently produce empty results.
    """
    actual_types = dict(table.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    errors = [
        f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError("unusable input: " + "; ".join(errors))
    return table.select(*expected_types)
