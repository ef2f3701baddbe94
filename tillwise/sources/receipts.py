"""Parse and validate raw JSON receipts from franchise tills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    nullif,
    schema_of_variant,
    sha1,
    struct,
    transform,
    try_variant_get,
    when,
)

# Parse fields as variants because a string field would silently coerce numbers and objects to text.
PAYLOAD_SCHEMA = "receipt_no variant, order_date variant, payment variant, status variant, lines variant"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Sort columns that determine the latest version among messages for the same receipt.
VERSION_ORDER = ("received_at", "message_id")


def parse_receipts(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into columns and record the first validation failure in ``rejection``.

    - ``malformed``: not exactly one JSON object.
    - ``no_receipt``: ``receipt_no`` is not a non-empty string.
    - ``bad_date``: ``order_date`` is not a valid timestamp in the format ``2023-04-09T11:52:28``.
    - ``no_lines``: ``lines`` is not a non-empty array.
    """
    receipt = when(
        _is_single_json_object(col("payload")), from_json("payload", PAYLOAD_SCHEMA)
    )
    raw_order_date = _extract_string(col("_receipt.order_date"))
    fields = {
        "receipt_no": nullif(_extract_string(col("_receipt.receipt_no")), lit("")),
        "order_date": when(
            raw_order_date.rlike(_TIMESTAMP_PATTERN),
            raw_order_date.try_cast("timestamp_ntz"),
        ),
        "payment": _extract_string(col("_receipt.payment")),
        "status": _extract_string(col("_receipt.status")),
        "lines": coalesce(
            transform(
                col("_receipt.lines").try_cast("array<variant>"), _parse_line_item
            ),
            # Fall back to a struct schema because variants do not support duplicate object keys.
            from_json("payload", "lines array<struct<sku string, quantity int>>")[
                "lines"
            ],
        ),
    }
    rejection = (
        when(col("_receipt").isNull(), "malformed")
        .when(col("receipt_no").isNull(), "no_receipt")
        .when(col("order_date").isNull(), "bad_date")
        .when(coalesce(array_size("lines"), lit(0)) == 0, "no_lines")
    )
    parsed = messages.withColumn("_receipt", receipt).withColumns(fields)
    return parsed.withColumn("rejection", rejection).drop("_receipt")


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one well-formed JSON object.

    When parsing fields, Spark tolerates some errors and ignores content after the first value. Parsing the
    payload as the first element of a string array avoids both. The second element is a sentinel: the payload's
    own hash, which a payload that closes the array early cannot forge.
    """
    sentinel = sha1(payload)
    wrapped = concat(lit("["), payload, lit(',"'), sentinel, lit('"]'))
    return payload.rlike(r"\A\s*\{") & (
        get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel
    )


def _parse_line_item(entry: Column) -> Column:
    """Parse a line item. Quantity must be a 32-bit JSON integer; a cast would accept ``2.5``, ``"2"`` or ``true``."""
    sku, quantity = (
        try_variant_get(entry, f"$.{name}", "variant") for name in ("sku", "quantity")
    )
    int_quantity = when(
        schema_of_variant(quantity) == "BIGINT", quantity.try_cast("int")
    )
    return struct(_extract_string(sku).alias("sku"), int_quantity.alias("quantity"))


def _extract_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
