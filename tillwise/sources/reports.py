"""Read and write results: single CSV and JSON files for reports, Parquet tables for downstream jobs.

Single-file output is written by one task. That suits reports, whose size is bounded by a support threshold or
a date range; output that scales with order volume is written to a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct, to_json

from tillwise.functions.measures import RULE_MEASURES
from tillwise.functions.tokens import format_itemset, parse_itemset
from tillwise.sources.files import Location

# Use RFC 4180 quoting and preserve whitespace, which is significant in names.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Frequently rewritten tables use a codec with a higher compression ratio than Spark's default.
COMPACT_CODEC = "zstd"
# Columns whose header in a rules CSV uses a space instead of an underscore.
RULE_COLUMN_HEADERS = {
    "antecedent_support": "antecedent support",
    "consequent_support": "consequent support",
}


def write_table(
    frame: DataFrame, table: Location, codec: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    frame.write.parquet(table.path, compression=codec)
    return table.spark.read.schema(frame.schema).parquet(table.path)


def replace_table(frame: DataFrame, table: Location) -> DataFrame:
    """Like ``write_table``, but replace any existing table once the write completes."""
    with table.replacement() as tmp_dir:
        frame.write.parquet(tmp_dir.path)
    return table.spark.read.schema(frame.schema).parquet(table.path)


def write_csv(frame: DataFrame, file: Location, order: Sequence[Column | str]) -> None:
    """Write or overwrite a single sorted CSV file, including the header even if there are no rows."""
    _write_atomically(
        frame.repartition(1)
        .sortWithinPartitions(*order)
        .write.format("csv")
        .options(**CSV_OPTIONS),
        file,
    )


def read_csv(location: Location, schema: str) -> DataFrame:
    """Read a CSV file or directory, failing if a header does not match the schema."""
    return location.spark.read.options(**CSV_OPTIONS, enforceSchema="false").csv(
        location.path, schema
    )


def to_json_array(frame: DataFrame, order: str) -> DataFrame:
    """Aggregate a small ranking into one ``json`` array, sorted ascending by ``order`` and omitting that column."""
    fields = (name for name in frame.columns if name != order)
    records = sort_array(collect_list(struct(order, struct(*fields).alias("record"))))
    return frame.agg(to_json(records["record"]).alias("json"))


def write_json_array(frame: DataFrame, file: Location, order: str) -> None:
    """Write or overwrite a file with a single JSON array instead of Spark's default JSON Lines."""
    _write_atomically(to_json_array(frame, order).write.format("text"), file)


def read_json_array(file: Location, schema: str) -> DataFrame:
    return file.spark.read.json(file.path, schema, multiLine=True, mode="FAILFAST")


def write_itemsets(itemsets: DataFrame, file: Location) -> None:
    """Write ``(items, support)`` to an itemsets CSV, sorted by descending support."""
    rows = itemsets.select(format_itemset("items").alias("itemsets"), "support")
    write_csv(rows, file, [desc("support"), "itemsets"])


def read_itemsets(file: Location) -> DataFrame:
    """Read an itemsets CSV in either itemset format as ``(items, support)``; unparseable itemsets become null."""
    rows = read_csv(file, "itemsets string, support double")
    return rows.select(parse_itemset(col("itemsets")).alias("items"), "support")


def write_rules(rules: DataFrame, file: Location) -> None:
    """Write association rules and all their measures to a rules CSV, sorted by descending confidence."""
    rows = format_rule_sides(rules).select("antecedents", "consequents", *RULE_MEASURES)
    write_csv(
        rows.withColumnsRenamed(RULE_COLUMN_HEADERS),
        file,
        [desc("confidence"), "antecedents", "consequents"],
    )


def read_rules(file: Location) -> DataFrame:
    """Read a rules CSV, parsing antecedents and consequents into arrays."""
    measures_ddl = ", ".join(
        f"`{RULE_COLUMN_HEADERS.get(name, name)}` double" for name in RULE_MEASURES
    )
    rows = read_csv(file, f"antecedents string, consequents string, {measures_ddl}")
    parsed_sides = {
        side: parse_itemset(col(side)) for side in ("antecedents", "consequents")
    }
    return rows.toDF(*parsed_sides, *RULE_MEASURES).withColumns(parsed_sides)


def format_rule_sides(rules: DataFrame) -> DataFrame:
    """Format antecedents and consequents as the strings used in report files."""
    return rules.withColumns(
        {side: format_itemset(side) for side in ("antecedents", "consequents")}
    )


def _write_atomically(writer: DataFrameWriter, file: Location) -> None:
    """Write to a staging directory next to the target, then rename, so readers never see a partial file."""
    with file.parent.staging() as staging:
        writer.option("maxRecordsPerFile", 0).save(staging.path)
        (part_file,) = staging.glob("part-*")
        part_file.move_to(file)
