"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillwise.operators.stored import store
from tillwise.sources.reports import write_table
from tillwise.sources.workspace import resolve_work_dir

Value = TypeVar("Value")


@contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a large intermediate result as Parquet in the shared work directory until the ``with`` block exits."""
    with resolve_work_dir(frame.sparkSession).staging() as staging_dir:
        yield write_table(frame, staging_dir / "rows")


def row_key() -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key, and therefore a result."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(frame: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing any existing columns with the same names."""
    struct_col = unique_column_name(frame, "fields")
    struct_df = frame.withColumn(struct_col, struct)
    return (
        struct_df.drop(*struct_df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``(key, array)`` rows to their documents and append the struct ``build_fields(array)`` as columns.

    A document without findings gets an empty array. Texts are shuffled only if the findings are too large
    to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    findings_col = unique_column_name(docs, "found")
    joined = docs.withColumn(key_col, row_key()).join(
        store(findings.toDF(key_col, findings_col)).lookup, key_col, "left"
    )
    return expand_struct(joined, build_fields(coalesce(findings_col, F.array()))).drop(
        key_col, findings_col
    )


def shared(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object together with its code. Each worker deserialises it once and caches it across tasks."""
    return build_on_workers(spark, lambda: value)


def build_on_workers(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Like ``shared``, but build the object lazily on each worker. Use when it is far larger than its factory."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(factory)})

    def get_or_build() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value["packed"])()
        return broadcast.value["value"]

    return get_or_build


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body references it inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes (Hillis and Steele 1986)."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` spans into sorted, disjoint spans."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint ``(start, end)`` spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
