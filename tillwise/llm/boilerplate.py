"""Remove lines that appear on many sites, such as banners and licence notices. Runs entirely in the JVM.

Text is split on line feeds, and lines are trimmed and compared by a 64-bit hash. Blank lines are never
boilerplate. Frequency is measured in distinct sites, so repeats within one site count once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    get,
    hll_sketch_agg,
    lit,
    posexplode,
    split,
    struct,
    transform,
    xxhash64,
)

from tillwise.llm.frames import let, row_key, join_findings
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    store,
    tidy,
    written,
)

WHITE_SPACE = " \t\r\x0b\x0c"
# Estimates within this many standard errors of the threshold are verified with an exact count.
STANDARD_ERROR_MARGIN = 6


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return ``(key, site, number, line_hash)`` for non-blank lines, materialised so each text is hashed once."""
    texts_df = docs.select(row_key().alias("key"), xxhash64(site).alias("site"), "text")
    lines_df = texts_df.select(
        "key", "site", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    return written(
        lines_df.where(trimmed != "").select(
            "key", "site", "number", xxhash64(trimmed).alias("line_hash")
        )
    )


def build_line_sketches(lines_df: DataFrame, precision: int = 12) -> DataFrame:
    """Return ``(line_hash, sketch)``: a HyperLogLog sketch of each line's sites with ``2 ** precision`` registers.

    Each task builds partial sketches that the aggregation merges, so even a line on every page costs only
    one sketch per task. All documents with a null site count as one site.
    """
    return lines_df.groupBy("line_hash").agg(
        hll_sketch_agg("site", precision).alias("sketch")
    )


def find_frequent_lines(
    lines_df: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return ``(line_hash, n_sites, exact)`` for lines that appear on at least ``min_sites`` sites.

    Site counts are estimated from sketches. Only lines near the threshold get an exact distinct count.
    """
    if min_sites < 2:
        raise ValueError(f"boilerplate needs at least two sites, got {min_sites}")
    margin = math.ceil(
        min_sites * STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**precision)
    )
    estimates_df = build_line_sketches(lines_df, precision).selectExpr(
        "line_hash", "hll_sketch_estimate(sketch) AS n_sites"
    )
    candidates = store(estimates_df.where(col("n_sites") >= min_sites - margin))
    is_above_margin = col("n_sites") > min_sites + margin
    # Checkpoint before aggregating so the join can split partitions skewed by a very frequent line.
    borderline_df = checkpointed(
        lines_df.select("line_hash", "site").join(
            candidates.where(~is_above_margin).lookup, "line_hash", "semi"
        )
    )
    exact_counts_df = (
        borderline_df.groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("exact"))
        .where(col("n_sites") >= min_sites)
    )
    return (
        candidates.frame.where(is_above_margin)
        .withColumn("exact", lit(False))
        .union(exact_counts_df)
    )


@tidy
def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    precision: int = 12,
    keep_syndicated: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` (the original line count) and ``n_removed``.

    Remaining lines keep their content and order. Null text stays null and has zero lines, empty text has one
    blank line, and long texts are checked in full. A text containing only boilerplate becomes empty. If such a
    text appears in full on multiple sites, ``keep_syndicated`` preserves the copy with the smallest id.
    Duplicate rows get the same result and do not increase a line's site count. Empty input returns no rows.
    """
    hashed_df = hash_lines(docs, site)
    boilerplate = store(
        find_frequent_lines(hashed_df, min_sites, precision).select("line_hash")
    )
    flagged_df = hashed_df.join(boilerplate.lookup, "line_hash", "left_semi")
    if keep_syndicated:
        flagged_df = flagged_df.join(
            store(_find_syndicated_originals(hashed_df, boilerplate)).lookup,
            "key",
            "left_anti",
        )

    def remove_lines(lines: Column, removed_indices: Column) -> Column:
        retained_indices = array_except(
            transform(lines, lambda _, index: index), removed_indices
        )
        return struct(
            array_join(
                transform(retained_indices, lambda index: get(lines, index)), "\n"
            ).alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            array_size(removed_indices).cast("long").alias("n_removed"),
        )

    removals_df = flagged_df.groupBy("key").agg(collect_set("number"))
    all_lines = split("text", "\n")
    return join_findings(
        docs,
        removals_df,
        lambda indices: let(all_lines, lambda lines: remove_lines(lines, indices)),
    )


def _find_syndicated_originals(
    lines_df: DataFrame, boilerplate: MaterialisedFrame
) -> DataFrame:
    """Return the ``key`` of the lowest-id copy of each boilerplate-only text that appears on multiple sites."""
    flagged_df = lines_df.join(
        boilerplate.lookup.withColumn("widespread", lit(True)), "line_hash", "left"
    )
    texts_df = flagged_df.groupBy("key.text_hash").agg(
        F.min("key.doc_id").alias("doc_id"),
        expr("count(widespread) = count(*) AND min(site) < max(site) AS syndicated"),
    )
    return texts_df.where("syndicated").select(
        struct("doc_id", "text_hash").alias("key")
    )
