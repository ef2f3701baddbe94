"""Assign row numbers by id within each group, using bitmap rank queries instead of a sort.

Each group's ids form a sparse bitmap that stores only nonzero 64-bit words. Each task sets the bits for its
own rows, and an aggregation merges the words. A rank directory (Jacobson 1989) stores the number of set bits
before each word, so the rank of an id is that offset plus the population count of the word's lower bits.

No step collects a whole group: the largest unit is a directory node with ``2 ** DIRECTORY_BITS`` entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
)

from tillwise.llm.sharding import prefix_sums
from tillwise.operators.stored import checkpointed, materialise_with_stats, store

DIRECTORY_BITS = 14


def bitmap_ranks(
    rows: DataFrame, lowest: int, highest: int, tie_break_col: str
) -> DataFrame:
    """Add ``position``, a zero-based row number per ``group`` ordered by ``id``, for ids in ``[lowest, highest]``.

    A bitmap cannot represent duplicate ids. Words with duplicates, as well as null ids (which sort first),
    fall back to a range sort on the id and ``tie_break_col``. ``group`` must not be null.
    """
    base_word = (lowest >> 6) - 1
    word_index = coalesce(shiftright("id", 6) - base_word, lit(0))
    indexed_df = rows.withColumns(
        {"word": word_index, "bit": expr("coalesce(shiftleft(1L, int(id & 63)), 0)")}
    )
    bitmap_df = indexed_df.groupBy("group", "word").agg(
        bit_or("bit").alias("bits"), count("*").alias("size")
    )
    needs_sort = col("size") > bit_count("bits")
    words_df, stats = materialise_with_stats(bitmap_df, crowded=count_if(needs_sort))
    directory_df = _build_rank_directory(
        words_df, "word", ((highest >> 6) - base_word).bit_length()
    )

    unique_df = indexed_df.join(directory_df.where(~needs_sort), ["group", "word"])
    ranked_df = unique_df.select(
        *rows.columns,
        expr("before + bit_count(bits & ~shiftleft(-1L, int(id & 63))) AS position"),
    )
    if not stats["crowded"]:
        return ranked_df
    fallback_words = store(
        directory_df.where(needs_sort).select("group", "word", "before")
    )
    sort_ranked_df = _rank_by_sorting(
        indexed_df.join(fallback_words.lookup, ["group", "word"]), tie_break_col
    )
    return ranked_df.union(sort_ranked_df.select(*ranked_df.columns))


def _build_rank_directory(
    entries: DataFrame, index_col: str, index_bits: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` per group over ``index_col`` (``index_bits`` bits wide)."""
    node_col = f"{index_col}_node"
    running_window = (
        Window.partitionBy("group", node_col)
        .orderBy(index_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed_df = entries.withColumn(node_col, shiftright(index_col, DIRECTORY_BITS))
    offsets_df = bucketed_df.withColumn(
        "before", F.sum("size").over(running_window) - col("size")
    )
    if index_bits <= DIRECTORY_BITS:
        return offsets_df.drop(node_col)
    nodes_df = bucketed_df.groupBy("group", node_col).agg(F.sum("size").alias("size"))
    node_offsets_df = _build_rank_directory(
        nodes_df, node_col, index_bits - DIRECTORY_BITS
    ).select("group", node_col, col("before").alias("base"))
    return (
        offsets_df.join(node_offsets_df, ["group", node_col])
        .withColumn("before", expr("base + before"))
        .drop(node_col, "base")
    )


def _rank_by_sorting(rows: DataFrame, tie_break_col: str) -> DataFrame:
    sums = prefix_sums(rows, ["group", "word", "id", tie_break_col], lit(1))
    numbered_df = checkpointed(sums.rows_with(sums.frame, "rows_before"))
    word_offsets = store(
        numbered_df.groupBy("group", "word").agg(F.min("rows_before").alias("first"))
    )
    return numbered_df.join(word_offsets.lookup, ["group", "word"]).selectExpr(
        "*", "before + rows_before - first AS position"
    )
