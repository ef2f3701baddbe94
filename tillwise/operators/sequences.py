"""Sequential patterns across a shopper's orders. Input may be skewed: one card can have any share of all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from tillwise.functions.literals import Vocabulary
from tillwise.functions.measures import count_threshold, lift
from tillwise.operators.itemsets import union_all
from tillwise.operators.stored import checkpointed, materialise_with_stats, store

# Several extensions of a pattern are counted in one aggregation row, which saves a hash lookup for each.
# Much wider rows slow down the generated code.
COUNTERS_PER_ROW = 8


def transition_rules(transitions: DataFrame) -> DataFrame:
    """Return ``(source, target, freq, confidence, lift)`` from weighted transitions ``(items, next_items, freq)``.

    Assumes a small item vocabulary. Null acts as a wildcard item on each side, so the marginal counts and
    the grand total are computed in the same pass.
    """
    explode_with_wildcard = "explode(array_append({}, NULL)) AS {}".format
    counts = store(
        transitions.selectExpr(
            "freq", "next_items", explode_with_wildcard("items", "source")
        )
        .selectExpr("freq", "source", explode_with_wildcard("next_items", "target"))
        .groupBy("source", "target")
        .agg(F.sum("freq").alias("freq")),
        n_steps=coalesce(F.max("freq"), lit(0)),
    )
    source_totals = counts.lookup.where("target IS NULL").selectExpr(
        "source", "freq AS from_source"
    )
    target_totals = counts.lookup.where("source IS NULL").selectExpr(
        "target", "freq AS to_target"
    )
    freq, source_freq, target_freq = map(col, ("freq", "from_source", "to_target"))
    return (
        counts.frame.join(source_totals, "source")
        .join(target_totals, "target")
        .select(
            "source",
            "target",
            "freq",
            (freq / source_freq).alias("confidence"),
            lift(freq, source_freq, target_freq, counts.stats["n_steps"]).alias("lift"),
        )
    )


def sequential_patterns(
    purchases: DataFrame, min_support: float, max_length: int
) -> DataFrame:
    """Return ``(pattern, n_owners, support)`` for frequent item sequences bought on strictly increasing days.

    ``purchases`` has ``(owner, item, day)`` with low-cardinality items, such as taxonomy leaves. Each owner's
    history is deduplicated by day and item, so its size is bounded by items times days regardless of order count.
    Each pass extends patterns by one item from their earliest match in each history, as in PrefixSpan (Pei et
    al. 2001). A pass recomputes the matches of the frequent patterns and shuffles only counts.
    """
    deduplicated = checkpointed(purchases.distinct())
    vocabulary = Vocabulary.of(deduplicated.select("item").distinct())
    if not vocabulary.fits(max_length):
        raise ValueError(
            f"too many lists of {max_length} out of {len(vocabulary.names)} items"
        )
    sequences, stats = materialise_with_stats(
        _build_sequences(deduplicated, vocabulary), owners=count("*")
    )
    is_frequent = col("n_owners") >= count_threshold(min_support, stats["owners"])

    matches = sequences.selectExpr("*", "0L AS pattern", "array_min(days) - 1 AS day")
    levels = []
    while len(levels) < max_length:
        level = store(_count_extensions(matches, vocabulary).where(is_frequent))
        levels.append(
            level.frame.withColumn(
                "pattern", col("pattern") * vocabulary.base + col("item")
            )
        )
        if not level.rows:
            break
        if len(levels) == 1:
            candidates = matches.withColumn("options", array_distinct("items"))
        else:
            frequent_extensions = level.lookup.groupBy("pattern").agg(
                collect_list("item").alias("options")
            )
            candidates = matches.join(frequent_extensions, "pattern")
        matches = _extend_matches(candidates, vocabulary)
    return union_all(levels).select(
        vocabulary.spell("pattern", max_length).alias("pattern"),
        "n_owners",
        (col("n_owners") / stats["owners"]).alias("support"),
    )


def _build_sequences(purchases: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate each owner's purchases into one row of three arrays.

    ``items`` holds the item codes in chronological order, ``days`` their purchase days in reverse order, and
    ``last_days`` each item's latest purchase day, indexed by item code.
    """
    encoded = purchases.withColumn("item", vocabulary.code(col("item")))
    by_owner = encoded.groupBy("owner").agg(
        sort_array(collect_list(struct("day", "item")), False).alias("back")
    )
    return by_owner.selectExpr(
        "back.item AS items_back", "back.day AS days"
    ).selectExpr(
        "reverse(items_back) AS items",
        "days",
        f"transform(sequence(0, {vocabulary.base}), code -> get(days, int(array_position(items_back, code)) - 1))"
        " AS last_days",
    )


def _count_extensions(matches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(pattern, item, n_owners)``, counting the owners who bought the item after matching the pattern."""
    n_counters = min(vocabulary.base, COUNTERS_PER_ROW)
    counters_sql = ", ".join(
        f"count_if(get(last_days, first_code + {offset}) > day)"
        for offset in range(n_counters)
    )
    return (
        matches.selectExpr(
            "*",
            f"explode(sequence(0, {vocabulary.base - 1}, {n_counters})) AS first_code",
        )
        .groupBy("pattern", "first_code")
        .agg(expr(f"array({counters_sql}) AS counts"))
        .selectExpr("pattern", "first_code", "posexplode(counts) AS (place, n_owners)")
        .selectExpr("pattern", "first_code + place AS item", "n_owners")
    )


def _extend_matches(matches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Extend each match with every item in ``options`` bought on a later day, using the earliest such purchase."""
    return (
        matches.selectExpr(
            "*",
            "coalesce(nullif(int(array_position(days, day)), 0) - 1, size(days)) AS n_later",
        )
        .selectExpr("*", "slice(items, size(items) - n_later + 1, n_later) AS later")
        .selectExpr("*", "explode(options) AS item")
        .selectExpr("*", "int(array_position(later, item)) AS place")
        .where("place > 0")
        .withColumn("pattern", col("pattern") * vocabulary.base + col("item"))
        .selectExpr(
            "items", "days", "last_days", "pattern", "get(days, n_later - place) AS day"
        )
    )
