"""Approximate queries with known error bounds, and statistical significance tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
)

from tillwise.functions.literals import Vocabulary
from tillwise.functions.periods import (
    month_label,
    month_number,
    quarter_label,
    quarter_number,
)
from tillwise.functions.statistics import uniform
from tillwise.functions.tokens import format_itemset, tagged_leaves
from tillwise.operators.baskets import Baskets, distinct_lines, merge_duplicates
from tillwise.operators.growth import fastest_growing, growth_rates
from tillwise.operators.itemsets import frequent_itemsets
from tillwise.operators.resampling import CurveballChain, bootstrap
from tillwise.operators.sketches import heavy_hitter_pairs, similar_pairs
from tillwise.operators.stored import checkpointed, store
from tillwise.plans.product_itemsets import PAIR_NAMES
from tillwise.plans.shop import Shop, all_not_null
from tillwise.plans.studies import CATEGORY_STUDY, GROWTH_RATE, GROWTH_TOP
from tillwise.sources.reports import replace_table
from tillwise.sources.workspace import resolve_output_dir

VALUE_QUANTILES = {"p50_cents": 0.5, "p90_cents": 0.9, "p99_cents": 0.99}


def sampled_category_itemsets(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Preview the category study on a deterministic sample of whole baskets.

    Sampling is keyed on ``order_id`` alone, so headers and lines are filtered at the scan, before any shuffle. A
    support ``p`` measured on ``n`` baskets has a standard error of ``sqrt(p (1 - p) / n)``.
    """
    shop = Shop(spark, data_dir)
    in_sample = uniform(lit(seed), "order_id") < fraction
    baskets = shop.catalogue.baskets(
        shop.table("order_lines").where(in_sample), "order_id"
    )
    return CATEGORY_STUDY.itemsets(baskets.of_orders(shop.orders(in_sample))).select(
        format_itemset("items").alias("itemsets"),
        col("freq").alias("sample_freq"),
        col("n_baskets").alias("sample_size"),
        "support",
    )


def heavy_product_pairs_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.002,
    error: float = 0.0005,
) -> DataFrame:
    """Find heavy-hitter product pairs using fixed-size sketches, with no false negatives above the threshold."""
    baskets = Shop(spark, data_dir).product_baskets()
    pairs = heavy_hitter_pairs(baskets, min_support, error).withColumn(
        "n_baskets", lit(baskets.count).cast("bigint")
    )
    return pairs.withColumnsRenamed({**PAIR_NAMES, "estimate": "freq_estimate"})


def similar_products_approx(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.3, min_count: int = 5
) -> DataFrame:
    """Find product pairs with high Jaccard similarity, including rare ones that a support threshold would drop."""
    pairs = similar_pairs(
        Shop(spark, data_dir).product_baskets(), "order_id", min_jaccard, min_count
    )
    return pairs.withColumnsRenamed(PAIR_NAMES)


def category_reach_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    precision: int = 14,
) -> DataFrame:
    """Estimate each leaf category's distinct shoppers per month, per quarter and overall.

    One HyperLogLog sketch per leaf and month is stored in ``monthly_reach``; longer periods are unions of
    those sketches. The standard error is about ``1.04 / sqrt(2 ** precision)``, 0.8% by default.
    """
    purchases = (
        Shop(spark, data_dir)
        .category_baskets(all_not_null("order_date", "shopper_id"))
        .leaves()
    )
    monthly = purchases.groupBy("leaf", month_number("order_date").alias("month")).agg(
        F.sum("freq").alias("n_baskets"),
        hll_sketch_agg("shopper_id", precision).alias("shoppers"),
    )
    sketches = replace_table(
        monthly,
        resolve_output_dir(spark, output_dir, "category_reach") / "monthly_reach",
    )
    month = col("month")
    periods = array(month_label(month), quarter_label(floor(month / 3)), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("leaf", "period")
        .agg(
            F.sum("n_baskets").alias("n_baskets"),
            hll_sketch_estimate(hll_union_agg("shoppers")).alias("shoppers_estimate"),
        )
    )


def basket_value_quantiles_approx(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per payment method and quarter.

    Each estimate is an actual order value, with a relative rank error of at most ``1 / accuracy`` in its group.
    """
    shop = Shop(spark, data_dir)
    lines = distinct_lines(
        shop.table("order_lines").where(all_not_null("amount_cents")), "amount_cents"
    )
    quantiles = percentile_approx("value", list(VALUE_QUANTILES.values()), accuracy)
    return (
        lines.groupBy("order_id")
        .agg(F.sum("amount_cents").alias("value"))
        .join(shop.orders(all_not_null("order_date", "payment")), "order_id")
        .groupBy("payment", quarter_number("order_date").alias("quarter"))
        .agg(count("*").alias("n_orders"), quantiles.alias("quantiles"))
        .select(
            "payment",
            quarter_label(col("quarter")).alias("year_quarter"),
            "n_orders",
            *(
                get("quantiles", index).alias(name)
                for index, name in enumerate(VALUE_QUANTILES)
            ),
        )
    )


def growth_rank_stability(
    spark: SparkSession, data_dir: str, *, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return each leaf category's growth rate and its bootstrap probability of ranking in the top five.

    The probability has a standard error of at most ``0.5 / sqrt(resamples)``.
    """
    quarterly = (
        Shop(spark, data_dir)
        .dated_category_baskets()
        .profiles(quarter_number("order_date").alias("period"))
    )
    profiles = checkpointed(
        quarterly.select("period", tagged_leaves().alias("items"), "freq")
    )
    leaves = profiles.withColumn("leaf", explode("items"))
    series = leaves.groupBy("leaf", "period").agg(F.sum("freq").alias("n_baskets"))
    rates = checkpointed(
        growth_rates(series, ["leaf"]).select(
            "leaf", col(GROWTH_RATE).alias("growth_rate")
        )
    )

    # The encoding preserves the sort order of the names, so tie-breaking is unchanged.
    vocabulary = Vocabulary.of(rates.withColumnRenamed("leaf", "item"))
    resampled = (
        bootstrap(
            profiles.withColumn("items", vocabulary.codes("items")), resamples, seed
        )
        .withColumn("leaf", explode("items"))
        .groupBy("resample", "leaf", "period")
        .agg(F.sum("freq").alias("n_baskets"))
    )
    top_leaves = store(
        fastest_growing(resampled, GROWTH_TOP, GROWTH_RATE, by=["resample"]),
        drawn=count_if(col("rank_no") == 1),
    )
    probabilities = top_leaves.lookup.groupBy(
        vocabulary.name(col("leaf")).alias("leaf")
    ).agg((count("*") / top_leaves.stats["drawn"]).alias("top_five_chance"))
    return rates.join(probabilities, "leaf", "left").fillna({"top_five_chance": 0.0})


def itemset_randomisation_test(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    min_count: int = 5,
    shuffles: int = 39,
    deals: int = 3,
    block_baskets: int = 5000,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Test the significance of frequent leaf pairs and triples, controlling for basket size and leaf frequency.

    Each itemset is recounted in randomised datasets that preserve both (Gionis et al. 2007). ``expected`` and
    ``z_score`` come from those counts, and ``p_value`` is the fraction of counts, including the observed one,
    that are at least ``freq``. An itemset is ``beyond_chance`` if ``p_value`` is at most ``alpha`` and its z-score
    is also significant at the Bonferroni-corrected ``alpha``. Items are swapped within random blocks of about
    ``block_baskets`` baskets, and baskets are assigned to new blocks ``deals`` times.
    """
    rows = Shop(spark, data_dir).category_baskets().rows()
    baskets = Baskets.of(rows.select("order_id", tagged_leaves().alias("items")))
    profiles = Baskets.of(merge_duplicates(baskets.frame.select("items", "freq")))
    itemsets = store(
        frequent_itemsets(profiles, min_support, min_count, max_length=3).where(
            "size(items) > 1"
        )
    )
    chain = CurveballChain(shuffles, deals, block_baskets, seed)
    randomised_counts = chain.counts(baskets, "order_id", itemsets.frame)
    min_z_score = chain.critical_z_score(baskets, alpha / max(itemsets.rows, 1))
    excess = col("freq") - col("expected")
    return (
        randomised_counts.withColumnRenamed("freq", "shuffled")
        .join(itemsets.lookup, "items")
        .groupBy(format_itemset("items").alias("itemsets"), "freq", "support")
        .agg(
            avg("shuffled").alias("expected"),
            sqrt(avg("variance")).alias("deviation"),
            ((1 + count_if(col("shuffled") >= col("freq"))) / (1 + shuffles)).alias(
                "p_value"
            ),
        )
        .withColumn("z_score", try_divide(excess, "deviation"))
        .withColumn(
            "beyond_chance",
            (col("p_value") <= alpha) & (excess > min_z_score * col("deviation")),
        )
        .drop("deviation")
    )
