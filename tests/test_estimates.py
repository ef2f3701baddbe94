"""Check approximate and randomised jobs against exact results, within each job's stated error bound."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.shops import header, lines, write_shop
from tests.support import (
    assert_same_rows,
    count_itemsets,
    create_dataframe,
    overridden,
    read_orders,
    read_product_baskets,
)
from tillwise.operators.baskets import Baskets
from tillwise.operators.resampling import CurveballChain
from tillwise.operators.sketches import heavy_hitter_pairs
from tillwise.plans.estimates import (
    basket_value_quantiles_approx,
    category_reach_approx,
    growth_rank_stability,
    heavy_product_pairs_approx,
    itemset_randomisation_test,
    sampled_category_itemsets,
    similar_products_approx,
)
from tillwise.plans.learning import basket_segments
from tillwise.plans.network import product_communities


@pytest.fixture(scope="module")
def orders(medium_shop):
    return read_orders(medium_shop)


@pytest.fixture(scope="module")
def product_counts(medium_shop):
    """Return product and pair frequencies, with the total basket count keyed by the empty tuple."""
    baskets = read_product_baskets(medium_shop)
    return count_itemsets(baskets, 2) + Counter({(): len(baskets)})


def test_sampled_support_is_within_error_bound(spark, medium_shop, orders):
    baskets = [order.tokens for order in orders if order.tokens]
    exact_counts = {
        ", ".join(itemset): count
        for itemset, count in count_itemsets(baskets, 3).items()
    }
    rows = sampled_category_itemsets(spark, medium_shop).collect()
    (sample_size,) = {row.sample_size for row in rows}
    assert abs(sample_size - 0.1 * len(baskets)) <= 4 * math.sqrt(0.09 * len(baskets))

    def get_error_bound(count):
        return 5 * math.sqrt(count / len(baskets) / sample_size)

    for row in rows:
        assert row.support == row.sample_freq / sample_size >= 0.02
        assert abs(
            row.support - exact_counts[row.itemsets] / len(baskets)
        ) <= get_error_bound(exact_counts[row.itemsets])
    required_itemsets = {
        itemset
        for itemset, count in exact_counts.items()
        if count / len(baskets) >= 0.02 + get_error_bound(count)
    }
    assert required_itemsets and required_itemsets <= {row.itemsets for row in rows}


@pytest.mark.parametrize("error", [0.0005, 0.002])
def test_heavy_hitter_pairs_have_full_recall_and_are_never_underestimated(
    spark, medium_shop, product_counts, error
):
    n_baskets = product_counts[()]
    min_support = 4 * error
    rows = heavy_product_pairs_approx(
        spark, medium_shop, min_support=min_support, error=error
    ).collect()
    estimates = {(row.product_a, row.product_b): row.freq_estimate for row in rows}
    heavy_hitters = {
        pair
        for pair, count in product_counts.items()
        if len(pair) == 2 and count >= min_support * n_baskets
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    assert all(
        0 <= estimate - product_counts[pair] <= error * n_baskets
        for pair, estimate in estimates.items()
    )
    assert {row.n_baskets for row in rows} == {n_baskets}


@pytest.mark.parametrize("error", [1e-9, 0.01])
def test_heavy_hitter_error_bound_holds_for_large_baskets(spark, error):
    rng = random.Random(0)
    baskets = [sorted({i % 7, 7, *rng.sample(range(600), 8)}) for i in range(3000)] + [
        list(range(600))
    ] * 2
    counts = count_itemsets(baskets, 2)
    spark_baskets = Baskets.of(
        create_dataframe(
            spark, [(basket,) for basket in baskets], "items array<bigint>"
        )
    )
    estimates = {
        (a, b): estimate
        for a, b, estimate in heavy_hitter_pairs(spark_baskets, 0.012, error).collect()
    }
    assert {
        pair
        for pair, count in counts.items()
        if len(pair) == 2 and count >= 0.012 * 3002
    } <= set(estimates)
    assert all(
        0 <= estimate - counts[pair] <= error * 3002
        for pair, estimate in estimates.items()
    )


def test_similar_pairs_have_exact_scores_and_high_recall(
    spark, medium_shop, product_counts
):
    expected = {}
    for pair, count in product_counts.items():
        item_counts = [product_counts[(product,)] for product in pair]
        if (
            len(pair) == 2
            and min(item_counts) >= 5
            and count / (sum(item_counts) - count) >= 0.3
        ):
            expected[pair] = (count, count / (sum(item_counts) - count))
    actual = {
        (a, b): (freq, jaccard)
        for a, b, freq, jaccard in similar_products_approx(spark, medium_shop).collect()
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected) > 0
    assert all(
        pair in actual for pair, (_, jaccard) in expected.items() if jaccard >= 0.5
    )


def test_reach_counts_distinct_shoppers_per_period(
    spark, medium_shop, orders, tmp_path
):
    shoppers = defaultdict(list)
    for order in orders:
        if order.date and order.shopper is not None:
            for leaf in order.leaves:
                for period in (f"{order.date:%Y-%m}", order.quarter, "all"):
                    shoppers[leaf, period].append(order.shopper)
    rows = category_reach_approx(spark, medium_shop, str(tmp_path)).collect()
    assert {(row.leaf, row.period): row.n_baskets for row in rows} == {
        key: len(ids) for key, ids in shoppers.items()
    }
    for row in rows:
        assert row.shoppers_estimate == pytest.approx(
            len(set(shoppers[row.leaf, row.period])), rel=0.04, abs=1
        )
    assert spark.read.parquet(str(tmp_path / "monthly_reach")).count() == sum(
        "-" in row.period for row in rows
    )


def test_value_quantiles_are_within_rank_error_bound(spark, odd_shop):
    values_by_group = defaultdict(list)
    for order in read_orders(odd_shop):
        if order.date and order.payment is not None and order.value is not None:
            values_by_group[order.payment, order.quarter].append(order.value)
    rows = basket_value_quantiles_approx(spark, odd_shop).collect()
    assert len(rows) == len(values_by_group)
    for payment, quarter, n_orders, *estimates in rows:
        sorted_values = sorted(values_by_group[payment, quarter])
        assert n_orders == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = (
                rank for rank, value in enumerate(sorted_values, 1) if value == estimate
            )
            assert any(
                abs(rank - quantile * n_orders) <= n_orders / 2000 + 1 for rank in ranks
            )


def test_top_five_probabilities_match_multinomial_bootstrap(spark, small_shop):
    baskets = [
        order for order in read_orders(small_shop) if order.date and order.leaves
    ]
    leaves = sorted({leaf for order in baskets for leaf in order.leaves})
    quarters = sorted({order.quarter for order in baskets})
    indicators = np.zeros((len(baskets), len(leaves), len(quarters)))
    for i, order in enumerate(baskets):
        indicators[
            i,
            [leaves.index(leaf) for leaf in order.leaves],
            quarters.index(order.quarter),
        ] = 1

    def compute_growth_rates(weights):
        counts = np.tensordot(weights, indicators, 1)
        in_both_quarters = (counts[:, 1:] > 0) & (counts[:, :-1] > 0)
        growth_sums = np.where(
            in_both_quarters, counts[:, 1:] / np.maximum(counts[:, :-1], 1) - 1, 0
        ).sum(axis=1)
        n_active_quarters = (counts > 0).sum(axis=1)
        return np.where(
            n_active_quarters > 0,
            np.round(growth_sums / np.maximum(n_active_quarters, 1), 10),
            -np.inf,
        )

    resamples = np.random.default_rng(0).multinomial(
        len(baskets), np.full(len(baskets), 1 / len(baskets)), 1000
    )
    top_five_counts = Counter(
        int(leaf)
        for weights in resamples
        for leaf in np.argsort(-compute_growth_rates(weights), kind="stable")[:5]
    )
    rows = sorted(growth_rank_stability(spark, small_shop).collect())
    assert [row.leaf for row in rows] == leaves
    assert [row.growth_rate for row in rows] == pytest.approx(
        compute_growth_rates(np.ones(len(baskets)))
    )
    probabilities = [top_five_counts[i] / len(resamples) for i in range(len(leaves))]
    assert [row.top_five_chance for row in rows] == pytest.approx(
        probabilities, abs=0.12
    )
    assert sum(row.top_five_chance for row in rows) == pytest.approx(5)


@pytest.mark.parametrize(
    "job",
    [
        sampled_category_itemsets,
        growth_rank_stability,
        itemset_randomisation_test,
        basket_segments,
        product_communities,
    ],
)
def test_results_are_deterministic_across_partitionings(spark, small_shop, job):
    expected = job(spark, small_shop).collect()
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(job(spark, small_shop).collect(), expected)


def test_curveball_preserves_basket_sizes_and_item_counts(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample("abcdef", rng.randint(1, 5))) for _ in range(5001)]
    counts = count_itemsets(baskets, 3)
    itemsets = [*counts, ("a", "never bought")]
    spark_baskets = Baskets.of(
        create_dataframe(
            spark, list(enumerate(baskets)), "id bigint, items array<string>"
        )
    )
    itemsets_df = create_dataframe(
        spark, [(list(itemset),) for itemset in itemsets], "items array<string>"
    )
    rows = (
        CurveballChain(shuffles=6, deals=3, block_baskets=2000, seed=0)
        .counts(spark_baskets, "id", itemsets_df)
        .collect()
    )
    for shuffle_id in range(6):
        shuffled_counts = {
            tuple(row["items"]): row.freq for row in rows if row.shuffle == shuffle_id
        }
        assert shuffled_counts.pop(itemsets[-1]) == 0 and shuffled_counts != counts
        assert all(
            shuffled_counts[itemset] == counts[itemset]
            for itemset in counts
            if len(itemset) == 1
        )
        # Total pair and triple counts depend only on the basket sizes.
        for length in (2, 3):
            assert (
                sum(
                    shuffled_counts[itemset] - counts[itemset]
                    for itemset in counts
                    if len(itemset) == length
                )
                == 0
            )


def test_block_reassignment_mixes_items_across_blocks(spark):
    baskets = [[f"{i}a", f"{i}b"] for i in range(12)]
    spark_baskets = Baskets.of(
        create_dataframe(
            spark, list(enumerate(baskets)), "id bigint, items array<string>"
        )
    )
    itemsets_df = create_dataframe(
        spark,
        [(["0a", item],) for basket in baskets for item in basket],
        "items array<string>",
    )

    def count_cooccurring_items(deals):
        counts_df = CurveballChain(
            shuffles=400, deals=deals, block_baskets=3, seed=0
        ).counts(spark_baskets, "id", itemsets_df)
        return counts_df.where("freq > 0").select("items").distinct().count()

    assert count_cooccurring_items(deals=4) > count_cooccurring_items(deals=1)


def write_shop_from_leaf_baskets(data_dir, baskets) -> str:
    return write_shop(
        data_dir,
        taxonomy=[(f"leaf{i}", "all") for i in range(12)],
        products=[(i, str(i), None, f"leaf{i}", 1) for i in range(12)],
        order_headers=[header(order_id) for order_id in range(len(baskets))],
        order_lines=[
            line
            for order_id, basket in enumerate(baskets)
            for line in lines(order_id, basket)
        ],
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_randomisation_detects_injected_pair_and_controls_for_basket_size(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    baskets = [rng.sample(range(12), rng.choice([1, 1, 9])) for _ in range(1000)]
    # Add random pairs of the other leaf categories so that all have the same expected frequency.
    baskets += [[0, 1]] * 60 + [rng.sample(range(2, 12), 2) for _ in range(300)]
    rows = itemset_randomisation_test(
        spark, write_shop_from_leaf_baskets(tmp_path, baskets), seed=seed
    ).collect()
    assert len(rows) == math.comb(12, 2) + math.comb(12, 3)
    assert [
        row.itemsets
        for row in rows
        if row.beyond_chance and row.itemsets.count(",") == 1
    ] == ["leaf0, leaf1"]
    assert max(rows, key=lambda row: row.z_score).itemsets == "leaf0, leaf1"


def test_z_scores_of_random_baskets_are_standard_normal_across_blocks(spark, tmp_path):
    rng = random.Random(2)
    shop = write_shop_from_leaf_baskets(
        tmp_path, [rng.sample(range(12), rng.randint(1, 6)) for _ in range(2000)]
    )
    rows = itemset_randomisation_test(spark, shop, block_baskets=200).collect()
    z_scores = [row.z_score for row in rows]
    assert (np.mean(z_scores), np.std(z_scores)) == pytest.approx((0, 1), abs=0.2)
    assert not any(row.beyond_chance for row in rows)
