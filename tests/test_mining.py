"""Test the mining operators against brute-force results, using baskets that cover each code path."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import assert_same_rows, count_itemsets, create_dataframe
from tillwise.operators import condensed
from tillwise.operators.baskets import Baskets
from tillwise.operators.categories import Catalogue
from tillwise.operators.condensed import closed_itemsets, maximal_itemsets, top_itemsets
from tillwise.operators.itemsets import fpgrowth_itemsets, frequent_itemsets, mine
from tillwise.operators.masked_closures import MAX_MASKED_ITEMS
from tillwise.operators.pairs import frequent_items, frequent_pairs
from tillwise.operators.revenue import (
    high_revenue_sets,
    priced_baskets,
    candidate_itemsets,
)
from tillwise.operators.rules import association_rules, store_itemsets
from tillwise.operators.stored import store
from tillwise.operators.subsets import count_candidates, count_subsets
from tillwise.session import task_count


def make_baskets(spark, baskets, item_type="bigint") -> Baskets:
    return Baskets.of(
        create_dataframe(
            spark,
            [(sorted(set(basket)),) for basket in baskets],
            f"items array<{item_type}>",
        )
    )


def as_counts(itemsets_df) -> dict:
    rows = itemsets_df.collect()
    counts = {tuple(row["items"]): row.freq for row in rows}
    assert len(counts) == len(rows)
    return counts


def find_frequent_itemsets_dfs(baskets, min_count, max_length=None) -> dict:
    """Return frequent itemset counts using depth-first search over each itemset's supporting baskets."""
    counts = {}

    def search(prefix, supporting_baskets):
        for item in sorted(
            {
                item
                for basket in supporting_baskets
                for item in basket
                if not prefix or item > prefix[-1]
            }
        ):
            matching_baskets = [
                basket for basket in supporting_baskets if item in basket
            ]
            if len(matching_baskets) >= min_count:
                counts[(*prefix, item)] = len(matching_baskets)
                if len(prefix) + 1 != max_length:
                    search((*prefix, item), matching_baskets)

    search((), [set(basket) for basket in baskets])
    return counts


def make_sparse_baskets(seed=1) -> list[set]:
    """Generate baskets from one popular item, a few product bundles and random noise.

    The result also includes an empty basket and three slightly overlapping wide baskets.
    """
    rng = random.Random(seed)
    bundles = [rng.sample(range(1, 150), 6) for _ in range(5)]
    baskets = [
        {
            *rng.sample(rng.choice(bundles), rng.randint(0, 6)),
            *rng.sample(range(150), 2),
            *[0][: i % 3],
        }
        for i in range(300)
    ]
    wide_only_items = {5000, 5001, 5002, 5003}
    wide_baskets = [
        set(range(900)),
        {*range(1000, 1300), *bundles[0]},
        {*range(2000, 2300), *bundles[0][:4], *bundles[1]},
    ]
    return [*baskets, set(), *(basket | wide_only_items for basket in wide_baskets)]


@pytest.mark.parametrize("max_length", [1, 2, 3, None])
def test_frequent_itemsets_with_sparse_and_wide_baskets(spark, max_length):
    baskets = make_sparse_baskets()
    itemsets_df = frequent_itemsets(make_baskets(spark, baskets), 0, 3, max_length)
    assert as_counts(itemsets_df) == find_frequent_itemsets_dfs(baskets, 3, max_length)


def test_itemset_and_candidate_counts_without_broadcasts(spark, without_broadcasts):
    baskets = make_sparse_baskets(seed=2)
    stored_baskets = make_baskets(spark, baskets)
    itemsets_df = frequent_itemsets(stored_baskets, 0, 3)
    expected = find_frequent_itemsets_dfs(baskets, 3)
    assert as_counts(itemsets_df) == expected
    assert as_counts(count_candidates(stored_baskets, itemsets_df)) == expected


def test_frequent_itemsets_with_dense_baskets(spark):
    rng = random.Random(3)
    baskets = [rng.sample("abcdefghijklmnopqrst", 13) for _ in range(25)] + [
        list("abcdefghijklmnopqrst")
    ]
    itemsets_df = frequent_itemsets(make_baskets(spark, baskets, "string"), 0.2)
    assert as_counts(itemsets_df) == find_frequent_itemsets_dfs(baskets, 6)


def test_frequent_itemsets_match_fpgrowth_with_few_items(spark):
    rng = random.Random(4)
    baskets = [
        rng.sample(["", " a", "a", "A", "é", "灯", "😀", "～"], rng.randint(1, 6))
        for _ in range(100)
    ]
    stored_baskets = make_baskets(spark, baskets, "string")
    expected = find_frequent_itemsets_dfs(baskets, 7)
    assert as_counts(frequent_itemsets(stored_baskets, 0.07)) == expected
    assert as_counts(fpgrowth_itemsets(stored_baskets.frame, 0.07)) == expected


def test_itemset_frequent_in_one_population_is_counted_in_both(spark):
    baskets = make_sparse_baskets()
    rows = [(sorted(basket), i % 2, 1 - i % 2) for i, basket in enumerate(baskets)]
    stored_baskets = Baskets.of(
        create_dataframe(spark, rows, "items array<bigint>, odd int, even int"),
        "odd",
        "even",
    )
    actual = mine(
        stored_baskets, (col("odd") >= 3) | (col("even") >= 5), max_length=4
    ).collect()
    odd, even = baskets[1::2], baskets[::2]
    itemsets = {
        *find_frequent_itemsets_dfs(odd, 3, 4),
        *find_frequent_itemsets_dfs(even, 5, 4),
    }
    assert_same_rows(
        actual,
        [
            (
                list(itemset),
                *(
                    sum(basket >= set(itemset) for basket in group)
                    for group in (odd, even)
                ),
            )
            for itemset in itemsets
        ],
    )


@pytest.mark.parametrize("extra_items", [0, 2000], ids=["coded", "by name"])
def test_count_subsets_filters_items_and_includes_total(spark, extra_items):
    baskets = [[1, 2, 3, 4], [2, 3], [4], [], [1, 2, 3, 4]]
    allowed_items = store(
        create_dataframe(
            spark,
            [(item,) for item in [1, 2, 3, *range(100, 100 + extra_items)]],
            "item bigint",
        )
    )
    counts_df = count_subsets(
        make_baskets(spark, baskets).frame, 2, among=allowed_items, with_empty=True
    )
    assert as_counts(counts_df) == {
        (): 5,
        **count_itemsets([set(basket) - {4} for basket in baskets], 2),
    }


def make_dense_baskets() -> list[list]:
    rng = random.Random(5)
    return [[*rng.sample(range(10), rng.randint(3, 8)), 99] for _ in range(30)]


@pytest.mark.parametrize(
    "baskets",
    [make_sparse_baskets()[:100], make_sparse_baskets()[-60:], make_dense_baskets()],
)
def test_closed_and_maximal_itemsets(spark, baskets):
    frequent = find_frequent_itemsets_dfs(baskets, 3)
    stored_baskets = make_baskets(spark, baskets)
    supersets = {
        itemset: [other for other in frequent if set(itemset) < set(other)]
        for itemset in frequent
    }
    assert as_counts(closed_itemsets(stored_baskets, 0, 3)) == {
        itemset: count
        for itemset, count in frequent.items()
        if all(frequent[other] < count for other in supersets[itemset])
    }
    assert as_counts(maximal_itemsets(stored_baskets, 0, 3)) == {
        itemset: n for itemset, n in frequent.items() if not supersets[itemset]
    }


@pytest.mark.parametrize("size", [40, 300])
def test_finds_large_bundle_without_enumerating_subsets(spark, size):
    bundle = range(size)
    assert as_counts(closed_itemsets(make_baskets(spark, [bundle] * 5), 0, 5)) == {
        tuple(bundle): 5
    }
    # Omitting each product from one basket makes every subset of the bundle closed.
    partial_bundles = [set(bundle) - {missing} for missing in bundle[:40]]
    assert as_counts(
        maximal_itemsets(make_baskets(spark, [bundle] * 5 + partial_bundles), 0, 5)
    ) == {tuple(bundle): 5}


def find_closed_itemsets_by_intersection(baskets, min_count) -> dict:
    """Return frequent closed itemset counts. Closed itemsets are exactly the intersections of baskets."""
    intersections = set()
    for basket in map(frozenset, baskets):
        intersections |= {basket, *(basket & other for other in intersections)}
    counts = {
        tuple(sorted(itemset)): sum(itemset <= set(basket) for basket in baskets)
        for itemset in intersections
        if itemset
    }
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("n_items", [MAX_MASKED_ITEMS, MAX_MASKED_ITEMS + 1])
def test_closed_itemsets_at_and_above_bitmask_limit(spark, n_items):
    rng = random.Random(n_items)
    names = [f"é{i}" for i in range(n_items)]
    baskets = [names, names, [], ["rare"], *(rng.sample(names, 12) for _ in range(25))]
    assert as_counts(
        closed_itemsets(make_baskets(spark, baskets, "string"), 0, 2)
    ) == find_closed_itemsets_by_intersection(baskets, 2)


@pytest.mark.parametrize("masked_items", [MAX_MASKED_ITEMS, 0])
def test_closed_itemsets_without_broadcasts(
    spark, without_broadcasts, monkeypatch, masked_items
):
    monkeypatch.setattr(condensed, "MAX_MASKED_ITEMS", masked_items)
    assert as_counts(
        closed_itemsets(make_baskets(spark, make_dense_baskets()), 0, 8)
    ) == find_closed_itemsets_by_intersection(make_dense_baskets(), 8)


@pytest.mark.parametrize("masked_items", [MAX_MASKED_ITEMS, 0])
def test_closed_itemsets_with_deep_search_tree(spark, monkeypatch, masked_items):
    monkeypatch.setattr(condensed, "MAX_MASKED_ITEMS", masked_items)
    closed_df = closed_itemsets(
        make_baskets(spark, [set(range(13)) - {missing} for missing in range(13)]), 0
    )
    assert as_counts(closed_df) == {
        itemset: 13 - len(itemset) for itemset in count_itemsets([range(13)], 12)
    }


def test_wide_basket_pairs_are_balanced_across_partitions(spark):
    stored_baskets = make_baskets(spark, [range(4000), range(4000), range(1, 4001)])
    items = frequent_items(stored_baskets, lit(True))
    partition_sizes = [
        row[1]
        for row in stored_baskets.wide_pairs(items)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3 * math.comb(4000, 2)
    assert len(partition_sizes) == task_count(spark) and max(
        partition_sizes
    ) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_tiling_counts_each_pair_once(spark, without_broadcasts):
    baskets = [range(700), range(0, 1400, 2), range(300, 900), [0, 1, 1398]]
    stored_baskets = make_baskets(spark, baskets)
    is_frequent = col("freq") >= 2
    actual = (
        frequent_pairs(
            stored_baskets, frequent_items(stored_baskets, is_frequent), is_frequent
        )
        .toArrow()
        .to_pydict()
    )
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(baskets, 2).items()
        if len(pair) == 2 and count >= 2
    ]
    assert sorted(zip(*actual.values())) == sorted(expected)


def make_priced_lines(spark, orders):
    rows = [
        (order_id, *line)
        for order_id, order in enumerate(orders)
        for line in zip(range(len(order)), order, order.values())
    ]
    return create_dataframe(
        spark,
        rows,
        "order_id bigint, line_no int, product_id bigint, amount_cents bigint",
    )


@pytest.mark.parametrize("max_length", [1, 3, 4])
def test_high_revenue_sets_with_wide_baskets(spark, max_length):
    rng = random.Random(6)
    orders = [
        {item: rng.choice([1, 5, 40, 900]) for item in basket}
        for basket in make_sparse_baskets()
    ]
    total_revenue = sum(sum(order.values()) for order in orders)
    expected = []
    for itemset, count in find_frequent_itemsets_dfs(orders, 3, max_length).items():
        revenue = sum(
            order[item]
            for order in orders
            if set(itemset) <= set(order)
            for item in itemset
        )
        if revenue >= 0.002 * total_revenue:
            expected.append((list(itemset), count, revenue, revenue / total_revenue))
    assert_same_rows(
        high_revenue_sets(
            make_priced_lines(spark, orders), 0.002, 3, max_length
        ).collect(),
        expected,
    )


def test_outlier_order_does_not_inflate_candidate_itemsets(spark):
    orders = [
        dict.fromkeys(range(start, start + 8), 1) for start in range(0, 800, 8)
    ] * 3
    outlier_order = dict.fromkeys(range(2000), 1) | {5000: 10**6}
    baskets = priced_baskets(make_priced_lines(spark, [*orders, outlier_order]), 3)
    assert [
        level.frame.count() for level in candidate_itemsets(baskets, 1000, 3, 3)
    ] == [0, 0, 0]


@pytest.mark.parametrize("k", [1, 90, 5000])
def test_top_itemsets(spark, k):
    baskets = make_sparse_baskets()[:200]
    counts = {
        itemset: count
        for itemset, count in find_frequent_itemsets_dfs(baskets, 2).items()
        if len(itemset) > 1
    }
    top_k = sorted(
        counts, key=lambda itemset: (-counts[itemset], len(itemset), itemset)
    )[:k]
    actual = top_itemsets(make_baskets(spark, baskets), k).orderBy("rank_no").collect()
    assert [(tuple(row["items"]), row.freq) for row in actual] == [
        (itemset, counts[itemset]) for itemset in top_k
    ]


def test_top_itemsets_avoids_combinatorial_explosion_on_identical_large_baskets(spark):
    actual = (
        top_itemsets(make_baskets(spark, [range(300)] * 2), 20)
        .orderBy("rank_no")
        .collect()
    )
    assert [row["items"] for row in actual] == [[0, item] for item in range(1, 21)]


def test_association_rules_cover_every_itemset_split(spark):
    baskets = make_sparse_baskets()[:100]
    frequent = find_frequent_itemsets_dfs(baskets, 4)
    rules_df = association_rules(
        store_itemsets(frequent_itemsets(make_baskets(spark, baskets), 0, 4))
    )
    expected = [
        (
            list(antecedent),
            sorted(set(itemset) - set(antecedent)),
            count / frequent[antecedent],
        )
        for itemset, count in frequent.items()
        for length in range(1, len(itemset))
        for antecedent in combinations(itemset, length)
    ]
    assert_same_rows(
        rules_df.select("antecedents", "consequents", "confidence").collect(), expected
    )


@pytest.mark.parametrize(
    "n_leaves", [64, 130, 300], ids=["one full word", "three words", "names"]
)
def test_category_baskets_across_taxonomy_sizes(spark, n_leaves):
    taxonomy = [(f"leaf {i}", f"parent {i % 7}") for i in range(n_leaves)]
    products = [(i, leaf) for i, (leaf, _) in enumerate(taxonomy)]
    catalogue = Catalogue(
        create_dataframe(spark, products, "product_id bigint, leaf string"),
        create_dataframe(spark, taxonomy, "leaf string, parent string"),
    )
    orders = {
        1: [0, 0, 63],
        2: range(n_leaves + 5),
        3: [n_leaves - 1],
        4: [n_leaves],
        5: [63, 0],
    }
    order_lines = [
        (order_id, product)
        for order_id, products in orders.items()
        for product in products
    ]
    baskets = catalogue.baskets(
        create_dataframe(spark, order_lines, "order_id bigint, product_id bigint"),
        "order_id",
    )
    actual = {
        tuple(map(tuple, row.categories)): row.freq
        for row in baskets.profiles().collect()
    }
    assert actual == {
        (taxonomy[0], taxonomy[63]): 2,
        tuple(sorted(taxonomy)): 1,
        (taxonomy[-1],): 1,
    }
