"""Evaluate the models against simple baselines on held-out orders and check for data leakage from later orders."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.shops import CATALOGUE, HONEY, HOSE, LAMP, TEA, header, lines, write_shop
from tests.support import (
    assert_same_rows,
    count_itemsets,
    create_dataframe,
    read_orders,
    read_product_baskets,
)
from tillwise.models import associations
from tillwise.models.associations import AssociationModel
from tillwise.models.forecast import forecast_months
from tillwise.operators.baskets import Baskets
from tillwise.plans.learning import (
    basket_completion_model,
    basket_segments,
    catalogue_leaf_repair,
    category_demand_forecast,
    payment_method_model,
    product_embeddings,
    refund_risk_model,
    shopper_recommender,
)
from tillwise.plans.network import product_communities
from tillwise.plans.shop import REFUND_STATUSES

CUTOFF_DATE = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def orders(medium_shop):
    return read_orders(medium_shop)


@pytest.fixture(scope="module")
def early(orders):
    return [order for order in orders if order.date and order.date < CUTOFF_DATE]


@pytest.fixture(scope="module")
def late(orders):
    return [order for order in orders if order.date and order.date >= CUTOFF_DATE]


def area_under_curve(positives, negatives) -> float:
    ranks = pd.Series([*positives, *negatives]).rank()[: len(positives)]
    return (ranks.mean() - (len(positives) + 1) / 2) / len(negatives)


def rank_products(scores: Counter) -> list:
    return sorted(scores, key=lambda product: (-scores[product], product))


def get_top_ten(ranked: list, excluded) -> list:
    return list(islice((product for product in ranked if product not in excluded), 10))


def test_refund_risk_auc_matches_max_leaf_rate_baseline(
    spark, medium_shop, early, late, tmp_path
):
    labels_by_leaf = defaultdict(list)
    for order in early:
        for leaf in order.leaves if order.status else ():
            labels_by_leaf[leaf].append(order.status in REFUND_STATUSES)
    refund_rates = {leaf: np.mean(labels) for leaf, labels in labels_by_leaf.items()}
    baseline = {
        order.id: max(map(refund_rates.get, order.leaves))
        for order in late
        if order.leaves and order.status
    }
    rows = refund_risk_model(spark, medium_shop, str(tmp_path)).collect()
    assert sorted(row.order_id for row in rows) == sorted(baseline)

    def compute_auc(score_fn):
        return area_under_curve(
            *(
                [score_fn(row) for row in rows if row.is_refund is label]
                for label in (True, False)
            )
        )

    assert (
        compute_auc(lambda row: row.risk)
        >= compute_auc(lambda row: baseline[row.order_id]) - 0.02
    )
    assert np.mean([row.risk for row in rows]) == pytest.approx(
        np.mean([row.is_refund for row in rows]), abs=0.02
    )
    assert (tmp_path / "model" / "metadata").exists()


def test_payment_accuracy_matches_leaf_voting_baseline(spark, medium_shop, early, late):
    train_pdf = pd.DataFrame(
        [(leaf, order.payment) for order in early for leaf in order.leaves]
    ).dropna()
    payment_shares = pd.crosstab(train_pdf[0], train_pdf[1], normalize="index")
    unlabelled_orders = [order for order in early if order.payment is None]
    scored_orders = {
        order.id: order for order in late + unlabelled_orders if order.leaves
    }
    rows = payment_method_model(spark, medium_shop).collect()
    assert sorted(row.order_id for row in rows) == sorted(scored_orders)
    assert {row.predicted for row in rows} <= set(payment_shares.columns)
    labelled_rows = [row for row in rows if row.payment is not None]
    baseline = np.mean(
        [
            payment_shares.loc[scored_orders[row.order_id].leaves].sum().idxmax()
            == row.payment
            for row in labelled_rows
        ]
    )
    assert (
        np.mean([row.predicted == row.payment for row in labelled_rows])
        >= baseline - 0.02
    )


@pytest.mark.parametrize("later_status", ["paid", "refunded"])
def test_holdout_labels_do_not_leak_into_refund_risk(spark, tmp_path, later_status):
    headers = [header(1), header(2), header(3, CUTOFF_DATE, status=later_status)]
    order_lines = lines(1, [TEA]) + lines(2, [HONEY]) + lines(3, [TEA, LAMP])
    shop = write_shop(
        tmp_path, order_headers=headers, order_lines=order_lines, **CATALOGUE
    )
    assert_same_rows(
        refund_risk_model(spark, shop).collect(), [(3, later_status == "refunded", 0.0)]
    )


def test_payment_model_learns_rarest_class_and_ignores_holdout_classes(spark, tmp_path):
    payments = [f"p{i % 150:03d}" for i in range(600)] + ["rare"] * 3
    headers = [
        header(order_id, payment=payment) for order_id, payment in enumerate(payments)
    ]
    headers += [
        header(order_id, CUTOFF_DATE, payment="later") for order_id in range(603, 900)
    ]
    order_lines = [
        line
        for order_id in range(900)
        for line in lines(order_id, [TEA if order_id < 600 else LAMP])
    ]
    shop = write_shop(
        tmp_path, order_headers=headers, order_lines=order_lines, **CATALOGUE
    )
    assert Counter(
        row.predicted for row in payment_method_model(spark, shop).collect()
    ) == {"rare": 297}


def test_holdout_orders_do_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(n_holdout):
        dates = [
            datetime(2023 + month // 12, month % 12 + 1, 1)
            for month in range(24)
            for _ in range(1 + month % 5)
        ]
        headers = [
            header(order_id, date)
            for order_id, date in enumerate(dates + [CUTOFF_DATE] * n_holdout)
        ]
        order_lines = [
            line for order_id, *_ in headers for line in lines(order_id, [TEA])
        ]
        shop = write_shop(
            tmp_path / str(n_holdout),
            order_headers=headers,
            order_lines=order_lines,
            **CATALOGUE,
        )
        return (
            category_demand_forecast(spark, shop)
            .select("year_month", "forecast")
            .collect()
        )

    assert_same_rows(run_forecast(500), run_forecast(0))


def test_suggestions_are_unchanged_when_skewed_key_is_split_across_tasks(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    baskets = [(sorted(rng.choice(60, 4, replace=False).tolist()),) for _ in range(800)]
    model = AssociationModel.fit(
        Baskets.of(create_dataframe(spark, baskets, "items array<bigint>")), 3, 0.02
    )
    purchases_df = create_dataframe(
        spark,
        [(item // 40, item, 1) for item in range(43)],
        "card bigint, item bigint, weight int",
    )
    single_task_rows = model.suggest(purchases_df, "card", 10).collect()
    monkeypatch.setattr(associations, "WIDE_BASKET", 10)
    assert len(single_task_rows) == 20
    assert_same_rows(
        model.suggest(purchases_df, "card", 10).collect(), single_task_rows
    )


def test_segment_inertia_beats_most_frequent_leaf_baseline(
    spark, medium_shop, orders, tmp_path
):
    features = pd.DataFrame(
        {order.id: dict.fromkeys(order.leaves, 1.0) for order in orders if order.leaves}
    ).T.fillna(0)
    rows = basket_segments(spark, medium_shop, str(tmp_path)).collect()
    segments = pd.Series({row.order_id: row.segment for row in rows})
    assert {row.order_id: row.n_leaves for row in rows} == features.sum(
        axis=1
    ).to_dict()
    assert set(segments) <= set(range(12))

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(segments) <= compute_inertia(
        features[features.sum().nlargest(11).index].assign(rest=0.5).idxmax(axis=1)
    )
    shares = features.groupby(segments).mean()
    sizes = segments.value_counts()
    for segment, n_baskets, leaf, share in spark.read.parquet(
        str(tmp_path / "segments")
    ).collect():
        assert (n_baskets, share) == pytest.approx(
            (sizes[segment], shares.loc[segment, leaf])
        )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_shop, orders):
    counts = Counter(
        (leaf, f"{order.date:%Y-%m}")
        for order in orders
        if order.date
        for leaf in order.leaves
    )
    rows = category_demand_forecast(spark, medium_shop).collect()
    assert len(rows) == 12 * len({leaf for leaf, _ in counts})
    for leaf, month, actual, last_year, _ in rows:
        assert (actual, last_year) == (
            counts[leaf, month],
            counts[leaf, month.replace("2025", "2024")],
        )
    naive_error = sum(abs(row.last_year - row.actual) for row in rows)
    assert sum(abs(row.forecast - row.actual) for row in rows) <= 0.9 * naive_error


def test_forecast_extrapolates_noise_free_trends(spark):
    trends = {
        "rising": lambda month: 100 + 3 * month,
        "falling": lambda month: max(0, 250 - 10 * month),
    }
    history = [
        (name, month, trend(month))
        for name, trend in trends.items()
        for month in range(24)
    ]
    actual_df = forecast_months(
        create_dataframe(spark, history, "name string, period int, n_baskets bigint"),
        "name",
        24,
        12,
    )
    expected = [
        (name, month, float(trend(month)))
        for name, trend in trends.items()
        for month in range(24, 36)
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_basket_completion_beats_cooccurrence_baseline(spark, medium_shop, early, late):
    cooccurrences = defaultdict(Counter)
    for order in early:
        for product in set(order.products):
            cooccurrences[product].update(set(order.products))
    holdout_baskets = {
        order.id: order.products for order in late if len(set(order.products)) > 1
    }
    rows = basket_completion_model(spark, medium_shop).collect()
    assert {row.order_id: row.hidden_id for row in rows} == {
        order: products[-1] for order, products in holdout_baskets.items()
    }
    baseline_hits = 0
    for order, hidden_id, suggested in rows:
        input_products = set(holdout_baskets[order]) - {hidden_id}
        assert len(set(suggested) - input_products) == len(suggested) == 10 and all(
            map(cooccurrences.get, suggested)
        )
        scores = Counter()
        for product in input_products:
            scores.update(cooccurrences.get(product, {}))
        baseline_hits += hidden_id in get_top_ten(rank_products(scores), input_products)
    assert sum(row.hidden_id in row.suggested for row in rows) >= baseline_hits


def test_recommender_beats_popularity_baseline_on_hits_and_coverage(
    spark, medium_shop, early, late
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for purchases, split in ((train_purchases, early), (holdout_purchases, late)):
        for order in split:
            if order.shopper is not None and order.products:
                purchases[order.shopper].update(order.products)
    shopper_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = rank_products(shopper_counts)
    baseline = [
        (shopper, product)
        for shopper in train_purchases
        for product in get_top_ten(best_sellers, train_purchases[shopper])
    ]
    rows = shopper_recommender(spark, medium_shop).collect()
    recommendations = {(row.shopper_id, row.product_id) for row in rows}
    assert sorted(row[:2] for row in rows) == [
        (shopper, rank) for shopper in sorted(train_purchases) for rank in range(1, 11)
    ]
    assert len(recommendations) == len(rows)
    assert all(
        product in shopper_counts and product not in train_purchases[shopper]
        for shopper, product in recommendations
    )

    def count_hits(pairs):
        return sum(product in holdout_purchases[shopper] for shopper, product in pairs)

    assert count_hits(recommendations) >= count_hits(baseline)
    assert len({product for _, product in recommendations}) > len(
        {product for _, product in baseline}
    )


def test_recommender_returns_fewer_products_only_when_candidates_are_exhausted(
    spark, tmp_path
):
    headers = [
        header(1, shopper=1),
        header(2, shopper=2),
        header(3, CUTOFF_DATE, shopper=3),
    ]
    order_lines = lines(1, [TEA]) + lines(2, [TEA, HONEY, HOSE]) + lines(3, [LAMP])
    shop = write_shop(tmp_path, order_headers=headers, order_lines=order_lines)
    assert_same_rows(
        shopper_recommender(spark, shop).collect(), [(1, 1, HONEY), (1, 2, HOSE)]
    )


def test_related_product_embeddings_have_higher_cosine_similarity(spark, medium_shop):
    baskets = read_product_baskets(medium_shop)
    counts = count_itemsets(baskets, 2)
    rows = sorted(product_embeddings(spark, medium_shop).collect())
    frequent_products = {
        itemset[0]: count
        for itemset, count in counts.items()
        if len(itemset) == 1 and count >= 20
    }
    assert {row.product_id: row.freq for row in rows} == frequent_products
    vectors = np.array([row.embedding for row in rows])
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    related, unrelated = [], []
    for (i, j), cosine in np.ndenumerate(vectors @ vectors.T):
        pair_count = counts[rows[i].product_id, rows[j].product_id]
        if (
            pair_count >= 10
            and pair_count * len(baskets) >= 3 * rows[i].freq * rows[j].freq
        ):
            related.append(cosine)
        elif i < j and not pair_count:
            unrelated.append(cosine)
    assert area_under_curve(related, unrelated) >= 0.95


def test_community_modularity_beats_strongest_neighbour_baseline(spark, medium_shop):
    baskets = read_product_baskets(medium_shop)
    counts = count_itemsets(baskets, 2)
    adjacency = defaultdict(dict)
    for (a, b), pair_count in (
        (pair, count) for pair, count in counts.items() if len(pair) == 2
    ):
        if (
            pair_count >= max(3, len(baskets) / 10_000)
            and pair_count * len(baskets) >= 3 * counts[(a,)] * counts[(b,)]
        ):
            adjacency[a][b] = adjacency[b][a] = pair_count

    def compute_modularity(get_community):
        degrees, internal_weight = Counter(), 0
        for a, neighbours in adjacency.items():
            degrees[get_community(a)] += sum(neighbours.values())
            internal_weight += sum(
                weight
                for b, weight in neighbours.items()
                if get_community(a) == get_community(b)
            )
        return internal_weight / degrees.total() - sum(
            (degree / degrees.total()) ** 2 for degree in degrees.values()
        )

    def get_strongest_neighbour(product):
        return min(
            adjacency[product],
            key=lambda neighbour: (-adjacency[product][neighbour], neighbour),
        )

    def get_baseline_community(product):
        while get_strongest_neighbour(get_strongest_neighbour(product)) != product:
            product = get_strongest_neighbour(product)
        return min(product, get_strongest_neighbour(product))

    communities = dict(product_communities(spark, medium_shop).collect())
    assert set(communities) == set(adjacency)
    assert all(
        communities[community_id] == community_id <= product
        for product, community_id in communities.items()
    )
    assert compute_modularity(communities.get) > compute_modularity(
        get_baseline_community
    )


def test_leaf_prediction_beats_cooccurrence_baseline(spark, medium_shop, tmp_path):
    rows = {
        row.product_id: row
        for row in catalogue_leaf_repair(spark, medium_shop, str(tmp_path)).collect()
    }
    leaf_cooccurrences = defaultdict(Counter)
    for basket in read_product_baskets(medium_shop):
        labelled_rows = [
            rows[product]
            for product in basket
            if product in rows and rows[product].listed_leaf
        ]
        for row in labelled_rows:
            leaf_cooccurrences[row.product_id].update(
                other.listed_leaf for other in labelled_rows if other is not row
            )
    eval_rows = [row for row in rows.values() if row.listed_leaf and row.freq >= 20]
    baseline = sum(
        rank_products(leaf_cooccurrences[row.product_id])[0] == row.listed_leaf
        for row in eval_rows
    )
    assert sum(row.predicted == row.listed_leaf for row in eval_rows) >= 1.2 * baseline

    expected, actual = (
        pq.read_table(Path(data_dir, "products.parquet")).to_pylist()
        for data_dir in (medium_shop, tmp_path)
    )
    for product in expected:
        if row := rows.get(product["product_id"]):
            product["leaf"] = row.listed_leaf or row.predicted
    assert_same_rows(map(dict.values, actual), map(dict.values, expected))


def test_product_label_does_not_leak_into_its_leaf_prediction(
    spark, small_shop, tmp_path
):
    best_seller = (
        catalogue_leaf_repair(spark, small_shop)
        .orderBy("freq", ascending=False)
        .first()
    )
    products_path = Path(write_shop(tmp_path, base=small_shop), "products.parquet")
    products = pq.read_table(products_path)
    new_leaf = next(
        leaf
        for leaf in products["leaf"].to_pylist()
        if leaf not in (None, *best_seller)
    )
    updated_leaves = pc.if_else(
        pc.equal(products["product_id"], best_seller.product_id),
        new_leaf,
        products["leaf"],
    )
    pq.write_table(
        products.set_column(
            products.schema.get_field_index("leaf"), "leaf", updated_leaves
        ),
        products_path,
    )
    relabelled_row = (
        catalogue_leaf_repair(spark, str(tmp_path))
        .orderBy("freq", ascending=False)
        .first()
    )
    assert (relabelled_row.listed_leaf, relabelled_row.predicted) == (
        new_leaf,
        best_seller.predicted,
    )
