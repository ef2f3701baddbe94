"""Test that the stored study reflects catalogue changes and recomputes only the affected data."""

from __future__ import annotations

import pytest

from tests.shops import (
    CATALOGUE,
    DAY,
    HONEY,
    HOSE,
    LAMP,
    NOON,
    TEA,
    header,
    lines,
    write_shop,
)
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    count_itemsets,
    read_orders,
    inject_write_failure,
)
from tillwise.plans.shop import Shop
from tillwise.plans.stored_study import (
    StoredCategoryStudy,
    catalogue_change_restatement,
    category_study_incremental,
)
from tillwise.sources.files import Location

UNSORTED, UNSOLD = 5, 6
# Each order is (arrival offset in years from NOON, product IDs).
ORDERS = [
    (-1, [TEA, HONEY]),
    (0, [UNSORTED]),
    (0, [HOSE, UNSORTED]),
    (1, [LAMP]),
    (1, [TEA, HOSE]),
    (1, [HONEY]),
]


def write_shop_with_overrides(data_dir, leaves=None, parents=None):
    """Write the test orders and catalogue, with optional product-to-leaf and leaf-to-parent overrides."""
    headers = [
        header(order_id, NOON + year_offset * 366 * DAY)
        for order_id, (year_offset, _) in enumerate(ORDERS)
    ]
    order_lines = [
        line
        for row, (_, products) in zip(headers, ORDERS)
        for line in lines(row[0], products, row[-1])
    ]
    leaves = (
        {row[0]: row[3] for row in CATALOGUE["products"]}
        | {UNSORTED: None, UNSOLD: "tea"}
        | (leaves or {})
    )
    return write_shop(
        data_dir,
        order_headers=headers,
        order_lines=order_lines + lines(99, [UNSORTED, TEA], NOON + 366 * DAY),
        products=[
            (product, str(product), None, leaf, 1) for product, leaf in leaves.items()
        ],
        taxonomy=list((dict(CATALOGUE["taxonomy"]) | (parents or {})).items()),
    )


def fresh_counts(shop):
    baskets = [order.tokens for order in read_orders(shop) if order.tokens]
    return {
        ", ".join(itemset): count
        for itemset, count in count_itemsets(baskets, 3).items()
    }, len(baskets)


def get_success_marker_mtimes(study_dir):
    return {
        marker.parent.name: marker.stat().st_mtime_ns
        for marker in study_dir.glob("counts/*/_SUCCESS")
    }


def test_rerun_after_catalogue_correction_matches_full_recompute(spark, tmp_path):
    def run_and_get_recomputed_years(**overrides):
        mtimes_before = get_success_marker_mtimes(tmp_path)
        shop = write_shop_with_overrides(tmp_path / "in", **overrides)
        latest_df = category_study_incremental(spark, shop, str(tmp_path)).where(
            "load_year = 2024"
        )
        assert (
            dict(latest_df.select("itemsets", "freq").collect())
            == fresh_counts(shop)[0]
        )
        return sorted(
            int(name[-4:])
            for name, _ in get_success_marker_mtimes(tmp_path).items()
            - mtimes_before.items()
        )

    assert run_and_get_recomputed_years() == [2022, 2023, 2024]
    assert run_and_get_recomputed_years(leaves={UNSOLD: "honey"}) == []
    assert run_and_get_recomputed_years(leaves={UNSORTED: "tea"}) == [2023, 2024]
    assert run_and_get_recomputed_years(
        leaves={UNSORTED: "tea"}, parents={"灯笼": "garden"}
    ) == [2024]


def test_load_with_new_orders_and_catalogue_restates_existing_orders(spark, tmp_path):
    old_shop, new_shop = (
        Shop(spark, write_shop_with_overrides(tmp_path / str(n), leaves))
        for n, leaves in enumerate([{}, {TEA: "hoses"}])
    )
    study = StoredCategoryStudy(Location(spark, str(tmp_path)))
    headers_df = old_shop.orders()
    lines_df = old_shop.table("order_lines")
    first_filter = "order_id < 3"
    second_filter = "order_id >= 3"
    study.apply(
        1,
        old_shop.catalogue,
        headers_df.where(first_filter),
        lines_df.where(first_filter),
        lines_df.limit(0),
        "first",
    )
    study.apply(
        2,
        new_shop.catalogue,
        headers_df.where(second_filter),
        lines_df.where(second_filter),
        lines_df.where(first_filter),
        "second",
    )
    assert {
        ", ".join(row.items): row.freq for row in study.history([2], 0).collect()
    } == fresh_counts(new_shop.data_dir)[0]


def test_each_version_matches_full_recompute_and_rebuilds_only_affected_orders(
    spark, tmp_path, monkeypatch
):
    leaf_overrides = {UNSORTED: "tea", LAMP: "unknown"}
    shops = [
        write_shop_with_overrides(tmp_path / "in"),
        write_shop_with_overrides(tmp_path / "revisions" / "a", leaf_overrides),
        write_shop_with_overrides(
            tmp_path / "revisions" / "b", leaf_overrides, {"honey": "garden"}
        ),
    ]

    def run_restatement():
        options = {"revisions": str(tmp_path / "revisions"), "min_support": 0.2}
        return catalogue_change_restatement(
            spark, shops[0], str(tmp_path), **options
        ).collect()

    inject_write_failure(monkeypatch, "counts", 2)
    with pytest.raises(SimulatedFailure):
        run_restatement()
    mtimes_after_failure = get_success_marker_mtimes(tmp_path)
    rows = run_restatement()
    mtimes_after_retry = get_success_marker_mtimes(tmp_path)
    assert (
        list(mtimes_after_failure) == ["batch=1"]
        and mtimes_after_failure.items() < mtimes_after_retry.items()
    )

    expected = []
    prev_counts = None
    prev_frequent = set()
    for version, (counts, n_baskets) in enumerate(map(fresh_counts, shops), 1):
        frequent = {
            itemset for itemset, count in counts.items() if count / n_baskets >= 0.2
        }
        for itemset in frequent | prev_frequent:
            freq = counts.get(itemset, 0)
            expected.append(
                (
                    version,
                    itemset,
                    freq,
                    prev_counts and prev_counts.get(itemset, 0),
                    freq / n_baskets,
                )
            )
        prev_counts, prev_frequent = counts, frequent
    assert_same_rows(rows, expected)
    assert (2, "节庆", 0, 1, 0.0) in rows
    rebuilt_df = (
        spark.read.parquet(str(tmp_path / "orders"))
        .where("batch > 1")
        .select("batch", "order_id")
    )
    assert sorted(rebuilt_df.collect()) == [
        (2, 1),
        (2, 2),
        (2, 3),
        (2, 99),
        (3, 0),
        (3, 5),
    ]
    assert_same_rows(run_restatement(), rows)
    assert get_success_marker_mtimes(tmp_path) == mtimes_after_retry
