"""Check column expressions against exact reference values."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, to_date

from tests.shops import DST_GAP_TIME, TICK
from tests.support import create_dataframe
from tillwise.functions.measures import RULE_MEASURES, count_threshold, rule_measures
from tillwise.functions.periods import epoch_micros, explode_calendar
from tillwise.functions.statistics import fisher_log10_lower_bound, fisher_log10_p
from tillwise.functions.tokens import parse_itemset
from tillwise.operators.resampling import bootstrap


def test_count_threshold_treats_support_as_exact_decimal():
    assert count_threshold(0.07, 100) == 7
    assert count_threshold(0.07, 101) == 8
    assert count_threshold(0.02, 0) == 1
    assert count_threshold(0.0001, 10, min_count=3) == 3
    with pytest.raises(ValueError, match="between 0 and 1"):
        count_threshold(2, 10)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        (
            (20, 40, 25, 100),
            dict(
                confidence=0.5,
                lift=2,
                leverage=0.1,
                conviction=1.5,
                zhangs_metric=5 / 6,
                certainty=1 / 3,
            ),
        ),
        (
            (10, 50, 40, 100),
            dict(
                lift=0.5,
                zhangs_metric=-2 / 3,
                certainty=-0.5,
                jaccard=0.125,
                kulczynski=0.225,
            ),
        ),
        (
            (10, 10, 20, 100),
            dict(confidence=1, conviction=math.inf, certainty=1, jaccard=0.5),
        ),
        (
            (7, 7, 7, 7),
            dict(lift=1, leverage=0, conviction=math.inf, zhangs_metric=0, certainty=0),
        ),
        (
            (2 * 10**12, 4 * 10**12, 5 * 10**12, 10**13),
            dict(lift=1, support=0.2, representativity=1),
        ),
    ],
    ids=[
        "positive",
        "negative",
        "certain",
        "in every basket",
        "products beyond 64 bits",
    ],
)
def test_rule_measures(spark, counts, expected):
    measures = rule_measures(*(lit(count).cast("bigint") for count in counts))
    actual = spark.range(1).withColumns(measures).first()
    assert tuple(measures) == RULE_MEASURES
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("total", [2000, 10**12])
def test_fisher_p_value_and_lower_bound(spark, total):
    contingency_tables = [
        (1, 1, 1),
        (1, 5, 5),
        (5, 5, 5),
        (3, 20, 40),
        (600, 600, 700),
        (230, 600, 700),
        (16, 17, 1500),
    ]

    def compute_exact_log10_p(joint, left, right):
        tail_count = sum(
            math.comb(left, k) * math.comb(total - left, right - k)
            for k in range(joint, min(left, right) + 1)
        )
        return math.log10(tail_count) - math.log10(math.comb(total, right))

    count_cols = [col(name) for name in "jlr"]
    actual_df = create_dataframe(
        spark, contingency_tables, "j bigint, l bigint, r bigint"
    ).select(
        *count_cols,
        fisher_log10_p(*count_cols, total),
        fisher_log10_lower_bound(*count_cols, total),
    )
    for *table, log10_p, lower_bound in actual_df.collect():
        assert log10_p == pytest.approx(compute_exact_log10_p(*table), rel=1e-10)
        assert log10_p - 1 < lower_bound <= log10_p


@pytest.mark.parametrize("mean", [1, 10, 5000])
def test_poisson_bootstrap_has_expected_mean_and_variance(spark, mean):
    resampled_df = bootstrap(
        spark.range(500).withColumn("freq", lit(mean)), resamples=200, seed=0
    )
    sample_mean, second_moment = resampled_df.selectExpr(
        "sum(freq) / 100000", "sum(freq * freq) / 100000"
    ).first()
    variance = second_moment - sample_mean**2
    assert sample_mean == pytest.approx(mean, abs=0.015 * math.sqrt(mean))
    assert variance == pytest.approx(mean, rel=0.03)


def test_parse_itemset_handles_comma_separated_and_frozenset_formats(spark):
    # The malformed inputs are synthetic test cases.
    cases = {
        "b, a, b": ["a", "b"],
        " a,b": [" a,b"],
        "frozenset({'tea', \"walker's maps\", 'x, y'})": [
            "tea",
            "walker's maps",
            "x, y",
        ],
        "frozenset({" + ", ".join(["'a'"] * 20_000) + "})": ["a"],
        "frozenset({'tea'": None,
        "frozenset({tea})": None,
        "a, , b": None,
        "": None,
        None: None,
    }
    input_df = create_dataframe(spark, [(text,) for text in cases], "text string")
    assert dict(input_df.select("text", parse_itemset(col("text"))).collect()) == cases


def test_periods_ignore_session_time_zone(spark):
    timestamp_col = lit(DST_GAP_TIME.isoformat()).cast("timestamp_ntz")
    periods_df = spark.range(1).select(explode_calendar(to_date(timestamp_col)))
    assert dict(periods_df.collect()) == {
        "year_month": "2023-03",
        "year_quarter": "2023Q1",
        "day_of_week": "Sunday",
    }
    assert (
        spark.range(1).select(epoch_micros(timestamp_col)).first()[0]
        == (DST_GAP_TIME - datetime(1970, 1, 1)) // TICK
    )
