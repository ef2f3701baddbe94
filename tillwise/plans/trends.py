"""Growth and seasonality of categories and products. Orders with a null date are excluded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from tillwise.functions.measures import relative_change
from tillwise.functions.periods import (
    day_number,
    month_label,
    month_number,
    quarter_label,
    quarter_number,
    years_back,
)
from tillwise.functions.tokens import parents, tagged_leaves
from tillwise.operators.baskets import distinct_lines, sum_weights, weight_if
from tillwise.operators.growth import (
    change_over,
    earlier,
    fill_gaps,
    growth_rates,
    leaf_series,
)
from tillwise.operators.ordering import top_k, with_rank
from tillwise.operators.seasonality import decompose, seasonal_indexes, weekday_scores
from tillwise.operators.stored import store
from tillwise.plans.shop import Shop, is_refund, all_not_null, ordered_within
from tillwise.plans.studies import select_grain, order_counts


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per month, oldest first."""
    return select_grain(order_counts(Shop(spark, data_dir)), "year_month").orderBy(
        "year_month"
    )


def quarterly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per quarter, oldest first."""
    return select_grain(order_counts(Shop(spark, data_dir)), "year_quarter").orderBy(
        "year_quarter"
    )


def weekly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per weekday, sorted by weekday name."""
    return select_grain(order_counts(Shop(spark, data_dir)), "day_of_week").orderBy(
        "day_of_week"
    )


def category_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth study's time series: quarterly basket counts and their change per leaf category."""
    series = leaf_series(
        Shop(spark, data_dir).dated_category_baskets(), quarter_number("order_date")
    )
    year_quarter = quarter_label(col("period")).alias("year_quarter")
    return series.select(
        "leaf", year_quarter, "n_baskets", change_over(["leaf"]).alias("quarter_change")
    )


def category_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly basket counts per leaf category, with month-over-month and year-over-year change."""
    monthly_series = _LeafCalendar.of(Shop(spark, data_dir), month_number("order_date"))
    return monthly_series.without_gaps().select(
        "leaf",
        month_label(col("period")).alias("year_month"),
        "n_baskets",
        change_over(["leaf"], 1).alias("month_change"),
        change_over(["leaf"], 12).alias("year_change"),
    )


def category_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three quarterly growth metrics for every leaf and parent category."""
    profiles = (
        Shop(spark, data_dir)
        .dated_category_baskets()
        .profiles(quarter_number("order_date").alias("period"))
    )
    levels = create_map(lit("leaf"), tagged_leaves(), lit("parent"), parents())
    series = (
        profiles.select("period", "freq", explode(levels).alias("granularity", "names"))
        .withColumn("category", explode("names"))
        .groupBy("granularity", "category", "period")
        .agg(F.sum("freq").alias("n_baskets"))
    )
    rates = growth_rates(series, ["granularity", "category"])
    return rates.withColumnRenamed("n_periods", "n_quarters").drop("n_changes")


def category_growth_full_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leaf categories by monthly growth, excluding partial months so they are not mistaken for a decline."""
    day = date_from_unix_date("period")
    daily = store(
        leaf_series(
            Shop(spark, data_dir).dated_category_baskets(), day_number("order_date")
        ),
        first_whole=F.min(month_number(date_sub(day, 1)) + 1),
        last_whole=F.max(month_number(date_add(day, 1)) - 1),
    )
    monthly = daily.frame.groupBy("leaf", month_number(day).alias("period")).agg(
        F.sum("n_baskets").alias("n_baskets")
    )
    complete_months = fill_gaps(
        monthly, ["leaf"], daily.stats["first_whole"], daily.stats["last_whole"]
    )
    rates = growth_rates(complete_months, ["leaf"]).where("n_changes > 0")
    return with_rank(rates, [desc("mean_change"), "leaf"]).selectExpr(
        "leaf", "n_changes", "mean_change AS growth_rate", "int(rank_no) AS rank_no"
    )


def category_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly revenue growth per leaf category into traffic, basket share, units per basket and price.

    Only lines with a positive quantity and amount are included. The four factors multiply to ``revenue_ratio``,
    and are null if the category had no sales in the previous quarter.
    """
    shop = Shop(spark, data_dir)
    measures = ["quantity", "amount_cents"]
    sales = distinct_lines(
        shop.table("order_lines").where("quantity > 0 AND amount_cents > 0"),
        "product_id",
        *measures,
    )
    orders = shop.orders(all_not_null("order_date")).select(
        "order_id", quarter_number("order_date").alias("period")
    )
    # Add a null leaf to every basket, so that its basket count is the total traffic.
    series = store(
        shop.catalogue.categorise(sales)
        .withColumn("leaf", explode(array("leaf", lit(None))))
        .groupBy("order_id", "leaf")
        .agg(*sum_weights(measures))
        .join(orders.hint("merge"), "order_id")
        .groupBy("leaf", "period")
        .agg(count("*").alias("n_baskets"), *sum_weights(measures))
    )
    traffic = series.lookup.where("leaf IS NULL").selectExpr(
        "period", "n_baskets AS traffic"
    )
    metrics = {
        "revenue_ratio": col("amount_cents"),
        "traffic_factor": col("traffic"),
        "share_factor": expr("n_baskets / traffic"),
        "quantity_factor": expr("quantity / n_baskets"),
        "price_factor": expr("amount_cents / quantity"),
    }
    return (
        series.frame.where(all_not_null("leaf"))
        .join(traffic, "period")
        .select(
            "leaf",
            quarter_label(col("period")).alias("year_quarter"),
            col("amount_cents").alias("revenue_cents"),
            *(
                (metric / earlier(metric, ["leaf"])).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def top_growing_products(
    spark: SparkSession, data_dir: str, *, top: int = 3, min_count: int = 5
) -> DataFrame:
    """List the fastest-growing products per leaf category, comparing the last 365 days with the previous 365.

    A product needs at least ``min_count`` orders in the earlier period.
    """
    shop = Shop(spark, data_dir)
    last_day = (
        shop.table("order_headers").agg(F.max(day_number("order_date"))).first()[0]
    )
    years_ago = years_back(day_number("order_date"), last_day)
    counts = (
        shop.products_of(
            shop.orders(ordered_within(2 * 365, last_day)).select(
                "order_id", "order_date"
            )
        )
        .withColumn("product_id", explode("items"))
        .groupBy("product_id")
        .agg(
            count_if(years_ago == 1).alias("n_earlier"),
            count_if(years_ago == 0).alias("n_recent"),
        )
        .where(col("n_earlier") >= min_count)
        .withColumn("growth_rate", relative_change(col("n_recent"), col("n_earlier")))
    )
    top_products = top_k(
        shop.catalogue.categorise(counts),
        [desc("growth_rate"), "product_id"],
        top,
        by=["leaf"],
    )
    return top_products.select(
        "leaf", "rank_no", "product_id", "n_earlier", "n_recent", "growth_rate"
    )


def category_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-of-year and weekday seasonal indexes per leaf category, normalised by the days covered."""
    daily_series = _LeafCalendar.of(Shop(spark, data_dir), day_number("order_date"))
    return seasonal_indexes(daily_series.without_gaps(), ["leaf"])


def category_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each leaf's monthly counts into trend and seasonality, excluding the possibly partial last month."""
    monthly_series = _LeafCalendar.of(Shop(spark, data_dir), month_number("order_date"))
    return decompose(monthly_series.without_gaps(drop_last=True), ["leaf"]).select(
        "leaf",
        month_label(col("period")).alias("year_month"),
        "n_baskets",
        "trend",
        "seasonal_factor",
        "adjusted",
    )


def daily_category_anomalies(
    spark: SparkSession, data_dir: str, *, weeks: int = 8, min_score: float = 4.0
) -> DataFrame:
    """Detect daily sales anomalies (e.g. promotions, outages) against each leaf's trailing same-weekday baseline."""
    daily_series = _LeafCalendar.of(Shop(spark, data_dir), day_number("order_date"))
    return (
        weekday_scores(daily_series.without_gaps(), ["leaf"], weeks)
        .where(F.abs("score") >= min_score)
        .select(
            "leaf",
            date_from_unix_date("period").alias("order_day"),
            "n_baskets",
            "baseline",
            "score",
        )
    )


def payment_refund_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly payment mix and refund rate for each parent category."""
    baskets = Shop(spark, data_dir).category_baskets(
        all_not_null("order_date", "payment")
    )
    freq = col("freq")
    counts = (
        baskets.profiles(
            "payment", "status", quarter_number("order_date").alias("period")
        )
        .withColumn("parent", explode(parents()))
        .groupBy("parent", "period", "payment")
        .agg(
            F.sum(freq).alias("n_baskets"),
            try_divide(
                F.sum(weight_if(is_refund(), freq)),
                F.sum(weight_if(all_not_null("status"), freq)),
            ).alias("refund_rate"),
        )
    )
    share = col("n_baskets") / F.sum("n_baskets").over(
        Window.partitionBy("parent", "period")
    )
    previous_share = when(
        earlier("n_baskets", ["parent"]).isNotNull(),
        coalesce(earlier("payment_share", ["parent", "payment"]), lit(0.0)),
    )
    return counts.withColumn("payment_share", share).select(
        "parent",
        quarter_label(col("period")).alias("year_quarter"),
        "payment",
        "n_baskets",
        "payment_share",
        previous_share.alias("previous_share"),
        "refund_rate",
    )


@dataclass(frozen=True)
class _LeafCalendar:
    """Time series per leaf category, with a shared period range from the earliest basket to the latest."""

    series: DataFrame
    first: int
    last: int

    @classmethod
    def of(cls, shop: Shop, period: Column) -> _LeafCalendar:
        series = store(
            leaf_series(shop.dated_category_baskets(), period),
            first=F.min("period"),
            last=F.max("period"),
        )
        return cls(series.frame, series.stats["first"] or 0, series.stats["last"] or 0)

    def without_gaps(self, drop_last: bool = False) -> DataFrame:
        return fill_gaps(
            self.series, ["leaf"], self.first, self.last - 1 if drop_last else self.last
        )
