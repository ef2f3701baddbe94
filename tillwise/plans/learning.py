"""Jobs that train a model on the baskets and apply it.

Jobs with a ``training_end`` train only on orders before that date and hold out the later ones for
evaluation. These jobs exclude orders with a null date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nvl,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.functions.literals import Vocabulary
from tillwise.functions.periods import month_label, month_number
from tillwise.functions.tokens import tagged_leaves
from tillwise.models.associations import AssociationModel
from tillwise.models.classifier import NaiveBayes, RiskModel
from tillwise.models.embeddings import embed_items
from tillwise.models.forecast import forecast_months
from tillwise.models.placement import predict_leaves
from tillwise.models.segments import SegmentModel, describe_segments
from tillwise.operators.baskets import Baskets, baskets_with_last_item
from tillwise.operators.growth import fill_gaps, leaf_series
from tillwise.operators.pairs import frequent_items
from tillwise.operators.stored import checkpointed, store
from tillwise.plans.shop import (
    TRAINING_END,
    Shop,
    is_refund,
    all_not_null,
    ordered_before,
)
from tillwise.sources.reports import replace_table
from tillwise.sources.workspace import resolve_output_dir


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_end: str = TRAINING_END,
    max_iterations: int = 30,
) -> DataFrame:
    """Train a refund classifier on leaf categories and payment method, save the ``model`` and score the holdout.

    The regression stops on convergence, or after ``max_iterations`` passes over the baskets.
    """
    flags = is_refund().alias("is_refund"), ordered_before(training_end).alias("early")
    shop = Shop(spark, data_dir)
    baskets = shop.category_baskets(all_not_null("order_date", "status")).stored(
        "order_id", "payment", *flags
    )
    features = tagged_leaves("payment").alias("items")
    training = baskets.where(col("early")).profiles(
        "payment", col("is_refund").alias("label")
    )
    model_dir = resolve_output_dir(spark, output_dir, "refund_risk") / "model"
    RiskModel.fit(training.select(features, "label", "freq"), max_iterations).save(
        model_dir
    )

    holdout = (
        baskets.where(~col("early")).rows().select("order_id", "is_refund", features)
    )
    return (
        RiskModel.load(model_dir)
        .predict(holdout)
        .select("order_id", "is_refund", "risk")
    )


def payment_method_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Train a payment method classifier on leaf categories and save the ``model``.

    Every payment method is a class, however rare. The model scores all holdout baskets, plus earlier
    baskets with a null payment method.
    """
    is_train = ordered_before(training_end) & all_not_null("payment")
    baskets = (
        Shop(spark, data_dir)
        .dated_category_baskets()
        .stored("order_id", "payment", is_train.alias("teaches"))
    )
    features = tagged_leaves().alias("items")
    training = baskets.where(col("teaches")).profiles(col("payment").alias("label"))
    model_dir = resolve_output_dir(spark, output_dir, "payment_method") / "model"
    NaiveBayes.fit(training.select(features, "label", "freq")).save(model_dir)

    scoring_rows = (
        baskets.where(~col("teaches")).rows().select("order_id", "payment", features)
    )
    return (
        NaiveBayes.load(model_dir)
        .predict(scoring_rows)
        .select("order_id", "payment", "predicted")
    )


def basket_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 12,
    max_passes: int = 10,
) -> DataFrame:
    """Cluster the baskets by leaf category; write each segment's size and leaf shares to ``segments``.

    Clustering stops on convergence, or after ``max_passes`` iterations.
    """
    baskets = Shop(spark, data_dir).category_baskets().stored("order_id")
    features = tagged_leaves().alias("items")
    profiles = Baskets.of(baskets.profiles().select(features, "freq"))
    segment = SegmentModel.fit(profiles, segments, max_passes).nearest()
    summary = describe_segments(
        profiles.frame.withColumn("segment", segment)
    ).withColumnRenamed("item", "leaf")
    replace_table(
        summary, resolve_output_dir(spark, output_dir, "basket_segments") / "segments"
    )
    rows = baskets.rows().select("order_id", features)
    return rows.select(
        "order_id", size("items").alias("n_leaves"), segment.alias("segment")
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Forecast each leaf category's monthly basket counts for ``year`` from prior years, alongside the actuals."""
    first_month = year * 12
    is_history = col("period") < first_month
    series = store(
        leaf_series(
            Shop(spark, data_dir).dated_category_baskets(), month_number("order_date")
        ),
        start=F.min(when(is_history, col("period"))),
        end=F.max(when(is_history, col("period"))),
    )
    history = fill_gaps(
        series.frame.where(is_history),
        ["leaf"],
        series.stats["start"],
        series.stats["end"],
    )
    actuals = series.lookup.selectExpr("leaf", "period", "n_baskets AS actual")
    last_year = series.lookup.selectExpr(
        "leaf", "period + 12 AS period", "n_baskets AS last_year"
    )
    return (
        forecast_months(history, "leaf", first_month, 12)
        .join(actuals, ["leaf", "period"], "left")
        .join(last_year, ["leaf", "period"], "left")
        .fillna({"actual": 0, "last_year": 0})
        .select(
            "leaf",
            month_label(col("period")).alias("year_month"),
            "actual",
            "last_year",
            "forecast",
        )
    )


def basket_completion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_end: str = TRAINING_END,
    top: int = 10,
    min_count: int = 3,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Train and save a ``model`` that predicts a basket's missing product.

    In each holdout basket of two or more products, the last one scanned is masked. The model suggests candidates
    from the remaining products, using association rules that meet ``min_count`` and ``min_confidence``.
    """
    shop = Shop(spark, data_dir)
    model_dir = resolve_output_dir(spark, output_dir, "basket_completion") / "model"
    is_train = ordered_before(training_end)
    training = Baskets.of(shop.orders_with_products(is_train).select("items"))
    AssociationModel.fit(training, min_count, min_confidence).save(model_dir)

    orders, lines = shop.lines_of(shop.orders(~is_train).select("order_id"))
    holdout = baskets_with_last_item(lines, orders, shop.order_rows).withColumnRenamed(
        "last_id", "hidden_id"
    )
    eval_baskets = checkpointed(holdout.where("size(items) > 1"))
    inputs = eval_baskets.selectExpr(
        "order_id", "explode(array_remove(items, hidden_id)) AS item", "1 AS weight"
    )
    ranked_suggestions = sort_array(collect_list(struct("rank_no", "suggestion")))[
        "suggestion"
    ]
    suggestions = AssociationModel.load(model_dir).suggest(inputs, "order_id", top)
    predictions = suggestions.groupBy("order_id").agg(ranked_suggestions.alias("best"))
    suggested = coalesce("best", array().cast("array<bigint>")).alias("suggested")
    return eval_baskets.join(predictions.hint("merge"), "order_id", "left").select(
        "order_id", "hidden_id", suggested
    )


def shopper_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_end: str = TRAINING_END,
    top: int = 10,
    min_count: int = 3,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Recommend products that each shopper has not bought yet and write them to ``recommendations``.

    Each purchased product contributes to the scores of its associated products, weighted by its share of the
    shopper's purchases. Only association rules that meet ``min_count`` and ``min_confidence`` are used.
    """
    orders = Shop(spark, data_dir).orders_with_products(
        ordered_before(training_end) & all_not_null("shopper_id")
    )
    baskets = Baskets.of(orders.select("shopper_id", "items"))
    base_dir = resolve_output_dir(spark, output_dir, "shopper_recommender")
    AssociationModel.fit(baskets, min_count, min_confidence).save(base_dir / "model")

    purchases = (
        baskets.frame.withColumn("item", explode("items"))
        .groupBy("shopper_id", "item")
        .count()
    )
    totals = store(
        baskets.frame.groupBy("shopper_id").agg(F.sum(size("items")).alias("total"))
    )
    weights = purchases.join(totals.lookup, "shopper_id").selectExpr(
        "shopper_id", "item", "count / total AS weight"
    )
    suggestions = AssociationModel.load(base_dir / "model").suggest(
        weights, "shopper_id", top
    )
    return replace_table(
        suggestions.withColumnRenamed("suggestion", "product_id"),
        base_dir / "recommendations",
    )


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_count: int = 20,
    dimensions: int = 32,
) -> DataFrame:
    """Write a vector for each frequent product to ``embeddings``; related products get similar vectors."""
    vectors = embed_items(
        Shop(spark, data_dir).product_baskets(), min_count, dimensions
    )
    table_dir = (
        resolve_output_dir(spark, output_dir, "product_embeddings") / "embeddings"
    )
    return replace_table(vectors.withColumnRenamed("item", "product_id"), table_dir)


def catalogue_leaf_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a leaf for the sold products that lack one, and write the whole catalogue as ``products.parquet``.

    Products with a ``listed_leaf`` keep it. They are predicted too, without it, which shows how far to trust
    the repairs.
    """
    shop = Shop(spark, data_dir)
    catalogue = shop.table("products")
    baskets = shop.product_baskets()
    leaves = Vocabulary.of(shop.table("taxonomy").selectExpr("leaf AS item"))
    listed_leaf = when(leaves.code(col("leaf")) > 0, col("leaf")).alias("own")
    sold = frequent_items(baskets, lit(True)).frame.join(
        catalogue.withColumnRenamed("product_id", "item"), "item"
    )
    products = store(
        sold.select("item", "freq", listed_leaf, "price_cents"), listed=count("own")
    )
    predictions = predict_leaves(
        baskets, products, leaves.names if products.stats["listed"] else []
    )
    repairs = store(
        products.frame.join(products.like(predictions), "item", "left").selectExpr(
            "item AS product_id",
            "freq",
            "own AS listed_leaf",
            "predicted",
            "coalesce(own, predicted) AS repaired_leaf",
        )
    )
    repaired = catalogue.join(repairs.lookup, "product_id", "left").withColumn(
        "leaf", nvl("repaired_leaf", "leaf")
    )
    table_dir = resolve_output_dir(spark, output_dir, "catalogue") / "products.parquet"
    replace_table(repaired.select(catalogue.columns), table_dir)
    return repairs.frame
