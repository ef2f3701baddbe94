"""Classifiers that predict an order attribute from the tokens in its basket.

Identical baskets arrive as one weighted row, so training cost scales with the number of distinct baskets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    min_by,
    size,
    struct,
)

from tillwise.operators.stored import repartition_for_compute, store
from tillwise.sources.files import Location
from tillwise.sources.reports import replace_table

# Dirichlet smoothing: pseudo-tokens added to each label, following the overall token distribution.
PRIOR_TOKENS = 20


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression for a binary outcome. ``pipeline`` is None if the training set was empty."""

    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls, examples: DataFrame, max_iterations: int, regularisation: float = 1e-3
    ) -> RiskModel:
        """Train on ``(items, label, freq)`` rows."""
        examples = store(examples.withColumn("label", col("label").cast("double")))
        if not examples.rows:
            return cls(None)
        stages = [
            CountVectorizer(inputCol="items", outputCol="features", binary=True),
            LogisticRegression(
                weightCol="freq",
                regParam=regularisation,
                maxIter=max_iterations,
                tol=1e-5,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(examples.frame))

    def save(self, location: Location) -> None:
        with location.replacement() as staging:
            (self.pipeline or PipelineModel([])).save(staging.path)

    @classmethod
    def load(cls, location: Location) -> RiskModel:
        pipeline = PipelineModel.load(location.path)
        return cls(pipeline if pipeline.stages else None)

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Add the predicted probability as ``risk``, or 0 if the training set was empty."""
        if self.pipeline is None:
            return baskets.withColumn("risk", lit(0.0))
        risk = vector_to_array(col("probability"))[1]
        return self.pipeline.transform(baskets).select(
            *baskets.columns, risk.alias("risk")
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes stored as two tables, so it scales to any number of labels.

    A label's score is the sum of its log ``prior``, its ``per_token`` penalty for each token in the basket, and
    the ``evidence`` of the tokens that co-occurred with it in training.
    """

    labels: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> NaiveBayes:
        """Train on all ``(items, label, freq)`` rows."""
        tokens_df = examples.select(
            "label", "freq", explode(array_append("items", lit(None))).alias("item")
        )
        # Every basket has a null sentinel item, so its count is the number of baskets per label.
        n_tokens = expr("sum(if(item IS NULL, 0, freq))")
        counts = store(
            tokens_df.groupBy("label", "item").agg(F.sum("freq").alias("freq")),
            tokens=n_tokens,
        )
        labels = counts.frame.groupBy("label").agg(
            log(F.max("freq")).alias("prior"),
            (-log1p(n_tokens / PRIOR_TOKENS)).alias("per_token"),
        )
        token_shares = counts.frame.groupBy("item").agg(
            (F.sum("freq") / lit(counts.stats["tokens"])).alias("share")
        )
        evidence = log1p(col("freq") / (PRIOR_TOKENS * col("share"))).alias("evidence")
        return cls(
            labels,
            counts.frame.join(counts.like(token_shares), "item").select(
                "item", "label", evidence
            ),
        )

    def save(self, model_dir: Location) -> None:
        replace_table(self.labels, model_dir / "labels")
        replace_table(self.evidence, model_dir / "evidence")

    @classmethod
    def load(cls, model_dir: Location) -> NaiveBayes:
        return cls(
            *(
                model_dir.spark.read.parquet((model_dir / table).path)
                for table in ("labels", "evidence")
            )
        )

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Add ``predicted``: the top-scoring label among the majority label and those seen with a basket token.

        Ties are broken by label order, and the prediction is null if the training set was empty. Baskets are
        deduplicated before scoring, and partitions are sized for one score per distinct basket and label.
        """
        majority_label = (
            self.labels.orderBy(desc("prior"), "label")
            .limit(1)
            .selectExpr("label", "0D AS evidence")
        )
        model_df = self.evidence.unionByName(
            majority_label, allowMissingColumns=True
        ).join(self.labels, "label")
        score_table = store(model_df, labels=approx_count_distinct("label"))
        deduplicated = store(baskets.select("items").distinct())
        score = col("prior") + size("items") * col("per_token") + F.sum("evidence")
        predictions = (
            repartition_for_compute(
                deduplicated.frame,
                "items",
                rows=deduplicated.rows * score_table.stats["labels"],
            )
            .withColumn("token", explode(array_append("items", lit(None))))
            .join(score_table.lookup, expr("token <=> item"))
            .groupBy("items", "label", "prior", "per_token")
            .agg(F.round(score, 9).alias("score"))
            .groupBy("items")
            .agg(min_by("label", struct(-col("score"), "label")).alias("predicted"))
        )
        return baskets.join(store(predictions).lookup, "items", "left")
