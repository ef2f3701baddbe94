"""An item-to-item recommender based on association rules (Deshpande and Karypis 2004)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, rint, zeroifnull

from tillwise.operators.baskets import WIDE_BASKET, Baskets
from tillwise.operators.ordering import top_k, with_rank
from tillwise.operators.pairs import (
    symmetrise_pairs,
    frequent_items,
    frequent_pairs,
    with_item_columns,
)
from tillwise.operators.stored import checkpointed, repartition_for_compute, store
from tillwise.sources.files import Location
from tillwise.sources.reports import replace_table

# Pseudo-count added to the antecedent's basket count, which shrinks rule confidence for rare products.
PRIOR_BASKETS = 10


@dataclass(frozen=True)
class AssociationModel:
    """Scores a product as its support plus the weighted confidences of the rules that have it as consequent."""

    rules: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls, baskets: Baskets, min_count: int, min_confidence: float
    ) -> AssociationModel:
        """Mine the item-to-item rules that meet both thresholds, and compute each product's support.

        A product's rule count is bounded by its mean basket size divided by ``min_confidence``, however popular it is.
        """
        items = frequent_items(baskets, lit(True))
        is_frequent = col("freq") >= min_count
        pairs = with_item_columns(
            frequent_pairs(baskets, items.where(is_frequent), is_frequent),
            items,
            "freq",
        )
        rules = (
            symmetrise_pairs(pairs)
            .where(col("freq") / col("freq_a") >= min_confidence)
            .selectExpr(
                "a AS item",
                "b AS suggestion",
                f"freq / (freq_a + {PRIOR_BASKETS}) AS score",
            )
        )
        popularity = with_rank(items.frame, [desc("freq"), "item"]).select(
            col("item").alias("suggestion"),
            "rank_no",
            (col("freq") / baskets.count).alias("score"),
        )
        return cls(rules, popularity)

    def save(self, model_dir: Location) -> None:
        replace_table(self.rules, model_dir / "rules")
        replace_table(self.popularity, model_dir / "popularity")

    @classmethod
    def load(cls, model_dir: Location) -> AssociationModel:
        return cls(
            *(
                model_dir.spark.read.parquet((model_dir / table).path)
                for table in ("rules", "popularity")
            )
        )

    def suggest(self, chosen: DataFrame, key: str, k: int) -> DataFrame:
        """Return ``(key, rank_no, suggestion)``: the top ``k`` products per key, excluding those already chosen.

        ``chosen`` has one ``(key, item, weight)`` row per chosen product. A product with no matching rule is
        scored on support alone, so a key with ``n`` products needs only the ``k + n`` most popular as fallbacks.
        If the model can be broadcast, a regular key's partial scores stay in one partition and are never shuffled.
        Skewed keys with very many products, such as a shared store card, are spread across all partitions instead.
        The partial scores are counted up front to set the partition count, which bounds partition size for any
        number of keys. The result keeps that partitioning by key, so grouping or joining on the key is also bounded.
        """
        score_table = store(
            self.rules.selectExpr(
                "'item' AS kind", "item AS cue", "suggestion", "score"
            )
            .union(
                self.popularity.selectExpr(
                    "'item'", "suggestion AS cue", "suggestion", "double('-inf')"
                )
            )
            .union(
                self.popularity.selectExpr("'rank'", "rank_no", "suggestion", "score")
            )
        )
        chosen = checkpointed(chosen)
        fanout = store(self.rules.groupBy("item").agg(count("*").alias("n_rules")))
        n_scores = (k + F.sum(2 + zeroifnull("n_rules"))).alias("n_votes")
        total_score_rows = expr("coalesce(sum(n_votes), 0)")
        counts = (
            chosen.join(fanout.lookup, "item", "left")
            .groupBy(key)
            .agg(count("*").alias("count"), n_scores)
        )
        key_sizes = store(counts, votes=total_score_rows)
        skewed_keys = store(
            key_sizes.frame.where(col("count") > WIDE_BASKET), votes=total_score_rows
        )
        # Each chosen product looks up its rules, excludes itself from the results, and adds one popularity rank.
        max_ranks = key_sizes.frame.selectExpr(key, "'rank'", f"{k} + count", "1")
        queries = chosen.selectExpr(
            key, "'item' AS kind", "item AS cue", "weight"
        ).union(max_ranks)
        regular_df, skewed_df = (
            queries.join(skewed_keys.lookup, key, how)
            for how in ("left_anti", "left_semi")
        )

        def explode_ranks(df: DataFrame) -> DataFrame:
            return df.withColumn(
                "cue", expr("explode(if(kind = 'rank', sequence(1L, cue), array(cue)))")
            )

        def join_scores(df: DataFrame) -> DataFrame:
            return df.join(score_table.lookup, ["kind", "cue"]).selectExpr(
                key, "suggestion", "weight * score AS score"
            )

        def repartition_by_key(df: DataFrame) -> DataFrame:
            return repartition_for_compute(df, key, rows=key_sizes.stats["votes"])

        def select_top_k(partial_scores: DataFrame) -> DataFrame:
            scores = partial_scores.groupBy(key, "suggestion").agg(
                F.sum("score").alias("score")
            )
            # Round so that floating-point summation order cannot break ties.
            scores = scores.where("score > 0").withColumn(
                "score", rint(col("score") * 1e12)
            )
            return top_k(scores, [desc("score"), "suggestion"], k, by=[key]).select(
                key, "rank_no", "suggestion"
            )

        if score_table.is_small:
            regular_scores = join_scores(explode_ranks(repartition_by_key(regular_df)))
            skewed_scores = join_scores(
                repartition_for_compute(
                    explode_ranks(skewed_df), rows=skewed_keys.stats["votes"]
                )
            )
        else:
            # A shuffle join would discard the input partitioning, so repartition after the join instead.
            regular_scores = repartition_by_key(join_scores(explode_ranks(regular_df)))
            skewed_scores = repartition_for_compute(
                join_scores(explode_ranks(skewed_df)),
                key,
                "suggestion",
                rows=skewed_keys.stats["votes"],
            )
        # A union preserves partitioning only if both sides are partitioned identically.
        return (
            select_top_k(regular_scores).union(
                repartition_by_key(select_top_k(skewed_scores))
            )
            if skewed_keys.rows
            else select_top_k(regular_scores)
        )
