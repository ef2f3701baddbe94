"""Running basket counts that allow retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit

from tillwise.sources.batch_tables import CountTable
from tillwise.sources.files import Location


class LeafBasketCounter(CountTable):
    """Counts baskets per leaf category and attribute value. Null-leaf rows are totals that count each basket once."""

    def __init__(self, location: Location, attribute: str):
        super().__init__(location, f"leaf string, {attribute} string")
        self.attribute = attribute

    def move(self, entering: DataFrame, leaving: DataFrame, batch: int) -> None:
        """Add ``entering`` baskets to the counts and retract ``leaving`` ones. Both need ``(leaves, <attribute>)``."""
        deltas = entering.select("leaves", self.attribute, lit(1).alias("freq")).union(
            leaving.select("leaves", self.attribute, lit(-1))
        )
        self.add(
            deltas.withColumn("leaf", explode(array_append("leaves", lit(None)))), batch
        )

    def supports(self) -> DataFrame:
        """Return ``(leaf, <attribute>, freq, support)``, where support is the fraction of all counted baskets."""
        counts = self.read()
        n_baskets = counts.where(col("leaf").isNull()).select(F.sum("freq")).scalar()
        return counts.dropna(subset="leaf").withColumn(
            "support", col("freq") / n_baskets
        )
