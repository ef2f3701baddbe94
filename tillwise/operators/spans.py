"""Range predicates built from a batch's values, so Parquet scans can skip the rest of a long history."""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, try_subtract
from pyspark.sql.types import StringType

from tillwise.operators.stored import (
    Materialiser,
    collect_stats,
    materialise_with_stats,
)


class ColumnRanges:
    """The value ranges of a column, computed lazily and cached."""

    def __init__(
        self, rows: DataFrame, column: str, bounds: dict[str, str | None] | None = None
    ):
        self.rows = rows
        self.column = column
        self._ends = bounds

    @classmethod
    def checkpointed(cls, rows: DataFrame, column: str) -> ColumnRanges:
        """Checkpoint ``rows`` and compute the column's bounds in the same pass."""
        checkpointed_df, bounds = materialise_with_stats(
            rows, **_min_max_aggregates(column)
        )
        return cls(checkpointed_df, column, bounds)

    @classmethod
    def while_keeping(
        cls, rows: DataFrame, column: str, materialiser: Materialiser
    ) -> tuple[ColumnRanges, DataFrame]:
        """Return the ranges of all ``rows`` and the subset that ``materialiser`` persists, computed in one pass."""
        materialised_df, bounds = materialise_with_stats(
            rows, materialiser, **_min_max_aggregates(column)
        )
        return cls(rows, column, bounds), materialised_df

    def cover(self, margin: Column | None = None, with_gaps: bool = False) -> Column:
        """Build a predicate that matches every value in the column, and anything within ``margin`` of one.

        Uses a single range by default. ``with_gaps`` uses one per order of magnitude of distance from the maximum,
        so that a few old outliers do not pull in everything in between. There are at most 65 ranges.
        """
        ranges = (
            self._by_age
            if with_gaps and not isinstance(self._kind, StringType)
            else [self._whole]
        )
        if margin is not None:
            ranges = [[low - margin, high + margin] for low, high in ranges]
        return reduce(or_, (col(self.column).between(*bounds) for bounds in ranges))

    def cover_days(
        self, date_col: str, margin: Column | None = None, with_gaps: bool = False
    ) -> Column:
        """Like ``cover``, but filter on ``date_col`` with the bounds cast to dates."""
        ranges = self._by_age if with_gaps else [self._whole]
        if margin is not None:
            ranges = [[low - margin, high + margin] for low, high in ranges]
        return reduce(
            or_,
            (
                col(date_col).between(low.cast("date"), high.cast("date"))
                for low, high in ranges
            ),
        )

    @cached_property
    def _kind(self):
        return self.rows.schema[self.column].dataType

    @cached_property
    def _whole(self) -> list[Column]:
        bounds = self._ends or collect_stats(
            self.rows.select(self.column), **_min_max_aggregates(self.column)
        )
        return [lit(bounds[name]).cast(self._kind) for name in ("low", "high")]

    @cached_property
    def _by_age(self) -> list[list[Column]]:
        age = try_subtract(self._whole[1], col(self.column)).cast("bigint")
        buckets = (
            self.rows.groupBy(floor(log2(age)))
            .agg(*_min_max_aggregates(self.column).values())
            .collect()
        )
        return [
            [lit(bound).cast(self._kind) for bound in row[1:]] for row in buckets
        ] or [self._whole]


def _min_max_aggregates(column: str) -> dict[str, Column]:
    return {"low": F.min(column).cast("string"), "high": F.max(column).cast("string")}
