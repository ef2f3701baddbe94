"""Literal lookup tables and other helpers that reduce per-row computation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    isnull,
    lit,
    md5,
    shiftleft,
    shiftright,
    transform,
    when,
    xxhash64,
)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given SQL type, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum, so datasets need not be compared row by row."""
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    half_sums = (
        F.sum(shiftright(half, 32)) for half in (row_hash, shiftleft(row_hash, 32))
    )
    return md5(concat_ws(" ", count("*"), *half_sums))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown cannot duplicate its evaluation."""
    return explode(array(expr))


def bucket_index(value: Column, boundaries: Sequence, data_type: str) -> Column:
    """Count the ascending ``boundaries`` (of SQL type ``data_type``) that are <= ``value``, using binary search."""
    boundary_array = typed_literal(list(boundaries), f"array<{data_type}>")
    steps = typed_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


@dataclass(frozen=True)
class Vocabulary:
    """A dictionary encoding that maps a small sorted list of strings or integers to 1-based codes.

    A list of items can be packed into a single integer with the codes as its digits. Grouping by that
    integer is several times faster than grouping by an array of names.
    """

    names: list
    kind: str

    @classmethod
    def of(cls, items: DataFrame) -> Vocabulary:
        """Build a vocabulary from the ``item`` column, which must be small enough to collect to the driver."""
        names = items.select("item")
        return cls(sorted(row.item for row in names.collect()), names.dtypes[0][1])

    @property
    def base(self) -> int:
        return len(self.names) + 1

    def fits(self, length: int) -> bool:
        """Return whether every list of this length can be packed into a signed 64-bit integer."""
        return self.base**length < 2**63

    def code(self, name: Column) -> Column:
        """Return the code for a name, or 0 if it is not in the vocabulary."""
        return array_position(self._table(), name).cast("int")

    def codes(self, names: Column | str) -> Column:
        """Encode an array of names, dropping those that are not in the vocabulary."""
        return array_remove(transform(names, self.code), 0)

    def name(self, code: Column) -> Column:
        return get(self._table(), code.cast("int") - 1)

    def spell(self, packed_col: str, max_length: int) -> Column:
        """Decode a packed integer into an array of names, most significant digit first, skipping zero digits."""
        digits = (
            F.expr(f"{packed_col} div {self.base**power} % {self.base}")
            for power in reversed(range(max_length))
        )
        return transform(array_remove(array(*digits), 0), self.name)

    def _table(self) -> Column:
        return typed_literal(self.names, f"array<{self.kind}>")
