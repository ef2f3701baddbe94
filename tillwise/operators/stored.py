"""Materialise intermediate results so they survive executor loss, collecting statistics in the same pass."""

from __future__ import annotations

import atexit
import math
from collections.abc import Callable, Mapping
from contextlib import suppress
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cached_property, wraps
from typing import Any, ParamSpec

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwise.functions.literals import Vocabulary
from tillwise.session import task_count
from tillwise.sources.files import Location
from tillwise.sources.reports import write_table
from tillwise.sources.workspace import resolve_output_dir, resolve_work_dir

BROADCAST_SETTING = "spark.tillwise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# Approximate row limit per task for stages that hold their rows in memory.
ROWS_PER_TASK = 1_000_000

Materialiser = Callable[[DataFrame], DataFrame]
Arguments = ParamSpec("Arguments")

# Temporary tables owned by the innermost ``tidy`` scope, and those that outlive all such scopes.
_scoped_temp_dirs: ContextVar[list[Location]] = ContextVar("steps")
_session_temp_dirs: list[Location] = []


@dataclass(frozen=True)
class MaterialisedFrame:
    """A materialised DataFrame with its row count, size in bytes and any requested statistics."""

    frame: DataFrame
    rows: int
    size: int
    stats: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size <= int(
            self.frame.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if it is small enough, otherwise sort-merge.

        In a sort-merge join, adaptive query execution splits skewed partitions.
        """
        return self.like(self.frame)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The ``item`` column, collected to the driver and cached. Only use this when ``rows`` is small."""
        return Vocabulary.of(self.frame)

    def like(self, other: DataFrame) -> DataFrame:
        """Apply the same join hint to another DataFrame known to be of similar size."""
        return other.hint("broadcast" if self.is_small else "merge")

    def where(self, condition: Column) -> MaterialisedFrame:
        """Return a filtered copy, for which ``rows`` and ``size`` are upper bounds."""
        return replace(self, frame=self.frame.where(condition))


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared work directory."""
    resolve_work_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a temporary Parquet table. Use instead of ``checkpointed`` for iterative self-joins.

    A checkpoint inherits the optimiser's size estimate. Joins multiply estimates, so repeated self-joins
    produce numbers so large that planning stalls. A table's size is read from its files instead.

    The table is deleted by the first enclosing ``tidy`` function that no longer needs it, or otherwise at
    process exit.
    """
    temp_dir = resolve_output_dir(frame.sparkSession, None, "step")
    _scoped_temp_dirs.get(_session_temp_dirs).append(temp_dir)
    return write_table(frame, temp_dir)


def tidy(function: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a function to delete the tables it creates with ``written``, except those its result scans.

    The result must not read any of them through a scalar subquery or an RDD, which ``inputFiles`` does not report.
    """

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        temp_dirs, referenced = [], set()
        token = _scoped_temp_dirs.set(temp_dirs)
        try:
            result = function(*args, **kwargs)
            referenced = (
                {file.rsplit("/", 2)[-2] for file in result.inputFiles()}
                if temp_dirs
                else referenced
            )
            return result
        finally:
            _scoped_temp_dirs.reset(token)
            for temp_dir in temp_dirs:
                if temp_dir.name in referenced:
                    _scoped_temp_dirs.get(_session_temp_dirs).append(temp_dir)
                else:
                    temp_dir.remove()

    return wrapper


@atexit.register
def _remove_session_temp_dirs() -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, ConnectionError):
        while _session_temp_dirs:
            _session_temp_dirs.pop().remove()


def materialise_with_stats(
    frame: DataFrame, materialiser: Materialiser = checkpointed, **stats: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a DataFrame with ``checkpointed`` or ``written``, computing ``stats`` in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(aggregate.alias(name) for name, aggregate in stats.items())
    )
    return materialiser(observed), dict(observation.get)


def collect_stats(frame: DataFrame, **stats: Column) -> dict[str, Any]:
    """Compute small aggregates in one job without a shuffle, whereas ``agg`` takes two jobs."""
    return materialise_with_stats(
        frame, lambda df: df.write.format("noop").mode("append").save(), **stats
    )[1]


def store(
    frame: DataFrame, materialiser: Materialiser = checkpointed, **stats: Column
) -> MaterialisedFrame:
    """Like ``materialise_with_stats``, but also record the row count and byte size for use as a join lookup."""
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    total_size = expr(f"coalesce(sum(8L + {row_size_sql}), 0)")
    frame, metrics = materialise_with_stats(
        frame, materialiser, _rows=count("*"), _size=total_size, **stats
    )
    return MaterialisedFrame(frame, metrics.pop("_rows"), metrics.pop("_size"), metrics)


def repartition_for_compute(frame: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Repartition, round-robin or by ``keys``, before a stage that is expensive relative to its input size.

    Adaptive query execution only sees the input size. Pass the number of ``rows`` the stage will hold so that the
    partition count, rather than the partition size, grows with the data.
    """
    return frame.repartition(
        task_count_for_rows(frame.sparkSession, rows, ROWS_PER_TASK), *keys
    )


def task_count_for_rows(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks for ``rows``, rounded up to a multiple of ``task_count`` to avoid idle cores."""
    parallelism = task_count(spark)
    return parallelism * max(1, math.ceil(rows / (parallelism * rows_per_task)))


def _size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the bytes a value occupies in a hash table."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(16L + octet_length({value}), 8)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if not isinstance(kind, ArrayType):
        return "8"
    element_size = _size_sql("element", kind.elementType)
    if element_size.isdigit():
        return f"coalesce(24 + {element_size}L * array_size({value}), 8)"
    return f"coalesce(aggregate({value}, 24L, (so_far, element) -> so_far + {element_size}), 8)"
