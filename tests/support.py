"""Helpers shared by the tests."""

from __future__ import annotations

import json
import math
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import combinations
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.batch_tables import BatchTable
from tillwise.sources.files import Location


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing partway through."""


class Order(NamedTuple):
    """A deduplicated order header with its aggregated lines; ``products`` is ordered by line number."""

    id: int
    shopper: int | None
    date: datetime | None
    payment: str | None
    status: str | None
    products: list[int]
    leaves: list[str]
    tokens: list[str]
    value: int | None

    @property
    def quarter(self) -> str:
        return f"{self.date.year}Q{(self.date.month + 2) // 3}"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_shuffles(spark: SparkSession, every_stages: int = 12) -> Iterator[list[int]]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    Yields a list that records the latest active stage ID at each loss. The interval between losses backs off
    exponentially, up to ``every_stages`` stages, so that jobs can still finish.
    """
    get_active_stage_ids = spark.sparkContext.statusTracker().getActiveStageIds
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event, loss_stage_ids = threading.Event(), []

    def drop_shuffle_outputs() -> None:
        seen_stage_ids, next_loss_at = set(), 2
        while not stop_event.wait(0.02):
            seen_stage_ids.update(get_active_stage_ids())
            if len(seen_stage_ids) >= next_loss_at:
                map_output_tracker.removeOutputsOnExecutor("driver")
                loss_stage_ids.append(max(seen_stage_ids))
                next_loss_at = len(seen_stage_ids) + min(
                    2 ** len(loss_stage_ids), every_stages
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield loss_stage_ids
    finally:
        stop_event.set()
        thread.join()


class Task(NamedTuple):
    """Task metrics: shuffle bytes read, peak execution memory, shuffle records written and input records read."""

    bytes_read: int
    memory: int
    rows_shuffled: int
    rows_scanned: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the block's task metrics, read from an event log in ``folder``."""
    sc, jvm, tasks = spark._jsc.sc(), spark._jvm, []
    folder.mkdir(parents=True, exist_ok=True)
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            rows_shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            bytes_read = sum(
                metrics["Shuffle Read Metrics"][f"{locality} Bytes Read"]
                for locality in ("Local", "Remote")
            )
            tasks.append(
                Task(
                    bytes_read,
                    metrics["Peak Execution Memory"],
                    rows_shuffled,
                    metrics["Input Metrics"]["Records Read"],
                )
            )


def get_max_partition_size(df: DataFrame) -> int:
    return max(
        Counter(
            row[-1] for row in df.selectExpr("*", "spark_partition_id()").collect()
        ).values()
    )


def inject_write_failure(monkeypatch, table: str, batch: int) -> None:
    """Fail the write of ``batch`` to ``table``, leaving data files but no ``_SUCCESS`` marker."""
    original_write = BatchTable.write

    def failing_write(self, df, batch_id):
        result = original_write(self, df, batch_id)
        if (self.location.name, batch_id) == (table, batch):
            monkeypatch.undo()
            Path(self.location.path, f"batch={batch_id}", "_SUCCESS").unlink()
            raise SimulatedFailure("stopped by the test")
        return result

    monkeypatch.setattr(BatchTable, "write", failing_write)


def inject_rename_failure(monkeypatch, path_fragment: str) -> None:
    """Fail the job just before its first rename to a path containing ``path_fragment``."""
    original_move = Location.move_to

    def failing_move(self, destination):
        if path_fragment in destination.path:
            monkeypatch.undo()
            raise SimulatedFailure("stopped by the test")
        original_move(self, destination)

    monkeypatch.setattr(Location, "move_to", failing_move)


def read_orders(data_dir: str) -> list[Order]:
    rows = connect_duckdb(data_dir).sql("""
        SELECT order_id, shopper_id, order_date, payment, status,
            list_filter(list(product_id ORDER BY line_no), lambda product: product IS NOT NULL),
            list_distinct(list(t.leaf)), list_distinct(list(parent) || list(parent || '_' || t.leaf)),
            sum(amount_cents)
        FROM (SELECT DISTINCT * FROM order_headers)
        LEFT JOIN (SELECT DISTINCT * FROM order_lines) USING (order_id)
        LEFT JOIN products p USING (product_id)
        LEFT JOIN taxonomy t ON t.leaf = p.leaf
        GROUP BY order_id, shopper_id, order_date, payment, status
        """)
    return [Order(*row) for row in rows.fetchall()]


def read_product_baskets(data_dir: str) -> list[list[int]]:
    sql = "SELECT list(DISTINCT product_id) FROM order_lines WHERE product_id IS NOT NULL GROUP BY order_id"
    return [basket for (basket,) in connect_duckdb(data_dir).sql(sql).fetchall()]


def create_dataframe(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so evaluating it does not start Python workers."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and allowing for floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def count_itemsets(baskets: Iterable[Iterable], max_length: int) -> Counter:
    """Count every itemset of up to ``max_length`` items by brute force."""
    return Counter(
        itemset
        for basket in baskets
        for length in range(1, max_length + 1)
        for itemset in combinations(sorted(set(basket)), length)
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return got == wanted
