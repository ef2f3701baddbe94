"""Parquet tables that are updated incrementally in batches.

Each batch is an ordinary Parquet write to the partition ``batch=<number>``, and is committed once Spark writes
its ``_SUCCESS`` marker. While processing batch *n*, a job reads only batches ``before`` *n*. This makes batches
idempotent: an interrupted or replayed batch starts from the same state and overwrites its own partitions,
so nothing is lost or double-counted.

A job that only ever replays its latest batch calls ``compact`` between batches, which keeps the number of
directories each batch lists and opens small however long the job has run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, rank
from pyspark.sql.types import StructType

from tillwise.functions.literals import empty_dataframe
from tillwise.operators.spans import ColumnRanges
from tillwise.operators.stored import store
from tillwise.sources.files import Location
from tillwise.sources.reports import COMPACT_CODEC

# Writer options that guarantee a ``_SUCCESS`` marker on commit, regardless of the cluster defaults.
SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
# Minimum batch count at which it is worth skipping the gaps between the values a batch looks up.
COMPACTION_THRESHOLD = 8
# Compaction fan-in: this many batches merge into one tier 1 directory, as many of those into tier 2, and so on.
MERGED_AT_ONCE = 8
# Directories at this tier are never compacted again, so no single compaction rewrites the full history.
TOP_TIER = 4
KEPT_SNAPSHOTS = 8

# Directories written by this process, which it is therefore allowed to delete.
_own_folders: set[str] = set()


class BatchTable:
    """A table made up of the union of all its committed batches."""

    codec: str | None = None

    def __init__(self, location: Location, schema: str):
        self.location = location
        self._ddl = schema

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        committed = (
            marker.parent.partition_number
            for marker in self.location.glob("batch=*/_SUCCESS")
        )
        return sorted(
            batch_id for batch_id in committed if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Overwrite the batch's partition with ``rows`` and return them read back from storage."""
        self._save(rows.to(self.schema), f"batch={batch}")
        return self.history([batch]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        return self.history(self.batches(before)).drop("batch")

    def history(self, batches: Sequence[int]) -> DataFrame:
        """Read the rows written by the given batches, including the ``batch`` column."""
        spark = self.location.spark
        schema = f"{self._ddl}, batch bigint"
        if not batches:
            return empty_dataframe(spark, schema)
        paths = ((self.location / f"batch={batch_id}").path for batch_id in batches)
        return (
            spark.read.schema(schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )

    def compact(self, before: int) -> None:
        """Compact batches that will not be replayed. This is a no-op for output tables that no batch reads."""

    def _save(self, rows: DataFrame, name: str) -> None:
        with (self.location / name).replacement() as target:
            rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                target.path, compression=self.codec
            )
        _own_folders.add((self.location / name).path)

    def _retire(self, name: str) -> None:
        """Delete a directory from the table, or archive it in ``_replaced`` if another process wrote it."""
        directory = self.location / name
        if directory.path in _own_folders:
            _own_folders.remove(directory.path)
            directory.remove()
        else:
            directory.move_to(self.location.shelf() / name)


class CompactedBatch(NamedTuple):
    """A compacted segment: one directory that replaces all batches from ``first`` to ``last``."""

    first: int
    last: int
    tier: int

    @property
    def name(self) -> str:
        return f"merged/{self.first}-{self.last}-{self.tier}"


class HistoryTable(BatchTable):
    """A state table queried by every batch. Old batches are compacted into segments sorted by ``order``.

    A segment takes the ID of its last batch, and supersedes its inputs once its ``_SUCCESS`` marker is written.
    """

    def __init__(self, location: Location, schema: str, *order: str):
        super().__init__(location, schema)
        self._order = order

    def batches(self, before: int | None = None) -> list[int]:
        compacted = [segment.last for segment in self._merged(before)]
        return compacted + [
            batch
            for batch in super().batches(before)
            if not compacted or batch > compacted[-1]
        ]

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        self._merged(batch)
        return super().write(rows, batch)

    def history(self, batches: Sequence[int]) -> DataFrame:
        compacted = {
            seg.last: self.location / seg.name
            for seg in self._merged()
            if seg.last in batches
        }
        uncompacted = super().history(
            [batch_id for batch_id in batches if batch_id not in compacted]
        )
        if not compacted:
            return uncompacted
        reader = self.location.spark.read.schema(uncompacted.schema)
        return uncompacted.union(
            reader.parquet(*(directory.path for directory in compacted.values()))
        )

    def near(
        self, rows: DataFrame, column: str, before: int | None = None
    ) -> DataFrame:
        """Read the ``history`` within the value ranges of ``column`` in ``rows``."""
        return self.within(ColumnRanges(rows, column), before)

    def within(
        self,
        ranges: ColumnRanges,
        before: int | None = None,
        margin: Column | None = None,
    ) -> DataFrame:
        """Read the ``history`` within ``ranges``, widened by ``margin``. The scan skips row groups outside them."""
        batches = self.batches(before)
        if not batches:
            return self.history(batches)
        has_long_history = len(batches) >= COMPACTION_THRESHOLD or bool(self._merged())
        return self.history(batches).where(
            ranges.cover(margin, with_gaps=has_long_history)
        )

    def compact(self, before: int) -> None:
        """Compact earlier batches once enough have accumulated. Each row is rewritten at most once per tier."""
        segments, batches = self._merged(before), self.batches(before)
        if len(batches) - len(segments) >= MERGED_AT_ONCE:
            n_retained, tier = len(segments), 1
            while (
                tier < TOP_TIER
                and sum(segment.tier == tier for segment in segments)
                >= MERGED_AT_ONCE - 1
            ):
                n_retained, tier = (
                    sum(segment.tier > tier for segment in segments),
                    tier + 1,
                )
            rows = self._condensed(self.history(batches[n_retained:]))
            target = CompactedBatch(
                segments[n_retained].first if tier > 1 else batches[n_retained],
                batches[-1],
                tier,
            )
            self._save(
                rows.repartitionByRange(*self._order).sortWithinPartitions(
                    *self._order
                ),
                target.name,
            )
            segments = [*segments[:n_retained], target]
        if segments:
            superseded = [
                f"batch={batch_id}"
                for batch_id in super().batches(segments[-1].last + 1)
            ]
            for name in superseded + [
                segment.name
                for segment in self._finished_merges()
                if segment not in segments
            ]:
                self._retire(name)

    def _condensed(self, history: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting several batches."""
        return history

    def _finished_merges(self) -> list[CompactedBatch]:
        markers = self.location.glob("merged/*-*-*/_SUCCESS")
        return sorted(
            CompactedBatch(*map(int, marker.parent.name.split("-")))
            for marker in markers
        )

    def _merged(self, before: int | None = None) -> list[CompactedBatch]:
        """Return the segments not superseded by a higher tier, oldest first. All must precede batch ``before``."""
        segments = self._finished_merges()
        if before is not None and any(segment.last >= before for segment in segments):
            raise ValueError(f"{self.location.path} is compacted past batch {before}")
        return [
            s
            for s in segments
            if not any(
                o.tier > s.tier and o.first <= s.last <= o.last for o in segments
            )
        ]


class EventLedger(HistoryTable):
    """A deduplicated log of ingested events, regardless of when or how often they were delivered."""

    codec = COMPACT_CODEC

    def __init__(self, location: Location, schema: str, *key: str):
        super().__init__(location, schema, "received_at", *key)
        self.key = list(key)

    def unseen(
        self,
        events: DataFrame,
        before: int | None = None,
        ranges: ColumnRanges | None = None,
    ) -> DataFrame:
        """Return the distinct events not in any earlier batch. ``ranges``, if given, must cover their ``received_at``.

        A duplicate has the same ``received_at`` as its original, so only that range of the ledger is searched.
        Unlike a streaming ``dropDuplicates`` without a watermark, this avoids unbounded state.
        """
        return self._without(
            events,
            self.within(ranges or ColumnRanges(events, "received_at"), before).select(
                self.key
            ),
        )

    def unseen_in(
        self, subsets: Sequence[DataFrame], before: int, ranges: ColumnRanges
    ) -> list[DataFrame]:
        """Return the ``unseen`` events for each subset of a batch. The subsets must have disjoint keys.

        The ledger is scanned once. As long as the result can be broadcast, a subset partitioned by some
        of the key columns keeps its partitioning and is not shuffled again.
        """
        seen_keys = store(self.within(ranges, before).select(self.key))
        return [self._without(events, seen_keys.lookup) for events in subsets]

    def admit(
        self, events: DataFrame, batch: int, ranges: ColumnRanges | None = None
    ) -> DataFrame:
        """Write the unseen events as this batch and return them."""
        return self.write(self.unseen(events, batch, ranges), batch)

    def _without(self, events: DataFrame, seen_keys: DataFrame) -> DataFrame:
        return events.dropDuplicates(self.key).join(seen_keys, self.key, "left_anti")


class DatedEventLedger(EventLedger):
    """An event ledger that also stores each event's arrival date to enable data skipping.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet, so filtering on ``received_at`` skips
    nothing. Files written without the date column are scanned in full.
    """

    def within(
        self,
        ranges: ColumnRanges,
        before: int | None = None,
        margin: Column | None = None,
    ) -> DataFrame:
        events = HistoryTable(self.location, f"{self._ddl}, received_on date").within(
            ranges, before, margin
        )
        if ranges.column == "received_at":
            date_filter = ranges.cover_days(
                "received_on", margin, with_gaps=bool(self._merged())
            )
            events = events.where(date_filter | isnull("received_on"))
        return events.drop("received_on")

    def _save(self, rows: DataFrame, name: str) -> None:
        super()._save(
            rows.withColumn("received_on", col("received_at").cast("date")), name
        )


class UpsertTable(HistoryTable):
    """A merge-on-read upsert table. Each key's rows come from its latest batch; compaction drops older versions."""

    def __init__(self, location: Location, schema: str, key: str):
        super().__init__(location, schema, key)
        self.key = key

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        return super().write(rows.sortWithinPartitions(self.key), batch)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``. Files are sorted by key to enable data skipping."""
        batches = self.batches(before)
        if keys is None:
            versions = self.history(batches)
        else:
            versions = self.near(keys, self.key, before).join(
                keys.select(self.key).distinct(), self.key, "left_semi"
            )
        return (self._condensed(versions) if len(batches) > 1 else versions).select(
            *self.schema.names
        )

    def _condensed(self, history: DataFrame) -> DataFrame:
        version_rank = rank().over(Window.partitionBy(self.key).orderBy(desc("batch")))
        return history.withColumn("_age", version_rank).where("_age = 1").drop("_age")


class PublishedTable(UpsertTable):
    """A small keyed table whose directory exposes only the current rows to plain Parquet readers.

    The job itself uses the version history in ``<name>_versions``. After each batch, published partitions with
    superseded keys are rewritten from that history. A row that fails the ``live`` predicate is a tombstone for
    its key. Use ``RangeTable`` for tables that grow with order volume.
    """

    def __init__(self, location: Location, schema: str, key: str, live: str = "true"):
        super().__init__(location.parent / f"{location.name}_versions", schema, key)
        self.current = BatchTable(location, schema)
        self.live = live

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        # An interrupted attempt may have removed other keys from the published partitions.
        previously_affected = self._replaced_by(batch)
        written = super().write(rows, batch)
        versions = self.history(self.batches(batch + 1))
        for stale_id in previously_affected | self._replaced_by(batch):
            original = versions.where(col("batch") == stale_id)
            newer = versions.where(col("batch") > stale_id)
            self.current.write(
                original.where(self.live).join(newer, self.key, "left_anti"), stale_id
            )
        self.current.write(written.where(self.live), batch)
        return written

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, keys).where(self.live)

    def _replaced_by(self, batch: int) -> set[int]:
        """Return the IDs of batches holding the previous version of this batch's keys; empty if not yet written."""
        if batch not in self.batches()[1:]:
            return set()
        rows = self.history([batch])
        previous = self.near(rows, self.key, batch).join(rows, self.key, "left_semi")
        return {
            row[0]
            for row in previous.groupBy(self.key)
            .agg(F.max("batch"))
            .drop(self.key)
            .distinct()
            .collect()
        }


class SnapshotTable(BatchTable):
    """A small table where every batch writes a full snapshot and reads return the latest one."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.history(self.batches(before)[-1:]).drop("batch")

    def compact(self, before: int) -> None:
        """Expire snapshots preceding batch ``before``, retaining the latest ``KEPT_SNAPSHOTS`` of them."""
        for batch_id in self.batches(before)[:-KEPT_SNAPSHOTS]:
            self._retire(f"batch={batch_id}")


class CountTable(SnapshotTable):
    """Running counts by key, for keys whose cardinality is bounded by the taxonomy or the calendar."""

    def __init__(
        self, location: Location, keys: str, count_cols: Sequence[str] = ("freq",)
    ):
        super().__init__(
            location, ", ".join([keys, *(f"{name} bigint" for name in count_cols)])
        )
        self.counts = count_cols

    def add(self, deltas: DataFrame, batch: int) -> DataFrame:
        """Apply signed deltas to the counts, drop rows whose counts are all zero and return the new snapshot."""
        keys = [name for name in self.schema.names if name not in self.counts]
        combined = self.read(batch).unionByName(deltas.select(*self.schema.names))
        totals = combined.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in self.counts)
        )
        return self.write(
            totals.where(" OR ".join(f"{name} != 0" for name in self.counts)), batch
        )
