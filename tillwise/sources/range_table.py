"""A keyed Parquet table with bounded-size range partitions, where a batch rewrites only the affected partitions.

Partitions cover disjoint key ranges. A batch writes its new partitions to ``_held`` and commits by writing a
manifest of all partitions to ``_batches``. The new files are then swapped with those they replace, so between
batches any Parquet reader sees only current rows in the table directory. ``read`` uses the manifest, so it
returns a consistent snapshot even if a job was interrupted during those renames.

The previous snapshot is retained so that the latest batch can be retried. Older files expire: a process deletes
those it wrote itself and only lists the rest. The driver collects a few keys and file names per partition.
"""

from __future__ import annotations

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from itertools import accumulate, groupby, pairwise
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwise.functions.literals import typed_literal, empty_dataframe, bucket_index
from tillwise.operators.stored import collect_stats, materialise_with_stats
from tillwise.session import task_count
from tillwise.sources.files import Location
from tillwise.sources.reports import COMPACT_CODEC, write_table

DEFAULT_PART_KEYS = 250_000
# Approximate number of keys in a full partition that are sampled by hash as candidate split points.
CUTS_PER_PART = 16
# A partition with more rows than this, e.g. due to key skew, is written as multiple files by multiple tasks.
FILE_ROWS = 4_000_000

Key = int | str

# Files written by this process and not yet deleted, indexed by table URI and file name.
_own_files: defaultdict[str, dict[str, Location]] = defaultdict(dict)


class Part(NamedTuple):
    """Range partition metadata: minimum key, distinct key count, row count and, once written, file names."""

    low: Key
    keys: int
    rows: int
    files: Sequence[str] = ()


class RangeTable:
    """A range-partitioned table with at most ``max_keys`` distinct keys per partition.

    Any two adjacent partitions together hold more than half of ``max_keys``. The key must be a non-null integer
    or string. Partition boundaries depend only on the keys in the batches.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        key: str,
        max_keys: int = DEFAULT_PART_KEYS,
    ):
        if max_keys < 2:
            raise ValueError(f"a part must have room for two keys, got {max_keys}")
        self.location = location
        self.key = key
        self.max_keys = max_keys
        self._ddl = schema
        self._held = location / "_held"
        self._lists = location / "_batches"
        self._written = _own_files[location.uri]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    @property
    def task_rows(self) -> int:
        """Target row count per task, roughly the size of one partition."""
        return min(2 * self.max_keys, FILE_ROWS)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches whose manifests still exist, in ascending order."""
        batch_ids = (
            int(file.name.removesuffix(".json")) for file in self._lists.glob("*.json")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def parts(self, before: int | None = None) -> list[Part]:
        """Return the partitions in key order, from the current snapshot or the one ``before`` the latest batch."""
        manifests = (
            self._lists / f"{batch_id}.json" for batch_id in self.batches(before)[-1:]
        )
        return [
            Part(*part) for file in manifests for part in json.loads(file.read_text())
        ]

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions that cover the keys in ``near``."""
        parts = self.parts(before)
        return self._rows_of(
            parts if near is None or len(parts) == 1 else self._touched(parts, near)
        )

    def part_of_key(self) -> Column:
        """Return a column with the minimum key of each row's partition."""
        parts = self.parts()
        return get(
            typed_literal([part.low for part in parts], f"array<{self._key_type}>"),
            self._part_number(parts),
        )

    def touched_by(self, condition: Column, batch: int) -> Column:
        """Return an aggregate of the partition indices affected by a batch's rows that match ``condition``."""
        return collect_set(when(condition, self._part_number(self.parts(batch))))

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys."""
        updates = rows.to(self.schema)
        self.merge(
            updates,
            batch,
            lambda existing: existing.join(updates, self.key, "left_anti").unionByName(
                updates
            ),
        )

    def merge(
        self,
        keys: DataFrame | set[int],
        batch: int,
        update: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that cover ``keys`` with ``update(rows)``, which must not modify other keys.

        A caller that has already computed ``touched_by`` can pass those partition indices to avoid a key scan.
        Batch IDs must increase, except that the latest batch may be retried, starting from the previous snapshot.
        """
        parts = self._parts_to_change(batch)
        affected, unaffected = self._opened_and_closed(
            parts, self._touched(parts, keys)
        )
        with self.location.staging() as staging:
            rows, stats = self._stage(
                update(self._rows_of(affected)).to(self.schema), staging / "rows"
            )
            layout = self._layout(rows, parts, unaffected, stats)
            reused_min_keys = {part.low for part in layout if part.files}
            rows_to_compact = self._rows_of(
                part for part in unaffected if part.low not in reused_min_keys
            )
            layout = self._write(rows.union(rows_to_compact), layout, staging / "parts")
        self._finish(layout, batch)

    def extend(
        self,
        rows: DataFrame,
        batch: int,
        identity: Sequence[str],
        *,
        is_staged: bool = False,
    ) -> None:
        """Run an insert-only ``merge``, deduplicating on the key and the ``identity`` columns.

        Only new rows are shuffled and staged. No keys are deleted, so the keys alone determine the new layout and
        each partition is written directly from the files covering its range. A late row costs one partition rewrite.

        Set ``is_staged`` if the rows are read from files sorted by key, to skip the shuffle and the staging copy.
        """
        parts = self._parts_to_change(batch)
        rows = rows.to(self.schema)
        with self.location.staging() as staging:
            sorted_rows = (
                rows
                if is_staged
                else rows.repartitionByRange(self.key).sortWithinPartitions(self.key)
            )
            staging_table = None if is_staged else staging / "rows"
            new_rows, stats = self._stage(
                sorted_rows,
                staging_table,
                numbers=collect_set(self._part_number(parts)),
            )
            touched = (
                [parts[index] for index in stats["numbers"] or []] if parts else []
            )
            affected, unaffected = self._opened_and_closed(parts, touched)
            existing = self._rows_of(affected)
            existing_stats = (
                [collect_stats(existing.select(self.key), **self._cuts_and_rows())]
                if affected
                else []
            )
            layout = self._layout(
                existing.union(new_rows), parts, unaffected, stats, *existing_stats
            )
            tmp_dir = staging / "parts"
            layout = (
                self._rewrite(new_rows, identity, parts, layout, tmp_dir)
                if layout
                else self._write(new_rows, [], tmp_dir)
            )
        self._finish(layout, batch)

    def publish(self) -> None:
        """Sync the table directory with the latest manifest and delete expired files written by this process."""
        current_files = {name for part in self.parts() for name in part.files}
        for file in self.location.glob("part-*"):
            if file.name not in current_files:
                file.move_to(self._held / file.name)
        for file in self._held.glob("part-*"):
            if file.name in current_files:
                file.move_to(self.location / file.name)
        for name in self._written.keys() - self._needed():
            self._written.pop(name).remove()

    def expired(self) -> list[Location]:
        """List expired files written by other processes. Deleting them is left to the owner."""
        retained = self._needed()
        return [
            file
            for file in self._held.glob("part-*") + self._lists.glob("*.json")
            if file.name not in retained
        ]

    def _parts_to_change(self, batch: int) -> list[Part]:
        if batch < max(self.batches(), default=batch):
            raise ValueError(f"{self.location.path} is already past batch {batch}")
        return self.parts(batch)

    def _opened_and_closed(
        self, parts: Sequence[Part], touched: Iterable[Part]
    ) -> tuple[list[Part], list[Part]]:
        """Separate the partitions to rewrite (touched or oversized) from the unaffected ones."""
        min_keys = {part.low for part in touched} | {
            part.low for part in parts if part.keys > self.max_keys
        }
        return [part for part in parts if part.low in min_keys], [
            part for part in parts if part.low not in min_keys
        ]

    def _cuts_and_rows(self) -> dict[str, Column]:
        split_point = when(self._may_cut(self.max_keys // CUTS_PER_PART), col(self.key))
        return {"cuts": collect_set(split_point), "rows": count("*")}

    def _stage(
        self, rows: DataFrame, table: Location | None, **aggs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Compute ``_cuts_and_rows`` and ``aggs`` over the rows, while staging them in ``table`` if given."""
        aggs |= {"keyless": count_if(isnull(self.key)), **self._cuts_and_rows()}
        if table is None:
            stats = collect_stats(rows.select(self.key), **aggs)
        else:
            rows, stats = materialise_with_stats(
                rows, partial(write_table, table=table, codec=COMPACT_CODEC), **aggs
            )
        if stats["keyless"]:
            raise ValueError(f"{stats['keyless']} rows have no {self.key}")
        return rows, stats

    def _layout(
        self,
        rows: DataFrame,
        parts: Sequence[Part],
        unaffected: Sequence[Part],
        *stats: dict,
    ) -> list[Part]:
        """Plan partitions for ``rows`` alongside ``unaffected``, using each input chunk's ``_cuts_and_rows`` stats."""
        split_points = [
            point for chunk_stats in stats for point in chunk_stats["cuts"] or []
        ]
        rows_to_split = (
            rows.coalesce(1)
            if self._suits_one_task(sum(chunk_stats["rows"] for chunk_stats in stats))
            else rows
        )
        return _merge_small_parts(
            sorted([*unaffected, *self._split(rows_to_split, parts, split_points)]),
            self.max_keys,
        )

    def _finish(self, layout: list[Part], batch: int) -> None:
        self._own(self._lists / f"{batch}.json").write_text(json.dumps(layout))
        self.publish()

    def _needed(self) -> set[str]:
        retained_ids = self.batches()[-2:]
        files = {
            name
            for batch_id in retained_ids
            for part in self.parts(batch_id + 1)
            for name in part.files
        }
        return files | {f"{batch_id}.json" for batch_id in retained_ids}

    def _own(self, file: Location) -> Location:
        """Register a file that this process is about to write and may therefore delete later."""
        return self._written.setdefault(file.name, file)

    @property
    def _key_type(self) -> str:
        return self.schema[self.key].dataType.simpleString()

    def _part_number(self, parts: Sequence[Part]) -> Column:
        return bucket_index(
            col(self.key), [part.low for part in parts[1:]], self._key_type
        )

    def _may_cut(self, sample_interval: int) -> Column:
        return xxhash64(self.key) % max(sample_interval, 1) == 0

    def _suits_one_task(self, rows: int) -> bool:
        """Check whether this many rows, e.g. from a correction, can be split and written in one task with no shuffle."""
        return rows <= self.task_rows

    def _touched(self, parts: Sequence[Part], keys: DataFrame | set[int]) -> list[Part]:
        if not parts:
            return []
        if isinstance(keys, set):
            return [parts[index] for index in sorted(keys)]
        stats = collect_stats(
            keys.select(self.key), numbers=collect_set(self._part_number(parts))
        )
        return [parts[index] for index in sorted(stats["numbers"] or [])]

    def _rows_of(self, parts: Iterable[Part]) -> DataFrame:
        spark = self.location.spark
        file_names = [name for part in parts for name in part.files]
        if not file_names:
            return empty_dataframe(spark, self._ddl)
        unpublished = {file.name for file in self._held.glob("part-*")}
        files = (
            (self._held if name in unpublished else self.location) / name
            for name in file_names
        )
        return spark.read.schema(self.schema).parquet(*(file.path for file in files))

    def _split(
        self, rows: DataFrame, parts: Sequence[Part], cuts: list[Key]
    ) -> list[Part]:
        """Split the rows into new partitions that do not cross the boundaries of the existing ``parts``.

        Keys are counted exactly in buckets between candidate split points, which avoids a sort. Any bucket that
        happens to be oversized is resampled for more split points.
        """
        boundaries = [part.low for part in parts[1:]]
        sample_interval = self.max_keys // CUTS_PER_PART
        while True:
            bucket_id = bucket_index(
                col(self.key), sorted({*boundaries, *cuts}), self._key_type
            )
            bucket_stats = rows.groupBy(bucket_id).agg(
                F.min(self.key), count_distinct(self.key), count("*")
            )
            buckets = {row[0]: Part(*row[1:]) for row in bucket_stats.collect()}
            oversized = [
                index
                for index, bucket in buckets.items()
                if 2 * bucket.keys > self.max_keys
            ]
            if not oversized:
                by_part = groupby(
                    sorted(buckets.values()),
                    lambda bucket: bisect_right(boundaries, bucket.low),
                )
                return [
                    part
                    for _, group in by_part
                    for part in _split_evenly(list(group), self.max_keys)
                ]
            sample_interval //= 4
            sampled = (
                rows.where(bucket_id.isin(oversized) & self._may_cut(sample_interval))
                .select(self.key)
                .distinct()
            )
            cuts = cuts + [key for (key,) in sampled.collect()]

    def _write(
        self, rows: DataFrame, layout: list[Part], tmp_dir: Location
    ) -> list[Part]:
        """Write the partitions that have no files yet and return the layout with their file names."""
        offsets = list(
            accumulate(
                (
                    0 if part.files else math.ceil(part.rows / FILE_ROWS)
                    for part in layout
                ),
                initial=0,
            )
        )
        if offsets[-1]:
            offsets_col = typed_literal(offsets, "array<int>")
            start, end = (get(offsets_col, col("_file") + shift) for shift in (0, 1))
            output_df = rows.withColumn("_file", self._part_number(layout))
            output_df = output_df.withColumn(
                "_file", start + pmod(F.hash(*rows.columns), end - start)
            )
            fits_one_task = self._suits_one_task(
                sum(part.rows for part in layout if not part.files)
            )
            output_df = (
                output_df.coalesce(1)
                if fits_one_task
                else output_df.repartitionById(offsets[-1], "_file")
            )
            sorted_rows = output_df.sortWithinPartitions("_file", self.key)
            sorted_rows.write.parquet(
                tmp_dir.path, partitionBy="_file", compression=COMPACT_CODEC
            )
        elif not layout and not (self.location / "schema.parquet").exists():
            # Plain Parquet readers need at least one file to infer the schema of an empty table.
            write_table(rows.limit(0), tmp_dir)
            tmp_dir.glob("part-*")[0].move_to(self.location / "schema.parquet")
        staged = (
            [file for n in range(*span) for file in tmp_dir.glob(f"_file={n}/part-*")]
            for span in pairwise(offsets)
        )
        return [
            part._replace(files=part.files or list(map(self._hold, files)))
            for part, files in zip(layout, staged)
        ]

    def _rewrite(
        self,
        new_rows: DataFrame,
        identity: Sequence[str],
        parts: Sequence[Part],
        layout: list[Part],
        tmp_dir: Location,
    ) -> list[Part]:
        """Like ``_write``, but read from the existing ``parts`` and ``new_rows``, whose files are sorted by key.

        Partitions are written concurrently, one Spark job each, so that a task reads only the range it writes.
        """
        spark = self.location.spark
        key = col(self.key)
        boundaries = [part.low for part in parts[1:]]
        identity = list(dict.fromkeys([self.key, *identity]))
        row_num = row_number().over(Window.partitionBy(*identity).orderBy(self.key))

        @inheritable_thread_target(spark)
        def rewrite_part(index: int) -> Part:
            part = layout[index]
            part_dir = tmp_dir / str(index)
            in_range = key >= part.low
            last_index = len(boundaries)
            for next_part in layout[index + 1 : index + 2]:
                in_range = in_range & (key < next_part.low)
                last_index = bisect_left(boundaries, next_part.low)
            rows = (
                self._rows_of(
                    parts[bisect_right(boundaries, part.low) : last_index + 1]
                )
                .union(new_rows)
                .where(in_range)
            )
            n_files = math.ceil(part.rows / FILE_ROWS)
            output_df = (
                rows.coalesce(1)
                if n_files == 1
                else rows.repartition(n_files, *identity)
            )
            deduped = (
                output_df.withColumn("_copy", row_num)
                .where("_copy = 1")
                .drop("_copy")
                .sortWithinPartitions(self.key)
            )
            _, stats = materialise_with_stats(
                deduped,
                partial(write_table, table=part_dir, codec=COMPACT_CODEC),
                rows=count("*"),
            )
            return part._replace(
                rows=stats["rows"], files=list(map(self._hold, part_dir.glob("part-*")))
            )

        pending_indices = [index for index, part in enumerate(layout) if not part.files]
        with ThreadPoolExecutor(task_count(spark)) as pool:
            written_parts = dict(
                zip(pending_indices, pool.map(rewrite_part, pending_indices))
            )
        return [written_parts.get(index, part) for index, part in enumerate(layout)]

    def _hold(self, file: Location) -> str:
        target = self._own(self._held / f"part-{uuid.uuid4().hex}.parquet")
        file.move_to(target)
        return target.name


def _merge_parts(parts: Sequence[Part]) -> Part:
    return Part(
        parts[0].low, sum(part.keys for part in parts), sum(part.rows for part in parts)
    )


def _split_evenly(buckets: Sequence[Part], max_keys: int) -> list[Part]:
    """Combine buckets into one partition if they fit, otherwise into similarly sized partitions with headroom."""
    *offsets, total_keys = accumulate((bucket.keys for bucket in buckets), initial=0)
    n_parts = (
        1
        if total_keys <= max_keys
        else math.ceil(
            total_keys / (max_keys + 1 - max(bucket.keys for bucket in buckets))
        )
    )
    groups = groupby(
        zip(offsets, buckets), lambda pair: pair[0] * n_parts // total_keys
    )
    return [_merge_parts([bucket for _, bucket in group]) for _, group in groups]


def _merge_small_parts(parts: Sequence[Part], max_keys: int) -> list[Part]:
    """Merge adjacent partitions whose combined key count is at most half of ``max_keys``."""
    merged = []
    for part in parts:
        should_merge = merged and 2 * (merged[-1].keys + part.keys) <= max_keys
        merged.append(_merge_parts([merged.pop(), part]) if should_merge else part)
    return merged
