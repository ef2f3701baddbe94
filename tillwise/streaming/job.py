"""Base class for streaming jobs, providing file sources, checkpointing and historical replay."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.ordering import arrival_slice
from tillwise.plans.shop import Shop
from tillwise.session import task_count
from tillwise.sources.batch_tables import SUCCESS_MARKER_OPTIONS, BatchTable
from tillwise.sources.files import Location
from tillwise.sources.tables import SCHEMAS, validate_schema, table_location
from tillwise.sources.workspace import resolve_output_dir

# Approximate input bytes per task in each micro-batch when processing a backlog.
BATCH_BYTES_PER_TASK = 128 << 20


class StreamJob(ABC):
    """A job that streams Parquet files from ``<inbox>/<table>`` and maintains its tables in ``folder``.

    Spark's checkpoint records which files belong to each micro-batch, and ``apply`` is idempotent.
    Together they give exactly-once results after a restart, regardless of where the job stopped.
    """

    # Names of the streaming source tables and the static lookup tables.
    streams: ClassVar[Sequence[str]]
    tables: ClassVar[Sequence[str]] = ()

    def __init__(self, shop: Shop, folder: Location, inbox: Location | None = None):
        self.shop = shop
        self.folder = folder
        self.inbox = inbox or folder / "inbox"

    @classmethod
    def run(
        cls, shop: Shop, output_dir: str | None, inbox: str | None, **settings: int
    ) -> DataFrame:
        """Process new files in ``inbox``, or replay the shop's history if no inbox is given, and return the result."""
        job_dir = resolve_output_dir(shop.spark, output_dir, cls.__name__)
        job = cls(shop, job_dir, inbox and Location(shop.spark, inbox), **settings)
        if inbox:
            job.catch_up()
        else:
            job.replay()
        return job.result()

    def source(self, table: str) -> DataFrame:
        """Return a file stream for the table after validating the schema of any existing files."""
        self._arrived(table)
        reader = self.shop.spark.readStream.schema(SCHEMAS[table])
        reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * task_count(self.shop.spark)
        )
        return reader.parquet((self.inbox / table).path, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return self.source(self.streams[0])

    def deliveries(self) -> int:
        """Return the number of deliveries to split historical events into for a replay."""
        return 3

    def prepare(self) -> None:
        """Initialise any state required by the first batch. Called on every start."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: int) -> None:
        """Apply a micro-batch to the job's tables. Batch IDs start at 1; 0 is reserved for ``prepare``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="5 minutes"``."""
        self.shop.require(*self.tables)
        self.prepare()
        writer = self.stream().writeStream.foreachBatch(
            lambda rows, batch_id: self._process(rows, batch_id + 1)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=(self.folder / "checkpoint").path
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def replay(self) -> None:
        """Replay the shop's historical events, restarting the job from its checkpoint for each delivery."""
        self.shop.require(*self.streams, *self.tables)
        for _ in self._deliver_history():
            self.catch_up()

    def _process(self, rows: DataFrame, batch: int) -> None:
        """Apply a batch, then compact earlier batches: Spark may retry this batch, but never an earlier one."""
        self.apply(rows, batch)
        for table in vars(self).values():
            if isinstance(table, BatchTable):
                table.compact(before=batch)

    def _deliver_history(self) -> Iterator[None]:
        """Move historical events into the inbox in ``received_at`` order, yielding after each delivery.

        When a table's files change, events missing from the inbox are partitioned into deliveries. After a
        restart, only pending deliveries are moved. If none are pending, this still yields once, because the
        last delivery may not have been processed.
        """
        pending_dir = self.folder / "undelivered"
        delivery_col = None
        for table in self.streams:
            fingerprint = table_location(
                self.shop.spark, self.shop.data_dir, table
            ).fingerprint()
            version_dir = (
                pending_dir
                / table
                / hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
            )
            if (version_dir / "_SUCCESS").exists():
                continue
            events = self.shop.table(table)
            inbox_events = self._arrived(table)
            events = events if inbox_events is None else events.subtract(inbox_events)
            delivery_col = (
                arrival_slice(events, self.deliveries())
                if delivery_col is None
                else delivery_col
            )
            (self.inbox / table).make_folder()
            writer = events.withColumn("delivery", delivery_col).write.partitionBy(
                "delivery"
            )
            with version_dir.replacement() as tmp_dir:
                writer.options(**SUCCESS_MARKER_OPTIONS).parquet(tmp_dir.path)
        pending_parts = [
            part
            for marker in pending_dir.glob("*/*/_SUCCESS")
            for part in marker.parent.glob("delivery=*")
        ]
        for delivery_id in sorted(
            {part.partition_number for part in pending_parts}
        ) or [None]:
            for part in pending_parts:
                if part.partition_number == delivery_id:
                    part.move_to(
                        self.inbox
                        / part.parent.parent.name
                        / f"{part.parent.name}-{delivery_id:06d}"
                    )
            yield

    def _arrived(self, table: str) -> DataFrame | None:
        """Read a table's inbox and validate its schema, or return None if it has no files yet."""
        inbox_dir = self.inbox / table
        if not inbox_dir.exists():
            return None
        try:
            return validate_schema(
                self.shop.spark.read.parquet(inbox_dir.path, recursiveFileLookup=True),
                table,
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
