"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Archive directory for replaced tables, next to the current table. Nothing reads from it.
REPLACED = "_replaced"


@dataclass(frozen=True)
class Location:
    """A file or directory accessible from the Spark session. ``/`` appends to the path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def parent(self) -> Location:
        return Location(self.spark, posixpath.dirname(self.path) or ".")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    @property
    def partition_number(self) -> int:
        """The integer partition value in a directory name like ``batch=7``."""
        return int(self.name.partition("=")[2])

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match the glob pattern, sorted by path."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [
            Location(self.spark, path)
            for path in sorted(entry.getPath().toString() for entry in matches)
        ]

    def fingerprint(self) -> str:
        """Return a metadata fingerprint that changes when files are added or replaced at this location."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        status = self._file_system.getFileStatus(self._hadoop_path)
        metadata = (
            status.getPath(),
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        )
        return " ".join(map(str, metadata))

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically replace a small text file, so readers never see a partial write."""
        with self.parent.staging() as staging_dir:
            staged = staging_dir / self.name
            stream = self._file_system.create(staged._hadoop_path)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            staged.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, overwriting any existing file."""
        target.parent.make_folder()
        if not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            return
        options = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(self._hadoop_path, target._hadoop_path, options)

    def remove(self) -> None:
        """Recursively delete a file or directory. The library only deletes paths it wrote in the same run."""
        self._file_system.delete(self._hadoop_path, True)

    def shelf(self) -> Location:
        """Return a unique archive path in the sibling ``_replaced`` directory for data removed from this table."""
        return (
            self.parent
            / REPLACED
            / f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
            / self.name
        )

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique hidden staging subdirectory and delete it when the ``with`` block exits."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    @contextmanager
    def replacement(self) -> Iterator[Location]:
        """Yield a write location for replacing this table or partition without deleting existing data.

        Existing data stays in place until the ``with`` block succeeds, so the block can read it and a
        failure loses nothing. It is then archived in ``_replaced``, outside the table.
        """
        if not self.exists():
            yield self
            return
        table = self.parent if "=" in self.name else self
        archive_dir = table.shelf()
        with table.parent.staging() as staging_dir:
            staged = staging_dir / self.name
            yield staged
            self.move_to(archive_dir if table is self else archive_dir / self.name)
            staged.move_to(self)

    @cached_property
    def _hadoop(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs")

    @cached_property
    def _hadoop_path(self):
        return self._hadoop.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
