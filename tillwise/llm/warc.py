"""Write web pages to a sharded WARC archive that is byte-for-byte reproducible, however the job is run.

Pages are range-partitioned into shards, with boundaries computed from exact prefix sums of page sizes, not sampling.
Duplicate rows get a copy index that is part of the sort key, so they are distributed across shards like other rows.
One task writes each shard, rolling over to a new file whenever the compressed size would exceed a limit. Files are
moved to their final path only when complete, and the manifest acts as the archive's commit marker. Writes are
idempotent: a retried task or job produces the same files, so it does not matter which attempt commits.

Tasks access the folder through PyArrow, so it can be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import io
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.literals import bucket_index
from tillwise.llm.sharding import assign_shards
from tillwise.llm.warc_records import CorruptArchiveError, decode_records, encode_record
from tillwise.operators.stored import (
    MaterialisedFrame,
    materialise_with_stats,
    repartition_for_compute,
    store,
    tidy,
)
from tillwise.sources.files import Location

MANIFEST = "manifest"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
# Approximate header size per record.
HEADER_BYTES = 512
# Duplicate rows are run-length encoded for the shuffle. This is the approximate number of runs that fill a shard.
RUNS_PER_RANGE = 8
SORT_KEY_TYPE = "struct<page_id bigint, tie bigint, copy bigint>"
READ_BATCH_BYTES = 4 << 20


@tidy
def write_archive(
    pages: DataFrame,
    folder: Location,
    *,
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 10**9,
    shard_bytes: int = 512 << 20,
    min_shards: int = 16,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row, ordered by ID, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ID gets the response record and the rest
    get revisit records. There are at least ``min_shards`` shards, each up to roughly ``shard_bytes`` uncompressed,
    which bounds the work repeated on a task retry. Only single-record files can exceed ``max_file_bytes``. Raises
    ``FileExistsError`` if the folder already contains an archive.

    IDs must be integers or null, which sorts first. Null HTML becomes an empty payload, large pages are never
    split, and a null or empty URL becomes ``urn:page:<id>``. Rows tied for the highest ID all get response records.
    Duplicate rows get separate records, other columns are ignored, and empty input produces an empty manifest.
    """
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{folder.path} already holds an archive")
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    records = pages.select(col("page_id").cast("long"), "url", payload)
    records = records.withColumn("content", unhex(sha2("payload", 256)))
    records = records.withColumn(
        "place", struct("page_id", xxhash64("url", "content").alias("tie"))
    )
    metadata = records.withColumn("size", octet_length("payload").cast("long")).drop(
        "payload"
    )
    copy_counts = metadata.groupBy(*metadata.columns).agg(count("*").alias("copies"))
    index, stats = materialise_with_stats(
        copy_counts, total=F.sum((col("size") + HEADER_BYTES) * col("copies"))
    )

    by_content = index.where(col("size") >= min_revisit_bytes).groupBy("content")
    content_groups = by_content.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    originals = store(content_groups.where("pages > 1").drop("pages"))
    total_bytes = stats["total"] or 0
    num_shards = max(min_shards, math.ceil(total_bytes / shard_bytes))
    run_bytes = total_bytes // (num_shards * RUNS_PER_RANGE)
    index = index.withColumn(
        "per_run", expr(f"greatest({run_bytes}L div (size + {HEADER_BYTES}), 1)")
    )
    sorted_runs = (
        _split_into_runs(_merge_duplicates(records, store(index.where("copies > 1"))))
        .join(originals.lookup, "content", "left")
        .select(
            "page_id",
            "url",
            "place",
            "copies",
            *_payload_or_original(),
            _shard_id(_split_into_runs(index), num_shards),
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "place")
    )
    with folder.staging() as staging:
        staging.make_folder()
        uri, staging_dir = folder.uri, staging.name

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for shard, runs in groupby(rows, itemgetter("shard")):
                for file_idx, members in groupby(
                    _encode_with_rollover(runs, date, max_file_bytes), itemgetter(0)
                ):
                    file_name = f"pages-{shard:05d}-{file_idx:05d}.warc.gz"
                    entry = _write_file(
                        uri, staging_dir, file_name, map(itemgetter(1), members)
                    )
                    yield pa.RecordBatch.from_pylist([entry], MANIFEST_SCHEMA)

        sorted_runs.mapInArrow(
            write_shards, from_arrow_schema(MANIFEST_SCHEMA)
        ).write.json((staging / MANIFEST).path)
        (staging / MANIFEST).move_to(folder / MANIFEST)
    return read_manifest(folder)


def read_manifest(folder: Location) -> DataFrame:
    """Return one ``(file, records, bytes, sha256)`` row per file in the archive."""
    return folder.spark.read.json(
        (folder / MANIFEST).path, from_arrow_schema(MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_archive(folder: Location) -> DataFrame:
    """Stream records from the files in the manifest, failing on any digest, size or record count mismatch.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. Revisit records have a null
    ``payload`` and reference their response record through ``refers_to`` and ``refers_to_record``.
    """
    uri = folder.uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(uri, entry):
                rows.append(record)
                buffered_bytes += HEADER_BYTES + record["payload_bytes"]
                if buffered_bytes > READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return repartition_for_compute(read_manifest(folder)).mapInArrow(
        read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def _merge_duplicates(records: DataFrame, duplicates: MaterialisedFrame) -> DataFrame:
    """Deduplicate records, adding the occurrence count (``copies``) and maximum run length (``per_run``)."""
    defaults = {"copies": lit(1).cast("long"), "per_run": lit(1).cast("long")}
    if not duplicates.rows:
        return records.withColumns(defaults)
    join_keys = ["place", "content"]
    deduplicated = records.join(
        duplicates.lookup.select(*join_keys, *defaults), join_keys
    ).dropDuplicates(join_keys)
    return (
        records.join(duplicates.lookup, join_keys, "left_anti")
        .withColumns(defaults)
        .unionByName(deduplicated)
    )


def _split_into_runs(df: DataFrame) -> DataFrame:
    """Explode rows into runs of up to ``per_run`` copies, appending each run's first copy index to ``place``."""
    runs = df.selectExpr("*", "explode(sequence(0L, copies - 1, per_run)) AS first")
    sort_key = col("place").withField("copy", col("first"))
    return runs.withColumns(
        {"place": sort_key, "copies": expr("least(per_run, copies - first)")}
    )


def _payload_or_original() -> tuple[Column, Column]:
    """Return ``payload`` for responses and ``original`` for revisits, which shuffle only its digest and size."""
    is_revisit = expr("original IS NOT NULL AND NOT (original.page_id <=> page_id)")
    sha1 = unhex(F.sha1("payload"))
    size = octet_length("payload")
    original = col("original").withField("sha1", sha1).withField("size", size)
    return when(~is_revisit, col("payload")).alias("payload"), when(
        is_revisit, original
    ).alias("original")


def _shard_id(runs: DataFrame, num_shards: int) -> Column:
    """Map the sort key ``place`` to a shard ID, collecting one boundary per shard to the driver."""
    size = (col("size") + HEADER_BYTES) * col("copies")
    assigned = assign_shards(
        runs.select("place", "size", "copies"), num_shards, size, ["place"]
    )
    lower_bounds = sorted(
        assigned.groupBy("shard").agg(F.min("place")).collect(), key=itemgetter(0)
    )
    return bucket_index(
        col("place"), [bound.asDict() for _, bound in lower_bounds[1:]], SORT_KEY_TYPE
    ).alias("shard")


def _encode_with_rollover(
    runs: Iterable[dict], date: str, max_file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(file index, compressed record)`` for each copy, rolling over to a new file at ``max_file_bytes``."""
    file_idx = file_bytes = 0
    for run in runs:
        for copy_offset in range(run["copies"]):
            member = encode_record(run, run["place"]["copy"] + copy_offset, date)
            if file_bytes and file_bytes + len(member) > max_file_bytes:
                file_idx, file_bytes = file_idx + 1, 0
            file_bytes += len(member)
            yield file_idx, member


def _write_file(
    uri: str, staging_dir: str, file_name: str, members: Iterable[bytes]
) -> dict:
    file_system, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/{staging_dir}/{file_name}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    num_records = 0
    size = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            checksum.update(member)
            num_records, size = num_records + 1, size + len(member)
    file_system.move(temp_path, f"{root}/{file_name}")
    return {
        "file": file_name,
        "records": num_records,
        "bytes": size,
        "sha256": checksum.hexdigest(),
    }


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    file_system, root = FileSystem.from_uri(uri)
    with file_system.open_input_stream(
        f"{root}/{entry['file']}", compression=None
    ) as file:
        reader, num_records = _ChecksumReader(file), 0
        for record in decode_records(
            io.BufferedReader(pa.CompressedInputStream(reader, "gzip"), 1 << 20)
        ):
            num_records += 1
            yield {"file": entry["file"], **record}
    actual = {
        "records": num_records,
        "bytes": reader.size,
        "sha256": reader.checksum.hexdigest(),
    }
    if mismatches := [name for name, value in actual.items() if entry[name] != value]:
        raise CorruptArchiveError(
            f"{entry['file']} differs from the manifest in its {' and '.join(mismatches)}"
        )


class _ChecksumReader(io.RawIOBase):
    """Stream wrapper that tracks the byte count and SHA-256 checksum of the data read."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.checksum = hashlib.sha256()
        self.size = 0

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        data = self.stream.read(size)
        self.checksum.update(data)
        self.size += len(data)
        return data
