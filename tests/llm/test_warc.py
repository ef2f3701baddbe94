"""Tests for WARC archive round trips, deterministic output and corruption detection."""

from __future__ import annotations

import base64
import gzip
import hashlib
import shutil
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import SimulatedFailure, create_dataframe
from tillwise.llm.warc import read_archive, write_archive
from tillwise.sources.files import Location

# Synthetic pages, including a URL and a body that attempt WARC header injection.
PAGES = [
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<p>{generate_text(page_id % 70, 80)}</p>",
        )
        for page_id in range(100)
    ),
    (100, None, None),
    (101, "", ""),
    (102, "https://example.org/é x\r\nWARC-Type: revisit", "中文\r\n\r\nWARC/1.1\r\n"),
    (103, "https://example.org/long", generate_text(103, 200_000)),
    *[(104, "https://example.org/again", "again")] * 2,
    (None, "https://example.org/no-id", "again"),
    (None, "https://example.org/no-id", "alone"),
]
SMALL_FILE_OPTIONS = {"max_file_bytes": 4000, "min_shards": 64}


def pages(spark, rows=PAGES, num_partitions=3):
    return add_conflicting_columns(
        create_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).repartition(num_partitions)
    )


def read_warc_files(directory):
    return {
        file.name: file.read_bytes() for file in sorted(directory.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    return (
        archive_dir,
        write_archive(
            pages(spark), Location(spark, str(archive_dir)), **SMALL_FILE_OPTIONS
        ).collect(),
    )


def test_round_trip(spark, archive):
    records = read_archive(Location(spark, str(archive[0]))).collect()
    records_by_id = {record.record_id: record for record in records}
    expected = Counter()
    for page_id, _, html in PAGES:
        matching_ids = [
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        ]
        refers_to = (
            None if page_id == max(matching_ids, default=None) else max(matching_ids)
        )
        expected[
            page_id,
            (html or "").encode(),
            "response" if refers_to is None else "revisit",
            refers_to,
        ] += 1
    actual = Counter()
    for record in records_by_id.values():
        payload = records_by_id[record.refers_to_record or record.record_id].payload
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert record.payload_bytes == len(payload)
        actual[
            record.page_id, bytes(payload), record.record_type, record.refers_to
        ] += 1
    assert actual == expected
    ordered_page_ids = [
        record.page_id for record in sorted(records, key=lambda record: record.file)
    ]
    assert ordered_page_ids == [None, None, *range(105), 104]


def test_files_roll_over_by_compressed_size_and_match_manifest(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    assert {entry.file: entry.sha256 for entry in manifest} == {
        n: hashlib.sha256(files[n]).hexdigest() for n in files
    }
    assert all(entry.bytes <= 4000 or entry.records == 1 for entry in manifest)
    assert "pages-00001-00001.warc.gz" in files and not list(
        archive_dir.glob("_staging*")
    )
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in files.values()
    )


def test_failed_write_leaves_no_manifest_and_retry_is_byte_identical(
    spark, archive, tmp_path, without_broadcasts
):
    def failing_move(*_):
        raise SimulatedFailure

    location = Location(spark, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Location, "move_to", failing_move)
        write_archive(pages(spark), location, **SMALL_FILE_OPTIONS)
    assert not (tmp_path / "manifest").exists()
    write_archive(pages(spark, PAGES[::-1], 7), location, **SMALL_FILE_OPTIONS)
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(pages(spark), location)


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    location = Location(spark, str(tmp_path))
    rows = [
        (page_id, "https://example.org", html)
        for page_id, html in enumerate(["ab", "ab", "xyz", "xyz"])
    ]
    write_archive(pages(spark, rows), location, min_shards=1, min_revisit_bytes=3)
    assert [record.refers_to for record in read_archive(location).collect()] == [
        None,
        None,
        3,
        None,
    ]
    (file,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"xyz", b"xyZ"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archive(location).collect()


def test_skewed_page_id_is_spread_across_shards(spark, tmp_path):
    rows = [
        (page_id, "https://example.org", f"{page_id:0300d}")
        for page_id in [*range(400), *[77] * 200]
    ]
    locations = [Location(spark, str(tmp_path / name)) for name in "ab"]
    manifest = write_archive(pages(spark, rows), locations[0], min_shards=12).collect()
    write_archive(pages(spark, rows[::-1], 7), locations[1], min_shards=12)
    assert len(manifest) == 12 and max(entry.records for entry in manifest) <= 60
    assert read_warc_files(tmp_path / "a") == read_warc_files(tmp_path / "b")
    records = read_archive(locations[0]).select("record_id", "page_id").collect()
    assert Counter(dict(records).values()) == Counter(row[0] for row in rows)


def test_detects_manifest_checksum_mismatch(spark, archive, tmp_path):
    shutil.copytree(archive[0], tmp_path / "copy")
    file = min(tmp_path.glob("copy/*.warc.gz"))
    # Modify the gzip header timestamp, which only the manifest checksum covers.
    file.write_bytes(file.read_bytes()[:4] + b"\x01" + file.read_bytes()[5:])
    with pytest.raises(
        PythonException, match="differs from the manifest in its sha256"
    ):
        read_archive(Location(spark, str(tmp_path / "copy"))).collect()


def test_empty_input(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    assert (
        write_archive(pages(spark, []), location).collect()
        == read_archive(location).collect()
        == []
    )
