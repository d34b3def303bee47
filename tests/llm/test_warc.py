"""Tests for WARC archives: round trips, record format, file rollover, determinism and commits."""

import base64
import gzip
import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallyline.llm import jobs, shards
from tallyline.llm.warc import ArchiveSettings, read_archives, write_archives
from tallyline.llm.warc_records import Record, compress_record, read_records
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
SETTINGS = ArchiveSettings(max_file_bytes=4000, shard_bytes=20_000)

# Synthetic pages, including a URL that attempts header injection and a payload that looks like a WARC record.
DUPLICATE_TEXT = "é" * 500
ROWS = [
    *(
        (page_id, f"https://example.org/{page_id}", prose(page_id, 200))
        for page_id in range(100, 160)
    ),
    *(
        (page_id, f"https://example.org/{page_id}", DUPLICATE_TEXT)
        for page_id in (-5, 3, 3, 2**62, 2**62 + 1, 2**62 + 1, None)
    ),
    *((page_id, f"https://example.org/{page_id}", "x" * 999) for page_id in (4, 500)),
    (5, None, None),
    (6, "", ""),
    (
        7,
        "https://example.org/ü\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (8, "https://example.org/long", prose(8, 100_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    manifest_df = write_archives(
        with_conflicting_columns(table(spark, ROWS, PAGES_SCHEMA)),
        str(archive_dir),
        SETTINGS,
    )
    return archive_dir, manifest_df.orderBy("file").collect()


def parse_warc_records(content: bytes) -> list[tuple[dict, bytes]]:
    """Parse a decompressed WARC file into (headers, block) pairs, independently of the reader under test."""
    records = []
    while content:
        raw_headers, _, rest = content.partition(b"\r\n\r\n")
        assert raw_headers.startswith(b"WARC/1.1\r\n")
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode()))
        length = int(headers["Content-Length"])
        assert rest[length : length + 4] == b"\r\n\r\n"
        records.append((headers, rest[:length]))
        content = rest[length + 4 :]
    return records


def test_edge_case_pages_round_trip(spark, archive):
    rewritten_urls = {
        5: "urn:page:5",
        6: "urn:page:6",
        7: "https://example.org/ü%0D%0AWARC-Type:%20x",
    }
    expected = []
    for page_id, url, html in ROWS:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 2**62 + 1)
            if html == DUPLICATE_TEXT and page_id in (-5, 3, 2**62)
            else ("response", None)
        )
        payload_fields = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if type_and_ref[1] else payload,
        )
        expected.append(
            (page_id, rewritten_urls.get(page_id, url), *type_and_ref, *payload_fields)
        )
    assert_same_rows(
        read_archives(spark, str(archive[0])).drop("file", "offset"), expected
    )


def test_records_are_sorted_and_revisit_references_resolve(archive):
    archive_dir, manifest = archive
    files = [
        parse_warc_records(gzip.decompress((archive_dir / entry.file).read_bytes()))
        for entry in manifest
    ]
    assert [records[0][0]["WARC-Filename"] for records in files] == [
        entry.file for entry in manifest
    ]
    assert [len(records) - 1 for records in files] == [
        entry.records for entry in manifest
    ]
    records_by_id = {
        headers["WARC-Record-ID"]: (headers, block)
        for records in files
        for headers, block in records
    }
    assert len(records_by_id) == len(ROWS) + len(files)
    page_ids = [
        int(headers["X-Page-ID"])
        for headers, _ in records_by_id.values()
        if "X-Page-ID" in headers
    ]
    assert page_ids == sorted(page_id for page_id, _, _ in ROWS if page_id is not None)
    for headers, block in records_by_id.values():
        assert (
            headers["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )
        if headers["WARC-Type"] == "revisit":
            original_headers, _ = records_by_id[headers["WARC-Refers-To"]]
            assert original_headers["WARC-Type"] == "response"
            assert (
                original_headers["WARC-Payload-Digest"]
                == headers["WARC-Payload-Digest"]
            )


def test_files_roll_over_by_compressed_size(archive):
    archive_dir, manifest = archive
    assert len(manifest) > len({entry.file.split("-")[1] for entry in manifest}) > 2
    assert all(
        entry.bytes <= SETTINGS.max_file_bytes or entry.records == 1
        for entry in manifest
    )
    assert all(
        hashlib.sha256((archive_dir / entry.file).read_bytes()).hexdigest()
        == entry.sha256
        for entry in manifest
    )
    assert {path.name for path in archive_dir.iterdir()} == {
        "manifest",
        *(entry.file for entry in manifest),
    }


def test_files_roll_over_with_default_settings(spark, tmp_path):
    html_expr = "array_join(transform(sequence(1, 50), line -> sha2(concat(id, ' ', line), 256)), ' ') AS html"
    manifest = write_archives(
        spark.range(3000).selectExpr("id AS page_id", "'' AS url", html_expr),
        str(tmp_path),
    ).collect()
    assert sorted(entry.file for entry in manifest) == [
        "pages-00000-00000.warc.gz",
        "pages-00000-00001.warc.gz",
    ]
    assert 4 * 2**20 - 5000 < max(entry.bytes for entry in manifest) <= 4 * 2**20


def test_rerun_after_failure_writes_identical_bytes(spark, archive, tmp_path, settings):
    _, manifest = archive
    for name in (manifest[0].file, "pages-99999-00000.warc.gz"):
        (tmp_path / name).write_bytes(b"left by a run that died")
    settings({"spark.sql.shuffle.partitions": "3"})
    rerun_manifest_df = write_archives(
        table(spark, ROWS[::-1], PAGES_SCHEMA).repartition(7), str(tmp_path), SETTINGS
    )
    assert_same_rows(rerun_manifest_df, manifest)
    assert read_archives(spark, str(tmp_path)).count() == len(ROWS)
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))

    (tmp_path / manifest[0].file).write_bytes(b"damaged")
    with pytest.raises(PythonException, match="bytes instead of"):
        read_archives(spark, str(tmp_path)).collect()


def test_failed_write_commits_no_files(spark, tmp_path):
    def fail_mid_write(destination: shards.Destination):
        with destination.create("half.warc.gz") as stream:
            stream.write(b"half")
            raise InterruptedError

    with pytest.raises(InterruptedError):
        shards.commit(spark, str(tmp_path), fail_mid_write)
    assert not list(tmp_path.iterdir())


def test_detects_truncated_or_corrupted_records():
    member = compress_record(Record({"WARC-Type": "resource"}, b"content"), 6)
    assert [
        offset for offset, _ in read_records(bytes([byte]) for byte in member * 2)
    ] == [0, len(member)]
    with pytest.raises(ValueError, match="cut short"):
        list(read_records([member, member[:-1]]))
    with pytest.raises(ValueError, match="digest"):
        list(
            read_records(
                [gzip.compress(gzip.decompress(member).replace(b"content", b"altered"))]
            )
        )


def test_empty_table_writes_no_files(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_page_archives_matches_sql_with_duplicate_payloads(spark, small, tmp_path):
    pages_df = jobs.read_table(spark, small, "pages")
    duplicates_df = pages_df.selectExpr(
        "explode(array(-1 - page_id, page_id + 1000))",
        "url",
        "IF(page_id % 9 = 0, NULL, html)",
    )
    pq.write_table(pages_df.union(duplicates_df).toArrow(), tmp_path / "pages.parquet")
    assert_matches_sql(
        jobs.page_archives(spark, str(tmp_path)), jobs.PAGE_ARCHIVES_SQL, tmp_path
    )
