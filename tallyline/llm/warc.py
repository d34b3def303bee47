"""Write pages to byte-for-byte reproducible WARC archives, and read them back.

Pages are range-partitioned and sorted by id into shards (see `shards`, which also covers how files are committed). A
shard rolls over to a new file whenever the next record would exceed the compressed size limit. Every header, record id
and digest is derived from the page itself. Duplicates are detected by digest alone, so payloads are shuffled only once.
"""

import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm import shards
from tallyline.llm.texts import text_batch_slices, utf8
from tallyline.llm.warc_records import (
    IDENTICAL_PAYLOAD,
    Record,
    compress_record,
    hex_digest,
    labelled_digest,
    read_records,
    safe_uri,
)
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import materialize

MANIFEST_SCHEMA = "file string, bytes bigint, records bigint, first_id bigint, last_id bigint, sha256 string"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary, file string, offset bigint"
)

# WARC extension fields that store page ids.
PAGE_ID = "X-Page-ID"
REFERS_TO_PAGE_ID = "X-Refers-To-Page-ID"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 2**22
_CHUNK_BYTES = 2**14


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response and the others as revisits of it. `date` is used for every record, since pages have no date. `shard_bytes`
    is the target payload size per task, which is scaled up for terabyte-scale corpora. A file exceeds `max_file_bytes`
    only if a single record does. That limit defaults to an eighth of a task's payload, so that files roll over at every
    scale, capped at 1 GiB.
    """

    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    max_file_bytes: int | None = None
    shard_bytes: int = shards.SHARD_BYTES
    compression_level: int = 6


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row and return the manifest.

    A null payload is written as empty, and a null or empty URL becomes ``urn:page:<id>``. Duplicate rows are all written,
    as records of the same type with different record ids. Rows with a null id sort first and are always responses. Other
    columns are ignored, and empty input produces an empty manifest. Raises FileExistsError if `folder` already contains
    committed output.
    """
    spark = pages.sparkSession
    shards.require_no_committed_output(spark, folder)
    page_id = F.col(id_column).cast("bigint")
    payload = utf8(payload_column)
    url = F.coalesce(
        F.nullif(F.make_valid_utf8(url_column), F.lit("")),
        F.concat_ws(":", F.lit("urn:page"), page_id),
    )
    df = pages.select(page_id, F.unhex(F.sha1(payload)), url, payload).toDF(
        "id", "digest", "url", "payload"
    )
    index = materialize(
        df.selectExpr("id", "digest", "url", "octet_length(payload) AS bytes")
    )
    if settings.max_file_bytes is None:
        bytes_per_task = max(
            settings.shard_bytes,
            (index.agg(F.sum("bytes")).first()[0] or 0) // shards.MAX_SHARDS,
        )
        settings = replace(settings, max_file_bytes=min(bytes_per_task // 8, 2**30))

    # Each revisit marker is shuffled to the same shard as its page, where sorting brings the two rows together.
    markers = _find_revisits(index, settings.min_revisit_bytes)
    sharded_df = shards.repartition_by_shard(
        df.unionByName(markers, allowMissingColumns=True),
        shards.compute_shard_boundaries(index, settings.shard_bytes),
    )
    markers_first = (
        Window.partitionBy("shard", "id", "digest")
        .orderBy("url")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_df = (
        sharded_df.withColumn("original", F.first("original").over(markers_first))
        .where("payload IS NOT NULL")
        .sortWithinPartitions("shard", "id", "digest", "url")
    )

    def write(destination: shards.Destination) -> DataFrame:
        return sorted_df.mapInArrow(
            lambda batches: _write_shard(batches, destination, settings),
            MANIFEST_SCHEMA,
        )

    shards.commit(spark, folder, write)
    return shards.read_manifest(spark, folder, MANIFEST_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records from the files listed in the manifest; see `RECORD_SCHEMA`.

    A revisit has a null ``payload``; its size and digest describe the payload of the page it ``refers_to``. Files are
    streamed, and the job fails if a file or a record does not match its digest.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read(file: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        pages, buffered_bytes = [], 0
        for offset, record in read_records(_read_verified_chunks(file, entry)):
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, buffered_bytes = [], 0
            if record.fields["WARC-Type"] != "warcinfo":
                pages.append(
                    {**_record_to_row(record), "file": entry["file"], "offset": offset}
                )
                buffered_bytes += len(record.block)
        yield pa.RecordBatch.from_pylist(pages, schema)

    return shards.read_files(
        shards.read_manifest(spark, folder, MANIFEST_SCHEMA),
        folder,
        read,
        RECORD_SCHEMA,
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return (id, digest, original) for pages that duplicate the payload of the ``original`` page."""
    eligible = index.where(f"bytes >= {min_bytes} AND id IS NOT NULL")
    groups = eligible.groupBy("digest").agg(
        F.max(F.struct("id", "url")).alias("original"), F.min("id").alias("lowest")
    )
    duplicates = join_lookup(
        eligible.select("id", "digest"),
        groups.where("lowest < original.id").drop("lowest"),
        ["digest"],
    )
    return duplicates.where("id < original.id")


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _build_page_record(page: dict, occurrence: int, date: str) -> Record:
    digest = labelled_digest(page["digest"])
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], page["url"], digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": safe_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields[PAGE_ID] = str(page["id"])
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(original["id"], original["url"], digest, 0),
            "WARC-Refers-To-Target-URI": safe_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: str(original["id"]),
        }
    return Record(
        fields,
        b"%s%d\r\n\r\n%s"
        % (_HTTP_HEAD, len(page["payload"]), b"" if original else page["payload"]),
    )


def _build_warcinfo_record(filename: str, first_member: bytes, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, hashlib.sha1(first_member).hexdigest()),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: tallyline\r\nformat: WARC File Format 1.1\r\n")


def _iter_gzip_members(
    batches: Iterable[pa.RecordBatch], settings: ArchiveSettings
) -> Iterator[tuple[dict, bytes]]:
    """Yield each page with its gzip-compressed record."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in text_batch_slices(batch["payload"], _BATCH_BYTES)
    )
    pages = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for _, group in itertools.groupby(
        pages, lambda page: (page["id"], page["digest"], page["url"])
    ):
        for occurrence, page in enumerate(group):
            yield page, compress_record(
                _build_page_record(page, occurrence, settings.date),
                settings.compression_level,
            )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    destination: shards.Destination,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    members = _iter_gzip_members(batches, settings)
    file_numbers = itertools.count()
    page, member = next(members, (None, None))
    while page:
        filename = f"pages-{page['shard']:05d}-{next(file_numbers):05d}.warc.gz"
        warcinfo = compress_record(
            _build_warcinfo_record(filename, member, settings.date),
            settings.compression_level,
        )
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        n_records = 0
        first_id = page["id"]
        with destination.create(filename) as stream:
            stream.write(warcinfo)
            while page and (
                not n_records or size + len(member) <= settings.max_file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                size, n_records, last_id = size + len(member), n_records + 1, page["id"]
                page, member = next(members, (None, None))
        stats = {
            "bytes": size,
            "records": n_records,
            "first_id": first_id,
            "last_id": last_id,
        }
        stat_columns = {
            name: pa.array([value], pa.int64()) for name, value in stats.items()
        }
        yield pa.record_batch(
            {"file": [filename], **stat_columns, "sha256": [checksum.hexdigest()]}
        )


def _read_verified_chunks(file: pa.NativeFile, entry: dict) -> Iterator[bytes]:
    checksum = hashlib.sha256()
    while data := file.read(_BATCH_BYTES):
        checksum.update(data)
        yield from (
            data[start : start + _CHUNK_BYTES]
            for start in range(0, len(data), _CHUNK_BYTES)
        )
    if checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not match its manifest")


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    ids = {"page_id": fields.get(PAGE_ID), "refers_to": fields.get(REFERS_TO_PAGE_ID)}
    if fields["WARC-Type"] == "revisit":
        payload = None
        size = int(record.block.removeprefix(_HTTP_HEAD))
        digest = hex_digest(fields["WARC-Payload-Digest"])
    else:
        payload = record.payload()
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        **{name: int(value) for name, value in ids.items() if value},
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
