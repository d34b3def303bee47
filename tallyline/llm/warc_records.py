"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the HTTP body from the content block."""
        return self.block.partition(_BLANK_LINE)[2]


def labelled_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC digest field value, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def hex_digest(field_value: str) -> str:
    """Convert a WARC digest field value to lowercase hex without the algorithm prefix."""
    return base64.b32decode(field_value.partition(":")[2]).hex()


def safe_uri(url: str) -> str:
    """Percent-encode whitespace and control characters, which could break a header."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def compress_record(record: Record, level: int) -> bytes:
    """Serialize the record as a gzip member with no timestamp, adding its content length and block digest."""
    digest = labelled_digest(hashlib.sha1(record.block).digest())
    fields = {
        **record.fields,
        "WARC-Block-Digest": digest,
        "Content-Length": len(record.block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            b"".join([header.encode(), _BLANK_LINE, record.block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def read_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, Record]]:
    """Yield (offset, record) pairs from file chunks of any size. Raises ValueError if a record is corrupt."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = []
    start = 0
    position = 0
    for chunk in chunks:
        position += len(chunk)
        while chunk:
            content.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, _parsed(b"".join(content), start)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                content = []
                start = position - len(chunk)
    if start != position:
        raise ValueError(f"the record at byte {start} is cut short")


def _parsed(content: bytes, offset: int) -> Record:
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(fields["Content-Length"])]
    if not version.startswith("WARC/") or rest[len(block) :] != _BLANK_LINE:
        raise ValueError(f"the record at byte {offset} is malformed")
    if fields["WARC-Block-Digest"] != labelled_digest(hashlib.sha1(block).digest()):
        raise ValueError(f"the record at byte {offset} does not match its digest")
    return Record(fields, block)
