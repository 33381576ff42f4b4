"""Parse and serialize WARC 1.1 records (ISO 28500) as byte streams within a single task."""

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Maximum chunk size when streaming records, and also the maximum header size.
CHUNK_BYTES = 1 << 20

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 31


class CorruptArchiveError(Exception):
    """Raised when the input is not a sequence of complete WARC records."""


# Exceptions that indicate a corrupt archive rather than a storage failure.
CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


class Record(NamedTuple):
    """A WARC record: raw header, parsed fields keyed by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]

    def pieces(self) -> Iterator[bytes]:
        """Yield the full serialized record in chunks."""
        yield self.header
        yield from self.block
        yield _DOUBLE_CRLF


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Consume each block before the next record."""
    while line := stream.readline(CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with WARC/")
        header = bytearray(line)
        while line.strip(b"\r\n"):
            line = stream.readline(CHUNK_BYTES)
            header += line
            if not line or len(header) > CHUNK_BYTES:
                raise CorruptArchiveError("a header does not end")
        fields = _parse_fields(header.decode(errors="replace"))
        if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
            raise CorruptArchiveError("a record has no valid Content-Length")
        yield Record(bytes(header), fields, _read_block(stream, int(length)))


def _parse_fields(header: str) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", header).split("\n")[1:]
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip(" \t\r") for name, value in pairs}


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the last record is cut off")
        length -= len(chunk)
        yield chunk


def extract_payload(record: Record) -> bytes:
    """Return a record's content block, stripping the HTTP header if it is an HTTP message."""
    block = b"".join(record.block)
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    return block.partition(_DOUBLE_CRLF)[2] if is_http else block


def compress_gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress a stream of chunks into a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield from filter(None, map(compressor.compress, chunks))
    yield compressor.flush()


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def make_record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, so other tasks can reference the record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_http_record(
    fields: Mapping[str, object], payload: bytes, payload_bytes: int
) -> bytes:
    """Serialize an HTML response record, omitting null fields. Revisits have an empty payload."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    ).encode()
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [f"WARC/1.1\r\n{lines}\r\n".encode(), http_header, payload, _DOUBLE_CRLF]
    )
