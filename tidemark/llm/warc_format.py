"""WARC records (ISO 28500) on byte streams, and the files that tasks keep them in."""

import gzip
import io
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

END_OF_RECORD = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """The bytes at hand are not a whole WARC record."""


class Header(NamedTuple):
    """A record's header as it was written, and its fields by lower-case name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def length(self) -> int:
        """The size of the block that follows."""
        return int(self.fields["content-length"])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """A whole record. Fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, END_OF_RECORD])


def read_header(stream: BinaryIO) -> Header | None:
    """The next record's header, or None at the end. Blank lines before it are skipped."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record cannot start with {line[:20]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES)
        raw += line
        if not line.endswith(b"\n") or len(raw) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header has no end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a header states no length")
    return Header(bytes(raw), fields)


def read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """A record's block, in chunks of bounded size."""
    while length:
        if not (chunk := stream.read(min(length, _CHUNK_BYTES))):
            raise CorruptArchiveError(f"a block ends {length} bytes early")
        length -= len(chunk)
        yield chunk


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_file(path)


@contextmanager
def inflate(uri: str) -> Iterator[BinaryIO]:
    """A file's content as one stream, whether it is one gzip member, many, or not compressed."""
    with io.BufferedReader(open_file(uri), _CHUNK_BYTES) as raw:
        yield (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2)[:2] == _GZIP_MAGIC
            else raw
        )


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and rename when done, so a lost task leaves no partial file."""
    files, path = _resolve_filesystem(uri)
    draft = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    files.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Hadoop writes it."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
