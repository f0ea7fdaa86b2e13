"""Read gzipped WARC archives in parallel by byte range, without an index.

Each task scans its split for the gzip magic bytes and validates each candidate by decompressing it and checking the
WARC header and checksum. A task reads the records whose gzip member starts in its split, even if they end outside it.
The records are the same as those from a sequential read, regardless of how the file is split.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtide.llm.files import has_manifest, read_manifest
from crowdtide.sources import filesystem
from crowdtide.sources.task_files import open_file

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_LINE_ENDS_PATTERN = re.compile(rb"[\r\n]*")
_BLANK_LINE = b"\r\n\r\n"

# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
_MAX_STORED_BLOCK = 65535

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
_BATCH_BYTES, _HEADER_BYTES = 4 << 20, 1 << 10

# Members that decompress to more than this are validated first, then decompressed again to stream their records.
_MAX_BUFFERED_BYTES = 4 << 20


class GzipMember(NamedTuple):
    """A byte range of an archive and its decompressed content: None if corrupt, or empty if too large to buffer."""

    start: int
    end: int
    content: bytes | None


class ArchiveReader:
    """Reader for the gzip members of an open file."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.size = source, source.size()
        self._buffer_start, self._buffer = 0, b""

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield each member that starts in ``[start, end)``, and any corrupt byte range that directly follows it."""
        position = self._anchor(start, end)
        in_split = start == 0
        while position < self.size:
            member = self._next_member(position, self.size)
            next_start = member.start if member else self.size
            if in_split and next_start > position:
                yield GzipMember(position, next_start, None)
            if member is None or next_start >= end:
                return
            if in_split := next_start >= start:
                yield member
            position = member.end

    def chunks(self, member: GzipMember) -> Iterable[bytes]:
        """Return the decompressed content of a valid member in chunks of bounded size."""
        return (
            [member.content]
            if member.content
            else (chunk for chunk, _ in self._inflate(member.start))
        )

    def _anchor(self, start: int, end: int) -> int:
        """Find a sync point: an offset that a sequential read would reach, at or before the range's first member.

        A valid member can be a false positive: part of a crawled archive nested in a stored block of another record.
        If that cannot be ruled out, search backward until a confirmed top-level member is found.
        """
        step = _MAX_STORED_BLOCK
        while start > 0:
            member = self._next_member(start, end)
            if member is None:
                return self.size
            if self._is_certain(member):
                return member.start
            start, step = start - step, 2 * step
        return 0

    def _is_certain(self, candidate: GzipMember) -> bool:
        """Check whether members are contiguous from ``candidate`` for longer than a stored block, or until EOF."""
        member = candidate
        while (
            member
            and member.end < self.size
            and member.end - candidate.start <= _MAX_STORED_BLOCK
        ):
            member = self._member_at(member.end)
        return member is not None

    def _next_member(self, position: int, end: int) -> GzipMember | None:
        while position < min(end, self.size):
            magic_offset = self._read(position).find(_GZIP_MAGIC)
            if magic_offset < 0:
                position += _INFLATE_BYTES - len(_GZIP_MAGIC) + 1
            elif position + magic_offset < end and (
                member := self._member_at(position + magic_offset)
            ):
                return member
            else:
                position += magic_offset + 1
        return None

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member at ``start`` if it is complete and contains a WARC record, otherwise None."""
        content, end = bytearray(), None
        try:
            for chunk, end in self._inflate(start):
                if len(content) <= _MAX_BUFFERED_BYTES:
                    content += chunk
                if not b"WARC/".startswith(content[:5]):
                    return None
        except zlib.error:
            return None
        if end is None or not _VERSION_PATTERN.match(content):
            return None
        return GzipMember(
            start, end, bytes(content) if len(content) <= _MAX_BUFFERED_BYTES else b""
        )

    def _inflate(self, position: int) -> Iterator[tuple[bytes, int | None]]:
        """Decompress a member into ``(chunk, end_offset)`` pairs. The offset is None until the member is complete."""
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof and position < self.size:
            data = self._read(position)
            chunk = decompressor.decompress(data, _READ_BYTES)
            position += len(data) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk, position if decompressor.eof else None

    def _read(self, position: int) -> bytes:
        end = min(position + _INFLATE_BYTES, self.size)
        if position < self._buffer_start or end > self._buffer_start + len(
            self._buffer
        ):
            self._buffer_start = position
            self._buffer = self.source.read_at(
                min(_READ_BYTES, self.size - position), position
            )
        return self._buffer[position - self._buffer_start : end - self._buffer_start]


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = 64 << 20,
    with_payload: bool = True,
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, using ``RECORD_SCHEMA``. Header names are lowercased.

    ``path`` is a file or a folder. If the folder has a manifest, the archives it lists are read; otherwise all
    ``*.warc.gz`` files are read recursively. Files are divided into splits of ``split_bytes``, or smaller splits if
    needed to use every core.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. They are computed from the
    payload, except for revisit records, where they come from the headers. Each corrupt byte range produces one row with
    an ``error``, and reading resumes after it. Memory usage scales with the largest record, even if the whole archive
    is a single gzip member. Empty files and folders produce no rows.
    """
    archives = _list_archives(spark, path).where("n_bytes > 0")
    total_bytes = archives.agg(F.sum("n_bytes")).first()[0] or 1
    split_bytes = min(
        split_bytes,
        max(total_bytes // spark.sparkContext.defaultParallelism, _READ_BYTES),
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(split_bytes))
    )
    n_partitions = -(-total_bytes // max(split_bytes, _READ_BYTES))
    splits = archives.select("file", split_starts.alias("start")).repartition(
        n_partitions
    )
    schema = (
        RECORD_SCHEMA
        if with_payload
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["file"]) as source:
                reader = ArchiveReader(source)
                members = reader.members(split["start"], split["start"] + split_bytes)
                for rows in _batched(
                    row
                    for member in members
                    for row in _rows(split["file"], reader, member)
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.mapInArrow(read_splits, from_arrow_schema(schema))


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    if has_manifest(spark, path):
        file_path = F.concat(F.lit(f"{filesystem.qualify_path(spark, path)}/"), "file")
        return read_manifest(spark, path).select(file_path.alias("file"), "n_bytes")
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing.select(F.col("path").alias("file"), F.col("length").alias("n_bytes"))


def _batched(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"") + _HEADER_BYTES
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _rows(file: str, reader: ArchiveReader, member: GzipMember) -> Iterator[dict]:
    """Yield one row per record in a gzip member. A member usually contains one record, but may contain several."""
    location = {
        "file": file,
        "offset": member.start,
        "compressed_bytes": member.end - member.start,
    }
    if member.content is None:
        yield location | {"error": "not a gzip member with a WARC record"}
        return
    buffer = bytearray()
    error_row = location | {"error": "malformed or truncated record"}
    for chunk in reader.chunks(member):
        buffer += chunk if buffer else chunk.lstrip(b"\r\n")
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            headers = (
                _fields(buffer[:header_end]) if _VERSION_PATTERN.match(buffer) else {}
            )
            length = _content_length(headers)
            block_start = header_end + len(_BLANK_LINE)
            if length is None:
                yield error_row
                return
            if block_start + length > len(buffer):
                break
            yield location | _record(
                headers, bytes(buffer[block_start : block_start + length])
            )
            del buffer[: _LINE_ENDS_PATTERN.match(buffer, block_start + length).end()]
    if buffer:
        yield error_row


def _record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _fields(raw_headers)
    if headers.get("warc-type") == "revisit":
        declared_digest = (
            headers.get("warc-payload-digest", "").rpartition(":")[2].upper()
        )
        payload = None
        size = _content_length(http_headers)
        digest = declared_digest or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after a version or status line, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _content_length(headers: dict[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if _LENGTH_PATTERN.fullmatch(raw_length) else None
