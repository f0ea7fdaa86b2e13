"""Write web pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

import base64
import datetime
import gzip
import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.files import (
    resolve_output_folder,
    commit_manifest,
    create,
    task_file_name,
)
from crowdtide.llm.frames import skew_safe_join

# WARC extension headers for the page id and, in revisit records, the id of the page that stores the payload.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_EPOCH = datetime.datetime(1970, 1, 1)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    level: int = 6,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    time_col: str | None = None,
) -> DataFrame:
    """Write one record per page into ``folder``, and return the manifest: ``file``, ``n_records`` and ``n_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    ``response`` and the others as ``revisit`` records that refer to it. Pages that tie for the highest id are all
    responses, and a null id ranks lowest. A null payload defaults to empty, a null URL to ``about:blank`` and a missing
    timestamp to the Unix epoch. Empty input produces an empty manifest. Other columns are ignored.
    """
    folder = resolve_output_folder(pages.sparkSession, folder)
    epoch_seconds = (
        F.unix_seconds(F.col(time_col).cast("timestamp"))
        if time_col
        else F.lit(None).cast("long")
    )
    capture = F.struct(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        epoch_seconds.alias("seconds"),
    )
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )

    by_digest = records.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    originals = runtime.materialize(duplicates.select("digest", "original.*"))
    is_revisit = F.col("id").isNotNull() & ~F.col("id").eqNullSafe(F.col("capture.id"))
    original = F.when(is_revisit, F.struct("id", "url", "seconds"))
    joined = skew_safe_join(records, originals, "digest", "capture", "left")
    resolved = joined.select(*records.columns, original.alias("original"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_record(**row), level, mtime=0)
            for batch in batches
            for row in batch.to_pylist()
        )
        for file_idx, first_member in enumerate(members):
            file_name = task_file_name(file_idx, "warc.gz")
            n_records = 0
            with create(folder, file_name) as archive:
                for member in itertools.chain([first_member], members):
                    archive.write(member)
                    n_records, n_bytes = n_records + 1, archive.tell()
                    if n_bytes >= max_file_bytes:
                        break
            yield pa.record_batch(
                {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    return commit_manifest(
        resolved.mapInArrow(
            write_partition, "file string, n_records long, n_bytes long"
        ),
        folder,
    )


def _record(
    capture: dict, payload: bytes, digest: bytes, original: dict | None
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    record_id, uri, date = _identity(capture, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID_HEADER: _page_id(capture),
    }
    if original:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(zip(refers_to_fields, _identity(original, digest)))
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            REFERS_TO_PAGE_ID_HEADER: _page_id(original),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n" + warc_header.encode() + b"\r\n" + block + b"\r\n\r\n"


def _identity(capture: dict, digest: bytes) -> tuple[str, str, str]:
    """Return a capture's record id, URI and date. The id is deterministic, so a revisit in any task can refer to it."""
    uri = quote(capture["url"] or "about:blank", safe=_URI_PUNCTUATION)
    date = (
        _EPOCH + datetime.timedelta(seconds=capture["seconds"] or 0)
    ).isoformat() + "Z"
    uuid_name = f"{uri} {date} {capture['id']} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>", uri, date


def _page_id(capture: dict) -> str | None:
    return None if capture["id"] is None else quote(str(capture["id"]))
