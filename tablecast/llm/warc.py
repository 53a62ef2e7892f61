"""Write and read web pages as WARC 1.1 archives with deduplicated payloads.

Each record is a separate gzip member, which allows random access by offset. A collection is a
directory containing ``archives/*.warc.gz`` and a ``manifest`` table listing the committed archives.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    date_format,
    isnotnull,
    lit,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecast.llm.storage import attempt_file_name, create_file, open_file
from tablecast.llm.texts import utf8
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.sources.files import Folder
from tablecast.sources.scratch import materialize

MANIFEST = "manifest"
ARCHIVE_BYTES = 2**30
# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100
# Placeholders for a missing URL or capture time; the WARC format requires both fields.
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, archive string, offset long, length long, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 2**23
_CHUNK_BYTES = 2**15


def _target_uri(capture: dict) -> str:
    return quote(capture["url"] or UNKNOWN_URL, safe=punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def _info_record(archive_name: str, timestamp: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(archive_name),
        "WARC-Date": timestamp,
        "WARC-Filename": archive_name.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: tablecast\r\nformat: WARC File Format 1.1\r\n")


def _page_record(
    capture: dict, digest: str, payload: bytes, original: dict | None
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(*capture.values(), digest),
        "WARC-Date": capture["time"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _BLANK_LINE
    if original is None or original == capture:
        return _record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original.values(), digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": original["time"],
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _record(headers | revisit_headers, http_header)


def write_archives(
    pages_df: DataFrame,
    path: str,
    *,
    captured_at: str | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per input row (``page_id``, ``url``, ``html``) to a new collection.

    ``captured_at`` names a column of UTC timestamps. Payloads of at least :data:`MIN_REVISIT_BYTES`
    are deduplicated: the first page, ordered by ``page_id``, capture time and URL, gets a response
    record and the rest get revisit records. The aggregation shuffles digests rather than payloads,
    so heavily duplicated payloads do not cause skew.

    Null ``html`` is written as an empty payload, and a null URL or timestamp as :data:`UNKNOWN_URL`
    or :data:`UNKNOWN_TIME`. Pages with a null ID are never revisit targets. Exact duplicate rows
    produce identical records. Other columns are ignored. Empty input produces an empty collection.
    """
    folder = Folder(pages_df.sparkSession, path)
    if folder.has(MANIFEST):
        raise FileExistsError(f"{path} holds a collection already")
    uri, warc_date = folder.uri(), lit(UNKNOWN_TIME)
    if captured_at:
        timestamp = col(captured_at)
        if dict(pages_df.dtypes)[captured_at] == "timestamp":
            timestamp = convert_timezone(
                None, lit("UTC"), timestamp.cast("timestamp_ntz")
            )
        warc_date = coalesce(
            date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"), warc_date
        )
    captures_df = pages_df.select(
        struct("page_id", warc_date.alias("time"), "url").alias("capture"),
        sha2(utf8("html"), 256).alias("digest"),
        utf8("html").alias("payload"),
    )
    can_deduplicate = isnotnull("capture.page_id") & (
        F.length("payload") >= MIN_REVISIT_BYTES
    )
    digests_df = materialize(captures_df.where(can_deduplicate).drop("payload"))
    digest_counts_df = digests_df.groupBy("digest").agg(
        F.min("capture").alias("original"), count("*").alias("n")
    )
    originals_df = materialize(digest_counts_df.where("n > 1").drop("n"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for first_row in rows:
            name = attempt_file_name("archives/pages", ".warc.gz")
            record_count = 0
            with create_file(uri, name) as file:
                size = file.write(_info_record(name, first_row["capture"]["time"]))
                for record_count, row in enumerate(chain([first_row], rows), 1):
                    size += file.write(_page_record(**row))
                    if size >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [name], "records": [record_count], "bytes": [size]}
            )

    manifest_df = join_lookups(
        captures_df, Lookup(originals_df, ["digest"])
    ).mapInArrow(write_partition, "archive string, records long, bytes long")
    manifest_df.write.parquet(f"{folder.path}/{MANIFEST}")


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_CHUNK_BYTES)):
                raise EOFError(f"The archive ends inside the record at offset {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record, or return None for other record types.

    The result has the :data:`RECORD_SCHEMA` fields except ``archive``, ``offset`` and ``length``.
    """
    headers, body = _split_headers_and_body(record)
    warc_type = headers["warc-type"]
    if warc_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["content-length"])]
    )
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if warc_type == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id = headers.get("warc-page-id")
    refers_to = headers.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "captured_at": headers["warc-date"],
        "record_type": warc_type,
        "payload_digest": digest,
        "payload_bytes": (
            len(payload)
            if warc_type == "response"
            else int(http_headers["content-length"])
        ),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if warc_type == "response" else None,
    }


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read a collection as one :data:`RECORD_SCHEMA` row per page, using one task per archive.

    Each payload is verified against its digest. ``payload`` is null for revisit records, and for
    all rows if ``payloads=False``. ``payload_bytes`` and the digest always describe the full
    payload.
    """
    uri = Folder(spark, path).uri()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            rows, batch_bytes = [], 0
            with pa.BufferedInputStream(open_file(uri, name), _BATCH_BYTES) as file:
                for offset, length, record in _iter_gzip_members(file):
                    if row := parse_record(record):
                        row |= {"archive": name, "offset": offset, "length": length}
                        rows.append(row if payloads else row | {"payload": None})
                    if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    archives_df = spark.read.parquet(f"{path}/{MANIFEST}").select("archive")
    partitioned_df = archives_df.repartitionByRange(
        max(archives_df.count(), 1), "archive"
    )
    return partitioned_df.mapInArrow(read_partition, RECORD_SCHEMA)
