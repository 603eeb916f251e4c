"""Read Zstandard WARC archives, and write pages to them with payload deduplication."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.llm.batches import SLICE_BYTES, slice_batch_by_bytes
from starwright.llm.files import open_file, whole_file
from starwright.llm.warc_format import (
    ArchiveError,
    FrameReader,
    compute_digest,
    format_record,
    parse_record,
    write_frames,
)
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.sources.scratch import materialize
from starwright.sources.storage import Folder

RECORD_SCHEMA = "archive string, offset long, fields map<string, string>, payload binary, error string"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")


def write_archives(
    pages: DataFrame, output_dir: str, *, date: datetime | None = None
) -> int:
    """Write one WARC record per row to ``output_dir`` and return the record count.

    ``output_dir`` must be a new or empty directory on shared storage. The payload is the UTF-8
    encoded ``html``, or empty if that is null. Among pages with identical payloads, the one with
    the lowest ``page_id`` is written as a response record and the rest as revisit records. The
    fields ``Page-ID``, ``Payload-Length`` and ``Refers-To-Page-ID`` are added to the standard ones.

    Duplicate rows produce duplicate records, null ids sort last, and a null ``url`` is written as
    ``about:blank``. Other columns are ignored. Empty input produces a directory with no archives.

    Each task writes one archive named by partition id, so a retry overwrites its earlier output.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.exists() and target.names_in("."):
        raise FileExistsError(f"{output_dir} is not empty")
    path = target.path
    timestamp = f"{(date or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    payload_counts = hashed_pages.groupBy("sha256").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = materialize(payload_counts.where("n > 1").drop("n"))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    output_pages = lookup(hashed_pages, duplicates, ["sha256"]).select(
        "page_id", "url", refers_to, "payload"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(*page, timestamp)
            for batch in batches
            for chunk in slice_batch_by_bytes(batch, SLICE_BYTES)
            for page in zip(*(column.to_pylist() for column in chunk.columns))
        )
        if (first_record := next(records, None)) is not None:
            with whole_file(
                path, f"part-{TaskContext.get().partitionId():06d}.warc.zst"
            ) as stream:
                count = write_frames(stream, chain([first_record], records))
            yield pa.record_batch({"records": [count]})

    record_count = (
        output_pages.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    target.publish_text("_SUCCESS", "")
    return record_count or 0


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 2**30,
    max_fetch_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``path``, returning one ``RECORD_SCHEMA`` row per record.

    Corrupt data fails the job unless ``strict`` is false. In that case a malformed record yields a
    row with ``error`` set. A corrupt frame does too, and the rest of its archive is skipped. Spark
    loads archives of up to ``max_fetch_bytes`` from any storage backend; larger ones are streamed
    through Arrow to keep memory bounded.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                with (
                    io.BytesIO(content.as_py())
                    if content.is_valid
                    else open_file(archive_path)
                ) as stream:
                    yield from _to_record_batches(
                        _read_archive_rows(
                            archive_path, stream, strict, max_record_bytes
                        ),
                        schema,
                    )

    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(path)
    small_files = files.where(F.col("length") <= max_fetch_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_fetch_bytes).select("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit record in the output of ``read_archives``.

    The payload comes from a record in any archive with the same ``WARC-Payload-Digest``, or is null
    if there is no match. Truncated records are never used as a source. No rows are dropped or
    duplicated, columns outside ``RECORD_SCHEMA`` are dropped, and empty input returns no rows. The
    archives are decoded once, and revisits of a heavily duplicated payload are spread across tasks
    to avoid skew.
    """
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    fields = F.col("fields")
    materialized = materialize(
        records.select(
            *columns,
            fields["warc-payload-digest"].alias("digest"),
            fields["warc-type"].eqNullSafe("revisit").alias("is_revisit"),
        )
    )
    revisits = materialized.where("is_revisit").drop("payload")
    non_revisits = materialized.where("NOT is_revisit")
    untruncated = non_revisits.where(fields["warc-truncated"].isNull()).select(
        "digest", "payload"
    )
    referenced = lookup(
        untruncated,
        with_size_estimate(revisits.select("digest").distinct()),
        ["digest"],
        "left_semi",
    )
    payloads = materialize(referenced.dropDuplicates(["digest"]))
    return non_revisits.unionByName(lookup(revisits, payloads, ["digest"])).select(
        *columns
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    refers_to: int | None,
    payload: bytes,
    date: str,
) -> bytes:
    digest = compute_digest(payload)
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URI_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>" if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return format_record(fields, http_header if is_revisit else http_header + payload)


def _read_archive_rows(
    archive_path: str, stream: BinaryIO, strict: bool, max_record_bytes: int
) -> Iterator[tuple]:
    frames = FrameReader(stream, max_record_bytes)

    def handle_error(error: ArchiveError) -> tuple:
        if strict:
            raise ArchiveError(
                f"{archive_path} at byte {frames.offset}: {error}"
            ) from error
        return archive_path, frames.offset, None, None, str(error)

    try:
        for content in frames:
            try:
                yield archive_path, frames.offset, *parse_record(content), None
            except ArchiveError as error:
                if strict:
                    raise
                yield handle_error(error)
    except ArchiveError as error:
        yield handle_error(error)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 1024 + len(row[3] or b"")
        if buffer_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
