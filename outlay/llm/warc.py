"""Write pages to Zstandard-compressed WARC archives and read the archives into a DataFrame.

Tasks stream archives through ``pyarrow.fs`` one record at a time, so the folder must be accessible to all executors:
a shared mount, HDFS or an object store. Each archive is written to a temporary file and renamed on completion, and a
retried task overwrites its own archive.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, nullif, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.llm.blocks import iter_text_blocks
from outlay.llm.rows import text_or_empty
from outlay.llm.warc_format import (
    ArchiveError,
    FrameReader,
    format_record,
    parse_record,
    format_sha1_digest,
    write_archive,
)
from outlay.operators.joins import skew_safe_lookup
from outlay.sources import files
from outlay.sources.workspace import materialize

SUFFIX = ".warc.zst"
# Custom header fields for the page ID and, on a duplicate, the ID of the original page.
PAGE_ID = "warc-page-id"
REFERS_TO_PAGE_ID = "warc-refers-to-page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for ``pyarrow.fs``, which does not recognize the s3a and s3n schemes."""
    return re.sub(r"\As3[an]://", "s3://", uri)


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if the payload duplicates that of the page with ID ``original``."""
    digest = format_sha1_digest(payload)
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Page-ID": original,
    }
    return format_record(fields | revisit_fields, http_header)


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a record ID, deterministic for a non-null ``page_id`` so revisits can reference other tasks' responses."""
    record_uuid = (
        uuid.uuid4()
        if page_id is None
        else uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {digest} {date}")
    )
    return f"<{record_uuid.urn}>"


def _with_original_page_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (page_id, url, payload, original), where a duplicate's ``original`` is the lowest ID with its payload."""
    payload = text_or_empty("html").cast("binary")
    content_hash = when(
        length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256))
    ).alias("content")
    page_columns = col("page_id").cast("bigint"), col("url").cast("string")
    hashed_df = pages.select(*page_columns, payload.alias("payload"), content_hash)
    hash_stats = hashed_df.groupBy("content").agg(
        F.min("page_id").alias("first"), count("content").alias("copies")
    )
    joined_df = skew_safe_lookup(
        hashed_df, hash_stats.where("copies > 1").drop("copies"), ["content"]
    )
    return joined_df.select(
        "page_id", "url", "payload", nullif("first", "page_id").alias("original")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per row to a new or empty folder and return (path, records) for each archive.

    Each non-empty partition becomes one archive. The payload is the UTF-8 encoded HTML, or empty if null. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: rows with the lowest ID (nulls last) become response records and
    the rest become revisit records. URLs are percent-encoded, and a missing URL defaults to ``about:blank``.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.create_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            block.to_pylist() for block in iter_text_blocks(batches, "payload")
        )
        records = (_build_page_record(**row, date=date) for row in rows)
        if (first_record := next(records, None)) is None:
            return
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():06d}{SUFFIX}"
        file_system, folder_path = FileSystem.from_uri(to_arrow_uri(folder_uri))
        temp_path = f"{folder_path}/_{file_name}.{task_context.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as sink:
            record_count = write_archive(sink, chain([first_record], records), level)
        file_system.move(temp_path, f"{folder_path}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{folder_uri}/{file_name}"], "records": [record_count]}
        )

    manifest = materialize(
        _with_original_page_ids(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, records long"
        )
    )
    files.touch(spark, files.join(folder, files.SUCCESS_MARKER))
    return manifest.rows


def _read_archive_rows(uri: str) -> Iterator[dict]:
    """Yield one row per record. An invalid record yields an error row; a corrupt frame also stops the read."""
    file_system, file_path = FileSystem.from_uri(to_arrow_uri(uri))
    with file_system.open_input_stream(
        file_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as source:
        reader = FrameReader(source)
        try:
            for offset, frame in reader:
                try:
                    record = parse_record(frame)
                except ArchiveError as error:
                    yield {"path": uri, "offset": offset, "error": str(error)}
                    continue
                record_type, target_uri = record.fields["warc-type"], record.fields.get(
                    "warc-target-uri"
                )
                yield {
                    "path": uri,
                    "offset": offset,
                    "record_type": record_type,
                    "target_uri": target_uri,
                    **record._asdict(),
                }
        except ArchiveError as error:
            yield {"path": uri, "offset": reader.offset, "error": str(error)}


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read WARC records as (path, offset, record_type, target_uri, fields, http_fields, payload, error).

    ``path`` is an archive, a folder or a glob; each archive is read by one task. Field names are lowercased. An invalid
    record fails the job, or becomes a row with ``error`` set if ``strict`` is false.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = chain.from_iterable(batch["uri"].to_pylist() for batch in batches)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(_read_archive_rows, uris)):
            if strict and "error" in row:
                raise ArchiveError("{path}, offset {offset}: {error}".format(**row))
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes + len(row.get("payload", b"")) + 1024
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return archives.select(col("_metadata.file_path").alias("uri")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
