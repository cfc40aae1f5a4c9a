"""Write pages to WARC archives, deduplicating identical payloads, and read archives back.

Tasks stream the files through Arrow file systems (local or mounted, HDFS, S3, GCS, Azure), so memory
usage depends on record size rather than archive size.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, struct, unhex

from kerbside.llm.batches import CHUNK_BYTES, batch_maker
from kerbside.llm.warc_format import (
    Record,
    WarcError,
    parse_digest,
    labelled_digest,
    encode_member,
    records,
)
from kerbside.operators.joins import broadcast_if_small
from kerbside.scratch import materialise_as_parquet
from kerbside.sources.folders import SUCCESS_MARKER, Folder

_ARCHIVES_SCHEMA = "path string, length bigint"
_RECORDS_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, date string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary, path string, offset bigint, length bigint"""
_BYTES_PER_TASK = 128 * 2**20
# Standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per page into a new ``folder``, and return each archive's ``path`` and ``length``.

    The payload is the UTF-8 encoded ``html``, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` gets a response record
    and the others get revisit records. Null IDs sort lowest, and rows tied for the largest ID all get
    responses. Spaces and control characters in ``url`` are percent-encoded, and a missing URL becomes
    ``about:invalid``. Payloads are never truncated, duplicate rows each get a record, and other columns
    are ignored. Empty input produces no archives.

    Each task writes one archive to a hidden temporary file and renames it on completion, so a retried
    task only replaces its own file. ``_SUCCESS`` is written last.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.matches("*"):
        raise FileExistsError(f"{folder} is not empty.")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    pages_to_write = payloads.join(
        broadcast_if_small(duplicates.drop("copies")), "content", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(original.page_id <=> page_id, NULL, original) AS original",
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write,
        output_folder.uri(),
        partial(_encode_page_record, date, compression_level),
        batch_maker(_ARCHIVES_SCHEMA),
    )
    archives = materialise_as_parquet(
        pages_to_write.mapInArrow(write_partition, _ARCHIVES_SCHEMA), "archives"
    )
    output_folder.mark(SUCCESS_MARKER)
    return archives


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of each ``.warc.gz`` file under ``folder``."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS path", "length")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return one row per WARC record, given each archive's ``path`` (a URI) and ``length`` in bytes.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for revisit
    records, whose own ``payload`` is empty. ``page_id`` and ``refers_to`` are null in third-party archives.
    ``path``, ``offset`` and ``length`` locate the record. Digests are verified even when
    ``with_payload`` is false; a corrupt record fails the job with its path and offset.
    """
    spark = archives.sparkSession
    num_files, total_bytes = archives.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    num_partitions = min(
        num_files,
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK),
    )
    paths = archives.select("path").repartition(max(num_partitions, 1))
    parsed_records = paths.mapInArrow(
        partial(_read, with_payload, batch_maker(_RECORDS_SCHEMA)), _RECORDS_SCHEMA
    )
    return parsed_records if with_payload else parsed_records.drop("payload")


def _write(
    folder: str,
    compress: Callable[..., bytes],
    make: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, directory = FileSystem.from_uri(folder)
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():06d}.warc.gz"
    temp_path = posixpath.join(directory, f"_{filename}.{task_context.taskAttemptId()}")
    fs.create_dir(directory)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as archive:
        bytes_written = sum(
            archive.write(compress(**page)) for page in chain([first_page], pages)
        )
    fs.move(temp_path, posixpath.join(directory, filename))
    yield make(path=[posixpath.join(folder, filename)], length=[bytes_written])


def _encode_page_record(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
):
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return encode_member(
        headers, _HTTP_HEAD % len(payload) + (b"" if original else payload), level
    )


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id} {url}').urn}>"


def _target(url: str | None) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or "about:invalid"
    )


def _read(
    with_payload: bool, make: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_records(path):
            rows.append(
                _record_to_row(record)
                | {"path": path, "payload": record.payload if with_payload else None}
            )
            batch_bytes += record.length + len(record.payload)
            if batch_bytes >= 16 * CHUNK_BYTES:
                yield make(
                    **{column: [row[column] for row in rows] for column in rows[0]}
                )
                rows, batch_bytes = [], 0
    if rows:
        yield make(**{column: [row[column] for row in rows] for column in rows[0]})


def _read_records(uri: str) -> Iterator[Record]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(
        path, compression=None, buffer_size=16 * CHUNK_BYTES
    ) as archive:
        try:
            yield from records(archive.read)
        except WarcError as error:
            raise WarcError(f"{uri}: {error}") from error


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    if headers.get("warc-type") == "revisit":
        digest_header = headers.get("warc-payload-digest", "")
        payload_size = _parse_int(record.http_headers.get("content-length"))
        digest = (
            parse_digest(digest_header)[1].hex()
            if digest_header.lower().startswith("sha1:")
            else None
        )
    else:
        payload_size = len(record.payload)
        digest = hashlib.sha1(record.payload).hexdigest()
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": payload_size,
        "payload_digest": digest,
        "offset": record.offset,
        "length": record.length,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
