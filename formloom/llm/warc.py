"""Spark source and sink for WARC files. Each task streams one file at a time."""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formloom.llm import shard_files
from formloom.llm.corpus import prepare_pages
from formloom.llm.warc_records import (
    Record,
    compress_record,
    labelled_digest,
    read_records,
)
from formloom.llm.workers import MEGABYTE, Batches, map_batches
from formloom.sources.scratch import as_lookup, scratch_table

# Standard WARC profile for a revisit record whose payload matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 8 * MEGABYTE
_BATCH_ROWS = 4096


class _WarcWriter:
    """Writes one partition of pages to WARC files."""

    def __init__(
        self, folder: str, captured: datetime, file_bytes: int, level: int
    ) -> None:
        self._folder = folder
        self._file_bytes = file_bytes
        self._level = level
        self._date = captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _record_id(self, key: int | str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self._folder}#{key}').urn}>"

    def _headers(
        self, record_type: str, key: int | str, content_type: str
    ) -> dict[str, object]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self._date,
            "Content-Type": content_type,
        }

    def _file_record(self, filename: str) -> bytes:
        headers = self._headers("warcinfo", filename, "application/warc-fields")
        metadata = b"software: formloom\r\nformat: WARC File Format 1.1\r\n"
        return compress_record(
            {**headers, "WARC-Filename": filename}, metadata, self._level
        )

    def _page_record(
        self, page_id: int, url: str | None, payload: bytes, original: int | None
    ) -> bytes:
        record_type = "response" if original is None else "revisit"
        headers = self._headers(
            record_type, page_id, "application/http; msgtype=response"
        ) | {
            "WARC-Target-URI": quote(
                url or f"urn:page:{page_id}", safe=string.punctuation
            ),
            "WARC-Payload-Digest": labelled_digest(payload),
            "Page-ID": page_id,
        }
        http_header = _HTTP_HEAD % len(payload)
        if original is None:
            return compress_record(headers, http_header + payload, self._level)
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._record_id(original),
        }
        return compress_record(headers, http_header, self._level)

    def write(self, batches: Batches) -> Batches:
        records = (
            self._page_record(**page) for batch in batches for page in batch.to_pylist()
        )
        for shard_index, first_record in enumerate(records):
            filename, stream = shard_files.create_shard(
                self._folder, shard_index, ".warc.gz"
            )
            with stream:
                n_pages, n_bytes = 1, stream.write(
                    self._file_record(filename) + first_record
                )
                while n_bytes < self._file_bytes and (record := next(records, None)):
                    n_pages, n_bytes = n_pages + 1, n_bytes + stream.write(record)
            yield pa.record_batch(
                {"name": [filename], "n_pages": [n_pages], "n_bytes": [n_bytes]}
            )


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its ``original``, the lowest page id with the same payload."""
    eligible = pages.where(F.octet_length("payload") >= min_bytes)
    hashes = scratch_table(
        eligible.selectExpr("page_id", "unhex(sha2(payload, 256)) AS hash")
    )
    duplicate_hashes = (
        hashes.groupBy("hash")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = hashes.join(as_lookup(duplicate_hashes), "hash")
    return duplicates.where("page_id != original").select("page_id", "original")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    file_bytes: int = 256 * MEGABYTE,
    level: int = 4,
) -> DataFrame:
    """Write pages as WARC files to a new or empty ``folder`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the rest become revisit records that refer to it. Only hashes are grouped
    to find duplicates. The page id is stored in the ``Page-ID`` extension field.

    Null html is written as an empty payload. A missing url defaults to ``urn:page:<id>``, and
    characters not allowed in a header are percent-encoded. Rows with a null id are dropped, the
    rest are deduplicated by id, and extra columns are ignored. Empty input produces no files.
    """
    folder = shard_files.create_output_folder(pages.sparkSession, folder)
    pages = prepare_pages(pages).selectExpr("page_id", "url", "binary(html) AS payload")
    joined = pages.join(
        as_lookup(_find_duplicate_payloads(pages, min_revisit_bytes)), "page_id", "left"
    )
    writer = _WarcWriter(folder, captured or datetime.now(UTC), file_bytes, level)
    files = map_batches(joined, writer.write, "name string, n_pages long, n_bytes long")
    return shard_files.commit_manifest(files, folder)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc.gz`` file in an externally written folder."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def _record_to_row(path: str, record: Record, payloads: bool) -> dict[str, object]:
    get_header = record.headers.get
    return {
        "path": path,
        "offset": record.offset,
        "length": record.length,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": get_header("page-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": len(record.payload),
        "payload": record.payload if payloads else None,
        "error": record.error,
    }


def _read_file(
    path: str, payloads: bool, strict: bool
) -> Iterator[list[dict[str, object]]]:
    rows, n_bytes = [], 0
    with shard_files.open_shard(path) as stream:
        for record in read_records(stream):
            if strict and record.error:
                raise ValueError(f"{record.error} at byte {record.offset} of {path}")
            rows.append(_record_to_row(path, record, payloads))
            n_bytes += len(record.payload)
            if n_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield rows
                rows, n_bytes = [], 0
    yield rows


def _read_files(batches: Batches, payloads: bool, strict: bool) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for rows in _read_file(path, payloads, strict):
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def read_warc(
    files: DataFrame, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the WARC files in the ``path`` column of ``files``, returning one row per record.

    Every record is decompressed, parsed and validated, even when ``payloads`` is false. A corrupt
    record fails the job in ``strict`` mode and otherwise yields a row with ``error`` set.
    ``offset`` and ``length`` locate the record's gzip member. Null and duplicate paths are dropped.
    """
    paths = shard_files.repartition_by_file(files.select("path").dropna().distinct())
    read_partition = partial(_read_files, payloads=payloads, strict=strict)
    records = map_batches(
        paths, read_partition, from_arrow_schema(_RECORDS_SCHEMA).toDDL()
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits without payloads, joining each revisit to its response.

    The join keys are the referenced record id and the payload digest. A revisit gets the response's
    page id in ``refers_to`` and its size in ``payload_bytes``. Both are null if nothing matches.
    """
    index = scratch_table(
        records.where("record_type IN ('response', 'revisit')").drop("payload")
    )
    responses = index.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record",
        "payload_digest",
        "page_id AS refers_to",
        "payload_bytes",
    )
    revisits = index.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(targets, ["refers_to_record", "payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
