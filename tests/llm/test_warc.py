"""WARC round-trip tests using synthetic pages and deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark.errors import PythonException

from formloom.llm.warc import find_archives, read_warc, resolve_revisits, write_warc
from formloom.llm.warc_records import compress_record, read_records
from formloom.sources.tables import local_table
from tests.llm.samples import prose
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string, original string"
HTML = {
    9: "<p>é</p>",
    4: "<p>é</p>",
    5: "<p>é</p>",
    2: None,
    3: "",
    6: "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    -1: prose(1, 30_000),
}
URLS = {4: None, 6: "http://a.example/ü b\r\nWARC-Type: revisit"}
PAGES = [
    (key, URLS.get(key, "http://a.example/"), html, "x") for key, html in HTML.items()
]


def record(block, **headers):
    return compress_record({"WARC-Type": "resource", **headers}, block, 6)


def replace_in_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


@pytest.mark.parametrize(
    ("min_bytes", "revisits"), [(0, {5: 4, 9: 4, 3: 2}), (1, {5: 4, 9: 4}), (10, {})]
)
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, min_bytes, revisits
):
    pages_df = local_table(
        spark, [*PAGES, PAGES[0], (None, None, "no id", "x")], SCHEMA
    )
    records_df = read_warc(
        write_warc(pages_df, str(tmp_path / "an archive"), min_bytes)
    )
    payloads = {key: (html or "").encode() for key, html in HTML.items()}
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(
        resolve_revisits(records_df).select(*columns),
        [
            (
                key,
                len(payload),
                "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                "revisit" if key in revisits else "response",
                revisits.get(key),
            )
            for key, payload in payloads.items()
        ],
    )
    assert_same_rows(
        records_df.filter("page_id IS NOT NULL").select("page_id", "payload"),
        [
            (key, b"" if key in revisits else payload)
            for key, payload in payloads.items()
        ],
    )


def test_each_record_is_a_gzip_member_at_its_offset():
    blocks = [b"", random.Random(0).randbytes(100_000), b"\r\n\r\n", b"last"]
    archive = b"".join(map(record, blocks))
    records = list(read_records(io.BytesIO(archive)))
    assert [(rec.payload, rec.error) for rec in records] == [
        (block, None) for block in blocks
    ]
    for rec in records:
        member = gzip.decompress(archive[rec.offset : rec.offset + rec.length])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            rec.payload + b"\r\n\r\n"
        )


@pytest.mark.parametrize(
    ("member", "error"),
    [
        (replace_in_member(record(b"abc"), b"abc", b"abd"), "wrong_block_digest"),
        (replace_in_member(record(b"abc"), b"Length: 3", b"Length: 2"), "wrong_length"),
        (replace_in_member(record(b"abc"), b"Content-Length", b"Size"), "wrong_length"),
        (
            replace_in_member(record(b"abc"), b"Length: 3", b"Length: " + b"9" * 5000),
            "wrong_length",
        ),
        (gzip.compress(gzip.decompress(record(b"abc")) * 2), "wrong_length"),
        (record(b"abc", Note=random.Random(0).randbytes(100_000).hex()), None),
        (
            record(b"abc", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "wrong_payload_digest",
        ),
        (
            record(
                b"",
                **{"WARC-Payload-Digest": f"SHA-256:{hashlib.sha256().hexdigest()}"},
            ),
            None,
        ),
        (replace_in_member(record(b"abc"), b"Length: 3", b"LENGTH:\r\n\t3"), None),
        (gzip.compress(b"something else"), "not_warc"),
        (record(b"abc")[:-8] + bytes(8), "broken_gzip"),
        (record(b"abc")[:40], "broken_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_records_and_continues_reading(member, error):
    records = list(
        read_records(io.BytesIO(record(b"before") + member + record(b"after") + member))
    )
    assert [rec.error for rec in records] == [None, error, None, error]
    assert records[2].payload == b"after"


def test_does_not_buffer_bytes_beyond_content_length():
    archive = io.BytesIO()
    with gzip.GzipFile(fileobj=archive, mode="wb", compresslevel=1) as member:
        member.write(gzip.decompress(record(b"abc")))
        member.writelines(bytes(1 << 20) for _ in range(200))
    archive.write(record(b"after"))
    archive.seek(0)
    tracemalloc.start()
    try:
        errors = [rec.error for rec in read_records(archive)]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert errors == ["wrong_length", None] and peak < 64 << 20


def test_strict_read_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "a crawl.warc.gz").write_bytes(
        record(b"whole") + record(b"cut off")[:-3]
    )
    files = find_archives(spark, str(tmp_path))
    assert_same_rows(
        read_warc(files, strict=False).select("error"), [(None,), ("broken_gzip",)]
    )
    with pytest.raises(PythonException, match="broken_gzip"):
        read_warc(files).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    files = write_warc(local_table(spark, [], SCHEMA), str(tmp_path))
    assert resolve_revisits(read_warc(files)).isEmpty()
