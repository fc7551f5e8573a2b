"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 14
_MAX_HEAD_BYTES = 1 << 26
_LENGTH = re.compile(r"[0-9]{1,20}")
_DIGESTS = ("sha1", "sha256", "sha512", "md5")


class Record(NamedTuple):
    """A parsed gzip member at ``offset``. Header names are lowercase; ``error`` is set if corrupt."""

    offset: int
    length: int
    headers: Mapping[str, str]
    payload: bytes
    error: str | None


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def _seek_member(stream: BinaryIO, start: int) -> int:
    """Seek to the next gzip magic number at or after ``start``, or to EOF if there is none."""
    while True:
        stream.seek(start)
        data = stream.read(_READ_BYTES)
        if (magic_offset := data.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(start + magic_offset)
        if len(data) < _READ_BYTES:
            return start + len(data)
        start += len(data) - len(_GZIP_MAGIC) + 1


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class _RecordBuffer:
    """Buffers a gzip member's decompressed bytes, stopping once Content-Length is exceeded."""

    def __init__(self) -> None:
        self.headers: dict[str, str] | None = None
        self._held = bytearray()
        self._expected = _MAX_HEAD_BYTES

    def feed(self, data: bytes) -> None:
        if len(self._held) > self._expected:
            return
        search_start = max(0, len(self._held) - len(_BLANK_LINE))
        self._held += data
        in_header = self.headers is None and self._held.startswith(b"WARC/1.")
        if (
            in_header
            and (header_end := self._held.find(_BLANK_LINE, search_start)) >= 0
        ):
            self.headers = _parse_header_fields(self._held[:header_end])
            del self._held[: header_end + len(_BLANK_LINE)]
            length_match = _LENGTH.fullmatch(self.headers.get("content-length", ""))
            self._expected = (
                int(length_match[0]) + len(_BLANK_LINE) if length_match else -1
            )

    def block(self) -> bytes | None:
        """Return the content block, or None if its length or terminator is invalid."""
        if len(self._held) != self._expected or not self._held.endswith(_BLANK_LINE):
            return None
        return memoryview(self._held)[: -len(_BLANK_LINE)].tobytes()


def _iter_gzip_members(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, _RecordBuffer | None]]:
    """Yield each gzip member's offset, compressed length and buffer (None if it is corrupt)."""
    offset, data = stream.tell(), b""
    while data := data or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        buffer = _RecordBuffer()
        end = offset
        with suppress(zlib.error):
            while data:
                buffer.feed(decompressor.decompress(data))
                end += len(data) - len(decompressor.unused_data)
                data = b"" if decompressor.eof else stream.read(_READ_BYTES)
        if decompressor.eof:
            data = decompressor.unused_data
        else:
            buffer = None
            data = b""
            end = _seek_member(stream, offset + 1)
        yield offset, end - offset, buffer
        offset = end


def _is_digest_mismatch(expected_digest: str | None, content: bytes) -> bool:
    """Return True if ``content`` fails a base32 or hex digest check. Unknown algorithms pass."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGESTS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return value.rstrip("=") not in encoded_digests


def _parse_frame(
    buffer: _RecordBuffer | None,
) -> tuple[dict[str, str], bytes, str | None]:
    if buffer is None:
        return {}, b"", "broken_gzip"
    if (headers := buffer.headers) is None:
        return {}, b"", "not_warc"
    payload = block = buffer.block()
    if block is None:
        return headers, b"", "wrong_length"
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if _is_digest_mismatch(headers.get("warc-block-digest"), block):
        return headers, payload, "wrong_block_digest"
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if has_full_payload and _is_digest_mismatch(
        headers.get("warc-payload-digest"), payload
    ):
        return headers, payload, "wrong_payload_digest"
    return headers, payload, None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the stream's current position, holding one in memory at a time.

    Blocks are delimited by Content-Length regardless of their contents, and block and payload
    digests are verified. A member that decompresses past its declared length, such as an archive
    gzipped as a single member, is reported as an error without being fully buffered. After a
    corrupt member, reading resumes at the next one.
    """
    for offset, length, buffer in _iter_gzip_members(stream):
        yield Record(offset, length, *_parse_frame(buffer))
