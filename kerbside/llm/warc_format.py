"""Encode and parse WARC 1.1 (ISO 28500) records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_INFLATE_BYTES = 1024 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024


class WarcError(ValueError):
    """Raised when an archive is truncated, corrupt, or not stored as one gzip member per record."""


class Record(NamedTuple):
    """A parsed WARC record. ``offset`` and ``length`` locate its gzip member. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse a digest header into its algorithm and value. Crawlers use either base32 or base16."""
    algorithm, _, value = digest_header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def encode_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(_BLANK_LINE.join([header_text.encode(), block, b""]))
        + compressor.flush()
    )


def records(read: Callable[[int], bytes]) -> Iterator[Record]:
    """Stream an archive's verified records one at a time. ``read`` returns the next chunk of bytes."""
    reader = _GzipMemberReader(read)
    while reader.advance():
        offset = reader.position
        try:
            headers, block = _parse_member(reader)
            http_headers, payload = _verified(headers, block)
        except (ValueError, zlib.error) as error:
            raise WarcError(
                f"The record at byte {offset} is unreadable: {error}"
            ) from error
        yield Record(offset, reader.position - offset, headers, http_headers, payload)


class _GzipMemberReader:
    """Decompresses the gzip members of a stream in chunks of bounded size."""

    def __init__(self, read: Callable[[int], bytes]):
        self._read = read
        self._unused = b""
        self._inflater = None
        self.position = 0

    def advance(self) -> bool:
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._unused = self._unused or self._read(_READ_BYTES)
        return bool(self._unused)

    def inflate(self) -> bytes:
        """Decompress the member's next chunk. Return empty bytes once it has ended with a valid checksum."""
        inflater = self._inflater
        while not inflater.eof:
            compressed = self._unused or self._read(_READ_BYTES)
            data = inflater.decompress(compressed, _INFLATE_BYTES)
            self._unused = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self.position += len(compressed) - len(self._unused)
            if data:
                return data
            if not compressed:
                raise ValueError("the archive is cut off")
        return b""


def _parse_member(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Parse a member's headers and block. Only Content-Length delimits the block, so it may contain any bytes."""
    buffer = bytearray()
    while (header_end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) > _MAX_HEADER_BYTES or not (chunk := reader.inflate()):
            raise ValueError("its headers do not end")
        buffer += chunk
    headers = _fields(buffer[:header_end])
    if (
        not buffer.startswith(b"WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError("it lacks the version line or Content-Length")
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    while len(buffer) <= block_end + len(_BLANK_LINE) and (chunk := reader.inflate()):
        buffer += chunk
    if buffer[block_end:] != _BLANK_LINE:
        raise ValueError("its gzip member does not end where Content-Length says")
    return headers, bytes(memoryview(buffer)[block_start:block_end])


def _verified(headers: dict[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    data_to_verify = {"warc-block-digest": block}
    # Revisit and segmented records carry the digest of a full payload that they do not contain.
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        data_to_verify["warc-payload-digest"] = payload
    for name in data_to_verify.keys() & headers.keys():
        algorithm, expected_digest = parse_digest(headers[name])
        if hashlib.new(algorithm, data_to_verify[name]).digest() != expected_digest:
            raise ValueError(f"its {name} does not match")
    return _fields(raw_http_headers), payload


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }
