"""Serialize and parse WARC records (ISO 28500), including recovery from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d+\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 22
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record spanning bytes ``start`` to ``stop``, with lowercase field names."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range from ``start`` to ``stop`` with no valid record, and its first validation error."""

    start: int
    stop: int
    problem: str


class _ValidationError(Exception):
    """Raised for an invalid record or gzip member. ``content`` holds any partially decompressed data to recover."""

    def __init__(self, problem: str, content: bytes = b"") -> None:
        super().__init__(problem)
        self.content = content


def sha1_label(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block digest and content length."""
    integrity_fields = {
        "WARC-Block-Digest": sha1_label(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(content: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    return compressor.compress(content) + compressor.flush()


def recover_records(
    archive: bytes, max_member_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a plain or gzipped archive. Together they cover every byte.

    After a validation error, parsing resumes at the next valid gzip member or record. Entries inside a gzip
    member use that member's byte range. A truncated or corrupt member is reported as a corrupt range, but may
    contain many records: those with a verified digest are still yielded, at the member's start offset.
    """
    position, corrupt_range = 0, None
    while position < len(archive):
        try:
            if archive.startswith(_GZIP_MAGIC, position):
                content, stop = _inflate(archive, position, max_member_bytes)
                entries = [
                    entry._replace(start=position, stop=stop)
                    for entry in recover_records(content, 0)
                ]
            else:
                entries = [_parse_record(archive, position)]
                stop = entries[0].stop
        except _ValidationError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, len(archive), str(error)
            )
            for entry in recover_records(error.content, 0):
                if isinstance(entry, Record) and entry.fields.get(
                    "warc-block-digest", ""
                ).startswith(_DIGESTS):
                    yield entry._replace(start=position, stop=position)
            next_match = _RECORD_START.search(archive, position + 1)
            position = next_match.start() if next_match else len(archive)
            continue
        if corrupt_range:
            yield corrupt_range._replace(stop=position)
        yield from entries
        position, corrupt_range = stop, None
    if corrupt_range:
        yield corrupt_range


def _inflate(archive: bytes, position: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``position`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    while not decompressor.eof:
        chunk = archive[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _ValidationError("truncated gzip member", bytes(content))
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _ValidationError("corrupt gzip member", bytes(content)) from error
        if len(content) > max_bytes:
            raise _ValidationError("oversized gzip member")
        position += len(chunk)
    return bytes(content), position - len(decompressor.unused_data)


def _parse_record(archive: bytes, start: int) -> Record:
    version = _VERSION_LINE.match(archive, start)
    if not version:
        raise _ValidationError("no version line")
    header_end = archive.find(BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise _ValidationError("unterminated header")
    fields = _parse_fields(archive[version.end() : header_end].decode(errors="replace"))

    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not archive.startswith(BLANK_LINE, block_end):
        raise _ValidationError("wrong length")
    block = archive[block_start:block_end]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _ValidationError("wrong digest")
    return Record(start, block_end + len(BLANK_LINE), fields, block)


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in _FOLDED_LINE.sub(" ", header).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A duplicate required field indicates a truncated header that runs into the next record.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _ValidationError("malformed header")
        fields[name] = value.strip(" \t")
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _ValidationError("malformed header")
    return fields


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check a block against a Base32 or hex digest. Return True if the digest is missing or its algorithm unknown."""
    algorithm, _, expected = digest_header.lower().rstrip("=").partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
