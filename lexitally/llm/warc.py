"""Write web pages to WARC archives, and read archives with recovery from corruption."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from lexitally.llm.frames import settle
from lexitally.llm.warc_format import (
    BLANK_LINE,
    CorruptRange,
    gzip_member,
    serialize_record,
    recover_records,
    sha1_label,
)
from lexitally.plans.joins import lookup_join
from lexitally.plans.scratch import release
from lexitally.sources.filesystem import Location, require_new_path
from lexitally.sources.tables import repartition_if_needed

# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_PAGE_FIELD = "Page-ID"

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "problem": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20


class WarcReadResult(NamedTuple):
    """Parsed records and corrupt byte ranges, each with its source ``archive`` and ``start``/``stop`` offsets.

    ``records`` also has ``record_id, record_type, page_id, url, refers_to_record``, all header ``fields`` keyed by
    lowercase name, and the ``payload``. ``gaps`` is the quarantine log, with the failure reason in ``problem``.
    """

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new directory of archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response
    record and the others become revisit records. A null ``html`` is written as an empty payload, and a null ID
    or URL is omitted from the header. Duplicate rows are all written. A new archive starts once the current one
    reaches ``archive_bytes``. Each record is a separate gzip member unless ``gzip_level`` is ``None``.
    """
    spark = pages.sparkSession
    require_new_path(spark, path)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed = pages.select(col("page_id").cast("long"), "url", payload).withColumn(
        "sha1", unhex(F.sha1("payload"))
    )
    is_large = length("payload") >= min_revisit_bytes
    original = F.max(when(is_large, struct("page_id", "url"))).alias("original")
    duplicates = settle(
        hashed.groupBy("sha1")
        .agg(original, count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    with_originals = lookup_join(
        repartition_if_needed(hashed),
        duplicates,
        ["sha1"],
        "pages",
        keep_unmatched=True,
    )

    # Use Spark's text sink because it commits files safely on any file system. Each archive is written as one
    # row, with the trailing bytes common to all archives as the line separator.
    ending, extension = (
        (BLANK_LINE, ".warc") if gzip_level is None else (b"\0", ".warc.gz")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = with_originals.mapInArrow(
        partial(_build_archive_batches, date, gzip_level, archive_bytes, ending),
        "content binary",
    )
    writer = archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=ending.decode())
    release(duplicates)

    output_dir = Location(spark, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_onto(
                output_dir / (name.removesuffix(".txt") + extension)
            )


def read_warc(
    spark: SparkSession, paths: str | list[str], max_member_bytes: int = 1 << 30
) -> WarcReadResult:
    """Read plain or gzipped archives from files, directories or globs, recovering every intact record.

    Records are validated on their version line, header syntax, content length and block digest, and gzip
    members on their checksum. Invalid byte ranges are reported in ``gaps`` and never raise. Each task holds one
    archive in memory at a time, which Spark limits to 2 GB.
    """
    archives = spark.read.format("binaryFile").load(paths).select("path", "content")
    entries = settle(
        archives.mapInArrow(
            partial(_parse_archive_batches, max_member_bytes),
            from_arrow_schema(_ENTRY_SCHEMA),
        )
    )
    location_cols = ["archive", "start", "stop"]
    fields = col("fields")
    is_valid = col("problem").isNull()
    records = entries.where(is_valid).select(
        *location_cols,
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        fields[_PAGE_FIELD.lower()].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-refers-to"].alias("refers_to_record"),
        "fields",
        "payload",
    )
    return WarcReadResult(
        records, entries.where(~is_valid).select(*location_cols, "problem")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit record to its response to fill in ``payload`` and the original page ID, ``refers_to``.

    Both are null if the response is missing. Adaptive query execution handles skew from very common payloads.
    """
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    revisit_counts = settle(
        revisits.groupBy("refers_to_record").agg(count("*").alias("revisits"))
    )
    candidates = non_revisits.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload"
    )
    originals = lookup_join(
        candidates, revisit_counts, ["refers_to_record"], "revisits"
    ).drop("revisits")
    resolved = revisits.join(
        settle(originals.dropDuplicates(["refers_to_record"])),
        "refers_to_record",
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _build_archive_batches(
    date: str,
    gzip_level: int | None,
    archive_bytes: int,
    ending: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    members = (
        records
        if gzip_level is None
        else (gzip_member(record, gzip_level) for record in records)
    )
    for group in _batch_by_size(
        ((member, len(member)) for member in members), archive_bytes
    ):
        if not group[-1].endswith(ending):
            # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
            # After a larger member, append an empty one so the archive still ends with a zero byte.
            group.append(gzip_member(b"", gzip_level))
        yield pa.record_batch({"content": [b"".join(group).removesuffix(ending)]})


def _serialize_page(page: dict[str, Any], date: str) -> bytes:
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": sha1_label(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
        _PAGE_FIELD: page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["sha1"]),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return serialize_record(
        fields,
        _HTTP_HEADER % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _record_id(page: dict[str, Any], sha1: bytes) -> str:
    """Return a deterministic record ID, so a revisit can reference a record in another task's archive."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], sha1.hex()))).urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)


def _parse_archive_batches(
    max_member_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[tuple[dict[str, Any], int]]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for entry in recover_records(content.as_py(), max_member_bytes):
                    payload = b"" if isinstance(entry, CorruptRange) else entry.payload
                    yield {"archive": path, "payload": payload, **entry._asdict()}, len(
                        payload
                    ) + len(path)

    for group in _batch_by_size(iter_entries(), _BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(group, _ENTRY_SCHEMA)


def _batch_by_size(
    sized_items: Iterable[tuple[Any, int]], target_size: int
) -> Iterator[list]:
    """Group items into batches, yielding each once its total size reaches or exceeds ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
