"""Tests for WARC I/O using archives of synthetic pages, some deliberately corrupted."""

import gzip
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.warc import read_warc, resolve_revisits, write_warc
from lexitally.llm.warc_format import (
    CorruptRange,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.brute_force import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
SIZE_LIMIT_BYTES = 1 << 20
BLOCKS = [generate_text(30, seed).encode() for seed in range(5)]
RECORDS = [
    serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:test:{n}>",
            "WARC-Date": "2024",
        },
        block,
    )
    for n, block in enumerate(BLOCKS)
]


def extract_record_blocks(entries):
    return [entry.block for entry in entries if isinstance(entry, Record)]


@settings(deadline=None, max_examples=300)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=20))
def test_recovers_all_records_outside_corrupt_range(
    compressed, offset_fraction, deleted_length, garbage
):
    parts = [gzip_member(record, 6) for record in RECORDS] if compressed else RECORDS
    offsets = list(accumulate(map(len, parts), initial=0))
    start = int(offset_fraction * offsets[-1])
    archive = (
        b"".join(parts)[:start] + garbage + b"".join(parts)[start + deleted_length :]
    )
    entries = list(recover_records(archive, SIZE_LIMIT_BYTES))
    block_ranges = zip(BLOCKS, pairwise(offsets), strict=True)
    intact_blocks = {
        block
        for block, (low, high) in block_ranges
        if high <= start or low >= start + deleted_length
    }
    assert intact_blocks <= set(extract_record_blocks(entries)) <= set(BLOCKS)
    entries = [entry for entry in entries if entry.start < entry.stop]
    assert [0, *(entry.stop for entry in entries)] == [
        *(entry.start for entry in entries),
        len(archive),
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk WARC/1.1\r\nnot a header", "no version line"),
        (RECORDS[1][:40], "malformed header"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 9"), "wrong length"),
        (RECORDS[1].replace(BLOCKS[1], BLOCKS[1].swapcase()), "wrong digest"),
        (gzip_member(RECORDS[1], 6)[:-8] + bytes(8), "corrupt gzip member"),
        (gzip_member(bytes(2 * SIZE_LIMIT_BYTES), 6), "oversized gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_offsets_and_reason(damaged, problem):
    entries = list(recover_records(RECORDS[0] + damaged + RECORDS[2], SIZE_LIMIT_BYTES))
    assert extract_record_blocks(entries) == [BLOCKS[0], BLOCKS[2]]
    assert entries[1] == CorruptRange(
        len(RECORDS[0]), len(RECORDS[0] + damaged), problem
    )


def test_single_member_archive_recovers_records_before_truncation():
    archive = gzip.compress(b"".join(RECORDS))
    assert extract_record_blocks(recover_records(archive, SIZE_LIMIT_BYTES)) == BLOCKS
    entries = list(recover_records(archive[:-30], SIZE_LIMIT_BYTES))
    assert extract_record_blocks(entries) == BLOCKS[:-1] and entries[
        -1
    ] == CorruptRange(0, len(archive) - 30, "truncated gzip member")


def test_single_member_archive_recovers_records_around_corrupt_byte():
    blocks = [generate_text(2000, seed).encode() for seed in range(20)]
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2024",
    }
    original = b"".join(serialize_record(headers, block) for block in blocks)
    corrupted = original.replace(blocks[3], b"#" + blocks[3][1:])
    archive = gzip_member(corrupted, 6)[:-8] + gzip_member(original, 6)[-8:]
    entries = list(recover_records(archive, SIZE_LIMIT_BYTES))
    assert extract_record_blocks(entries)[:10] == blocks[:3] + blocks[4:11] and set(
        extract_record_blocks(entries)
    ) < set(blocks)
    assert entries[-1] == CorruptRange(0, len(archive), "corrupt gzip member")


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_preserves_pages(spark, documents, tmp_path, gzip_level):
    large_html, small_html = "é" * 500, "x" * 999
    edge_cases = [*EDGE_CASE_TEXTS, RECORDS[0].decode(), "\r\n\r\n", "y" * (17 << 20)]
    pages = [
        (1, "a b\r\n", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "", large_html),
    ]
    pages += [
        (page_id, "é", html)
        for page_id, html in enumerate([small_html, small_html, *edge_cases], 10)
    ]
    write_warc(
        documents(pages, PAGE_SCHEMA),
        str(tmp_path / "out"),
        archive_bytes=1500,
        gzip_level=gzip_level,
    )
    records_df, corrupt_ranges_df = read_warc(spark, str(tmp_path / "out"))
    assert corrupt_ranges_df.isEmpty()
    resolved_df = resolve_revisits(records_df)
    assert rows(
        resolved_df.selectExpr(
            "page_id", "url", "record_type", "refers_to", "string(payload)"
        )
    ) == [
        (None, "", "revisit", 3, large_html),
        (1, "a%20b%0D%0A", "revisit", 3, large_html),
        *[(3, None, "response", None, large_html)] * 2,
        *[
            (page_id, url, "response", None, html or "")
            for page_id, url, html in pages[4:]
        ],
    ]


def test_reports_corrupt_response_and_keeps_its_revisit(spark, table, tmp_path):
    pages_df = table(
        PAGE_SCHEMA, [(1, "u", "same" * 300), (2, "u", "same" * 300), (3, "u", "other")]
    )
    write_warc(pages_df, str(tmp_path / "out"))
    archive = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    (tmp_path / "damaged.warc").write_bytes(
        archive.replace(b"samesame", b"samelame", 1)
    )
    records_df, corrupt_ranges_df = read_warc(spark, str(tmp_path / "damaged.warc"))
    assert rows(
        resolve_revisits(records_df).selectExpr("page_id", "string(payload)")
    ) == [(1, None), (3, "other")]
    (corrupt_range,) = corrupt_ranges_df.collect()
    assert (
        corrupt_range.problem == "wrong digest"
        and b"Page-ID: 2" in archive[corrupt_range.start : corrupt_range.stop]
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))
