"""Small test tables covering edge cases. All text, names and malformed records are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexitally.sources.csv_files import MANIFEST_HEADER
from lexitally.sources.tables import SCHEMAS, get_table_path

NAN, INFINITY = float("nan"), float("inf")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = ",".join(MANIFEST_HEADER)
MIDNIGHT = datetime(2024, 3, 2, tzinfo=timezone.utc)

CENSUS = """During 2011 the census counted people
2011 census census counted

solitary
people counted during 2010.
"""

EDGE_CASE_LINES = [
    f"{BYTE_ORDER_MARK}preamble before any article",
    None,
    "",
    " \t ",
    '<doc id="1" title="Census">',
    "During 2011, the CENSUS counted people.",
    "In 1950. Proportion rose, 2099 proportion 2100 proportion 0999 proportion 1950.. proportion",
    "well-known ------ .... -abcde --1234 -.... 0042 1990-1995 covid19 1,000,000 192.168.0.1",
    f"abcde abcdef {'a' * 24} {'b' * 25} 123 1234 {'1' * 16} {'1' * 17}",
    f"before -123 between -1234 between -{'1' * 15} between -{'1' * 16} behind",
    "formula_12 schön République \N{KELVIN SIGN}elvin\N{LINE SEPARATOR}second\N{NO-BREAK SPACE}thirdly 📖",
    "<DOC not an opening",
    " <doc nor this",
    "</doc>",
    "solitary",
    "2010 census",
    "2010. census",
    "<doc ",
    "<doc doubled doubled doubled",
]

EDGE_CASE_RECORDS = [
    '1,1,0,3,"Alder, A.",male,20,0,7.25,Northport',
    '1,1,0,3,"Alder, A.",male,20,0,7.25,Northport',
    '2,1,1,1,"Birch, B. ""Bee""",female,38,1,70,Northport',
    '3,1,1,1,"Cedar ""Cee"", C.",female,48.5,1,71.5,',
    '4,1,1,1," Dogwood, D. ",FEMALE ,NaN,1,NaN,"Port, South"',
    '5,1,2,1,"Elm, E.",male,61,0,-3.5,x,extra,fields',
    '6,1,yes,first,"Fir\\, F.",male,unknown,none,free,x',
    '7,1,1,1,"Gum, G.",male, 70,0,1e3,x',
    '8,1,1,1,"Hazel, H.",male,70.,0,.5,x',
    '9,1,"1",1,"",male,"75",0,+5,x',
    "99999999999,99999999999999999999,01,2147483648,Ivy,male,80,-0,Infinity,x",
    '10,1,0,2,"Juniper, J."',
    '11,1,0,2,"Kapok, K. ""Kay"""',
    '12,1,0,2,"Larch, L',
    '13,1,0,2,"Maple, M. ""Em',
    '14,1,0,2,"Nutmeg, N. ""En""",male,90,0,1,"cut off',
    ",,,,,,,,,",
    "#15,1,0,2,Oak,male,91,0,2\N{LINE SEPARATOR},x",
    HEADER,
    "",
    " \t",
    None,
    *[f"{number},2,0,3,Young,male,1,0,1,x" for number in range(20, 36)],
]


def made_up_word(number: int) -> str:
    """Return a valid synthetic word that is unique to the given number."""
    return "word" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:02d}")


def generate_random_lines(num_lines: int, vocab_size: int, seed: int) -> list[str]:
    """Generate lines of up to twelve word or year tokens sampled from a skewed distribution."""
    rng = random.Random(seed)
    tokens = [
        made_up_word(number) if number % 7 != 6 else str(1900 + number)
        for number in range(vocab_size)
    ]
    weights = [1 / (rank + 1) for rank in range(vocab_size)]
    return [
        " ".join(rng.choices(tokens, weights, k=rng.randint(0, 12)))
        for _ in range(num_lines)
    ]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table, keyed by table name."""
    boilerplate = "one of eleven copies: " + " ".join(
        map(made_up_word, range(500, 510))
    )
    files = {
        (1, "AA"): EDGE_CASE_LINES,
        (2, "AA"): [
            "<doc x",
            "thousand together",
            *generate_random_lines(150, 160, seed=1),
        ],
        (3, "AB"): [*["thousand together"] * 999, *[boilerplate] * 11],
        (4, "a b"): ["<doc y", "thousand", *generate_random_lines(150, 160, seed=2)],
        (5, "incoming"): [
            "<doc z",
            " ".join(["echoing"] * 1000),
            *generate_random_lines(20, 160, seed=3),
        ],
        (-6, "silent"): [None, "no big ones"],
        (7, "apart"): ["unshared vocabulary"],
    }
    # Line numbers are sparse, and shard steps are neither consecutive nor ordered by shard name.
    corpus = [
        (file_id, 1 + index * 3001, shard, line)
        for (file_id, shard), lines in files.items()
        for index, line in enumerate(lines)
    ]
    random.Random(0).shuffle(corpus)
    return {
        "shards": [("AB", 5), ("first", 2), ("a b", 40), ("AA", 3), ("silent", 9)],
        "corpus_files": [
            (1, "AA", "a"),
            (2, "AA", "x/b"),
            (4, "a b", "c"),
            (8, "AB", "_index"),
            (9, "first", "d"),
        ],
        "corpus_lines": corpus,
        "raw_files": _generate_raw_files(),
        "documents": [
            (1, "tenfold\r\npairing words\rtenfold pairing\n" * 5, "en"),
            (2, "tenfold pairing 1999 tenfold\n" * 10, None),
            (3, None, "de"),
            (4, "\n".join(generate_random_lines(80, 160, seed=4)), "EN"),
        ],
        "line_feed": _generate_feed(),
        "line_edits": _generate_edits(),
        "passengers": _generate_passengers(),
        "manifest_lines": [
            (manifest_id, line_no, line)
            for manifest_id, lines in {
                1: EDGE_CASE_RECORDS,
                2: [],
                3: EDGE_CASE_RECORDS[:5],
                4: EDGE_CASE_RECORDS[10:12],
            }.items()
            for line_no, line in enumerate([HEADER, *lines], 1)
        ],
    }


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to the data directory as Parquet. Tables with no supplied rows are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_tree(root: Path, files: dict[str, str]) -> str:
    """Write UTF-8 text files under the root directory without newline translation."""
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def _generate_raw_files() -> list[tuple]:
    texts = {
        "AA/endings": "first 1999 ending\r\nsecond -123 ending\rthird\n\nfourth\n\r",
        "AA/marked": f"{BYTE_ORDER_MARK}{BYTE_ORDER_MARK}marked twice",
        "AA/only mark": BYTE_ORDER_MARK,
        "AA/empty": "",
        "AA/one end": "\n",
        "AB/odd": "\n".join(filter(None, EDGE_CASE_LINES)),
    }
    paths = [
        "AA/50%25 + [x] {y}, é",
        "AA/k=v/file",
        "AA/x/y/deep",
        "AA/_hidden",
        "AA/_k=v",
        "AA/_staging/file",
    ]
    paths += [
        "AA/.dot/file",
        "AA/x/.swap",
        "a b/file",
        "AAA/file",
        "incoming/file",
        "top.txt",
    ]
    return [
        *texts.items(),
        *[
            (path, f"1234 {made_up_word(index)} placed\n")
            for index, path in enumerate(paths)
        ],
    ]


def _generate_feed() -> list[tuple]:
    def make_message(
        message_id: int,
        event_offset: timedelta | None,
        delay: timedelta,
        line: str | None,
    ) -> tuple:
        written_at = None if event_offset is None else MIDNIGHT + event_offset
        return message_id, written_at, (written_at or MIDNIGHT) + delay, line

    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    rng = random.Random(5)
    messages = [
        make_message(1, -microsecond, hour, "barely timely"),
        make_message(2, 0 * microsecond, hour + microsecond, "barely belated"),
        make_message(3, None, hour, "undated " * 12),
        make_message(4, 0 * microsecond, -hour, "clocks differ"),
        make_message(5, hour, microsecond, "thousand " * 999),
        make_message(6, hour, microsecond, "thousand"),
        make_message(7, hour, microsecond, None),
        make_message(8, hour, microsecond, "solitary"),
        *[
            make_message(
                message_id,
                rng.randint(-30, 30) * hour,
                rng.choice([microsecond, microsecond, 2 * hour]),
                line,
            )
            for message_id, line in enumerate(
                generate_random_lines(200, 160, seed=6), 10
            )
        ],
    ]
    return rng.sample(messages + messages[:40], len(messages) + 40)


def _generate_edits() -> list[tuple]:
    earlier = MIDNIGHT
    later = MIDNIGHT + timedelta(hours=1)
    return [
        (1, 3, 1, later, False, "latest wording"),
        (2, 3, 1, earlier, True, None),
        (3, 3, 3002, later, False, "losing wording"),
        (4, 3, 3002, later, True, "ignored wording"),
        (4, 3, 3002, later, True, "ignored wording"),
        (5, 7, 1, earlier, False, None),
        (6, 99, 1, earlier, False, "1999 brand-new wording"),
        (7, 99, 2, earlier, True, None),
        (8, 3, 6003, earlier, False, "thousand together"),
        (9, 3, 9004, earlier, True, None),
        (10, 3, 9004, later, False, "together thousand"),
    ]


def _generate_passengers() -> list[tuple]:
    rng = random.Random(7)
    column_values = [
        [None, 1, 1, 1, 2, 3, *range(10, 30)],
        [None, 0, 0, 1, 1, 2],
        [None, 1, 2, 3],
        [None, "", "  ", 'Alder, A. "Al"', " Birch ", "\t"],
        [None, "", "female", " FEMALE ", "male"],
        [None, NAN, -1.0, 999.0, 0.0, -0.0, 0.5, 10.0, 23.0, 31.0, 47.25, 120.0],
        [None, 0, 1, 4],
        [
            None,
            NAN,
            INFINITY,
            -INFINITY,
            0.0,
            -0.0,
            -5.0,
            7.25,
            7.25,
            30.0,
            71.5,
            512.3292,
        ],
        [None, "", " ", "North", "NORTH ", "south\t"],
    ]
    random_rows = [
        (passenger_id, *map(rng.choice, column_values)) for passenger_id in range(400)
    ]
    return [*random_rows, (-1, 77, 1, 4, "No Peers", "male", None, 0, 1.0, None)]
