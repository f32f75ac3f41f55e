import gzip

import pytest
from pyspark.sql.types import DoubleType

from lexitally.sources import csv_files, result_files, text
from lexitally.sources.filesystem import Location, escape_glob
from lexitally.sources.paths import split_paths
from lexitally.sources.shards import ShardList, count_shard_files, scan_shards
from tests.brute_force import as_dict, rows
from tests.made_up import BYTE_ORDER_MARK, write_tree


@pytest.fixture
def tree(tmp_path):
    files = {
        "AA/f": "a\r\nb\rc\n\nd\n",
        "AA/x/g": "deep",
        "AA/x/y/h": "deeper",
        "AA/k=v/i": "keyed",
        "AA/_h": "hidden",
        "AA/_k=v": "hidden",
        "AA/_staging/f": "hidden",
        "AB/f 1+1%20.txt": f"{BYTE_ORDER_MARK}e\n",
        "AB/empty": "",
    }
    return write_tree(tmp_path / "_a [b] c", files)


@pytest.mark.parametrize(
    ("scan", "paths", "expected"),
    [
        (text.scan_text, "AA", ",a,b,c,d"),
        (text.scan_text, "AA/", ",a,b,c,d"),
        (text.scan_text, "AA/*", ",a,b,c,d,deep,keyed"),
        (text.scan_text, "AA AB", ",a,b,c,d,e"),
        (text.scan_text, "AA AA/f", ",a,b,c,d"),
        (text.scan_text, "{AB,AA/x}", "deep,e"),
        (text.scan_text, "A[!A]/*.txt", "e"),
        (text.scan_text, "A?/x/g", "deep"),
        (text.scan_text_recursive, "AA/x AB", "deep,deeper,e"),
        (text.scan_text_recursive, "*/x", "deep,deeper"),
        (text.scan_text_recursive, ".", ",a,b,c,d,deep,deeper,e,keyed"),
    ],
)
def test_path_patterns_select_matching_files(spark, tree, scan, paths, expected):
    input_paths = ",".join(f"{escape_glob(tree)}/{path}" for path in paths.split())
    assert sorted(
        row.line for row in scan(spark, input_paths).collect()
    ) == expected.split(",")


@pytest.mark.parametrize(
    "unmatched", ["missing", "missing/*", "B*", "AB/*.csv", "AA/f/*", "{B,C}", "AA/_*"]
)
def test_scan_raises_if_any_path_is_unmatched(spark, tree, unmatched):
    with pytest.raises(FileNotFoundError, match="matches nothing"):
        text.scan_text(
            spark, f"{escape_glob(tree)}/AA/*,{escape_glob(tree)}/{unmatched}"
        )


@pytest.mark.parametrize("path", ["empty", "empty/*", "marked/*"])
def test_empty_directory_returns_no_rows(spark, tmp_path, path):
    (tmp_path / "empty").mkdir()
    assert (
        text.scan_text(
            spark, f"{write_tree(tmp_path, {'marked/_SUCCESS': 'hidden'})}/{path}"
        ).count()
        == 0
    )


def test_glob_lists_only_matching_directories(spark, tmp_path, monkeypatch, capsys):
    root = write_tree(
        tmp_path, {"a/2024/f": "kept", "a/2023/f": "other", "a/2023/deep/f": "other"}
    )
    listed_dirs = []
    original_listing = Location.listing
    monkeypatch.setattr(
        Location,
        "listing",
        lambda self: listed_dirs.append(self.name) or original_listing(self),
    )
    lines_df = text.scan_text(spark, f"{root}/*/2024/*").select("line")
    assert (rows(lines_df), len(lines_df.inputFiles()), listed_dirs[1:]) == (
        [("kept",)],
        1,
        ["a", "2024"],
    )
    lines_df.explain()
    assert "RLIKE" not in capsys.readouterr().out.upper()


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "text.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert rows(text.read_numbered_lines(spark, str(tmp_path))) == [
        ("text.gz", 1, "one"),
        ("text.gz", 2, "two"),
    ]


def test_split_paths_ignores_braced_and_escaped_commas():
    assert split_paths(r"a/{b,c}/*,d\,e,f") == ["a/{b,c}/*", r"d\,e", "f"]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 997})
    lines = ["x" * 3000 if n == 700 else f"line {n}" for n in range(1, 2001)]
    root = write_tree(
        tmp_path, {"sub dir/large": "\r\n".join(lines), "small": "one\ntwo\n"}
    )
    assert (
        text.scan_text_recursive(spark, root).select("split_start").distinct().count()
        > 10
    )
    expected = [
        ("small", 1, "one"),
        ("small", 2, "two"),
        *[("sub dir/large", *row) for row in enumerate(lines, 1)],
    ]
    assert rows(text.read_numbered_lines(spark, root)) == expected


def test_line_and_file_counts_per_shard(spark, tree):
    assert as_dict(scan_shards(spark, tree, ["AA", "AB"]).groupBy("shard").count()) == {
        "AA": 8,
        "AB": 1,
    }
    assert as_dict(count_shard_files(spark, tree, ["AA", "AB"])) == {"AA": 3, "AB": 2}


def test_shard_list_preserves_order_and_rejects_duplicates(spark):
    assert ShardList.of(spark, ["AB", "AA"]).folders == {1: "AB", 2: "AA"}
    with pytest.raises(ValueError, match="listed once"):
        ShardList.of(spark, ["AA", "AA"])


def test_csv_fields_with_embedded_quotes_are_preserved(spark, tmp_path):
    # Synthetic names; the last two are deliberately truncated inside a quoted field.
    cases = {
        'O"Neil,1': ('O"Neil', 1.0),
        'Ann ""Nan"" Lee,2': ('Ann ""Nan"" Lee', 2.0),
        '"Lee, Ann ""Nan""","3"': ('"Lee, Ann ""Nan"""', 3.0),
        '" Lee, Ann ",4,extra': (" Lee, Ann ", 4.0),
        '"", 5': (None, None),
        '"Lee, ""N': ('"Lee, ""N', None),
        '"Lee, A': ("Lee, A", None),
    }
    root = write_tree(tmp_path, {"p.csv": "\n".join(["Name,Age", " \t", *cases])})
    parsed_df = csv_files.scan_named_columns(
        spark, root, {"Age": DoubleType()}
    ).orderBy(*text.FILE_ORDER_COLUMNS)
    assert [(row.Name, row.Age) for row in parsed_df.collect()] == list(cases.values())


def test_scan_csv_infers_schema_and_forwards_options(spark, tmp_path):
    root = write_tree(
        tmp_path, {"p.csv": 'Name,Survived,Age\n"Dogwood, D. ""Dee""",1,0.5\n'}
    )
    inferred_df = csv_files.scan_csv(spark, root)
    assert inferred_df.dtypes == [
        ("Name", "string"),
        ("Survived", "int"),
        ("Age", "double"),
    ]
    assert inferred_df.first().Name == '"Dogwood, D. ""Dee"""'
    assert (
        csv_files.scan_csv(spark, root, escape='"').first().Name == 'Dogwood, D. "Dee"'
    )


def test_counts_are_sorted_by_term_across_part_files(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    counts_df = spark.range(2000).selectExpr(
        "lpad(id * 7919 % 2000, 4, '0') AS term", "id AS cnt"
    )
    result_files.write_counts(counts_df, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert len(part_files) > 1
    terms = [
        line.split("\t")[0]
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert terms == [f"{n:04d}" for n in range(2000)]
    assert rows(result_files.read_counts(spark, str(tmp_path / "out"))) == rows(
        counts_df
    )


# Synthetic lines, deliberately malformed.
@pytest.mark.parametrize(
    "line",
    ["census", "census\t", "census\tmany", "census\t1\t2", "\t1", "census\t1.5", ""],
)
def test_read_counts_raises_on_malformed_line(spark, tmp_path, line):
    root = write_tree(tmp_path, {"counts": f"people\t2\n{line}\n"})
    with pytest.raises(Exception, match="malformed line"):
        result_files.read_counts(spark, root).collect()


def test_failed_overwrite_preserves_previous_report(table, tmp_path):
    report_df = table("task string, term string, cnt bigint", [("TASK3", "census", 3)])
    result_files.write_report(report_df, str(tmp_path / "out"))
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = report_df.repartition(2).filter(
            "assert_true(rand() > 1, 'made-up failure') IS NULL"
        )
        result_files.replace_report(failing_df, str(tmp_path / "out"))
    assert {path.name for path in (tmp_path / "out").glob("[!.]*")} == {
        "part-00000",
        "_SUCCESS",
    }
    assert (tmp_path / "out/part-00000").read_text() == "TASK3\tcensus\t3\n"
