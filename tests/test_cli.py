"""End-to-end tests for the CLI jobs, from input files to output files."""

import subprocess
import sys
from pathlib import Path

import pytest

import lexitally
from lexitally.cli import main
from lexitally.jobs.shard_upserts import ShardCounts
from lexitally.sources.tables import read_table
from lexitally.streaming.counts import TokenCountStream
from tests import brute_force
from tests.brute_force import as_dict, rows
from tests.made_up import CENSUS, HEADER, write_tree

pytestmark = pytest.mark.usefixtures("spark")

CENSUS_REPORT = """\
TASK1\tcensus\t3
TASK1\tcounted\t3
TASK2\tcensus:counted\t3
TASK3\tcensus\t3
TASK3\tcounted\t3
TASK3\tduring\t2
TASK4\t2011:census\t3
TASK4\t2011:counted\t1
"""

CENSUS_STRIPES = """\
2010.\t during:1
2011\t census:2 during:1
census\t 2011:2 census:2 counted:2
counted\t census:2 during:1 people:2
during\t 2010.:1 2011:1 counted:1
people\t counted:2
solitary\t
"""

# Synthetic passengers, with a different column order from the manifests.
PASSENGERS_CSV = '''\
Fare,Name,Cabin,Survived,Age
7.25,"Alder, A.",,0,20
70.0,"Birch, B.",B2,1,38
8.0,"Cedar, C.",,1,
30.0,"Dogwood, D. ""Dee""",,1,0.5
8.75,"Elm, E.",,0,
20.0,"Fir, F.",,0,10
'''


@pytest.fixture
def root(tmp_path):
    first_line, *other_lines = CENSUS.splitlines(keepends=True)
    return write_tree(
        tmp_path / "in",
        {
            "AA/f": first_line,
            "AA/_index": "",
            "AB/f": "".join(other_lines),
            "AC/empty": "",
        },
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def read_part_files(directory):
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def test_report(root, out, capsys):
    run("report", f"{root}/AA,{root}/AB", out, "--target", 3, "--k", 3)
    assert (out / "part-00000").read_text() == read_part_files(out) == CENSUS_REPORT
    lines = CENSUS_REPORT.splitlines()
    count_lines = ["TASK1_COUNT=2", "TASK2_COUNT=1", "TASK3_COUNT=3", "TASK4_COUNT=2"]
    assert capsys.readouterr().out.splitlines() == [
        *count_lines,
        "TASK3_PREVIEW",
        *lines[3:6],
        "TASK4_PREVIEW",
        *lines[6:],
    ]


def test_report_writes_empty_file_for_empty_input(root, out, capsys):
    run("report", f"{root}/AC", out)
    assert (out / "part-00000").read_text() == ""
    assert "TASK1_COUNT=0" in capsys.readouterr().out


def test_report_from_globs(root, out):
    run(
        "report-globs",
        f"{root}/AA/*,{root}/AB/*,{root}/AC/*",
        out,
        "--target",
        3,
        "--k",
        3,
    )
    assert read_part_files(out) == CENSUS_REPORT


def test_stripes(root, out):
    run("stripes", f"{root}/*", out)
    assert read_part_files(out) == CENSUS_STRIPES


def test_merged_stripe_tables(spark, root, out):
    for shard in ("AA", "AB"):
        run("stripe-table", f"{root}/{shard}", out / shard)
    run("merge-stripes", f"{out}/A?", out / "merged")
    stripes = brute_force.stripes(CENSUS.splitlines())
    expected = {
        (token, neighbor): cnt
        for token in stripes
        for neighbor, cnt in stripes[token].items()
    }
    merged_df = spark.read.parquet(str(out / "merged")).drop("shard_count")
    assert as_dict(merged_df) == {**expected, ("solitary", ""): 0}


@pytest.mark.parametrize(
    ("command", "first_lines"),
    [
        ("token-counts", "2010.\t1\n2011\t2\ncensus\t3\n"),
        ("pair-counts", "2011:census\t2\ncensus:census\t1\n"),
    ],
)
def test_merged_count_files_match_single_run(root, out, command, first_lines):
    for shard in ("AA", "AB"):
        run(command, f"{root}/{shard}", out / shard)
    run(command, f"{root}/A?", out / "whole")
    run("merge-counts", f"{out}/AA,{out}/AB", out / "merged")
    assert read_part_files(out / "merged") == read_part_files(out / "whole")
    assert read_part_files(out / "whole").startswith(first_lines)


def test_line_count(root, out, capsys):
    run("line-count", root, out)
    assert read_part_files(out) == "TOTAL_LINES=5\n"
    preview_lines = [
        f"LINE_{line_no}={line}" for line_no, line in enumerate(CENSUS.splitlines(), 1)
    ]
    assert capsys.readouterr().out.splitlines() == ["TOTAL_LINES=5", *preview_lines]


def test_token_totals(root, out, capsys):
    run("token-totals", root, out)
    assert read_part_files(out) == "VALID_WORD_TOKENS=11\nVALID_NUMBER_TOKENS=3\n"
    stdout = capsys.readouterr().out
    assert stdout.startswith(
        f"{read_part_files(out)}TOKEN_1=WORD\tduring\nTOKEN_2=NUMBER\t2011\n"
    )
    assert stdout.endswith("TOKEN_14=NUMBER\t2010.\n")


def test_previews_span_files_with_special_characters_in_names(tmp_path, out, capsys):
    files = {
        "a": "",
        "b [1]/c*": "few\n" * 4,
        "b+c%20": "census 2011\n" * 3,
        "d,{e}": "people\n" * 30,
        "f": "unseen",
    }
    root = write_tree(tmp_path / "in", files)
    run("line-count", root, out / "lines")
    run("token-totals", root, out / "tokens")
    printed_values = [
        line.partition("=")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_values[:11] == [
        "38",
        *["few"] * 4,
        *["census 2011"] * 3,
        *["people"] * 3,
    ]
    assert printed_values[11:] == [
        "34",
        "3",
        *["WORD\tcensus", "NUMBER\t2011"] * 3,
        *["WORD\tpeople"] * 14,
    ]


def test_cumulative_overwrites_only_its_own_output(root, out):
    write_tree(
        out,
        {
            "AC/part-00000": "stale",
            "AC_AA/part-00000": "stale",
            "summary.tsv": "stale",
            "notes": "kept",
        },
    )
    for k in (1, 3):
        run("cumulative", root, "AC,AA,AB", out, "--target", 3, "--k", k)
    assert read_part_files(out / "AC") == ""
    assert read_part_files(out / "AC_AA").startswith(
        "TASK3\tcensus\t1\nTASK3\tcounted\t1\nTASK3\tduring\t1\nTASK4\t"
    )
    assert read_part_files(out / "AC_AA_AB") == CENSUS_REPORT
    assert [
        line.split("\t") for line in (out / "summary.tsv").read_text().splitlines()
    ] == [
        ["step", "label", "files", "task1", "task2", "task3", "task4", "total_lines"],
        ["1", "AC", "1", "0", "0", "0", "0", "0"],
        ["2", "AC_AA", "3", "0", "0", "3", "2", "5"],
        ["3", "AC_AA_AB", "4", "2", "1", "3", "2", "8"],
    ]
    assert sorted(path.name for path in out.glob("[!.]*")) == [
        "AC",
        "AC_AA",
        "AC_AA_AB",
        "notes",
        "summary.tsv",
    ]


def test_passengers(tmp_path, capsys):
    run("passengers", write_tree(tmp_path, {"list.csv": PASSENGERS_CSV}))
    preview, results = capsys.readouterr().out.split("Median age: 21.5\n")
    assert "Fare\tName\tCabin\tSurvived\tAge\n" in preview
    assert '30.0\t"Dogwood, D. ""Dee"""\t' in preview
    assert results.splitlines() == [
        *[
            "Older than the median",
            "Name\tFare",
            "Birch, B.\t70.0",
            "Cedar, C.\t8.0",
            "Elm, E.\t8.75",
        ],
        *["Average fare by survival", "Survived\taverage", "0\t12.0", "1\t36.0"],
    ]


def test_passengers_prints_all_ten_manifest_columns(tmp_path, capsys):
    run(
        "passengers",
        write_tree(
            tmp_path, {"list.csv": f'{HEADER}\n7,2,1,3,O"Neil,male,30,0,8,north\n'}
        ),
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[1:3] == [
        HEADER.replace(",", "\t"),
        '7\t2\t1\t3\tO"Neil\tmale\t30.0\t0\t8.0\tnorth',
    ]


def test_passengers_rejects_mismatched_headers(tmp_path, capsys):
    files = {
        "a.csv": "Name,Survived,Age,Fare\nAlder,1,30,500\n",
        "b.csv": "Name,Survived,Fare,Age\nBirch,1,500,30\n",
    }
    assert main(["passengers", write_tree(tmp_path, files)]) == 1
    assert not capsys.readouterr().out


def test_any_unmatched_glob_fails_without_writing_output(root, out):
    assert main(["token-counts", f"{root}/AA/*,{root}/AB/*.missing", str(out)]) == 1
    assert not out.exists()


def test_cumulative_rejects_overlong_shard_list_before_reading_input(
    tmp_path, out, capsys
):
    assert (
        main(
            [
                "cumulative",
                str(tmp_path / "missing"),
                ",".join(f"{n:02d}" for n in range(90)),
                str(out),
            ]
        )
        == 1
    )
    assert "255 bytes" in capsys.readouterr().err
    assert not out.exists()


def test_load_passengers_keeps_malformed_records(spark, tmp_path, out):
    # These synthetic records are deliberately malformed.
    manifest = f'{HEADER}\n1,2,yes,3,"A ""B"", C", male,NaN,0,7.5,x,extra\n \n2,2,1,1,"cut, off\n{HEADER}\n'
    run("load-passengers", write_tree(tmp_path / "in", {"m.csv": manifest}), out)
    assert rows(spark.read.parquet(str(out))) == [
        (None, None, None, None, "Name", "Sex", None, None, None, "Port"),
        (1, 2, None, 3, 'A "B", C', " male", None, 0, 7.5, "x"),
        (2, 2, 1, 1, "cut, off", None, None, None, None, None),
    ]


def test_validation_splits_records_into_valid_and_quarantined(spark, odd_tables, out):
    run("validate-passengers", odd_tables, out)
    valid_df, quarantine_df = (
        spark.read.parquet(str(out / name)) for name in ("passengers", "quarantine")
    )
    lines = as_dict(read_table(spark, odd_tables, "manifest_lines"))
    assert valid_df.count() + quarantine_df.count() == sum(
        line_no > 1 for _, line_no in lines
    )
    assert as_dict(quarantine_df.drop("status")).items() <= lines.items()
    reasons = {row.status for row in quarantine_df.collect()}
    assert reasons == {
        "blank",
        "header",
        "malformed",
        "bad_survived",
        "bad_age",
        "bad_fare",
    }
    assert (3, 1, 1, 1, 'Cedar "Cee", C.', "female", 48.5, 1, 71.5, None) in rows(
        valid_df
    )


def test_load_tree(spark, root, out):
    run("load-tree", root, out)
    assert as_dict(spark.read.parquet(str(out)))["AB/f", 3] == "solitary"


def test_add_shards_skips_already_applied_shards(spark, root, out, capsys):
    for shards in ("AA", "AA,AB", "AA,AB"):
        run("add-shards", root, shards, out)
    assert capsys.readouterr().out.split() == [
        "ADDED_SHARDS=AA",
        "ADDED_SHARDS=AB",
        "ADDED_SHARDS=",
    ]
    counts_df = ShardCounts(spark, str(out)).counts().select("tag", "term", "cnt")
    assert as_dict(counts_df) == brute_force.count_tagged_terms(CENSUS.splitlines())
    assert as_dict(ShardCounts(spark, str(out)).applied_shards()) == {"AA": 1, "AB": 2}


def test_apply_edits_is_idempotent(odd_tables, out, capsys):
    for _ in range(2):
        run("apply-edits", odd_tables, out)
    first_output, second_output = capsys.readouterr().out.split()
    assert first_output != second_output == "CHANGED_TERMS=0"


def test_watch_tokens(spark, root, out):
    run("watch-tokens", root, out)
    assert as_dict(TokenCountStream(spark, str(out)).result())["census"] == 3


def test_stream(odd_tables, out):
    run("stream", odd_tables, out, "--job", "report")
    assert read_part_files(out / "report").startswith("TASK1\tthousand\t1000\n")


def test_query(spark, tiny_tables, out):
    run("query", "top_words", tiny_tables, out)
    assert spark.read.parquet(str(out)).count() == 100


@pytest.mark.parametrize(
    "command",
    [
        "report",
        "report-globs",
        "token-counts",
        "pair-counts",
        "stripes",
        "line-count",
        "token-totals",
    ],
)
def test_fails_on_missing_argument_missing_input_or_existing_output(
    root, out, capsys, command
):
    with pytest.raises(SystemExit) as exc_info:
        main([command, root])
    assert exc_info.value.code == 2

    assert main([command, f"{root}/missing", str(out)]) == 1
    assert not out.exists()

    write_tree(out, {"earlier": "kept"})
    assert main([command, root, str(out)]) == 1
    assert "already exists" in capsys.readouterr().err
    assert [path.name for path in out.iterdir()] == ["earlier"]


def test_module_entry_point_propagates_exit_code(root, monkeypatch):
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    command = [sys.executable, "-m", "lexitally", "line-count", root, root]
    result = subprocess.run(
        command,
        cwd=Path(lexitally.__file__).parents[1],
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert b"already exists" in result.stderr


def test_count_table_supports_exact_count_and_top_k_queries(spark, root, out, capsys):
    run("count-table", root, out / "counts")
    run("terms-with-count", out / "counts", 3, out / "pairs", "--tag", "PWW")
    assert rows(spark.read.parquet(str(out / "pairs"))) == [("census:counted", 3)]
    run("top-terms", out / "counts", "--k", 1)
    stdout = capsys.readouterr().out
    assert "census" in stdout
    assert "counted" not in stdout


def test_index_lookup_returns_files_containing_word(spark, odd_tables, out):
    run("index", odd_tables, out / "index")
    run("find", out / "index", "Solitary,unheard-of", out / "found")
    lines = brute_force.load(odd_tables, "corpus_lines")
    expected = {
        ("solitary", row["file_id"])
        for row in lines
        if "solitary" in brute_force.tokens(row["line"])
    }
    assert (
        rows(spark.read.parquet(str(out / "found")).select("word", "file_id"))
        == sorted(expected)
        != []
    )


def test_estimates_counts_from_saved_sketches(spark, root, tmp_path, out):
    run("sketch-terms", root, "AA,AB,AC", out / "terms")
    run("estimate-terms", out / "terms", "AA,AC", out / "distinct")
    assert as_dict(spark.read.parquet(str(out / "distinct"))) == {
        "W": 4,
        "PWW": 4,
        "PNW": 2,
    }
    run("sketch-words", root, out / "words")
    run(
        "estimate-words",
        out / "words",
        write_tree(tmp_path / "new", {"f": "Census unheard-of"}),
        out / "common",
    )
    assert as_dict(spark.read.parquet(str(out / "common"))) == {
        "census": 3,
        "unheard-of": 0,
    }


def test_saved_model_scores_unseen_passengers(
    spark, tiny_tables, odd_tables, empty_tables, out
):
    run("fit-survival", tiny_tables, out / "model [1]")
    run("score-survival", out / "model [1]", odd_tables, out / "scores")
    scores = as_dict(spark.read.parquet(str(out / "scores")))
    assert scores.keys() == {
        row["passenger_id"] for row in brute_force.load(odd_tables, "passengers")
    }
    assert all(0 < probability < 1 for probability in scores.values())
    assert main(["fit-survival", empty_tables, str(out / "nothing")]) == 1
