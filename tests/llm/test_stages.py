import pytest

import corpus_pipeline
from lexitally.llm.stages import run_stages
from tests.brute_force import rows
from tests.llm.test_queries import make_document_rows, write_tables


def make_filter_stage(condition):
    return lambda spark, docs_df, data_dir: docs_df.filter(condition)


FAILING_STAGE = make_filter_stage("assert_true(doc_id < 0, 'stopped') IS NULL")


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path, documents=make_document_rows(enumerate(["one", None, "", "four"]))
    )


def test_rerun_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    output_dir = tmp_path / "out [1]"
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [("has text", make_filter_stage("text != ''")), ("late", FAILING_STAGE)],
            data_dir,
            str(output_dir),
        )
    assert [path.name for path in output_dir.iterdir()] == ["1-has-text"]

    results = run_stages(
        spark,
        [("has text", FAILING_STAGE), ("late", make_filter_stage("doc_id > 0"))],
        data_dir,
        str(output_dir),
    )
    ids_by_stage = {name: rows(df.select("doc_id")) for name, df in results.items()}
    assert ids_by_stage == {"1-has-text": [(0,), (3,)], "2-late": [(3,)]}


def test_rejects_existing_output_when_upstream_output_is_missing(
    spark, data_dir, tmp_path
):
    stages = [
        ("first", make_filter_stage("true")),
        ("second", make_filter_stage("true")),
    ]
    run_stages(spark, stages, data_dir, str(tmp_path / "out"))
    with pytest.raises(FileExistsError, match="2-second"):
        run_stages(
            spark,
            [("other", FAILING_STAGE), stages[1]],
            data_dir,
            str(tmp_path / "out"),
        )


def test_cli_prints_row_count_per_stage(spark, data_dir, tmp_path, monkeypatch, capsys):
    stages = [
        ("some", make_filter_stage("doc_id > 0")),
        ("none", make_filter_stage("false")),
        ("encoded", corpus_pipeline.tokenize),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main([data_dir, str(tmp_path / "out")])
    assert capsys.readouterr().out == "1-some\t3\n2-none\t0\n3-encoded\t0\n"
