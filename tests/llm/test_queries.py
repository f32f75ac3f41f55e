"""Tests for the queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lexitally.llm import queries
from lexitally.llm.pieces import decode, load_vocabulary
from lexitally.sources.tables import get_table_path
from tests.brute_force import as_dict, load, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.llm.test_repeats import reference_byte_deduplication
from tests.made_up import make_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def write_tables(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(output_dir), name),
        )
    return str(output_dir)


def make_document_rows(docs):
    return [
        (doc_id, text, "xx", None, text and len(text) or None) for doc_id, text in docs
    ]


@pytest.fixture
def awkward_tables(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            replace_random_words(generate_text(300, 1), edit_count, edit_count)
            for edit_count in range(12)
        ],
    ]
    vectors = [
        [0.5, -0.01],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        *[[1.0, 0.25]] * 40,
    ]
    pages = [(page_id, None, text) for page_id, text in enumerate(texts)]
    docs = make_document_rows(enumerate(texts))
    return write_tables(
        tmp_path, documents=docs, pages=pages, embeddings=[*enumerate(vectors)]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(queries, f"{name.upper()}_SQL")]
)
@pytest.mark.parametrize("tables", ["tiny_tables", "awkward_tables"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{get_table_path(data_dir, table)}')"
            )
        expected_df = spark.createDataFrame(
            connection.sql(getattr(queries, f"{name.upper()}_SQL")).to_arrow_table()
        )
    result_df = QUERIES[name](spark, data_dir)
    assert (result_df.dtypes, rows(result_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    all_queries = {**QUERIES, "pipeline": corpus_pipeline.run}
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda query: query(spark, data_dir).collect(), all_queries.values()
        )
    assert dict(zip(all_queries, results, strict=True)) == dict.fromkeys(
        all_queries, []
    )


def test_repeated_bytes_match_brute_force(spark, tiny_tables):
    docs = load(tiny_tables, "documents")
    reference_results = zip(
        docs,
        reference_byte_deduplication([doc["text"] for doc in docs], 200),
        strict=True,
    )
    expected = [
        (
            doc["doc_id"],
            byte_count,
            removed_count,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (byte_count, removed_count, spans, retained_bytes) in reference_results
    ]
    assert rows(queries.repeated_bytes(spark, tiny_tables)) == sorted(expected)


def test_benchmark_leaks_include_all_exact_matches(spark, sample_tables):
    docs = load(sample_tables, "documents")
    items = load(sample_tables, "benchmark")
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    detected_leaks = set(
        rows(queries.benchmark_leaks(spark, sample_tables).select("doc_id", "item_id"))
    )
    assert set() < exact_matches <= detected_leaks and len(detected_leaks) < 1.2 * len(
        exact_matches
    )


def test_adding_a_shard_moves_rows_only_to_new_shard(spark, awkward_tables):
    assignments = queries.document_shards(spark, awkward_tables).collect()
    expected_sizes = {
        doc["doc_id"]: len((doc["text"] or "").encode()) + 1
        for doc in load(awkward_tables, "documents")
    }
    assert {row.doc_id: row.size for row in assignments} == expected_sizes
    assert all(row.grown_shard in (row.shard, 16) for row in assignments)


def test_quality_filter_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, sample_tables
):
    predictions_df = queries.document_quality(spark, sample_tables).join(
        queries.read(spark, sample_tables, "labels"), "doc_id"
    )
    retention_rates = as_dict(
        predictions_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.4


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_tables):
    labels_df = queries.read(spark, sample_tables, "labels")
    predictions_df = queries.document_toxicity(spark, sample_tables).join(
        labels_df, "doc_id"
    )
    positive_rates = as_dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted")
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] >= 0.5


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = {doc_id: generate_text(80, doc_id) for doc_id in range(60)}
    passage = generate_text(60, 100)
    item = generate_text(20, 101)
    dirty_texts = {
        100: clean_texts[1],
        101: f"{clean_texts[2]} kalo",
        102: f"{generate_text(40, 102)} ka {passage} lo",
        103: f"{generate_text(40, 103)} mi {passage} sa",
        104: passage,
        105: f"{generate_text(40, 105)} {item}",
        106: None,
        107: "",
        **{
            doc_id: generate_text(80, doc_id).upper().replace(" ", "!! ")
            for doc_id in range(200, 206)
        },
    }
    labels = [(doc_id, 1, 0) for doc_id in range(30)]
    docs = make_document_rows(
        [*clean_texts.items(), *dirty_texts.items(), (3, clean_texts[3])]
    )
    result_df = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, documents=docs, labels=labels, benchmark=[(1, item)]),
    )
    expected = clean_texts | {
        102: f"{generate_text(40, 102)} kalo",
        103: f"{generate_text(40, 103)} misa",
    }
    decoded_df = decode(result_df, load_vocabulary()).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    assert rows(decoded_df) == make_document_rows(expected.items())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_stage_preserves_clean_edge_case_documents(
    spark, documents, tiny_tables, stage
):
    docs_df = documents(
        make_document_rows(
            [*enumerate(EDGE_CASE_TEXTS[:-1]), (None, generate_text(20_000, 1))]
        ),
        SCHEMAS["documents"],
    )
    docs_df = docs_df.selectExpr(
        "*", "1 AS spans", "2 AS kept", "3 AS n_removed", "map(1, 2) AS similarity"
    )
    result_df = stage(spark, docs_df, tiny_tables)
    assert (result_df.dtypes, rows(result_df)) == (docs_df.dtypes, rows(docs_df))
