"""Test the corpus pipeline and all queries on normal, edge-case and empty inputs."""

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from airloom.llm import queries
from airloom.llm.corpus import read_corpus_table
from airloom.workspace import materialize_as_table
from tests.llm.support import random_words
from tests.support import collect_sorted_rows

QUERIES = [
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.token_round_trip,
    queries.near_duplicate_classes,
    queries.shard_plan,
    queries.quality_scores,
    queries.secret_findings,
    queries.deduplicated_lines,
    queries.exact_duplicate_groups,
    queries.license_findings,
]
# Input column names that collide with the operators' own columns.
CONFLICTING_COLUMNS = "key row hash Score label toxic quality ids kept group_size fingerprint shard size spans _salt a.b".split()
BENCHMARK_TEXT = " ".join(random_words(900, 30))
LONG_TEXT = " ".join(random_words(901, 30_000))
NORMAL_DOCS = [(n, " ".join(random_words(n, 40))) for n in range(200)]
# Synthetic test data: "grumble" is a placeholder for a toxic word.
TOXIC_DOCS = [(n, " ".join([*random_words(n, 40), "grumble"])) for n in range(200, 240)]
EDGE_CASE_DOCS = [
    (None, "a row without an id"),
    (0, "another text under a used id"),
    (300, ""),
    (301, LONG_TEXT),
]
EXACT_DUPLICATES = [(302, None), (303, NORMAL_DOCS[1][1]), NORMAL_DOCS[2], (None, None)]
NEAR_DUPLICATES = [(304, f"{LONG_TEXT} and more"), (305, " \n ")]
CONTAMINATED_DOCS = [(306, " ".join([*random_words(902, 60), BENCHMARK_TEXT]))]
DOCUMENTS = (
    NORMAL_DOCS
    + TOXIC_DOCS
    + EDGE_CASE_DOCS
    + EXACT_DUPLICATES
    + NEAR_DUPLICATES
    + CONTAMINATED_DOCS
)


def write_tables(spark, output_dir, documents, labels, benchmark_items):
    documents_df = spark.createDataFrame(
        documents, "doc_id long, text string"
    ).withColumns(
        {
            "source": when(col("doc_id") % 2 == 0, "even"),
            **{name: lit(name) for name in CONFLICTING_COLUMNS},
        }
    )
    tables = {
        "documents": documents_df,
        "labels": spark.createDataFrame(
            labels, "doc_id long, quality int, toxic int"
        ).withColumn("text", lit(1)),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ).withColumn("doc_id", lit("x")),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    labels = [(n, n % 2, int(n >= 200)) for n in range(230)] + [
        (1, 1, 0),
        (None, 1, 1),
        (300, None, None),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        DOCUMENTS,
        labels,
        [(1, BENCHMARK_TEXT), (1, BENCHMARK_TEXT), (None, None)],
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(spark, odd_tables, empty_tables, query):
    result_df = query(spark, odd_tables)
    empty_df = query(spark, empty_tables)
    assert sorted((row.doc_id for row in result_df.collect()), key=repr) == sorted(
        (n for n, _ in DOCUMENTS), key=repr
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_each_stage_removes_only_expected_rows(spark, odd_tables):
    documents_df = input_df = read_corpus_table(spark, odd_tables, "documents")
    expected_rows = list(DOCUMENTS)
    for (name, stage), removed_rows in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, EXACT_DUPLICATES, NEAR_DUPLICATES, CONTAMINATED_DOCS],
    ):
        documents_df = materialize_as_table(stage(spark, documents_df, odd_tables))
        for row in removed_rows:
            expected_rows.remove(row)
        assert (
            documents_df.dtypes == input_df.dtypes
            and list(documents_df.first()[-len(CONFLICTING_COLUMNS) :])
            == CONFLICTING_COLUMNS
        ), name
        assert collect_sorted_rows(documents_df, "doc_id", "text") == sorted(
            expected_rows, key=repr
        ), name
    tokenized_rows = corpus_pipeline.tokenize(spark, documents_df, odd_tables).collect()
    assert len(tokenized_rows) == len(expected_rows) and all(
        row.round_trips and row.n_tokens == len(row.ids) for row in tokenized_rows
    )


def test_pipeline_handles_empty_tables(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []
