import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airloom.llm import queries
from airloom.llm.corpus import read_corpus_table
from airloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import collect_by_id
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def documents(spark):
    source_expr = "CASE WHEN id < 1700 THEN 'hot' WHEN id % 11 > 0 THEN string(int(log2(id - 1699))) END AS source"
    return spark.range(5_003).selectExpr(
        "id AS doc_id", "string(id % 1000) AS text", source_expr
    )


def assert_contiguous_balanced_shards(assignments_df, num_shards):
    shard_slots = [
        tuple(row) for row in assignments_df.select("shard", "slot").collect()
    ]
    shard_sizes = [
        sum(shard == shard_id for shard, _ in shard_slots)
        for shard_id in range(num_shards)
    ]
    assert sorted(shard_slots) == [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_shards_are_stratified_by_source(documents):
    assignments_df = assign_shards(documents, 7, carry=["source"])
    assert_contiguous_balanced_shards(assignments_df, 7)
    rows = assignments_df.collect()
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    assert sorted(row.doc_id for row in rows) == list(range(5_003))
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 7) < 2
            for shard in range(7)
        )


def test_order_depends_on_seed_but_not_input_partitioning(documents):
    baseline = collect_sorted_rows(assign_shards(documents, 4, seed=1))
    assert (
        collect_sorted_rows(assign_shards(documents.repartition(5), 4, seed=1))
        == baseline
    )
    assert (
        len(
            set(collect_sorted_rows(assign_shards(documents, 4, seed=2)))
            & set(baseline)
        )
        < 50
    )


def test_assigns_slots_to_duplicate_and_null_rows_with_fewer_rows_than_shards(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, None, None),
        (None, None, None),
        (2, "", ""),
    ]
    assignments_df = assign_shards(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), 8
    )
    assert assignments_df.count() == 5
    assert_contiguous_balanced_shards(assignments_df, 8)


def test_part_files_are_sorted_by_slot(documents, tmp_path):
    write_shards(documents, str(tmp_path / "shards"), 2)
    parts = [
        pq.read_table(path, columns=["slot", "text"])
        for path in sorted(tmp_path.glob("shards/shard=1/part-*"))
    ]
    assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
        range(2_501)
    )


def test_shard_plan_reports_size_and_checksum_per_document(spark, small_tables):
    texts = collect_by_id(read_corpus_table(spark, small_tables, "documents"), "text")
    plan_df = queries.shard_plan(spark, small_tables)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in texts.items()
    ]
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(expected, key=repr)
    assert_contiguous_balanced_shards(plan_df, queries.NUM_SHARDS)
