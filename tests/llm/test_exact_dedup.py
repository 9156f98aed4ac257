import pytest
from pyspark.sql.functions import length, spark_partition_id

from airloom.llm import exact_dedup, queries
from airloom.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import make_corpus
from tests.support import assert_matches_sql, collect_sorted_rows

TEXTS = [(5, "ab"), (2, "ab"), (2, "ab"), (None, "ab"), (3, "aB"), (4, "ab ")]
TEXTS += [(6, ""), (7, None), (None, "é"), (3, "cd")]


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, tables),
        tables,
        queries.EXACT_DUPLICATE_GROUPS_SQL,
    )


@pytest.mark.parametrize(
    "hash_of", [content_hash, length], ids=["128 bits", "colliding"]
)
def test_groups_only_byte_identical_texts(spark, hash_of):
    expected_groups = [
        (5, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (None, 2, 4, False),
        (6, 6, 2, True),
    ]
    expected_groups += [
        (7, 6, 2, False),
        (3, 3, 1, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (None, None, 1, True),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_corpus(spark, TEXTS), hash_of=hash_of)
    ) == sorted(expected_groups, key=repr)
    expected_deduplicated = [
        (2, "ab"),
        (3, "aB"),
        (3, "cd"),
        (4, "ab "),
        (6, ""),
        (None, "é"),
    ]
    assert (
        collect_sorted_rows(
            drop_exact_duplicates(make_corpus(spark, TEXTS), hash_of=hash_of)
        )
        == expected_deduplicated
    )


def test_detects_collisions_when_duplicate_hashes_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BROADCAST_IDS", 0)
    groups_df = find_exact_duplicates(
        make_corpus(spark, ["ab", "cd", "ab"]), keep_largest=True, hash_of=length
    )
    assert collect_sorted_rows(groups_df) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]


def test_skewed_group_is_distributed_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    groups_pdf = (
        find_exact_duplicates(documents_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        groups_pdf.keep_id == 1
    ).sum() == groups_pdf.group_size.max() == 10_000 and groups_pdf.kept.sum() == 20_001
    assert groups_pdf.task.value_counts().max() < 6_000
