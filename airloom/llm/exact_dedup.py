"""Exact deduplication: group by a 128-bit text hash and verify byte for byte. Uses only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    md5,
    unhex,
    when,
    xxhash64,
)

from airloom.llm.corpus import (
    passthrough_struct,
    salted_join_groups,
    temp_column_name,
    text_or_empty,
)
from airloom.operators.dedup import top_n_per_key
from airloom.operators.joins import BROADCAST_IDS, broadcast_if_small
from airloom.workspace import materialize_as_table

RESULT_COLUMNS = ("keep_id", "group_size", "kept")

HashFunction = Callable[[Column], Column]


def content_hash(text: Column) -> Column:
    return unhex(md5(text))


def _find_duplicate_groups(
    rows: DataFrame, key: Sequence[str], keep_largest: bool
) -> DataFrame:
    keep_id = (F.max if keep_largest else F.min)("doc_id").alias("keep_id")
    groups = rows.groupBy(*key).agg(keep_id, count("*").alias("group_size"))
    return materialize_as_table(groups.filter(col("group_size") > 1))


def _find_hash_collisions(rows: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Return the hashes shared by different texts. With map-side deduplication, each task shuffles a text only once."""
    if duplicate_groups.count() <= BROADCAST_IDS:
        rows = rows.join(
            broadcast(duplicate_groups.select("hash")), "hash", "left_semi"
        )
    variant_counts = (
        rows.select("hash", "text")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("variants"))
    )
    return materialize_as_table(variant_counts.filter(col("variants") > 1))


def find_exact_duplicates(
    documents: DataFrame,
    keep_largest: bool = False,
    carry: Sequence[str] = (),
    hash_of: HashFunction = content_hash,
) -> DataFrame:
    """Return each row's `doc_id`, `carry` columns, its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    The smallest id in each group is kept, or the largest if `keep_largest` is set; a null id is kept only if the group
    has no other. Every row counts towards `group_size`, and all rows in the group with the kept id are marked `kept`.
    """
    columns = [
        passthrough_struct(carry, RESULT_COLUMNS).alias("row"),
        text_or_empty().alias("text"),
        hash_of(text_or_empty()).alias("hash"),
    ]
    rows = documents.select("doc_id", *columns)
    key = ["hash"]
    duplicate_groups = _find_duplicate_groups(rows, key, keep_largest)
    collisions = _find_hash_collisions(rows, duplicate_groups)
    if num_collisions := collisions.count():
        collision_text = when(col("variants").isNull(), "").otherwise(col("text"))
        rows = rows.join(
            broadcast_if_small(collisions, num_collisions), "hash", "left"
        ).withColumn("witness", collision_text)
        key = ["hash", "witness"]
        duplicate_groups = _find_duplicate_groups(rows, key, keep_largest)

    keep_id = coalesce("keep_id", "doc_id")
    return salted_join_groups(
        rows, duplicate_groups, key, col("doc_id"), "left"
    ).select(
        "row.*",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    keep_largest: bool = False,
    hash_of: HashFunction = content_hash,
) -> DataFrame:
    """Deduplicate to exactly one row per text, chosen from the rows that `find_exact_duplicates` marks `kept`.

    Ties on text and id are broken by a hash of the other columns. Each task deduplicates locally before the single
    shuffle, and texts are compared only when their hashes are equal.
    """
    id_order = desc_nulls_last("doc_id") if keep_largest else asc_nulls_last("doc_id")
    order_by = [
        id_order,
        xxhash64(passthrough_struct(documents.columns, ["text"]).cast("string")),
    ]
    rank_column = temp_column_name()
    return top_n_per_key(
        documents, [hash_of(text_or_empty()), text_or_empty()], order_by, 1, rank_column
    ).drop(rank_column)
