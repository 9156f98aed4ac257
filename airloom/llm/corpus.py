"""Shared helpers for corpus operators: document keys, document exclusion and salted joins for skewed keys."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from airloom.operators.joins import NUM_SALTS, broadcast_if_small
from airloom.workspace import materialize_as_table

MAX_HOT_GROUPS = 10_000
ROWS_PER_SALT = 100


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a non-null key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return struct(
        sort_id.alias("place"), xxhash64("doc_id", text_or_empty()).alias("digest")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def passthrough_struct(columns: Sequence[str], result_columns: Sequence[str]) -> Column:
    """Pack `doc_id` and `columns` into a struct, omitting any whose name collides with `result_columns`."""
    escaped_names = [
        name.replace("`", "``")
        for name in columns
        if name.lower() not in ("doc_id", *result_columns)
    ]
    return struct("doc_id", *(f"`{name}`" for name in escaped_names))


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for actions run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is not in the `key` column of `rejected`."""
    key_column = temp_column_name()
    rejected_keys = materialize_as_table(
        rejected.select(col("key").alias(key_column)).distinct()
    )
    return documents.join(
        broadcast_if_small(rejected_keys, rejected_keys.count()),
        document_key() == col(key_column),
        "left_anti",
    )


def salted_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    how: str,
) -> DataFrame:
    """Join `rows` to the materialized `groups` table, which has one row per key with its `group_size`.

    Hot groups, with more than 1 / MAX_HOT_GROUPS of the rows, are salted by `salt_by` to spread them across tasks. There
    are at most MAX_HOT_GROUPS of them, which bounds the size of the hot-key table broadcast to both sides.
    """
    total_rows = groups.agg(F.sum("group_size")).first()[0] or 0
    hot_groups = groups.filter(
        col("group_size") > max(ROWS_PER_SALT, total_rows / MAX_HOT_GROUPS)
    )
    hot_salt_count = least(ceil(F.max("group_size") / ROWS_PER_SALT), lit(NUM_SALTS))
    hot_groups = broadcast(
        hot_groups.groupBy(xxhash64(*join_keys).alias("_hot")).agg(
            hot_salt_count.alias("_salts")
        )
    )
    salt_count = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_groups, xxhash64(*join_keys) == col("_hot"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    replicated_groups = add_salt(groups, explode(sequence(lit(0), salt_count - 1)))
    return (
        add_salt(rows, pmod(xxhash64(salt_by), salt_count))
        .join(replicated_groups, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null ids and other values. Conflicting labels resolve to 1."""
    non_null_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).dropna()
    return (
        non_null_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
