"""Stratified sharding: shuffled shards that each preserve the source distribution of the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from airloom.llm.corpus import (
    passthrough_struct,
    document_key,
    salted_join_groups,
    temp_column_name,
    text_or_empty,
)
from airloom.operators.numbering import number_rows
from airloom.workspace import materialize, materialize_as_table

RESULT_COLUMNS = ("shard", "slot")


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    stratify_col: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `doc_id`, `carry` columns, `shard` and `slot` within the shard, both zero-based.

    Rows are ranked in seeded random order within each stratum of `stratify_col`. Sorting all rows by
    (rank + 1/2) / stratum size interleaves the strata evenly, so any contiguous range has the overall distribution.
    That order is split into shards whose row counts differ by at most one. Both sorts are range-partitioned, so no
    task has to hold an entire stratum.

    Nulls form their own stratum. Every row gets a unique slot, including duplicates. With fewer rows than shards, some
    shards are empty. The result depends on the rows and the seed, not on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    random_key = xxhash64(lit(seed), "doc_id", text_or_empty()).alias("lot")
    rows = documents.select(
        passthrough_struct(carry, RESULT_COLUMNS).alias("row"),
        struct(stratify_col).alias("stratum"),
        random_key,
    )
    ranked, num_rows = number_rows(
        materialize(rows), "number", ["stratum", "lot", "row.doc_id"]
    )
    strata = ranked.groupBy("stratum").agg(
        F.min("number").alias("first"), count("*").alias("group_size")
    )
    joined = salted_join_groups(
        ranked, materialize_as_table(strata), ["stratum"], col("number"), "inner"
    )
    relative_rank = (col("number") - col("first") + 0.5) / col("group_size")
    joined = joined.select("row", "number", relative_rank.alias("fraction"))
    interleaved = number_rows(joined, "place", ["fraction", "number"], after=-1).rows

    sharded = interleaved.withColumn(
        "shard", expr(f"int(place * {num_shards} div {max(num_rows, 1)})")
    )
    return sharded.select(
        "row.*",
        "shard",
        expr(
            f"place - (shard * {num_rows}L + {num_shards - 1}) div {num_shards}"
        ).alias("slot"),
    )


def write_shards(
    documents: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    stratify_col: str = "source",
) -> None:
    """Write full documents to a new folder as Parquet, partitioned by `shard` with part files ordered by `slot`.

    Shard assignments are computed from keys only, which keeps the texts out of the ranking sorts.
    """
    key_col = temp_column_name()
    keyed = documents.withColumn(key_col, document_key())
    assignments = assign_shards(
        keyed, num_shards, seed, stratify_col, carry=[key_col]
    ).select(key_col, *RESULT_COLUMNS)
    sharded = (
        keyed.drop(*RESULT_COLUMNS)
        .dropDuplicates([key_col])
        .join(assignments, key_col)
        .drop(key_col)
    )
    sharded.repartitionByRange(*RESULT_COLUMNS).sortWithinPartitions(
        *RESULT_COLUMNS
    ).write.partitionBy("shard").parquet(folder)
