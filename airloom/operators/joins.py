"""Joins on natural keys, which may be nullable and heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

NUM_SALTS = 1024
# Broadcast row limit: tens of megabytes at two ids per row.
BROADCAST_IDS = 1_000_000
# Wide rows count towards the limit once per this many bytes.
_BYTES_PER_ROW = 64


def is_broadcastable(row_count: int) -> bool:
    return row_count <= BROADCAST_IDS


def broadcast_weight(columns: Sequence[str]) -> Column:
    """Return each row's weight towards the broadcast limit, based on the byte length of `columns`."""
    return 1 + floor(octet_length(concat_ws("", *columns)) / _BYTES_PER_ROW)


def broadcast_if_small(ids: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to `ids` if `row_count` is within the limit. Otherwise leave it to a shuffle join."""
    return broadcast(ids) if is_broadcastable(row_count) else ids


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, key, how)`, but with null-safe equality. Still runs as a hash or sort-merge join."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with few rows per key, salting on `salt_columns` to distribute hot keys.

    Lookup rows are replicated only for the salts their key uses, so unskewed keys add no overhead.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*salt_columns), lit(NUM_SALTS)))
    replicated = null_safe_join(salted.select(*key, "_salt").distinct(), lookup, key)
    return null_safe_join(salted, replicated, [*key, "_salt"], "left").drop("_salt")
