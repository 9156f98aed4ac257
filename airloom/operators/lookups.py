"""Joins that avoid shuffling most of a large table, even when the other side is too large to broadcast.

A size-bounded broadcast resolves as many rows as possible, and only the rest go through a shuffle join. Results are
identical to those of the equivalent plain joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from airloom.operators import joins
from airloom.operators.joins import (
    broadcast_if_small,
    broadcast_weight,
    is_broadcastable,
    null_safe_join,
)
from airloom.workspace import materialize_as_table

# Split block Bloom filter: a key sets one bit per word of its block. This load gives about 1% false positives.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 24
_HASH_BITS_PER_WORD = 6


def _bloom_filter_masks(hash_value: Column) -> dict[str, Column]:
    bit_positions = (
        shiftright(hash_value, word * _HASH_BITS_PER_WORD).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    )
    return {f"_word{word}": mask for word, mask in enumerate(masks)}


class KeySet:
    """The keys in `columns` of `row_count` rows, for null-safe lookups. Target tables must use the same key types.

    Small key sets are broadcast. Large ones broadcast a Bloom filter, and only target rows that pass it are shuffled.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], row_count: int):
        self.columns = columns
        self._rows, self._count = rows, row_count
        self._keys = broadcast_if_small(rows.select(*columns), row_count)

    def _sift(self, target: DataFrame, how: str) -> DataFrame:
        num_blocks = min(self._count // _KEYS_PER_BLOCK + 1, joins.BROADCAST_IDS)

        def get_block_index(hash_value: Column) -> Column:
            return (
                shiftrightunsigned(hash_value, _WORDS_PER_BLOCK * _HASH_BITS_PER_WORD)
                % num_blocks
            )

        key_hash = xxhash64(*self.columns)
        hash_column = col("_hash")
        # Each task has few keys per block, so shuffling hashes is cheaper than shuffling partially aggregated blocks.
        hashes = (
            self._rows.select(key_hash.alias("_hash"))
            .withColumn("_block", get_block_index(hash_column))
            .repartition("_block")
        )
        bloom_filter = hashes.groupBy("_block").agg(
            *(
                bit_or(mask).alias(word)
                for word, mask in _bloom_filter_masks(hash_column).items()
            )
        )
        bit_checks = [
            col(word).bitwiseAND(mask) != 0
            for word, mask in _bloom_filter_masks(key_hash).items()
        ]
        return target.join(
            broadcast(bloom_filter),
            [get_block_index(key_hash) == col("_block"), *bit_checks],
            how,
        )

    def candidates(self, target: DataFrame) -> DataFrame:
        """Return target rows with a matching key, plus possible false positives, without shuffling `target`."""
        if is_broadcastable(self._count):
            return null_safe_join(target, self._keys, self.columns, "left_semi")
        return self._sift(target, "left_semi")

    def within(self, target: DataFrame) -> DataFrame:
        """Return target rows whose key is in the set (semi join)."""
        candidates = self.candidates(target)
        return (
            candidates
            if is_broadcastable(self._count)
            else null_safe_join(candidates, self._keys, self.columns, "left_semi")
        )

    def _join_keeping_misses(
        self, target: DataFrame, rows: DataFrame, how: str
    ) -> DataFrame:
        if is_broadcastable(self._count):
            return null_safe_join(target, rows, self.columns, how)
        joined = null_safe_join(self.candidates(target), rows, self.columns, how)
        return joined.unionByName(
            self._sift(target, "left_anti"), allowMissingColumns=True
        )

    def outside(self, target: DataFrame) -> DataFrame:
        """Return target rows whose key is not in the set (anti join)."""
        return self._join_keeping_misses(target, self._keys, "left_anti")

    def attach_to(self, target: DataFrame) -> DataFrame:
        """Left-join the set's source rows onto `target`, adding their non-key columns (null where unmatched)."""
        return self._join_keeping_misses(
            target, broadcast_if_small(self._rows, self._count), "left"
        )


def join_dimension(
    rows: DataFrame,
    row_count: int,
    dimension: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a dimension table to `row_count` rows, which should be cheap to rescan.

    If the dimension is too large to broadcast, its hot-key entries (e.g. on-the-hour timestamps) are still broadcast.
    Only rows with infrequent keys are shuffled, which avoids skew in the shuffle.
    """

    def join(left: DataFrame, right: DataFrame, join_type: str) -> DataFrame:
        return (
            null_safe_join(left, right, key, join_type)
            if nulls_match
            else left.join(right, list(key), join_type)
        )

    if is_broadcastable(row_count) or how not in ("inner", "left"):
        return join(rows, dimension, how)
    string_columns = [name for name, dtype in dimension.dtypes if dtype == "string"]
    if is_broadcastable(
        dimension.agg(F.sum(broadcast_weight(string_columns))).first()[0] or 0
    ):
        return join(rows, broadcast(dimension), how)
    # This frequency threshold keeps the number of hot keys below the broadcast limit.
    hot_keys = (
        rows.groupBy(*key)
        .count()
        .filter(col("count") > row_count / joins.BROADCAST_IDS)
        .select(*key)
    )
    hot_entries = materialize_as_table(
        join(dimension, broadcast(hot_keys), "left_semi")
    )
    remaining_rows = join(rows, broadcast(hot_entries.select(*key)), "left_anti")
    return join(rows, broadcast(hot_entries), "inner").unionByName(
        join(remaining_rows, dimension, how)
    )
