"""Assign consecutive row numbers across a table without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from airloom.workspace import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
# Above this many partitions, offsets are joined as a table instead of inlined, to keep the query plan small.
_MAX_LITERAL_OFFSETS = 32


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
    materialized: bool = False,
) -> NumberedRows:
    """Assign consecutive row numbers starting at `after` + 1, sorted by `order_by` if given.

    Rows are indexed within each partition, then offset by the row counts of the preceding partitions. They are
    materialized in between so that executor loss cannot change the numbering. Set `materialized` if `df` comes
    directly from `materialize`: its row positions are already stable, so it needs no second copy unless sorted.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    indexed = ordered.withColumn(output_column, monotonically_increasing_id())
    if order_by or not materialized:
        indexed = materialize(indexed)
    partition_id = shiftright(output_column, _ROW_INDEX_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=after + 1,
        )
    )
    row_index = col(output_column).bitwiseAND(2**_ROW_INDEX_BITS - 1)
    if len(offsets) <= _MAX_LITERAL_OFFSETS:
        partition_offset = expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})"
        )[partition_id]
        return NumberedRows(
            indexed.withColumn(output_column, partition_offset + row_index),
            sum(row_counts.values()),
        )
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_partition": range(len(offsets)), "_start": offsets})
    )
    joined = indexed.join(broadcast(offsets_df), partition_id == col("_partition"))
    return NumberedRows(
        joined.withColumn(output_column, col("_start") + row_index).drop(
            *offsets_df.columns
        ),
        sum(row_counts.values()),
    )
