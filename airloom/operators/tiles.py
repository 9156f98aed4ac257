"""Tiled pairwise comparison of two DataFrames, using matrices per cell instead of materializing a cross join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airloom.workspace import materialize_as_table


def flat_values(tile: pa.Table, column: str) -> np.ndarray:
    """Flatten an array column into a NumPy array in row-major order."""
    return tile[column].combine_chunks().flatten().to_numpy()


def compare_in_tiles(
    queries: DataFrame,
    targets: DataFrame,
    compare: Callable[[pa.Table, pa.Table], list],
    schema: pa.Schema,
    tile_rows: int,
) -> DataFrame:
    """Apply `compare` to the queries and targets that share a `cell`. It must return the columns of `schema`.

    Both sides of a large cell are hash-bucketed by `id` into tiles of about `tile_rows` rows per side.
    Each query-target pair in a cell appears in exactly one tile.
    """
    tagged = queries.selectExpr("cell", "true AS asks").union(
        targets.selectExpr("cell", "false")
    )
    bucket_counts = tagged.groupBy("cell").agg(
        ceil(count_if("asks") / tile_rows).alias("row"),
        ceil(count_if(~col("asks")) / tile_rows).alias("column"),
    )
    bucket_counts = materialize_as_table(
        bucket_counts.where(least("row", "column") > 0)
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replication_axis: str
    ) -> GroupedData:
        bucketed = df.join(bucket_counts, "cell").withColumn(
            hash_axis, pmod(xxhash64("id"), col(hash_axis))
        )
        replicated = bucketed.withColumn(
            replication_axis, explode(sequence(lit(0), col(replication_axis) - 1))
        )
        # toDF assigns new expression IDs, avoiding ambiguous columns when both sides derive from one DataFrame.
        return replicated.toDF(*replicated.columns).groupBy("cell", "row", "column")

    def compare_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        if not tile_queries.num_rows or not tile_targets.num_rows:
            return schema.empty_table()
        return pa.table(compare(tile_queries, tile_targets), schema=schema)

    cogrouped = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(targets, "column", "row")
    )
    return cogrouped.applyInArrow(compare_tile, from_arrow_schema(schema))
