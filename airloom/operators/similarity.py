"""Approximate nearest neighbour search using a hierarchical k-means tree.

The tree gains a level whenever the data grows by the branching factor, so a query probes the same few cells per level
at any scale. The top level has at most `branching` centroids, which are broadcast. Lower levels stay distributed as
DataFrames, and every task processes a tile of bounded size.

Input rows have a unique `id`, an `owner` and a `vector`. Vectors with the same owner never match.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from airloom.operators.dedup import top_n_per_key
from airloom.operators.tiles import compare_in_tiles, flat_values
from airloom.workspace import materialize

WIDENING_FACTOR = 4

MATCH_SCHEMA = pa.schema(
    {"id": pa.int64(), "match": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    cell_size: int = 32
    branching: int = 128
    cells_probed: int = 8
    tile_rows: int = 2048
    refinements: int = 2


def _tile_to_matrix(tile: pa.Table) -> np.ndarray:
    return flat_values(tile, "vector").reshape(tile.num_rows, -1)


def _relative_squared_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute squared distances without each query's squared norm, which does not affect the ranking."""
    return (targets * targets).sum(axis=1) - 2 * queries @ targets.T


def _top_k_in_tile(count: int, queries: pa.Table, targets: pa.Table) -> list:
    """Find each query's nearest targets within one tile, excluding same-owner pairs if the targets have an owner."""
    targets = targets.sort_by("id")
    query_matrix = _tile_to_matrix(queries)
    target_matrix = _tile_to_matrix(targets)
    scores = np.nan_to_num(
        _relative_squared_distances(query_matrix, target_matrix), copy=False
    )
    if "owner" in targets.column_names:
        scores[queries["owner"].to_numpy()[:, None] == targets["owner"].to_numpy()] = (
            np.inf
        )
    count = min(count, targets.num_rows)
    query_idx = np.arange(len(query_matrix)).repeat(count)
    target_idx = np.argpartition(scores, count - 1, axis=1)[:, :count].ravel()
    valid_mask = scores[query_idx, target_idx] < np.inf
    query_idx = query_idx[valid_mask]
    target_idx = target_idx[valid_mask]
    distances = np.linalg.norm(
        query_matrix[query_idx] - target_matrix[target_idx], axis=1
    )
    return [queries["id"].take(query_idx), targets["id"].take(target_idx), distances]


def _top_k_across_cells(
    queries: DataFrame, targets: DataFrame, count: int, config: SearchConfig
) -> DataFrame:
    """Return each query's nearest targets across all its probed cells, as `id`, `match`, `distance` and `rank`."""
    matches = compare_in_tiles(
        queries, targets, partial(_top_k_in_tile, count), MATCH_SCHEMA, config.tile_rows
    )
    return top_n_per_key(matches, ["id"], ["distance", "match"], count, "rank")


def _assign_top_level_cells(
    vectors: DataFrame, centroids: DataFrame, num_probes: int
) -> DataFrame:
    """Assign each vector to its `num_probes` nearest top-level cells. The few centroids are sent to every task."""
    centroid_table = centroids.select("id", "vector").toArrow()

    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        scores = _relative_squared_distances(
            _tile_to_matrix(pa.table({"vector": batch})),
            _tile_to_matrix(centroid_table),
        )
        return pa.array(
            centroid_table["id"]
            .to_numpy()[scores.argsort(axis=1)[:, :num_probes]]
            .tolist()
        )

    return vectors.withColumn(
        "cell", explode(arrow_udf(find_nearest_cells, "ARRAY<BIGINT>")("vector"))
    )


def _assign_child_cells(
    vectors: DataFrame,
    assignments: DataFrame,
    centroids: DataFrame,
    num_probes: int,
    config: SearchConfig,
) -> DataFrame:
    """Assign each vector to the `num_probes` nearest children of its current cells, or to top-level cells if unassigned."""
    if "cell" not in assignments.columns:
        return _assign_top_level_cells(vectors, centroids, num_probes)
    cells = materialize(
        _top_k_across_cells(assignments, centroids, num_probes, config).select(
            "id", col("match").alias("cell")
        )
    )
    return cells.join(vectors, "id")


def _fit_child_centroids(
    vectors: DataFrame, assignments: DataFrame, fan_out: int, config: SearchConfig
) -> DataFrame:
    """Fit k-means centroids within each `cell`, using all of its vectors. A centroid's `id` identifies a child cell."""
    cell = col("cell") if "cell" in assignments.columns else lit(0)
    seed_hash = xxhash64("vector", cell)
    seeds = assignments.groupBy(
        (cell * fan_out + pmod(seed_hash, lit(fan_out))).alias("id")
    ).agg(min_by("vector", seed_hash))
    mean_vector = array(
        *(avg(col("vector")[dim]) for dim in range(len(vectors.first().vector)))
    )

    def materialize_centroids(children: DataFrame) -> DataFrame:
        return materialize(
            children.toDF("id", "vector").withColumn("cell", expr(f"id div {fan_out}"))
        )

    centroids = materialize_centroids(seeds)
    for _ in range(config.refinements):
        centroids = materialize_centroids(
            _assign_child_cells(vectors, assignments, centroids, 1, config)
            .groupBy("cell")
            .agg(mean_vector)
        )
    return centroids


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep only enough copies of each vector to fill any query's matches. Further copies could only produce ties."""
    per_owner = top_n_per_key(vectors, ["vector", "owner"], ["id"], count, "rank")
    return top_n_per_key(per_owner, ["vector"], ["id"], 2 * count, "rank").drop("rank")


def find_similar_vectors(
    vectors: DataFrame, count: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `count` neighbours per `id`, or all if fewer exist, as `match`, exact Euclidean `distance` and `rank`."""
    targets = materialize(_limit_duplicate_vectors(vectors, count))
    num_leaves = math.ceil(targets.count() / config.cell_size)
    if not num_leaves:
        return targets.selectExpr("id", "id AS match", "0D AS distance", "1 AS rank")
    depth = max(1, math.ceil(math.log(num_leaves, config.branching)))
    fan_out = min(config.branching, math.ceil(num_leaves ** (1 / depth)))

    levels, assignments = [], targets
    for _ in range(depth):
        levels.append(_fit_child_centroids(targets, assignments, fan_out, config))
        assignments = _assign_child_cells(targets, assignments, levels[-1], 1, config)

    # Retry queries whose cells contain too few vectors from other owners, probing more cells each time.
    results = []
    pending_queries = vectors
    num_probes = config.cells_probed
    while True:
        probes = pending_queries
        for centroids in levels:
            probes = _assign_child_cells(
                pending_queries, probes, centroids, num_probes, config
            )
        matches = _top_k_across_cells(probes, assignments, count, config)
        if num_probes >= fan_out**depth:
            return reduce(DataFrame.unionByName, results, matches)
        matches = materialize(matches)
        completed_ids = matches.filter(col("rank") == count).select("id")
        pending_queries = materialize(
            pending_queries.join(completed_ids, "id", "left_anti")
        )
        if pending_queries.isEmpty():
            return reduce(DataFrame.unionByName, results, matches)
        results.append(matches.join(completed_ids, "id", "left_semi"))
        num_probes *= WIDENING_FACTOR
