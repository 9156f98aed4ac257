"""Single-linkage spatial clustering that avoids enumerating all pairs in dense areas.

Space is divided into grid cells small enough that any two points in a cell are within the distance threshold, so each
cell is one graph node regardless of its point count. Nearby nodes are linked once any pair of their points is within
the threshold, and pruned if their bounding boxes are beyond it. Only unresolved box pairs are subdivided.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from airloom.functions.sphere import (
    AXES,
    chord_km,
    cube,
    neighbouring_grid_cells,
    distance_km,
    point,
)
from airloom.operators.components import connected_components, relabel
from airloom.workspace import materialize

SPLIT_FACTOR = 4
SITES_PER_LEAF = 32
TOLERANCE_KM = 1e-6


def _box_key(cell_size_km: float) -> Column:
    cell = cube(col("point"), cell_size_km)
    return concat_ws(":", "step", *(cell[axis] for axis in AXES))


def _build_bounding_boxes(sites: DataFrame, *group_columns: str) -> DataFrame:
    """Build a `box` struct per box name, holding its node, site count, representative point (`witness`) and bounds."""
    summary = sites.groupBy(*group_columns, "name", "node").agg(
        count("*").alias("sites"),
        F.min("point").alias("witness"),
        *(F.min(col("point")[axis]).alias(f"min_{axis}") for axis in AXES),
        *(F.max(col("point")[axis]).alias(f"max_{axis}") for axis in AXES),
    )
    return summary.select(
        *group_columns, struct(*summary.columns[len(group_columns) :]).alias("box")
    )


def _min_box_distance_km(a: Column, b: Column) -> Column:
    gaps = [
        greatest(
            a[f"min_{axis}"] - b[f"max_{axis}"],
            b[f"min_{axis}"] - a[f"max_{axis}"],
            lit(0.0),
        )
        for axis in AXES
    ]
    return sqrt(reduce(add, (gap * gap for gap in gaps)))


def _candidate_box_pairs(boxes: DataFrame, max_distance_km: float) -> DataFrame:
    """Return each candidate node pair (`a`, `b`) once. The grid geometry bounds the number of candidates per node."""
    # Representative points of linked nodes are at most three times the distance threshold apart.
    cell_size_km = 2 * 3 * max_distance_km
    representative = col("box.witness")
    probes = boxes.select(
        "step",
        col("box").alias("a"),
        explode(neighbouring_grid_cells(representative, cell_size_km)).alias("cube"),
    )
    targets = boxes.select(
        col("box").alias("b"),
        cube(representative, cell_size_km).alias("cube"),
        posexplode(array("step", col("step") - 1)).alias("ahead", "step"),
    )
    pairs = probes.join(targets, ["cube", "step"])
    return pairs.filter((col("ahead") == 1) | (col("a.node") < col("b.node"))).select(
        "a", "b"
    )


def _build_proximity_edges(
    sites: DataFrame, max_distance_km: float, cell_size_km: float, sites_per_leaf: int
) -> DataFrame:
    a, b = col("a"), col("b")
    sites = sites.withColumn("name", col("node"))
    pairs = _candidate_box_pairs(
        materialize(_build_bounding_boxes(sites, "step")), max_distance_km
    )
    edge_dfs = []
    while True:
        candidates = pairs.filter(
            _min_box_distance_km(a, b) <= chord_km(max_distance_km) + TOLERANCE_KM
        )
        nodes = struct(a["node"].alias("a"), b["node"].alias("b"))
        is_linked = distance_km(a["witness"], b["witness"]) <= max_distance_km
        evaluated = materialize(
            candidates.withColumns({"nodes": nodes, "linked": is_linked})
        )
        edge_dfs.append(evaluated.filter("linked").select("nodes"))
        splittable = evaluated.filter(~col("linked") & (a["sites"] + b["sites"] > 2))
        unresolved = splittable.join(edge_dfs[-1], "nodes", "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs).select("nodes.*")

        cell_size_km /= SPLIT_FACTOR
        parents = (
            unresolved.select(inline(array(a, b))).select("name", "sites").distinct()
        )
        is_leaf = (col("sites") <= sites_per_leaf) | lit(cell_size_km < TOLERANCE_KM)
        site_key = concat_ws("@", "step", "point.latitude", "point.longitude")
        child_columns = {
            "parent": col("name"),
            "name": when(is_leaf, site_key).otherwise(_box_key(cell_size_km)),
        }
        sites = materialize(
            sites.join(parents, "name").withColumns(child_columns).drop("sites")
        )
        children = _build_bounding_boxes(sites, "parent")
        pairs = (
            unresolved.select(a["name"].alias("parent_a"), b["name"].alias("parent_b"))
            .join(children.toDF("parent_a", "a"), "parent_a")
            .join(children.toDF("parent_b", "b"), "parent_b")
            .select("a", "b")
        )


def cluster_by_proximity(
    locations: DataFrame,
    max_distance_km: float,
    step: Column,
    sites_per_leaf: int = SITES_PER_LEAF,
) -> DataFrame:
    """Add `chain`, a cluster label shared by rows that are linked directly or transitively.

    Two rows are linked if they are within `max_distance_km` and their integer `step` (e.g. a day) differs by at most 1.
    """
    cell_size_km = (chord_km(max_distance_km) - TOLERANCE_KM) / math.sqrt(3)
    gridded = locations.withColumns({"step": step, "point": point()}).withColumn(
        "node", _box_key(cell_size_km)
    )
    edges = _build_proximity_edges(
        gridded.select("node", "step", "point").distinct(),
        max_distance_km,
        cell_size_km,
        sites_per_leaf,
    )
    return relabel(gridded, "node", connected_components(edges)).select(
        *locations.columns, col("node").alias("chain")
    )
