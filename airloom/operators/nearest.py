"""Exact nearest-neighbour search on the globe, with linear cost regardless of point density."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from airloom.functions.sphere import cube, neighbouring_grid_cells, distance_km, point
from airloom.operators.dedup import top_n_per_key
from airloom.operators.joins import salted_lookup
from airloom.workspace import materialize

SITE_COLUMNS = ["latitude", "longitude"]
RADIUS_STEP = 4
RADIUS_LEVELS = 12
SITES_PER_CELL = 64
# Distances in kilometres that are equal when rounded to this many decimal places count as ties.
DISTANCE_DECIMALS = 6


def _search_radii(
    sites: DataFrame, radius_km: float, sites_per_cube: int
) -> list[float]:
    """Return ascending radii up to `radius_km`, from the largest where a typical site's cell fits `sites_per_cube`."""
    radii = [radius_km]
    while len(radii) < RADIUS_LEVELS:
        cell_counts = sites.groupBy(cube(point(), 2 * radii[0])).agg(
            count("*").cast("double").alias("size")
        )
        if (
            cell_counts.selectExpr("sum(size * size) / sum(size)").first()[0] or 0
        ) <= sites_per_cube:
            break
        radii.insert(0, radii[0] / RADIUS_STEP)
    return radii


def nearest_neighbours(
    locations: DataFrame, k: int, radius_km: float, sites_per_cube: int = SITES_PER_CELL
) -> DataFrame:
    """Find each `id`'s `k` nearest neighbours within the radius: `neighbour_rank`, `neighbour_id` and `distance_km`.

    Locations with identical coordinates are searched once, as a single site. The radius starts small enough for the
    densest area and expands only for sites that need more neighbours, which avoids wide searches in dense areas.
    Ties are broken by the lower id.
    """
    # Fetch one extra candidate because each location matches itself.
    num_candidates = k + 1
    distance_order = [F.round("distance_km", DISTANCE_DECIMALS), "neighbour_id"]
    lowest_ids = materialize(
        top_n_per_key(locations, SITE_COLUMNS, ["id"], num_candidates, "rank")
    )
    targets = lowest_ids.select(
        col("id").alias("neighbour_id"), point().alias("target")
    )
    pending_sites = lowest_ids.filter(col("rank") == 1).select(*SITE_COLUMNS)

    def search_within_radius(sites: DataFrame, radius: float) -> DataFrame:
        origin, target = col("origin"), col("target")
        probes = sites.withColumn("origin", point()).withColumn(
            "cube", explode(neighbouring_grid_cells(origin, 2 * radius))
        )
        pairs = probes.join(
            targets.withColumn("cube", cube(target, 2 * radius)), "cube"
        )
        distances = pairs.select(
            *SITE_COLUMNS,
            "neighbour_id",
            distance_km(origin, target).alias("distance_km")
        )
        return top_n_per_key(
            distances.filter(col("distance_km") <= radius),
            SITE_COLUMNS,
            distance_order,
            num_candidates,
            "rank",
        )

    result_dfs = []
    for radius in _search_radii(pending_sites, radius_km, sites_per_cube)[:-1]:
        candidates = materialize(search_within_radius(pending_sites, radius))
        # A neighbour on the search boundary could tie with one just outside it.
        is_final = (col("rank") == num_candidates) & (
            col("distance_km") < radius - 2 * 10.0**-DISTANCE_DECIMALS
        )
        resolved_sites = candidates.filter(is_final).select(*SITE_COLUMNS)
        result_dfs.append(candidates.join(resolved_sites, SITE_COLUMNS, "left_semi"))
        pending_sites = materialize(
            pending_sites.join(resolved_sites, SITE_COLUMNS, "left_anti")
        )

    site_neighbours = reduce(
        DataFrame.unionByName,
        result_dfs,
        search_within_radius(pending_sites, radius_km),
    )
    neighbours = salted_lookup(locations, site_neighbours, SITE_COLUMNS, ["id"]).filter(
        col("id") != col("neighbour_id")
    )
    ranked = top_n_per_key(neighbours, ["id"], distance_order, k, "neighbour_rank")
    return ranked.select("id", "neighbour_rank", "neighbour_id", "distance_km")
