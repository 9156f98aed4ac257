"""Daily pollution maps: one-degree grid aggregation and spatial interpolation from neighbouring cities."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    floor,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from airloom.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    cube,
    neighbouring_grid_cells,
    point,
)
from airloom.operators.joins import salted_lookup
from airloom.operators.running import running_totals
from airloom.operators.tiles import compare_in_tiles, flat_values
from airloom.plans.places.areas import filter_valid_locations
from airloom.plans.reports.series import compute_daily_means
from airloom.plans.warehouse.star import Star
from airloom.schemas import COORDINATES
from airloom.workspace import materialize, materialize_as_table

SITES_PER_TILE = 1024
NEIGHBOUR_TOTALS_SCHEMA = pa.schema(
    {
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "day": pa.int32(),
        "cities": pa.int64(),
        "weight": pa.float64(),
        "total": pa.float64(),
    }
)


def build_daily_grid(star: Star) -> DataFrame:
    """Compute the mean and maximum of the cities' daily PM2.5 means in each one-degree grid cell."""
    cell = [
        floor(name).cast("int").alias(alias)
        for name, alias in zip(COORDINATES, ("cell_lat", "cell_lon"))
    ]
    return (
        compute_daily_means(star.timed_facts())
        .join(filter_valid_locations(star.cities), "ville_id")
        .groupBy("date", *cell)
        .agg(
            count("*").alias("cities"),
            avg("mean").alias("mean_pm2_5"),
            F.max("mean").alias("max_pm2_5"),
        )
    )


def _distances_km(asking: pa.Table, around: pa.Table) -> np.ndarray:
    """Compute pairwise great-circle distances between nearby sites, centring on one site to preserve precision."""
    a, b = (
        np.column_stack([tile[axis].to_numpy() for axis in AXES])
        for tile in (asking, around)
    )
    a, b = a - b[0], b - b[0]
    chords = np.sqrt(
        np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)
    )
    return (
        2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_KM), 1))
    )


def _compute_neighbour_totals(
    reach_km: float, asking: pa.Table, around: pa.Table
) -> list:
    """For each query site and day, sum the city counts, weights and weighted values of other sites within `reach_km`."""
    distances = _distances_km(asking, around)
    lat_differs, lon_differs = (
        asking[name].to_numpy()[:, None] != around[name].to_numpy()
        for name in COORDINATES
    )
    is_neighbour = (distances <= reach_km) & (lat_differs | lon_differs)
    weights = is_neighbour / np.maximum(distances, 1) ** 2

    days, day_index = np.unique(flat_values(around, "day"), return_inverse=True)
    city_counts, totals = np.zeros((2, around.num_rows, len(days)))
    indices = (
        pc.list_parent_indices(around["day"].combine_chunks()).to_numpy(),
        day_index,
    )
    city_counts[indices], totals[indices] = flat_values(around, "cities"), flat_values(
        around, "total"
    )

    neighbour_counts = is_neighbour @ city_counts
    site, day = nonzero = neighbour_counts.nonzero()
    sums = [
        neighbour_counts[nonzero].astype(np.int64),
        (weights @ city_counts)[nonzero],
        (weights @ totals)[nonzero],
    ]
    return [
        asking["latitude"].take(site),
        asking["longitude"].take(site),
        days[day],
        *sums,
    ]


def _with_peer_totals(observed: DataFrame) -> DataFrame:
    """Add leave-one-out totals per site and day. Prefix and suffix sums keep a city's own outlier out of its total."""
    sum_inputs = observed.withColumns(
        {"before": col("observed"), "after": col("observed")}
    )
    site_day_key = [*COORDINATES, "day"]
    summed = running_totals(
        sum_inputs,
        site_day_key,
        "ville_id",
        {"before": F.sum},
        {"after": F.sum},
        with_own=False,
    )
    peer_total = zeroifnull("before") + zeroifnull("after")
    return summed.select("ville_id", "day", "observed", peer_total.alias("peer_total"))


def neighbour_estimates(
    star: Star, reach_km: float = 30, sites_per_tile: int = SITES_PER_TILE
) -> DataFrame:
    """Estimate each city's daily PM2.5 from other cities within `reach_km`, weighted by inverse squared distance.

    All neighbours are used. Cities with identical coordinates are aggregated into one site. Cross-site sums are matrix
    products over bounded-size tiles, which spreads dense regions across tasks and avoids emitting a row per pair.
    """
    # Materialize as a table: left as a filtered scan, this inflates the final joins' query plan to tens of megabytes.
    cities = materialize_as_table(filter_valid_locations(star.cities))
    observed = materialize(
        compute_daily_means(star.timed_facts())
        .join(cities, "ville_id")
        .select(
            "ville_id",
            *COORDINATES,
            unix_date("date").alias("day"),
            col("mean").alias("observed")
        )
    )
    site_days = observed.groupBy(*COORDINATES, "day").agg(
        count("*").alias("cities"), F.sum("observed").alias("total")
    )
    series = site_days.groupBy(*COORDINATES).agg(
        collect_list(struct("day", "cities", "total")).alias("days")
    )

    def with_point(sites: DataFrame) -> DataFrame:
        return materialize_as_table(
            sites.withColumns({"id": xxhash64(*COORDINATES), "point": point()})
        )

    query_sites = with_point(cities.select(*COORDINATES).distinct())
    candidate_sites = with_point(
        series.select(*COORDINATES, "days.day", "days.cities", "days.total")
    )
    site_point = col("point")
    cell_size_km = 2 * reach_km
    neighbour_totals = compare_in_tiles(
        query_sites.select(
            "id",
            "point.*",
            explode(neighbouring_grid_cells(site_point, cell_size_km)).alias("cell"),
        ),
        candidate_sites.select(
            "id",
            "point.*",
            "day",
            "cities",
            "total",
            cube(site_point, cell_size_km).alias("cell"),
        ),
        partial(_compute_neighbour_totals, reach_km),
        NEIGHBOUR_TOTALS_SCHEMA,
        sites_per_tile,
    )
    site_totals = site_days.withColumnsRenamed(
        {"cities": "site_cities", "total": "site_total"}
    )
    sum_columns = ("cities", "weight", "total", "site_cities", "site_total")
    sums = materialize(
        neighbour_totals.unionByName(site_totals, allowMissingColumns=True)
        .groupBy(*COORDINATES, "day")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in sum_columns))
    )

    # Other cities at the same site each have weight 1.
    peer_count = col("site_cities") - col("observed").isNotNull().cast("int")
    return (
        salted_lookup(cities, sums, COORDINATES, ["ville_id"])
        .join(_with_peer_totals(observed), ["ville_id", "day"], "left")
        .filter(col("cities") + peer_count > 0)
        .select(
            "ville_id",
            date_from_unix_date("day").alias("date"),
            (col("cities") + peer_count).alias("neighbours"),
            (
                (col("total") + coalesce("peer_total", "site_total"))
                / (col("weight") + peer_count)
            ).alias("estimate"),
            "observed",
        )
    )
