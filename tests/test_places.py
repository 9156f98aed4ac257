"""Check the spatial operators against all-pairs SQL on densely clustered cities."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from airloom.operators.chaining import cluster_by_proximity
from airloom.operators.nearest import nearest_neighbours
from airloom.plans.places import areas, maps
from airloom.plans.warehouse.star import read_star
from airloom.statements import load_statement
from tests.awkward import write_tables
from tests.support import assert_matches_sql, utc


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    rng = random.Random(11)

    def generate_cluster(size, latitude, longitude, spread_deg):
        offsets = [
            (rng.uniform(-spread_deg, spread_deg), rng.uniform(-spread_deg, spread_deg))
            for _ in range(size)
        ]
        return [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    locations = [
        *[(40.0, 10.0)] * 150,
        *generate_cluster(100, 40.0, 10.0, 0.002),
        *generate_cluster(60, 40.15, 10.0, 0.012),
        *generate_cluster(60, 40.0, 10.19, 0.015),
        *generate_cluster(120, -20.0, 180.0, 0.9),
        *[(89.9, rng.uniform(-180, 180)) for _ in range(10)],
    ]
    days = [utc(f"2025-01-0{day}") for day in (1, 2, 3, 5)]
    fact_keys = [
        (city_id, time_id)
        for city_id in range(len(locations))
        for time_id in range(len(days))
        if rng.random() < 0.15
    ]
    shuffled = rng.sample(locations, len(locations))
    tables = {
        "dim_ville": [
            (city_id, f"Town {city_id}", None, *location)
            for city_id, location in enumerate(shuffled)
        ],
        "dim_temps": [
            (time_id, ts, ts.date(), 0, "Lundi", False, 1, 2025)
            for time_id, ts in enumerate(days)
        ],
        "fact_aqi": [
            {
                "fact_id": fact_id,
                "ville_id": city_id,
                "temps_id": time_id,
                "aqi": 4,
                "pm2_5": rng.uniform(0, 90),
            }
            for fact_id, (city_id, time_id) in enumerate(fact_keys)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


def test_nearest_neighbours_are_exact_when_search_expands(spark, crowded):
    locations_df = areas.filter_valid_locations(
        read_star(spark, crowded).cities
    ).withColumnRenamed("ville_id", "id")
    result_df = nearest_neighbours(
        locations_df, 3, 100, sites_per_cube=8
    ).withColumnRenamed("id", "ville_id")
    assert_matches_sql(result_df, crowded, load_statement("nearest_cities"))


def test_proximity_clusters_are_exact_when_bounding_boxes_are_refined(spark, crowded):
    clustered_df = cluster_by_proximity(
        areas.filter_valid_locations(read_star(spark, crowded).cities),
        15,
        lit(0),
        sites_per_leaf=2,
    )
    result_df = clustered_df.groupBy("chain").agg(
        F.min("ville_id").alias("area_id"), count("*").alias("area_cities")
    )
    assert_matches_sql(
        result_df,
        crowded,
        f"SELECT DISTINCT area_id, area_cities FROM ({load_statement('metro_areas')})",
    )


def test_smog_events_match_sql_on_dense_clusters(spark, crowded):
    assert_matches_sql(
        areas.detect_smog_events(read_star(spark, crowded)),
        crowded,
        load_statement("regional_smog_events"),
    )


def test_estimates_count_every_neighbour_once_across_tiles(spark, crowded):
    result_df = maps.neighbour_estimates(read_star(spark, crowded), sites_per_tile=16)
    assert_matches_sql(result_df, crowded, load_statement("neighbour_estimates"))
