"""Nearest neighbours, metropolitan areas and multi-city smog events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, struct, unix_date

from airloom.functions.measures import is_poor_air
from airloom.functions.sphere import is_valid_coordinate
from airloom.operators.chaining import cluster_by_proximity
from airloom.operators.joins import salted_lookup
from airloom.operators.nearest import nearest_neighbours
from airloom.plans.warehouse.star import Star
from airloom.schemas import COORDINATES
from airloom.workspace import materialize


def filter_valid_locations(cities: DataFrame) -> DataFrame:
    return cities.filter(is_valid_coordinate()).select("ville_id", *COORDINATES)


def nearest_cities(cities: DataFrame, k: int = 3, radius_km: float = 100) -> DataFrame:
    """Return each city's `k` nearest neighbours within `radius_km`."""
    neighbours = nearest_neighbours(
        filter_valid_locations(cities).withColumnRenamed("ville_id", "id"), k, radius_km
    )
    return neighbours.withColumnRenamed("id", "ville_id")


def metro_areas(cities: DataFrame, radius_km: float = 15) -> DataFrame:
    """Group cities into connected components, linking those within `radius_km`. The area ID is the minimum city ID."""
    clustered = materialize(
        cluster_by_proximity(filter_valid_locations(cities), radius_km, lit(0)).select(
            "ville_id", "chain"
        )
    )
    areas = clustered.groupBy("chain").agg(
        F.min("ville_id").alias("area_id"), count("*").alias("area_cities")
    )
    return cities.join(
        salted_lookup(clustered, areas, ["chain"], ["ville_id"]), "ville_id", "left"
    ).select(
        "ville_id",
        coalesce("area_id", "ville_id").alias("area_id"),
        coalesce("area_cities", lit(1)).alias("area_cities"),
    )


def detect_smog_events(star: Star, radius_km: float = 30) -> DataFrame:
    """Assign each poor-air city-day to an event, transitively linking those within `radius_km` and one day."""
    smog_days = (
        star.timed_facts().filter(is_poor_air()).select("ville_id", "date").distinct()
    )
    geolocated = materialize(
        smog_days.join(filter_valid_locations(star.cities), "ville_id")
    )
    clustered = materialize(
        cluster_by_proximity(geolocated, radius_km, unix_date("date")).select(
            "ville_id", "date", "chain"
        )
    )
    city_stats = clustered.groupBy("chain", "ville_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        count("*").alias("days"),
    )
    events = city_stats.groupBy("chain").agg(
        F.min("first_day").alias("event_start"),
        min_by("ville_id", struct("first_day", "ville_id")).alias("origin_id"),
        F.max("last_day").alias("event_end"),
        count("*").alias("event_cities"),
        F.sum("days").alias("event_days"),
    )
    return salted_lookup(clustered, events, ["chain"], ["ville_id"]).drop("chain")
