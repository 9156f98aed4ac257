"""Spatial report queries."""

from pyspark.sql import DataFrame, SparkSession

from airloom.plans.places import areas, maps
from airloom.plans.warehouse.star import read_star
from airloom.sources.tables import read_table


def nearest_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each city's three nearest monitored neighbours, for use as fallbacks and cross-checks."""
    return areas.nearest_cities(read_table(spark, sf_dir, "dim_ville"))


def metro_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster nearby cities into metropolitan areas that can be reported or polled as a unit."""
    return areas.metro_areas(read_table(spark, sf_dir, "dim_ville"))


def regional_smog_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect smog events across neighbouring cities and consecutive days."""
    return areas.detect_smog_events(read_star(spark, sf_dir))


def neighbour_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each city's daily PM2.5 from its neighbours, to validate its readings and fill missing days."""
    return maps.neighbour_estimates(read_star(spark, sf_dir))


def daily_pollution_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily PM2.5 on a one-degree grid."""
    return maps.build_daily_grid(read_star(spark, sf_dir))
