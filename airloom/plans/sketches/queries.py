"""Queries for the approximate reports."""

from pyspark.sql import DataFrame, SparkSession

from airloom.plans.sketches import estimates
from airloom.plans.warehouse.star import read_star
from airloom.sources.tables import read_table
from airloom.workspace import materialize_as_table


def approx_distinct_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct cities, timestamps and clean rows by day, by month and in total from stored daily sketches."""
    return estimates.estimate_distinct_counts(
        materialize_as_table(
            estimates.build_daily_sketches(read_table(spark, sf_dir, "reading_rows"))
        )
    )


def approx_pollutant_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly pollutant percentiles per country, with sufficient accuracy for dashboards."""
    return estimates.estimate_monthly_percentiles(read_star(spark, sf_dir))


def approx_busiest_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find over-polled cities that account for a disproportionate share of the feed and the service quota."""
    return estimates.find_heavy_hitter_cities(read_table(spark, sf_dir, "reading_rows"))
