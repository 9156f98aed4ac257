"""Report queries on the star schema."""

from pyspark.sql import DataFrame, SparkSession

from airloom.plans.reports import export, series, statistics, summaries
from airloom.plans.warehouse.star import read_star
from airloom.sources.tables import read_table, ensure_min_partitions
from airloom.workspace import new_temp_path


def hourly_gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each city's PM2.5 to an hourly series and interpolate short gaps."""
    return series.interpolate_hourly_gaps(read_star(spark, sf_dir).timed_facts())


def rolling_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every reading with its trailing 24-hour PM2.5 mean and 8-hour ozone mean."""
    return series.with_rolling_means(read_star(spark, sf_dir).timed_facts())


def pollution_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect sustained episodes of poor air quality per city, with their duration and peak."""
    return series.detect_episodes(read_star(spark, sf_dir).timed_facts())


def latest_city_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's latest stored reading and identify cities with stale data."""
    return series.latest_readings(read_star(spark, sf_dir))


def daily_city_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize air quality per city and day: coverage, maximum and typical AQI, and the mean of each pollutant."""
    return summaries.build_daily_summary(read_star(spark, sf_dir))


def calendar_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up air quality by country, year and month, with subtotals and a grand total."""
    return summaries.build_calendar_rollup(read_star(spark, sf_dir))


def weekday_hour_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic-related gases, ozone and particulate matter by country, day of week and hour."""
    return summaries.build_weekly_profile(read_star(spark, sf_dir))


def weekend_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare weekend and weekday levels for each city and pollutant."""
    return summaries.compute_weekend_effect(read_star(spark, sf_dir).timed_facts())


def exceedance_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the days per year on which each city exceeded the daily pollutant limits."""
    return summaries.count_exceedance_days(read_star(spark, sf_dir).timed_facts())


def worst_cities_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most polluted cities of each month, with their previous month's rank."""
    return summaries.rank_most_polluted_cities(read_star(spark, sf_dir))


def pollutant_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact yearly percentiles per city and pollutant, as required for air quality reporting."""
    return statistics.compute_yearly_percentiles(read_star(spark, sf_dir).timed_facts())


def pollutant_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each city."""
    return statistics.compute_correlations(
        ensure_min_partitions(read_table(spark, sf_dir, "fact_aqi"))
    )


def city_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each city's PM2.5 trend, robust to outlier days."""
    return statistics.compute_trends(read_star(spark, sf_dir).timed_facts())


def star_wide_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by year and month, then read it back."""
    return export.export_wide(read_star(spark, sf_dir), new_temp_path(spark, "wide"))
