"""Data quality report queries."""

from pyspark.sql import DataFrame, SparkSession

from airloom.plans.quality import census, feeds, names, series
from airloom.plans.warehouse.star import read_star
from airloom.sources.tables import read_table, read_tables, ensure_min_partitions


def catalog_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the catalog for invalid rows, duplicates, conflicts, file name collisions and cities not yet loaded."""
    return names.audit_catalog(*read_tables(spark, sf_dir, "city_catalog", "dim_ville"))


def city_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants that split one city across dimension rows, and propose a canonical name for each."""
    return names.find_name_variants(
        *read_tables(spark, sf_dir, "city_catalog", "reading_rows", "dim_ville")
    )


def raw_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every key path and value type in the raw documents, with first and last seen times."""
    return census.profile_json_schema(
        ensure_min_partitions(read_table(spark, sf_dir, "raw_files"))
    )


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate keys before deduplication, and whether their values or countries conflict."""
    return feeds.find_duplicate_conflicts(read_table(spark, sf_dir, "reading_rows"))


def arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report arrival latency per city and feed, which indicates when a period can be considered complete."""
    return feeds.compute_arrival_delays(read_table(spark, sf_dir, "reading_rows"))


def city_location_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the history of each city's coordinates, which the city dimension overwrites."""
    return feeds.build_location_history(read_table(spark, sf_dir, "reading_rows"))


def coordinate_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the distance between the requested coordinates and those returned by the API."""
    return feeds.compute_coordinate_drift(read_table(spark, sf_dir, "feed_documents"))


def hourly_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate polled and backfilled readings to the latest record per city and clock hour."""
    return feeds.get_latest_hourly_readings(read_table(spark, sf_dir, "reading_rows"))


def current_vs_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each city's polled readings with the nearest backfilled reading."""
    return feeds.compare_feeds(read_table(spark, sf_dir, "reading_rows"))


def coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the hours missed by hourly ingestion for each city."""
    return series.coverage_gaps(read_star(spark, sf_dir).timed_facts())


def measure_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each measure per city: null, invalid, zero and distinct counts, and value range."""
    return series.profile_measures(
        ensure_min_partitions(read_table(spark, sf_dir, "fact_aqi"))
    )


def stuck_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect periods in which the API kept returning the same PM2.5 value for a city."""
    return series.detect_stuck_runs(read_star(spark, sf_dir).timed_facts())


def pollution_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect individual PM2.5 and PM10 readings far above the median for their city and day."""
    return series.detect_spikes(read_star(spark, sf_dir).timed_facts())
