"""Replay a full input table through each streaming query in arrival order, restarting the query between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from airloom.plans.inputs import create_seeded_warehouse
from airloom.plans.warehouse.changes import stored_id
from airloom.schemas import STORED_READING_COLUMNS
from airloom.sources.snapshots import Snapshot
from airloom.sources.tables import read_table
from airloom.streaming import alerts, boards, refresh, revisable
from airloom.streaming.runner import StartQueryFn, replay
from airloom.workspace import new_temp_path


def _replay_stream(
    df: DataFrame,
    start_query: StartQueryFn,
    arrival_col: str = "landed_at",
    deliveries: int = 2,
) -> Snapshot:
    root = new_temp_path(df.sparkSession, "stream")
    replay(df, unix_micros(arrival_col), start_query, root, deliveries)
    return Snapshot(df.sparkSession, root)


def _build_star_from_stream(
    df: DataFrame, start_query: StartQueryFn, arrival_col: str, sf_dir: str
) -> DataFrame:
    warehouse = create_seeded_warehouse(df.sparkSession, sf_dir)
    last_stored_id = warehouse.last_id()
    replay(df, unix_micros(arrival_col), start_query, warehouse.root, deliveries=3)
    return (
        warehouse.star()
        .wide_in_place()
        .select(*STORED_READING_COLUMNS, stored_id("fact_id", last_stored_id))
    )


def stream_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream feed documents into the seeded star schema and return its readings."""
    return _build_star_from_stream(
        read_table(spark, sf_dir, "feed_documents"),
        refresh.start_loading,
        "landed_at",
        sf_dir,
    )


def stream_raw_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream raw files into the seeded star schema, reading each file once instead of on every hourly rebuild."""
    return _build_star_from_stream(
        read_table(spark, sf_dir, "raw_files"),
        refresh.start_loading_files,
        "modified_at",
        sf_dir,
    )


def stream_clean_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the clean and quarantine tables as raw files arrive, and return the clean table."""
    files = read_table(spark, sf_dir, "raw_files")
    return refresh.clean_readings(
        _replay_stream(files, refresh.start_cleaning, "modified_at", deliveries=3)
    )


def stream_document_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate an at-least-once feed, returning the latest version of each document."""
    return refresh.landed_documents(
        _replay_stream(
            read_table(spark, sf_dir, "feed_documents"), refresh.start_landing
        )
    )


def stream_ingest_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly ingestion metrics per feed: total, invalid and late row counts."""
    return boards.ingest_hours(
        _replay_stream(
            read_table(spark, sf_dir, "reading_rows"), boards.start_ingest_monitor
        )
    )


def stream_latest_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reading per city. Older readings from a late backfill never replace it."""
    return boards.latest_readings(
        _replay_stream(
            read_table(spark, sf_dir, "reading_rows"), boards.start_latest_readings
        )
    )


def stream_sliding_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's 24-hour sliding mean of fine particulate matter, accounting for late and revised readings."""
    return revisable.sliding_means(
        _replay_stream(
            read_table(spark, sf_dir, "reading_rows"), revisable.start_sliding_means
        )
    )


def stream_feed_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile polled readings with the history feed, including those still awaiting a match."""
    readings = read_table(spark, sf_dir, "reading_rows")
    return revisable.confirmations(
        _replay_stream(readings, revisable.start_mixed_confirmations)
    )


def stream_alert_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per city and session of poor air quality, merging sessions that a late reading connects."""
    return alerts.alerts(
        _replay_stream(read_table(spark, sf_dir, "reading_rows"), alerts.start_alerts)
    )
