"""Inputs for the named queries (a data directory's catalog, recorded responses and star schema) and temporary sinks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airloom.plans.cleaning.rebuild import CleanZone
from airloom.plans.warehouse.loading import Warehouse
from airloom.plans.warehouse.star import read_star
from airloom.sources.catalog import read_catalog
from airloom.sources.raw_zone import RawZone
from airloom.sources.service import (
    FetchFn,
    make_current_replay_fetcher,
    make_history_replay_fetcher,
)
from airloom.sources.tables import read_table
from airloom.workspace import new_temp_path

BACKFILL_RANGE = (date(2025, 1, 7), date(2025, 1, 10))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, f"{data_dir}/city_catalog.parquet")


def make_current_fetcher(
    spark: SparkSession, data_dir: str, run_at: datetime
) -> FetchFn:
    return make_current_replay_fetcher(
        read_table(spark, data_dir, "current_responses"), run_at
    )


def make_history_fetcher(spark: SparkSession, data_dir: str) -> FetchFn:
    return make_history_replay_fetcher(read_table(spark, data_dir, "history_responses"))


def create_raw_zone(spark: SparkSession) -> RawZone:
    return RawZone(spark, new_temp_path(spark, "raw"))


def create_clean_zone(spark: SparkSession) -> CleanZone:
    return CleanZone(spark, new_temp_path(spark, "clean"))


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_temp_path(spark, "warehouse"))


def create_seeded_raw_zone(spark: SparkSession, data_dir: str) -> RawZone:
    """Create a raw zone seeded with the raw files in `data_dir`."""
    zone = create_raw_zone(spark)
    zone.add(read_table(spark, data_dir, "raw_files"))
    return zone


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the star schema in `data_dir`."""
    return create_warehouse(spark).adopt(read_star(spark, data_dir), as_is=True)
