"""Flatten parsed documents into readings and deduplicate them by city and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    posexplode,
    when,
    zeroifnull,
)

from airloom.functions.instants import from_epoch, is_valid_epoch
from airloom.operators.dedup import keep_last
from airloom.operators.numbering import NumberedRows, number_rows

# The country is not part of the key, so cities with the same name in different countries collide.
CLEAN_KEY = ("ville", "timestamp_utc")


def explode_entries(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each document's list into one row per `entry`, with its index `pos`, `_meta` and the passthrough columns."""
    return documents.select(
        *passthrough_cols, "_meta", posexplode("list").alias("pos", "entry")
    )


def filter_timestamped_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries whose `dt` is a valid epoch timestamp. Zero is valid."""
    return entries.filter(is_valid_epoch(col("entry.dt")))


def flatten(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the passthrough columns, `pos` and the 14 clean columns for each timestamped entry.

    The location comes from `_meta`. The API's own `coord` is sometimes less precise and would give one city
    multiple locations.
    """
    return filter_timestamped_entries(
        explode_entries(documents, *passthrough_cols)
    ).select(
        *passthrough_cols,
        "pos",
        "_meta.ville",
        "_meta.pays",
        col("_meta.lat").alias("latitude"),
        col("_meta.lon").alias("longitude"),
        from_epoch(col("entry.dt")).alias("timestamp_utc"),
        "entry.main.aqi",
        "entry.components.*",
    )


def deduplicate(
    readings: DataFrame, order_cols: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Keep the entire last row by `order_cols` for each city name and exact timestamp, dropping null timestamps."""
    return keep_last(
        readings.filter(col("timestamp_utc").isNotNull()),
        CLEAN_KEY,
        order_cols,
        **aggregations,
    )


def sort_for_export(readings: DataFrame) -> NumberedRows:
    """Sort by timestamp, then city with nulls last, and number the rows in `row_no`."""
    return number_rows(readings, "row_no", ["timestamp_utc", asc_nulls_last("ville")])


def summarize_cleaning(readings: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows kept and dropped by cleaning, and the cities and time range covered."""
    key_counts = readings.groupBy(*CLEAN_KEY).count()
    has_timestamp = col("timestamp_utc").isNotNull()
    row_count = col("count")
    return key_counts.agg(
        zeroifnull(F.sum(row_count)).alias("input_rows"),
        zeroifnull(F.sum(when(~has_timestamp, row_count))).alias("untimed_rows"),
        zeroifnull(F.sum(when(has_timestamp, row_count - 1))).alias("duplicate_rows"),
        count("timestamp_utc").alias("clean_rows"),
        count_distinct(when(has_timestamp, col("ville"))).alias("cities"),
        count_distinct("timestamp_utc").alias("instants"),
        F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"),
    )
