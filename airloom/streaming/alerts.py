"""Sessionize poor air quality readings into per-city alerts, which extend and merge as readings arrive in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from airloom.functions.instants import (
    MICROS_PER_HOUR,
    epoch_hour,
    micros_between,
    utc_date,
)
from airloom.functions.measures import is_poor_air
from airloom.operators.joins import null_safe_join
from airloom.operators.sequences import merge_runs, merge_runs_across_blocks
from airloom.plans.warehouse.changes import filter_loadable
from airloom.schemas import CITY_KEY, READING_KEY
from airloom.session import together
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table, collect_periods
from airloom.streaming.runner import start_table_updates
from airloom.workspace import materialize

ALERT_GAP_US = 2 * MICROS_PER_HOUR
ALERT_AGGREGATIONS = {"instants": F.sum, "peak_aqi": F.max}

POOR_INSTANTS = Table(
    "poor_instants", "ville STRING, pays STRING, timestamp_utc TIMESTAMP"
)
# Stored alerts are split at period boundaries, so a micro-batch only needs to read its own periods.
ALERT_PARTS = Table(
    "alert_parts",
    "ville STRING, pays STRING, first TIMESTAMP, last TIMESTAMP, instants BIGINT, peak_aqi INT",
)


def _is_within_alert_gap(last: Column, first: Column) -> Column:
    return micros_between(last, first) <= ALERT_GAP_US


def _update_alerts(snapshot: Snapshot, readings: DataFrame) -> None:
    readings = snapshot.with_period(readings, utc_date("timestamp_utc"))
    periods = collect_periods(readings)
    seen_keys = snapshot.read(POOR_INSTANTS, periods).select(
        *READING_KEY, lit(True).alias("seen")
    )
    unique_readings = readings.groupBy(*READING_KEY, PERIOD_COLUMN).agg(
        F.max("aqi").alias("aqi")
    )
    unique_readings = materialize(
        null_safe_join(unique_readings, seen_keys, READING_KEY, "left")
    )

    # Readings in the same hour always share an alert, so pre-aggregate to one interval per city and hour.
    group_cols = [*CITY_KEY, PERIOD_COLUMN]
    hourly_intervals = unique_readings.groupBy(
        *group_cols, epoch_hour("timestamp_utc").alias("hour")
    ).agg(
        F.min("timestamp_utc").alias("first"),
        F.max("timestamp_utc").alias("last"),
        count_if(col("seen").isNull()).alias("instants"),
        F.max("aqi").alias("peak_aqi"),
    )
    intervals = snapshot.read(ALERT_PARTS, periods).unionByName(
        hourly_intervals.drop("hour")
    )
    together(
        snapshot.spark,
        lambda: snapshot.append(
            POOR_INSTANTS, unique_readings.filter(col("seen").isNull())
        ),
        lambda: snapshot.append(
            ALERT_PARTS,
            merge_runs(intervals, group_cols, _is_within_alert_gap, ALERT_AGGREGATIONS),
            replacing=periods,
        ),
    )


def start_alerts(
    readings: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that groups poor air quality readings at most two hours apart into alerts.

    A later revision does not retract a reading from its alert.
    """
    return start_table_updates(
        filter_loadable(readings).filter(is_poor_air()).select(*READING_KEY, "aqi"),
        root,
        _update_alerts,
        every,
    )


def alerts(snapshot: Snapshot) -> DataFrame:
    merged_alerts = merge_runs_across_blocks(
        snapshot.read(ALERT_PARTS),
        CITY_KEY,
        PERIOD_COLUMN,
        _is_within_alert_gap,
        ALERT_AGGREGATIONS,
    )
    return merged_alerts.withColumnsRenamed({"first": "first_utc", "last": "last_utc"})
