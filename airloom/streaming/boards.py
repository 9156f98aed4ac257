"""Live dashboard tables. With one row per city or per hour, they fit in Spark's streaming aggregation state."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from airloom import schemas
from airloom.functions.instants import (
    MICROS_PER_DAY,
    epoch_hour,
    hour_start,
    micros_between,
    utc_date,
)
from airloom.operators.dedup import keep_last
from airloom.operators.merge import upsert
from airloom.plans.warehouse.changes import filter_loadable
from airloom.schemas import CITY_KEY, CLEAN_COLUMNS, MEASURES
from airloom.sources.revisions import upsert_rows
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table
from airloom.streaming.runner import start_table_updates

LATEST_READINGS = Table(
    "latest_readings",
    f"{schemas.CLEAN_SCHEMA}, seq BIGINT, rows_seen BIGINT",
    by_period=False,
)
INGEST_HOURS = Table(
    "ingest_hours",
    "window_start TIMESTAMP, kind STRING, row_count BIGINT, untimed BIGINT, unnamed BIGINT, late BIGINT, "
    "incomplete BIGINT, oldest_utc TIMESTAMP, newest_utc TIMESTAMP",
)


def _update_latest_readings(snapshot: Snapshot, changed: DataFrame) -> None:
    snapshot.replace(
        LATEST_READINGS,
        upsert(snapshot.read(LATEST_READINGS), changed, CITY_KEY).hint("rebalance"),
    )


def start_latest_readings(
    readings: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the latest reading per city. A late-arriving older reading never replaces it."""
    valid_readings = filter_loadable(readings).select(*CLEAN_COLUMNS, "seq")
    latest_per_city = keep_last(
        valid_readings, CITY_KEY, ["timestamp_utc", "seq"], rows_seen=count("*")
    )
    return start_table_updates(
        latest_per_city, root, _update_latest_readings, every, is_aggregate=True
    )


def latest_readings(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(LATEST_READINGS)


def _update_ingest_hours(snapshot: Snapshot, changed: DataFrame) -> None:
    hourly_metrics = snapshot.with_period(changed, utc_date("window_start"))
    upsert_rows(snapshot, INGEST_HOURS, hourly_metrics, ["window_start", "kind"])


def start_ingest_monitor(
    readings: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts total, invalid, incomplete and late (over a day) rows per arrival hour and feed."""
    is_incomplete = reduce(
        or_, (col(name).isNull() | (col(name) < 0) for name in MEASURES)
    )
    hourly_metrics = readings.groupBy(
        hour_start(epoch_hour("landed_at")).alias("window_start"), "kind"
    ).agg(
        count("*").alias("row_count"),
        count_if(col("timestamp_utc").isNull()).alias("untimed"),
        count_if(col("ville").isNull()).alias("unnamed"),
        count_if(micros_between("timestamp_utc", "landed_at") > MICROS_PER_DAY).alias(
            "late"
        ),
        count_if(is_incomplete).alias("incomplete"),
        F.min("timestamp_utc").alias("oldest_utc"),
        F.max("timestamp_utc").alias("newest_utc"),
    )
    return start_table_updates(
        hourly_metrics, root, _update_ingest_hours, every, is_aggregate=True
    )


def ingest_hours(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(INGEST_HOURS).drop(PERIOD_COLUMN)
