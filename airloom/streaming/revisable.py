"""Streaming results that support retraction: sliding means, and reconciliation of polls against the history feed.

Spark's streaming aggregations and joins cannot retract a row. Instead, the latest version of each reading is stored,
and each micro-batch uses that state to recompute only the results its rows affect.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from airloom.functions.instants import epoch_hour, hour_start, utc_date
from airloom.functions.measures import is_valid
from airloom.operators.joins import null_safe_join
from airloom.plans.warehouse.changes import filter_loadable
from airloom.schemas import CITY_KEY, READING_KEY
from airloom.sources.revisions import Keys, upsert_rows
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table
from airloom.streaming.runner import start_table_updates
from airloom.workspace import materialize

_KEY_SCHEMA = "ville STRING, pays STRING, timestamp_utc TIMESTAMP"

PARTICLE_VALUES = Table("particle_values", f"{_KEY_SCHEMA}, seq BIGINT, pm2_5 DOUBLE")
SLIDING_MEANS = Table(
    "sliding_means",
    "ville STRING, pays STRING, window_start TIMESTAMP, readings BIGINT, mean_pm2_5 DOUBLE, max_pm2_5 DOUBLE",
)
WINDOW_KEY = [*CITY_KEY, "window_start"]
WINDOW_HOURS = 24
SLIDE_HOURS = 6

INDEX_VALUES = Table("index_values", f"{_KEY_SCHEMA}, kind STRING, seq BIGINT, aqi INT")
CONFIRMATIONS = Table(
    "confirmations",
    f"{_KEY_SCHEMA}, aqi INT, history_seq BIGINT, history_aqi INT, status STRING",
)


def _group_by_slide(readings: DataFrame) -> GroupedData:
    """Group by city and slide interval, to pre-aggregate readings that share the same windows before expansion."""
    slide_start = hour_start(
        epoch_hour("timestamp_utc")
        - pmod(epoch_hour("timestamp_utc"), lit(SLIDE_HOURS))
    )
    return readings.groupBy(*CITY_KEY, slide_start.alias("timestamp_utc"))


def _assign_windows(slide_aggregates: DataFrame) -> DataFrame:
    window = F.window("timestamp_utc", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    return slide_aggregates.withColumn("window_start", window["start"])


def _update_means(snapshot: Snapshot, readings: DataFrame) -> None:
    updates = snapshot.with_period(readings, utc_date("timestamp_utc"))
    changed = upsert_rows(snapshot, PARTICLE_VALUES, updates, READING_KEY, ["seq"])

    stale_windows = (
        _assign_windows(_group_by_slide(changed).count()).select(*WINDOW_KEY).distinct()
    )
    stale_windows = materialize(
        snapshot.with_period(stale_windows, utc_date("window_start"))
    )
    # A window can span its start date and the following day.
    days = stale_windows.withColumn(
        "day", explode(array(utc_date("window_start"), utc_date("window_start") + 1))
    )
    city_day_keys = Keys(snapshot.with_period(days, col("day")), [*CITY_KEY, "day"])
    values = snapshot.read(PARTICLE_VALUES, city_day_keys.periods).withColumn(
        "day", utc_date("timestamp_utc")
    )
    slide_aggregates = _group_by_slide(
        city_day_keys.within(values).filter(is_valid("pm2_5"))
    ).agg(
        count("*").alias("values"),
        F.sum("pm2_5").alias("total"),
        F.max("pm2_5").alias("peak"),
    )
    means = (
        _assign_windows(slide_aggregates)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("values").alias("readings"),
            (F.sum("total") / F.sum("values")).alias("mean_pm2_5"),
            F.max("peak").alias("max_pm2_5"),
        )
    )
    recomputed_windows = materialize(
        null_safe_join(stale_windows, means, WINDOW_KEY, "left")
    )
    upsert_rows(
        snapshot,
        SLIDING_MEANS,
        recomputed_windows,
        WINDOW_KEY,
        withdrawn=col("readings").isNull(),
    )


def start_sliding_means(
    readings: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-city pm2_5 aggregates over 24-hour windows that slide every six hours."""
    return start_table_updates(
        filter_loadable(readings).select(*READING_KEY, "seq", "pm2_5"),
        root,
        _update_means,
        every,
    )


def sliding_means(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(SLIDING_MEANS).drop(PERIOD_COLUMN)


def _update_confirmations(snapshot: Snapshot, readings: DataFrame) -> None:
    updates = snapshot.with_period(readings, utc_date("timestamp_utc"))
    changed = upsert_rows(
        snapshot, INDEX_VALUES, updates, [*READING_KEY, "kind"], ["seq"]
    )

    join_key = [*CITY_KEY, "hour_utc"]
    hour = hour_start(epoch_hour("timestamp_utc"))
    affected_keys = Keys(changed.withColumn("hour_utc", hour), join_key)
    stored = affected_keys.within(
        snapshot.read(INDEX_VALUES, affected_keys.periods).withColumn("hour_utc", hour)
    )
    polls = stored.filter(col("kind") == "current")
    history = stored.filter(col("kind") == "history").selectExpr(
        *CITY_KEY,
        "timestamp_utc AS hour_utc",
        "seq AS history_seq",
        "aqi AS history_aqi",
    )
    status = (
        when(col("history_seq").isNull(), "waiting")
        .when(col("aqi") == col("history_aqi"), "confirmed")
        .when(col("aqi") != col("history_aqi"), "differs")
        .otherwise("unknown")
    )
    reconciled = null_safe_join(polls, history, join_key, "left").withColumn(
        "status", status
    )
    upsert_rows(snapshot, CONFIRMATIONS, materialize(reconciled), READING_KEY)


def start_confirmations(
    current: DataFrame, history: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Reconcile each polled reading with the backfilled one at the start of its hour, regardless of arrival order."""
    readings = current.withColumn("kind", lit("current")).unionByName(
        history.withColumn("kind", lit("history"))
    )
    return start_table_updates(
        filter_loadable(readings).select(*READING_KEY, "kind", "seq", "aqi"),
        root,
        _update_confirmations,
        every,
    )


def start_mixed_confirmations(
    readings: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Run `start_confirmations` on a single stream that contains both feeds."""
    current, history = (
        readings.filter(col("kind") == kind) for kind in ("current", "history")
    )
    return start_confirmations(current, history, root, every)


def confirmations(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(CONFIRMATIONS).drop(PERIOD_COLUMN)
