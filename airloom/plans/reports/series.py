"""Time series reports for each city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airloom.functions.instants import (
    SECONDS_PER_HOUR,
    MICROS_PER_HOUR,
    epoch_hour,
    hour_block,
    hour_start,
    seconds_between,
)
from airloom.functions.measures import POOR_LEVELS, is_valid, null_if_invalid
from airloom.operators.dedup import top_n_per_key
from airloom.operators.sequences import find_runs, with_next
from airloom.operators.trailing import infer_rows_per_task, with_trailing_mean
from airloom.plans.warehouse.star import Star
from airloom.schemas import DIM_CITY_KEY
from airloom.workspace import materialize

MAX_INTERPOLATION_HOURS = 6
ROLLING_WINDOW_HOURS = {"pm2_5": 24, "o3": 8}
MIN_EPISODE_HOURS = 3
STALE_AFTER_S = 3 * SECONDS_PER_HOUR


def compute_hourly_means(timed_facts: DataFrame, pollutant: str = "pm2_5") -> DataFrame:
    """Return the `mean` and count of valid `readings` per city and clock `hour`."""
    grouped = timed_facts.filter(is_valid(pollutant)).groupBy(
        "ville_id", epoch_hour("timestamp_utc").alias("hour")
    )
    return grouped.agg(avg(pollutant).alias("mean"), count("*").alias("readings"))


def compute_daily_means(timed_facts: DataFrame, pollutant: str = "pm2_5") -> DataFrame:
    """Return the `mean` of valid readings per city and `date`."""
    return (
        timed_facts.filter(is_valid(pollutant))
        .groupBy("ville_id", "date")
        .agg(avg(pollutant).alias("mean"))
    )


def interpolate_hourly_gaps(
    timed_facts: DataFrame,
    pollutant: str = "pm2_5",
    max_gap_hours: int = MAX_INTERPOLATION_HOURS,
) -> DataFrame:
    """Return each city's hourly means, linearly interpolating gaps of up to `max_gap_hours`."""
    hour = col("hour")
    mean = col("mean")
    step = col("step")
    observed = compute_hourly_means(timed_facts, pollutant)
    hourly = with_next(
        observed, ["ville_id"], "hour", hour_block(hour), struct(hour, mean)
    )
    span = col("next.hour") - hour
    steps = sequence(lit(0), when(span <= max_gap_hours + 1, span - 1).otherwise(0))
    return hourly.withColumn("step", explode(steps)).select(
        "ville_id",
        hour_start(hour + step).alias("hour_utc"),
        when(step == 0, mean)
        .otherwise(mean + (col("next.mean") - mean) * (step / span))
        .alias(pollutant),
        when(step == 0, col("readings")).otherwise(0).alias("readings"),
    )


def with_rolling_means(timed_facts: DataFrame) -> DataFrame:
    """Return each fact with its city's trailing 24-hour PM2.5 mean and 8-hour ozone mean."""
    facts = timed_facts.select(
        "fact_id",
        "ville_id",
        "timestamp_utc",
        *(null_if_invalid(p).alias(p) for p in ROLLING_WINDOW_HOURS),
    )
    rows_per_task = infer_rows_per_task(
        facts,
        ["ville_id"],
        "timestamp_utc",
        max(ROLLING_WINDOW_HOURS.values()) * MICROS_PER_HOUR,
    )
    for name, hours in ROLLING_WINDOW_HOURS.items():
        facts = with_trailing_mean(
            facts,
            ["ville_id"],
            "timestamp_utc",
            name,
            hours * MICROS_PER_HOUR,
            f"{name}_{hours}h",
            f"{name}_count",
            rows_per_task,
        ).drop(name)
    return facts


def detect_episodes(
    timed_facts: DataFrame, min_hours: int = MIN_EPISODE_HOURS
) -> DataFrame:
    """Find each city's runs of consecutive poor-AQI hours, with their peak AQI and peak pm2_5 (earliest on ties)."""
    reading = struct("pm2_5", (-unix_micros("timestamp_utc")).alias("earliness"))
    hourly_peaks = timed_facts.groupBy(
        "ville_id", epoch_hour("timestamp_utc").alias("hour")
    ).agg(
        F.max(null_if_invalid("aqi")).alias("peak_aqi"),
        F.max(when(is_valid("pm2_5"), reading)).alias("peak"),
    )
    runs = find_runs(
        hourly_peaks.filter(col("peak_aqi").isin(*POOR_LEVELS)),
        ["ville_id"],
        ["hour"],
        lambda previous, current: current["hour"] == previous["hour"] + 1,
        {"peak_aqi": F.max, "peak": F.max},
        singles=False,
    )
    start = col("first.hour")
    end = col("last.hour") + 1
    return runs.filter(end - start >= min_hours).select(
        "ville_id",
        hour_start(start).alias("start_utc"),
        hour_start(end).alias("end_utc"),
        (end - start).cast("int").alias("hours"),
        "peak_aqi",
        col("peak.pm2_5").alias("peak_pm2_5"),
        timestamp_micros(-col("peak.earliness")).alias("peak_utc"),
    )


def latest_readings(star: Star, stale_after_s: int = STALE_AFTER_S) -> DataFrame:
    """Return every city with its latest fact, previous AQI and age relative to the latest fact across all cities."""
    facts = star.timed_facts().select(
        "ville_id", "fact_id", "timestamp_utc", "aqi", "pm2_5"
    )
    latest_two = top_n_per_key(
        facts, ["ville_id"], [desc("timestamp_utc"), desc("fact_id")], 2, "recency"
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("recency") == rank, col(column)))

    value_columns = ("timestamp_utc", "aqi", "pm2_5")
    aggs = [
        *(value_at_rank(1, name).alias(name) for name in value_columns),
        value_at_rank(2, "aqi").alias("previous_aqi"),
    ]
    latest = materialize(latest_two.groupBy("ville_id").agg(*aggs))
    with_reference_time = latest.withColumn(
        "now", latest.agg(F.max("timestamp_utc")).scalar()
    )
    age = seconds_between("timestamp_utc", "now")
    is_stale = coalesce(age > stale_after_s, lit(True))
    return star.cities.join(with_reference_time, "ville_id", "left").select(
        "ville_id",
        *DIM_CITY_KEY,
        *value_columns,
        "previous_aqi",
        age.alias("age_s"),
        is_stale.alias("silent"),
    )
