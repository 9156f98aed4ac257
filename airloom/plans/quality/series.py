"""Data quality checks on each city's stored time series: gaps, invalid values, stuck values and spikes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from airloom.functions.instants import (
    MICROS_PER_HOUR,
    epoch_hour,
    hour_block,
    hour_start,
    micros_between,
)
from airloom.functions.measures import is_valid, unpivot_by_name, null_if_invalid
from airloom.operators.medians import with_median_and_mad
from airloom.operators.sequences import find_runs, with_next
from airloom.schemas import MEASURES

STUCK_MAX_GAP_US = 3 * MICROS_PER_HOUR
STUCK_MIN_DURATION_US = 5 * MICROS_PER_HOUR

SPIKE_POLLUTANTS = ("pm2_5", "pm10")
SPIKE_MIN_VALUES = 8
SPIKE_MAD_THRESHOLD = 8


def coverage_gaps(timed_facts: DataFrame) -> DataFrame:
    """Find runs of missing clock hours between each city's first and last fact."""
    hour, next_hour = col("hour"), col("next")
    covered_hours = timed_facts.select(
        "ville_id", epoch_hour("timestamp_utc").alias("hour")
    ).distinct()
    gaps = with_next(
        covered_hours, ["ville_id"], "hour", hour_block(hour), hour
    ).filter(next_hour > hour + 1)
    return gaps.select(
        "ville_id",
        hour_start(hour + 1).alias("gap_start"),
        hour_start(next_hour).alias("gap_end"),
        (next_hour - hour - 1).alias("missing_hours"),
    )


def profile_measures(facts: DataFrame) -> DataFrame:
    """Profile each city and measure: null and invalid counts, and the zero count, cardinality and range of valid values."""
    # Valid values are never negative, so a -1 sentinel can mark invalid ones without an extra column.
    encoded = (
        when(is_valid(name), col(name)).when(~is_valid(name), -1.0) for name in MEASURES
    )
    values = facts.select(
        "ville_id", posexplode(array(*encoded)).alias("measure", "value")
    )
    value = col("value")
    valid_value = when(value >= 0, value)

    def count_facts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    profile = (
        values.groupBy(*values.columns)
        .count()
        .groupBy("ville_id", "measure")
        .agg(
            F.sum("count").alias("facts"),
            count_facts_where(value.isNull()).alias("null_values"),
            count_facts_where(value < 0).alias("invalid"),
            count_facts_where(value == 0).alias("zeros"),
            count(valid_value).alias("distinct_values"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
        )
    )
    return profile.withColumn("measure", get(lit(list(MEASURES)), "measure"))


def detect_stuck_runs(timed_facts: DataFrame, pollutant: str = "pm2_5") -> DataFrame:
    """Find runs where a city's value is constant for at least five hours, with no gap longer than three hours."""
    values = timed_facts.select(
        "ville_id",
        "timestamp_utc",
        "fact_id",
        null_if_invalid(pollutant).alias("value"),
    ).dropna()

    def is_same_run(prev: Column, curr: Column) -> Column:
        within_max_gap = (
            micros_between(prev["timestamp_utc"], curr["timestamp_utc"])
            <= STUCK_MAX_GAP_US
        )
        return within_max_gap & (prev["value"] == curr["value"])

    runs = find_runs(
        values.withColumn("readings", lit(1)),
        ["ville_id"],
        ["timestamp_utc", "fact_id", "value"],
        is_same_run,
        {"readings": F.sum},
        singles=False,
    )
    return runs.select(
        "ville_id",
        col("first.timestamp_utc").alias("first_utc"),
        col("last.timestamp_utc").alias("last_utc"),
        "readings",
        col("first.value").alias(pollutant),
    ).filter(micros_between("first_utc", "last_utc") >= STUCK_MIN_DURATION_US)


def detect_spikes(timed_facts: DataFrame) -> DataFrame:
    """Find readings more than eight median absolute deviations (MAD) above the median for their city and day."""
    levels = (null_if_invalid(name).alias(name) for name in SPIKE_POLLUTANTS)
    facts = timed_facts.select("fact_id", "ville_id", "timestamp_utc", "date", *levels)
    with_stats = with_median_and_mad(
        facts, ["ville_id", "date"], SPIKE_POLLUTANTS, SPIKE_MIN_VALUES
    )
    unpivoted = unpivot_by_name(
        "pollutant",
        SPIKE_POLLUTANTS,
        lambda name: {
            "reading": col(name),
            "day_median": col(f"median_{name}"),
            "day_mad": col(f"mad_{name}"),
        },
    )
    score = try_divide(col("reading") - col("day_median"), col("day_mad")).alias(
        "score"
    )
    return (
        with_stats.select("fact_id", "ville_id", "timestamp_utc", unpivoted)
        .select(
            "fact_id",
            "pollutant",
            "ville_id",
            "timestamp_utc",
            "reading",
            "day_median",
            "day_mad",
            score,
        )
        .filter(
            (col("score") > SPIKE_MAD_THRESHOLD)
            & (F.round("score", 6) > SPIKE_MAD_THRESHOLD)
        )
    )
