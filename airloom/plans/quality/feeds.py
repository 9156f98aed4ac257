"""Data quality checks on ingested readings, run before deduplication can mask feed issues."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from airloom.functions.instants import (
    SECONDS_PER_DAY,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_hour,
    hour_start,
    seconds_between,
)
from airloom.functions.measures import null_if_invalid
from airloom.functions.sphere import great_circle_km
from airloom.operators.dedup import keep_last
from airloom.operators.joins import null_safe_join, salted_lookup
from airloom.operators.numbering import number_rows
from airloom.operators.percentiles import exact_percentiles
from airloom.operators.running import running_totals
from airloom.operators.sequences import find_runs, with_next
from airloom.plans.cleaning.readings import CLEAN_KEY
from airloom.plans.warehouse.changes import filter_loadable
from airloom.schemas import CITY_KEY, COORDINATES, MEASURES, READING_KEY
from airloom.workspace import materialize

VERSIONS_PER_BLOCK = 65_536
MATCH_TOLERANCE_US = 2 * MICROS_PER_HOUR


def find_duplicate_conflicts(readings: DataFrame) -> DataFrame:
    """Find duplicate `CLEAN_KEY` values and report whether their versions conflict."""
    non_null_mask = reduce(
        add,
        (
            col(name).isNotNull().cast("int") * 2**bit
            for bit, name in enumerate(MEASURES)
        ),
    )
    timestamped = readings.filter(col("timestamp_utc").isNotNull())
    duplicate_keys = timestamped.groupBy(*CLEAN_KEY).count().filter(col("count") > 1)
    groups = (
        null_safe_join(timestamped, duplicate_keys, CLEAN_KEY, "left_semi")
        .groupBy(*CLEAN_KEY)
        .agg(
            count("*").alias("versions"),
            count_distinct(struct(*MEASURES)).alias("value_sets"),
            count_distinct(struct("pays")).alias("countries"),
            count_distinct(struct("kind")).alias("feeds"),
            F.max("seq").alias("kept_seq"),
            bit_count(bit_or(non_null_mask) - max_by(non_null_mask, "seq")).alias(
                "lost_values"
            ),
        )
    )
    conflict_type = (
        when(col("countries") > 1, "name_clash")
        .when(col("value_sets") > 1, "revised")
        .otherwise("repeat")
    )
    return groups.select(
        *groups.columns[:-1], conflict_type.alias("verdict"), "lost_values"
    )


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from event time to first arrival, per city and feed."""
    feed_key = [*CITY_KEY, "kind"]
    first_arrivals = (
        filter_loadable(readings)
        .groupBy(*feed_key, "timestamp_utc")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    delays = materialize(
        first_arrivals.select(
            *feed_key, seconds_between("timestamp_utc", "landed_at").alias("value")
        )
    )
    late_counts = delays.groupBy(*feed_key).agg(
        count_if(col("value") > SECONDS_PER_DAY).alias("over_a_day")
    )
    percentiles = exact_percentiles(delays, feed_key, ["value"], [50, 95]).drop(
        "series"
    )
    return null_safe_join(percentiles, late_counts, feed_key).withColumnsRenamed(
        {"p50": "p50_s", "p95": "p95_s", "max_value": "max_s"}
    )


def build_location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city's coordinates, with validity intervals based on arrival time.

    Versions get a global row number, so numbering stays parallel even for a city whose coordinates change often.
    """
    geolocated = readings.dropna(subset=["ville"]).filter(
        col("latitude").isNotNull() & col("longitude").isNotNull()
    )
    location_runs = find_runs(
        geolocated.withColumn("readings", lit(1)),
        CITY_KEY,
        ["landed_at", "seq", *COORDINATES],
        lambda prev, curr: (prev["latitude"] == curr["latitude"])
        & (prev["longitude"] == curr["longitude"]),
        {"readings": F.sum},
    )
    versions = number_rows(
        location_runs.drop("last"), "position", [*CITY_KEY, "first"]
    ).rows
    city_offsets = versions.groupBy(*CITY_KEY).agg(F.min("position").alias("origin"))
    block = floor(col("position") / VERSIONS_PER_BLOCK)
    intervals = with_next(versions, CITY_KEY, "position", block, col("first.landed_at"))
    version_offsets = salted_lookup(
        versions.select(*CITY_KEY, "position"), city_offsets, CITY_KEY, ["position"]
    ).drop(*CITY_KEY)
    return intervals.join(version_offsets, "position").select(
        *CITY_KEY,
        (col("position") - col("origin") + 1).cast("int").alias("version"),
        "first.latitude",
        "first.longitude",
        col("first.landed_at").alias("valid_from"),
        col("next").alias("valid_to"),
        "readings",
    )


def compute_coordinate_drift(documents: DataFrame) -> DataFrame:
    """Measure how often and how far the API's response coordinates differ from the requested ones, per city."""
    latest = keep_last(
        documents.select("source_name", "landed_at", "coord", "_meta"),
        ["source_name"],
        ["landed_at"],
    )
    request_lat, request_lon, response_lat, response_lon = map(
        col, ("_meta.lat", "_meta.lon", "coord.lat", "coord.lon")
    )
    is_comparable = (
        request_lat + request_lon + response_lat + response_lon
    ).isNotNull()
    has_drift = is_comparable & (
        (request_lat != response_lat) | (request_lon != response_lon)
    )
    drift_km = when(
        has_drift, great_circle_km(request_lat, request_lon, response_lat, response_lon)
    )
    return (
        latest.filter(col("_meta.ville").isNotNull())
        .groupBy("_meta.ville", "_meta.pays")
        .agg(
            count("*").alias("documents"),
            count_if(is_comparable).alias("compared"),
            count_if(has_drift).alias("drifted"),
            avg(drift_km).alias("mean_km"),
            F.max(drift_km).alias("max_km"),
        )
    )


def get_latest_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the latest record for each city and clock hour, with the number of distinct timestamps in that hour."""
    deduplicated = keep_last(
        filter_loadable(readings).select(*READING_KEY, "seq", "kind", *MEASURES),
        READING_KEY,
        ["seq"],
    )
    with_hour = deduplicated.withColumn(
        "hour_utc", hour_start(epoch_hour("timestamp_utc"))
    )
    latest = keep_last(
        with_hour, [*CITY_KEY, "hour_utc"], ["timestamp_utc"], instants=count("*")
    )
    return latest.select(
        *CITY_KEY, "hour_utc", "timestamp_utc", "kind", *MEASURES, "instants"
    )


def compare_feeds(
    readings: DataFrame, tolerance_us: int = MATCH_TOLERANCE_US
) -> DataFrame:
    """Measure per-city agreement between polled readings and the nearest backfilled reading within `tolerance_us`.

    Both feeds are sorted together by city and day. Backfilled readings near midnight are replicated into the
    adjacent day, so each polled reading can be matched within its own day.
    """
    columns = [
        *READING_KEY,
        "kind",
        "seq",
        "aqi",
        null_if_invalid("pm2_5").alias("pm2_5"),
    ]
    latest = keep_last(
        filter_loadable(readings).select(*columns), [*READING_KEY, "kind"], ["seq"]
    )
    time_us = col("at")
    is_history = col("kind") == "history"
    overlap_us = when(is_history, tolerance_us).otherwise(0)
    days = sequence(
        floor((time_us - overlap_us) / MICROS_PER_DAY),
        floor((time_us + overlap_us) / MICROS_PER_DAY),
    )
    binned = latest.withColumn("at", unix_micros("timestamp_utc")).withColumn(
        "day", explode(days)
    )
    candidate = when(is_history, struct("at", "aqi", "pm2_5"))
    binned = materialize(
        binned.withColumns({"before": candidate, "after": candidate}).drop(
            "timestamp_utc", "seq"
        )
    )

    before = col("before")
    after = col("after")
    matched = col("partner")
    nearest = when(
        before.isNull() | (after["at"] - time_us < time_us - before["at"]), after
    ).otherwise(before)
    return (
        running_totals(
            binned,
            [*CITY_KEY, "day"],
            "at",
            so_far={"before": F.max},
            ahead={"after": F.min},
        )
        .filter(col("kind") == "current")
        .withColumn(
            "partner", when(F.abs(nearest["at"] - time_us) <= tolerance_us, nearest)
        )
        .groupBy(*CITY_KEY)
        .agg(
            count("*").alias("polled"),
            count(matched).alias("paired"),
            count_if(matched["aqi"] == col("aqi")).alias("same_aqi"),
            avg(F.abs(matched["at"] - time_us) / MICROS_PER_SECOND).alias("mean_gap_s"),
            avg(F.abs(matched["pm2_5"] - col("pm2_5"))).alias("mean_pm2_5_error"),
        )
    )
