"""Distinct counts, percentiles and heavy hitters, estimated from sketches built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_json,
    trunc,
    when,
    xxhash64,
)

from airloom.functions.instants import utc_date
from airloom.functions.measures import unpivot_by_name, null_if_invalid
from airloom.plans.warehouse.changes import filter_loadable
from airloom.plans.warehouse.star import Star
from airloom.schemas import CITY_KEY, POLLUTANTS

DISTINCT_KEYS = {
    "cities": ["ville"],
    "instants": ["timestamp_utc"],
    "clean_rows": ["ville", "timestamp_utc"],
}
# 2^14 registers give a standard error of 0.8 percent.
REGISTER_BITS = 14

ESTIMATED_PERCENTILES = (50, 95, 99)
# The relative rank error within a group is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# With 4096 counters, the count error is under 0.1 percent of all rows. A 0.75 percent threshold therefore reports
# every city with at least 1 percent of rows, and none with less than 0.5 percent.
MAX_TRACKED_CITIES = 4096
HEAVY_HITTER_MIN_SHARE = 0.0075


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build one mergeable row per day, with a row count and a HyperLogLog sketch for each of `DISTINCT_KEYS`."""
    sketches = (
        hll_sketch_agg(xxhash64(*key), REGISTER_BITS).alias(name)
        for name, key in DISTINCT_KEYS.items()
    )
    by_day = filter_loadable(readings).groupBy(utc_date("timestamp_utc").alias("day"))
    return by_day.agg(count("*").alias("row_count"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and total distinct counts from daily sketches, without rescanning the readings."""
    periods = (
        sketches.withColumn("month", trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in DISTINCT_KEYS
            ),
        )
    )
    level = (
        when(col("day").isNotNull(), "day")
        .when(col("month").isNotNull(), "month")
        .otherwise("total")
    )
    start = coalesce("day", "month")
    return periods.select(
        level.alias("level"), start.alias("period_start"), "row_count", *DISTINCT_KEYS
    )


def estimate_monthly_percentiles(star: Star) -> DataFrame:
    """Estimate percentiles of each pollutant by country and month. Each estimate is an observed value."""
    group_keys = ["pays", "annee", "mois"]
    quantiles = [percent / 100 for percent in ESTIMATED_PERCENTILES]

    def build_percentile_aggs(name: str) -> dict:
        return {
            "readings": count(null_if_invalid(name)),
            "found": percentile_approx(
                null_if_invalid(name), quantiles, PERCENTILE_ACCURACY
            ),
        }

    monthly_stats = (
        star.wide()
        .groupBy(*group_keys)
        .agg(unpivot_by_name("pollutant", POLLUTANTS, build_percentile_aggs))
    )
    percentile_columns = (
        col("found")[index].alias(f"p{percent}")
        for index, percent in enumerate(ESTIMATED_PERCENTILES)
    )
    return monthly_stats.filter(col("readings") > 0).select(
        *group_keys, "pollutant", "readings", *percentile_columns
    )


def find_heavy_hitter_cities(readings: DataFrame) -> DataFrame:
    """Find cities that account for roughly 1 percent or more of all rows, without shuffling the long tail."""
    city_keys = readings.filter(col("ville").isNotNull()).select(
        to_json(array(*CITY_KEY)).alias("city")
    )
    max_heavy_hitters = int(1 / HEAVY_HITTER_MIN_SHARE) + 1
    top_k = call_function(
        "approx_top_k", col("city"), lit(max_heavy_hitters), lit(MAX_TRACKED_CITIES)
    )
    city_counts = city_keys.agg(
        top_k.alias("top"), count("*").alias("total_rows")
    ).select(inline("top"), "total_rows")
    city = from_json("item", "ARRAY<STRING>")
    return city_counts.filter(
        col("count") >= HEAVY_HITTER_MIN_SHARE * col("total_rows")
    ).select(
        city[0].alias("ville"),
        city[1].alias("pays"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )
