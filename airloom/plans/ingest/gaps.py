"""Backfill only the days with missing hours in the star schema, to save API quota."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    date_add,
    datediff,
    lag,
    lit,
    struct,
)

from airloom.functions.instants import hour_bitmask_agg
from airloom.operators.dedup import keep_last
from airloom.plans.ingest.backfill import RequestPlanner, plan_requests
from airloom.plans.warehouse.star import Star
from airloom.schemas import CITY_KEY


def find_incomplete_ranges(
    catalog: DataFrame, star: Star, start: date, end: date
) -> DataFrame:
    """Return each catalog city's ranges of consecutive days in [`start`, `end`) that are missing hourly facts.

    Ranges are derived as the gaps between complete days, so empty days are never enumerated. The catalog row acts
    as a sentinel complete day at `end`, which closes the last range.
    """
    facts_in_range = star.timed_facts().filter(
        (col("date") >= start) & (col("date") < end)
    )
    hour_masks = facts_in_range.groupBy("ville_id", "date").agg(
        hour_bitmask_agg("heure").alias("hours")
    )
    fetchable_cities = catalog.filter(
        col("ville").isNotNull() & col("lat").isNotNull() & col("lon").isNotNull()
    )
    sentinel_days = keep_last(fetchable_cities, CITY_KEY, ["entry_no"]).select(
        *CITY_KEY,
        lit(end).alias("date"),
        lit(24).alias("hours"),
        struct("entry_no", "lat", "lon").alias("place"),
    )
    daily_coverage = (
        hour_masks.join(star.cities, "ville_id")
        .groupBy(col("nom").alias("ville"), "pays", "date")
        .agg(bit_count(bit_or("hours")).alias("hours"))
        .unionByName(sentinel_days, allowMissingColumns=True)
    )

    # Window partitions are bounded: a city has at most one row per day in the range.
    city_window = Window.partitionBy(*CITY_KEY)
    ordered_window = city_window.orderBy("date")
    complete_days = daily_coverage.withColumns(
        {
            "place": F.max("place").over(city_window),
            "so_far": F.sum("hours").over(ordered_window),
        }
    ).filter((col("hours") == 24) & col("place").isNotNull())
    gap_start = coalesce(date_add(lag("date").over(ordered_window), 1), lit(start))
    gap_days = datediff("date", gap_start)
    covered_hours = col("so_far") - lag("so_far", default=0).over(ordered_window) - 24
    return complete_days.select(
        *CITY_KEY,
        gap_start.alias("start_day"),
        col("date").alias("end_day"),
        "place.*",
        gap_days.alias("requests"),
        (24 * gap_days - covered_hours).cast("int").alias("missing_hours"),
    ).filter(col("requests") > 0)


def make_incomplete_days_planner(star: Star) -> RequestPlanner:
    """Return a planner that builds one request per city-day with missing hourly facts."""

    def plan(catalog: DataFrame, start: date, end: date) -> DataFrame:
        return plan_requests(
            find_incomplete_ranges(catalog, star, start, end),
            col("start_day"),
            col("end_day"),
        )

    return plan
