"""Calendar summaries. Each aggregates the facts by city id before joining the city's name or country."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from airloom.functions.instants import hour_bitmask_agg
from airloom.functions.measures import (
    AQI_LEVELS,
    is_valid,
    unpivot_by_name,
    null_if_invalid,
)
from airloom.operators.dedup import top_n_per_key
from airloom.plans.warehouse.star import Star
from airloom.schemas import POLLUTANTS, DIM_CITY_KEY
from airloom.workspace import materialize

# Limits on the daily mean, in micrograms per cubic metre.
DAILY_LIMITS = {"pm2_5": 15, "pm10": 45, "no2": 25, "so2": 40}
MIN_HOURS_PER_DAY = 18
WEEKLY_PROFILE_POLLUTANTS = ("no2", "o3", "pm2_5")
MIN_RANKING_READINGS = 24
TOP_N_CITIES = 10


def _aqi_counts() -> list:
    return [count_if(col("aqi") == level).alias(f"aqi_{level}") for level in AQI_LEVELS]


def build_daily_summary(star: Star) -> DataFrame:
    """Summarize coverage, maximum and most frequent AQI, and pollutant means per city and day."""
    means = {f"mean_{name}": avg(null_if_invalid(name)) for name in POLLUTANTS}
    daily_stats = (
        star.timed_facts()
        .groupBy("ville_id", "date")
        .agg(
            count("*").alias("readings"),
            bit_count(hour_bitmask_agg("heure")).alias("hours"),
            F.max(null_if_invalid("aqi")).alias("max_aqi"),
            *_aqi_counts(),
            *(mean.alias(name) for name, mean in means.items()),
        )
    )
    level_counts = [
        struct(col(f"aqi_{level}").alias("facts"), lit(level).alias("level"))
        for level in AQI_LEVELS
    ]
    aqi_mode = when(col("max_aqi").isNotNull(), greatest(*level_counts)["level"]).alias(
        "usual_aqi"
    )
    return daily_stats.join(star.cities, "ville_id").select(
        "ville_id",
        "date",
        *DIM_CITY_KEY,
        "readings",
        "hours",
        "max_aqi",
        aqi_mode,
        *means,
    )


def build_calendar_rollup(star: Star) -> DataFrame:
    """Aggregate reading and city counts, AQI distribution and mean pm2_5 by country, year and month, with subtotals."""
    city_months = (
        star.timed_facts()
        .groupBy("ville_id", "annee", "mois")
        .agg(
            count("*").alias("readings"),
            *_aqi_counts(),
            count_if(null_if_invalid("aqi").isNull()).alias("aqi_other"),
            F.sum(null_if_invalid("pm2_5")).alias("total"),
            count(null_if_invalid("pm2_5")).alias("values"),
        )
    )
    level = get(lit(["month", "year", "country", "total"]), bit_count(grouping_id()))
    rollup = (
        city_months.join(star.cities, "ville_id")
        .rollup("pays", "annee", "mois")
        .agg(
            level.alias("level"),
            F.sum("readings").alias("readings"),
            count_distinct("ville_id").alias("cities"),
            *(
                F.sum(f"aqi_{name}").alias(f"aqi_{name}")
                for name in (*AQI_LEVELS, "other")
            ),
            try_divide(F.sum("total"), F.sum("values")).alias("mean_pm2_5"),
        )
    )
    return rollup.select("level", *rollup.drop("level").columns)


def build_weekly_profile(star: Star) -> DataFrame:
    """Compute each country's means by weekday and hour, averaging per city first to weight all cities equally."""
    time_keys = ["jour_semaine", "heure"]
    city_means = (
        star.timed_facts()
        .groupBy("ville_id", *time_keys)
        .agg(
            count("*").alias("readings"),
            *(
                avg(null_if_invalid(name)).alias(name)
                for name in WEEKLY_PROFILE_POLLUTANTS
            ),
        )
    )
    return (
        city_means.join(star.cities, "ville_id")
        .groupBy("pays", *time_keys)
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("cities"),
            *(avg(name).alias(f"mean_{name}") for name in WEEKLY_PROFILE_POLLUTANTS),
        )
    )


def compute_weekend_effect(timed_facts: DataFrame) -> DataFrame:
    """Compute weekday and weekend means and the weekend-to-weekday ratio per city and pollutant."""

    def build_day_type_aggs(name: str) -> dict:
        weekday = when(~col("est_weekend"), null_if_invalid(name))
        weekend = when(col("est_weekend"), null_if_invalid(name))
        return {
            "weekday_count": count(weekday),
            "weekend_count": count(weekend),
            "weekday_mean": avg(weekday),
            "weekend_mean": avg(weekend),
        }

    means = timed_facts.groupBy("ville_id").agg(
        unpivot_by_name("pollutant", POLLUTANTS, build_day_type_aggs)
    )
    return means.withColumn("ratio", try_divide("weekend_mean", "weekday_mean"))


def count_exceedance_days(
    timed_facts: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS
) -> DataFrame:
    """Count days with sufficient hourly coverage, and those exceeding the limit, per city, year and pollutant.

    The daily mean is the mean of hourly means, so frequently polled hours get no extra weight.
    """
    day_keys = ["ville_id", "annee", "date"]
    hourly_means = timed_facts.groupBy(*day_keys, "heure").agg(
        *(avg(null_if_invalid(name)).alias(name) for name in limits)
    )

    def build_daily_aggs(name: str) -> dict:
        return {
            "hours": count(name),
            "mean": avg(name),
            "exceeded": F.round(avg(name), 6) > limits[name],
        }

    daily_stats = hourly_means.groupBy(*day_keys).agg(
        unpivot_by_name("pollutant", list(limits), build_daily_aggs)
    )
    return (
        daily_stats.filter(col("hours") >= MIN_HOURS_PER_DAY)
        .groupBy("ville_id", "annee", "pollutant")
        .agg(
            count("*").cast("int").alias("valid_days"),
            count_if("exceeded").cast("int").alias("exceeded_days"),
            F.max("mean").alias("worst_mean"),
        )
    )


def rank_most_polluted_cities(star: Star) -> DataFrame:
    """Return each month's top ten cities by mean pm2_5, with their rank in the previous month.

    To avoid ranking a whole month, a city's previous rank is the count of that month's cities sorting at or before it.
    """
    monthly_means = (
        star.timed_facts()
        .filter(is_valid("pm2_5"))
        .groupBy("ville_id", "annee", "mois")
        .agg(count("*").alias("readings"), avg("pm2_5").alias("mean_pm2_5"))
    )
    sort_key = struct((-F.round("mean_pm2_5", 9)).alias("cleanliness"), "ville_id")
    eligible = monthly_means.filter(col("readings") >= MIN_RANKING_READINGS).join(
        star.cities, "ville_id"
    )
    candidates = materialize(
        eligible.withColumns(
            {"month": col("annee") * 12 + col("mois"), "standing": sort_key}
        )
    )
    top_cities = materialize(
        top_n_per_key(candidates, ["month"], ["standing"], TOP_N_CITIES, "city_rank")
    )

    previous_month = candidates.select(
        (col("month") + 1).alias("month"), "ville_id", col("standing").alias("earlier")
    )
    # Safe to broadcast: at most ten rows per month.
    top_cities_previous = broadcast(
        previous_month.join(broadcast(top_cities), ["month", "ville_id"], "left_semi")
    )
    previous_ranks = (
        previous_month.select("month", col("earlier").alias("rival"))
        .join(top_cities_previous, "month")
        .groupBy("month", "ville_id")
        .agg(
            count_if(col("rival") <= col("earlier")).cast("int").alias("previous_rank")
        )
    )
    return top_cities.join(previous_ranks, ["month", "ville_id"], "left").select(
        "annee",
        "mois",
        "city_rank",
        "ville_id",
        *DIM_CITY_KEY,
        "readings",
        "mean_pm2_5",
        "previous_rank",
    )
