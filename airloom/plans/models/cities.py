"""City-level models: clustering, period-adjusted levels, ozone regression and similar-day search."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    broadcast,
    col,
    cos,
    count,
    covar_pop,
    exp,
    expr,
    get,
    lit,
    log1p,
    sin,
    when,
)

from airloom.functions.instants import hour_bitmask_agg
from airloom.functions.measures import all_valid, is_valid, null_if_invalid
from airloom.operators.numbering import number_rows
from airloom.operators.similarity import SearchConfig, find_similar_vectors
from airloom.plans.reports.series import compute_daily_means
from airloom.workspace import materialize

PROFILE_POLLUTANTS = ("co", "no2", "o3", "so2", "pm2_5", "pm10")
ITERATIONS = 10

OZONE_MIN_READINGS = 48
OZONE_MIN_HOURS = 12
# A predictor is collinear if the others leave less than this fraction of its mean square unexplained.
COLLINEARITY_TOLERANCE = 1e-13


def _nearest_centre(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> str:
        return " + ".join(
            f"pow({name} - {value:.17e}, 2)"
            for name, value in zip(PROFILE_POLLUTANTS, centroid)
        )

    candidates = (
        f"struct({squared_distance(centroid)} AS gap, {index} AS index)"
        for index, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)})).index")


def cluster_city_profiles(
    facts: DataFrame, num_clusters: int = 4, iterations: int = ITERATIONS
) -> DataFrame:
    """Cluster cities with k-means on their mean log concentrations.

    Centroids are initialized from cities at evenly spaced pm2_5 ranks, which makes the result deterministic.
    """
    profiles = (
        facts.groupBy("ville_id")
        .agg(
            *(
                avg(log1p(null_if_invalid(name))).alias(name)
                for name in PROFILE_POLLUTANTS
            )
        )
        .dropna()
    )
    profiles, num_cities = number_rows(
        profiles, "place", [F.round("pm2_5", 9), "ville_id"], after=-1
    )
    seed_ranks = [
        num_cities * (2 * index + 1) // (2 * num_clusters)
        for index in range(num_clusters)
    ]
    seeds = {
        row[0]: row[1:]
        for row in profiles.filter(col("place").isin(seed_ranks))
        .select("place", *PROFILE_POLLUTANTS)
        .collect()
    }
    centroids = np.array(
        [seeds.get(rank, np.zeros(len(PROFILE_POLLUTANTS))) for rank in seed_ranks]
    )

    for _ in range(iterations):
        assignments = profiles.withColumn("cluster", _nearest_centre(centroids))
        previous_centroids = centroids.copy()
        sizes = [0] * num_clusters
        for cluster, size, *centroid in (
            assignments.groupBy("cluster")
            .agg(count("*"), *map(avg, PROFILE_POLLUTANTS))
            .collect()
        ):
            centroids[cluster], sizes[cluster] = centroid, size
        if np.array_equal(centroids, previous_centroids):
            break

    def lookup_by_cluster(values: list) -> Column:
        return get(lit(values), "cluster")

    centroid_columns = (
        lookup_by_cluster(centroids[:, PROFILE_POLLUTANTS.index(name)].tolist()).alias(
            f"centre_{name}"
        )
        for name in ("no2", "pm2_5")
    )
    return assignments.select(
        "ville_id",
        "cluster",
        lookup_by_cluster(sizes).cast("bigint").alias("cluster_cities"),
        *centroid_columns,
    )


def compute_period_adjusted_levels(
    timed_facts: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each city's pm2_5 level before and after removing the day effects shared by all cities.

    City levels and day effects are estimated alternately. The city-days are shuffled once; each iteration only
    shuffles and broadcasts the day effects, which have one row per calendar day.
    """
    log_levels = compute_daily_means(timed_facts).select(
        "ville_id", "date", log1p("mean").alias("y")
    )
    city_days = materialize(log_levels).repartition("ville_id")
    adjusted = city_days.withColumn("effect", lit(0.0))
    for _ in range(iterations - 1):
        residual = col("y") - avg(col("y") - col("effect")).over(
            Window.partitionBy("ville_id")
        )
        residuals = adjusted.select("date", residual.alias("residual"))
        day_effects = residuals.groupBy("date").agg(
            (F.sum("residual") / (count("*") + 1)).alias("effect")
        )
        adjusted = city_days.join(broadcast(day_effects), "date")
    return adjusted.groupBy("ville_id").agg(
        count("*").cast("int").alias("days"),
        exp(avg("y")).alias("raw_level"),
        exp(avg(col("y") - col("effect"))).alias("adjusted_level"),
    )


def fit_ozone_models(timed_facts: DataFrame) -> DataFrame:
    """Fit a per-city least squares regression of ln(1 + o3) on ln(1 + no2) and the sine and cosine of the hour.

    Each city is aggregated to its means and covariances, regardless of row count, and solved in closed form: the
    diurnal cycle is regressed out of both pollutants, then the ozone residuals are regressed on the no2 residuals.
    """
    angle = col("heure") * math.pi / 12
    terms = {"y": log1p("o3"), "x": log1p("no2"), "s": sin(angle), "c": cos(angle)}
    city_moments = (
        timed_facts.filter(all_valid(["o3", "no2"]))
        .withColumns(terms)
        .groupBy("ville_id")
        .agg(
            count("*").alias("readings"),
            bit_count(hour_bitmask_agg("heure")).alias("hours"),
            *(avg(name).alias(name) for name in terms),
            *(
                covar_pop(a, b).alias(a + b)
                for a, b in combinations_with_replacement(terms, 2)
            ),
        )
    )
    eligible_cities = city_moments.filter(
        (col("readings") >= OZONE_MIN_READINGS) & (col("hours") >= OZONE_MIN_HOURS)
    )
    diurnal_fits = eligible_cities.selectExpr(
        "*",
        *(f"({v}s * cc - {v}c * sc) / (ss * cc - sc * sc) AS {v}_sine" for v in "xy"),
        *(f"({v}c * ss - {v}s * sc) / (ss * cc - sc * sc) AS {v}_cosine" for v in "xy"),
    )
    residual_covariances = diurnal_fits.selectExpr(
        "*",
        *(
            f"{a}{b} - {a}_sine * {b}s - {a}_cosine * {b}c AS {a}{b}_left"
            for a, b in ("xx", "yx", "yy")
        ),
    )
    slope = expr(
        f"if(xx_left > {COLLINEARITY_TOLERANCE} * (xx + x * x), yx_left / xx_left, null)"
    )
    coefficients = residual_covariances.withColumn("no2_effect", slope).withColumns(
        {
            f"{term}_effect": expr(f"y_{term} - no2_effect * x_{term}")
            for term in ("sine", "cosine")
        }
    )
    return coefficients.selectExpr(
        "ville_id",
        "readings",
        "y - no2_effect * x - sine_effect * s - cosine_effect * c AS intercept",
        "no2_effect",
        "sine_effect",
        "cosine_effect",
        "sqrt(abs(yy_left - no2_effect * yx_left)) AS rmse",
    )


def find_similar_days(
    timed_facts: DataFrame, top_k: int = 3, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """For each city-day with all 24 hourly pm2_5 means, find its `top_k` nearest neighbors among other cities' days."""
    hourly_means = array(
        *(avg(when(col("heure") == hour, col("pm2_5"))) for hour in range(24))
    )
    city_days = (
        timed_facts.filter(is_valid("pm2_5"))
        .groupBy("ville_id", "date")
        .agg(
            hourly_means.alias("vector"),
            bit_count(hour_bitmask_agg("heure")).alias("hours"),
        )
    )
    vectors = number_rows(city_days.filter(col("hours") == 24), "id").rows
    matches = find_similar_vectors(
        vectors.select("id", col("ville_id").alias("owner"), "vector"), top_k, config
    )
    id_lookup = vectors.select("id", "ville_id", "date")
    return (
        matches.join(id_lookup, "id")
        .join(id_lookup.toDF("match", "match_ville_id", "match_date"), "match")
        .select(
            "ville_id",
            "date",
            col("rank").alias("match_rank"),
            "match_ville_id",
            "match_date",
            "distance",
        )
    )
