"""Models trained on facts before a cutoff and evaluated on facts from the cutoff onward."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cos,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    radians,
    sequence,
    sin,
    weekday,
    when,
    zeroifnull,
)

from airloom.functions.instants import hour_block, hour_start, utc_date
from airloom.functions.measures import all_valid, null_if_invalid
from airloom.functions.sphere import is_valid_coordinate
from airloom.operators.moments import fit_linear, compute_moments, weighted_sum
from airloom.plans.models import air_index
from airloom.plans.reports.series import compute_hourly_means
from airloom.plans.warehouse.star import Star
from airloom.schemas import POLLUTANTS
from airloom.workspace import materialize

FORECAST_HOURS = 6
# Feature windows as (start, end) hours before the target hour. All end at least one forecast horizon before it.
LOOKBACK_WINDOWS = {
    "recent": (8, 6),
    "half_day": (14, 10),
    "yesterday": (25, 23),
    "day": (29, 6),
    "days": (53, 6),
}
ANOMALY_THRESHOLD = 26
# Prevents overflow when converting a prediction back from log scale.
MAX_LOG_LEVEL = 700.0


def _log_to_concentration(log_level: Column) -> Column:
    return expm1(least(greatest(log_level, lit(0.0)), lit(MAX_LOG_LEVEL)))


def _split_train_test(
    timed_facts: DataFrame, measure: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows and the rest, whose `role` is "test", or "fill" if the measure is null or invalid."""
    has_label = null_if_invalid(measure).isNotNull()
    before_cutoff = F.col("timestamp_utc") < cutoff
    with_role = timed_facts.withColumn(
        "role", when(has_label, "test").otherwise("fill")
    )
    return timed_facts.filter(has_label & before_cutoff), with_role.filter(
        ~(has_label & before_cutoff)
    )


def predict_aqi(timed_facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict AQI from pollutant concentrations and return it alongside the stored AQI."""
    train_df, inference_df = _split_train_test(timed_facts, "aqi", cutoff)
    predicted = air_index.with_predicted_index(
        inference_df, air_index.fit_breakpoints(train_df)
    )
    return predicted.select("fact_id", "role", "aqi", "predicted_aqi")


def impute(
    timed_facts: DataFrame, cutoff: datetime, pollutant: str = "pm10"
) -> DataFrame:
    """Impute one pollutant from the others using log-scale linear regression with missing-value indicators."""
    predictors = [null_if_invalid(name) for name in POLLUTANTS if name != pollutant]
    features = [zeroifnull(log1p(col)) for col in predictors] + [
        col.isNull().cast("int") for col in predictors
    ]
    train_df, inference_df = _split_train_test(timed_facts, pollutant, cutoff)
    estimate = _log_to_concentration(fit_linear(train_df, features, log1p(pollutant)))
    return inference_df.select(
        "fact_id",
        "role",
        null_if_invalid(pollutant).alias(pollutant),
        estimate.alias("estimate"),
    )


def _build_forecast_features(star: Star) -> DataFrame:
    """Build hourly rows with the `actual` mean, a `baseline` lagged by the horizon, and mean log levels per lookback.

    Windows are partitioned by city and hour block. Each block is padded with the preceding hours its lookbacks need.
    """
    hour = F.col("hour")
    max_lookback = max(start for start, _ in LOOKBACK_WINDOWS.values())
    blocks = explode(sequence(hour_block(hour), hour_block(hour + max_lookback)))
    hourly = (
        compute_hourly_means(star.timed_facts())
        .withColumn("block", blocks)
        .withColumn("level", log1p("mean"))
    )
    window = Window.partitionBy("ville_id", "block").orderBy("hour")
    examples = hourly.select(
        "ville_id",
        "hour",
        "block",
        hour_start(hour).alias("hour_utc"),
        F.col("mean").alias("actual"),
        F.max("mean")
        .over(window.rangeBetween(-FORECAST_HOURS, -FORECAST_HOURS))
        .alias("baseline"),
        *(
            avg("level").over(window.rangeBetween(-start, -end)).alias(name)
            for name, (start, end) in LOOKBACK_WINDOWS.items()
        ),
    ).filter((F.col("block") == hour_block(hour)) & F.col("baseline").isNotNull())
    longitude = when(is_valid_coordinate(), F.col("longitude")).alias("longitude")
    return examples.join(star.cities.select("ville_id", longitude), "ville_id")


def forecast(star: Star, cutoff: datetime) -> DataFrame:
    """Forecast hourly PM2.5 six hours ahead, for hours from the cutoff onward.

    The model predicts the change from the baseline using lookback means relative to that baseline and the solar
    time of day. Without training data, it falls back to the baseline.
    """
    examples = materialize(_build_forecast_features(star))
    log_baseline = log1p("baseline")
    solar_angle = pmod("hour", lit(24)) * math.pi / 12 + radians("longitude")

    def is_weekend(lag_hours: int) -> Column:
        return (weekday(utc_date(hour_start(F.col("hour") - lag_hours))) >= 5).cast(
            "int"
        )

    features = [
        *(zeroifnull(F.col(name) - log_baseline) for name in LOOKBACK_WINDOWS),
        *(
            zeroifnull(trig_fn(harmonic * solar_angle))
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ),
        is_weekend(0) - is_weekend(FORECAST_HOURS),
    ]
    before_cutoff = F.col("hour_utc") < cutoff
    log_delta = fit_linear(
        examples.filter(before_cutoff), features, log1p("actual") - log_baseline
    )
    predicted = _log_to_concentration(log_baseline + log_delta).alias("forecast")
    return examples.filter(~before_cutoff).select(
        "ville_id", "hour_utc", "actual", "baseline", predicted
    )


def compute_anomaly_scores(timed_facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Score facts from the cutoff onward by squared Mahalanobis distance from the pre-cutoff log pollutant levels."""
    complete = timed_facts.filter(all_valid(POLLUTANTS))
    before_cutoff = F.col("timestamp_utc") < cutoff
    log_levels = [log1p(name) for name in POLLUTANTS]
    moments = compute_moments(complete.filter(before_cutoff), log_levels)
    score = lit(None).cast("double")
    if not moments.is_singular:
        whitening = np.linalg.inv(np.linalg.cholesky(moments.covariance))
        score = sum(
            weighted_sum(log_levels[: axis + 1], row, -row @ moments.mean) ** 2
            for axis, row in enumerate(whitening)
        )
    scored = complete.filter(~before_cutoff).select(
        "fact_id", "ville_id", "timestamp_utc", score.alias("score")
    )
    return scored.withColumn("unusual", F.col("score") > ANOMALY_THRESHOLD)
