"""Queries that fit models on the star schema."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airloom.plans.models import cities, patterns, predictions
from airloom.plans.warehouse.star import read_star
from airloom.sources.tables import read_table

TRAINING_ENDS = datetime(2025, 1, 6, tzinfo=UTC)


def aqi_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict AQI from pollutant concentrations for rows with a missing or invalid AQI and for the test period."""
    return predictions.predict_aqi(
        read_star(spark, sf_dir).timed_facts(), TRAINING_ENDS
    )


def pm10_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate PM10 from the other pollutants for rows where it is missing and for the test period."""
    return predictions.impute(read_star(spark, sf_dir).timed_facts(), TRAINING_ENDS)


def pm2_5_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each city's PM2.5 six hours ahead and return it alongside the actual value."""
    return predictions.forecast(read_star(spark, sf_dir), TRAINING_ENDS)


def reading_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score for each new reading's pollutant profile relative to the training period."""
    return predictions.compute_anomaly_scores(
        read_star(spark, sf_dir).timed_facts(), TRAINING_ENDS
    )


def city_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group cities into four clusters by their typical pollutant profile."""
    return cities.cluster_city_profiles(read_table(spark, sf_dir, "fact_aqi"))


def period_adjusted_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjust PM2.5 levels so that cities with different observation periods are comparable."""
    return cities.compute_period_adjusted_levels(read_star(spark, sf_dir).timed_facts())


def city_ozone_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one model per city that predicts ozone from nitrogen dioxide and the time of day."""
    return cities.fit_ozone_models(read_star(spark, sf_dir).timed_facts())


def similar_city_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each complete city-day, find the three days in other cities with the most similar PM2.5 curve."""
    return cities.find_similar_days(read_star(spark, sf_dir).timed_facts())


def pollutant_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top three principal components of the eight pollutants."""
    return patterns.compute_principal_components(read_table(spark, sf_dir, "fact_aqi"))


def source_apportionment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apportion each city's daily pollution among learned sources such as traffic, industry and dust."""
    return patterns.apportion_sources(read_star(spark, sf_dir).timed_facts())
