"""Check deterministic models against NumPy reference results, and the others by their accuracy on held-out days."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from airloom.plans.models import cities, patterns, predictions, queries
from airloom.plans.reports.statistics import theil_sen
from airloom.plans.warehouse.star import read_star
from airloom.schemas import POLLUTANTS
from airloom.statements import load_statement
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows

CUTOFF = queries.TRAINING_ENDS
GASES = list(POLLUTANTS)


@pytest.fixture(params=["tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_facts(tables_dir, statement_name="timed_values"):
    return (
        connect_duckdb(tables_dir)
        .sql(load_statement(statement_name))
        .to_arrow_table()
        .to_pandas()
        .set_index("fact_id")
        .sort_index()
    )


def to_indexed_pandas(df, *index_cols):
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_cols), verify_integrity=True)
        .sort_index()
    )


def assert_close(actual, expected):
    assert np.shape(actual) == np.shape(expected) and np.size(expected)
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-8, atol=1e-8
    )


def test_profile_clusters(spark, folder):
    facts = load_facts(folder, "valid_facts")
    profiles = (
        np.log1p(facts[list(cities.PROFILE_POLLUTANTS)])
        .groupby(facts["ville_id"])
        .mean()
        .dropna()
    )
    points = profiles.to_numpy()
    order = np.lexsort((profiles.index, profiles["pm2_5"].round(9)))
    centroids = points[order[[len(points) * (2 * j + 1) // 8 for j in range(4)]]]
    for _ in range(10):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else centroids[j]
                for j in range(4)
            ]
        )

    expected = np.column_stack(
        [labels, np.bincount(labels)[labels], centroids[labels][:, [1, 4]]]
    )
    assert_close(
        to_indexed_pandas(queries.city_profile_clusters(spark, folder), "ville_id"),
        expected,
    )


def test_period_adjusted_levels(spark, folder):
    y = np.log1p(load_facts(folder).pivot_table("pm2_5", "ville_id", "date"))
    day_effects, levels = 0, []
    for _ in range(10):
        levels.append((y - day_effects).mean(axis=1))
        day_effects = y.sub(levels[-1], axis=0).sum() / (y.count() + 1)

    expected = np.column_stack([y.count(axis=1), np.exp(levels[0]), np.exp(levels[-1])])
    assert_close(
        to_indexed_pandas(queries.period_adjusted_levels(spark, folder), "ville_id"),
        expected,
    )


def test_ozone_models(spark, folder):
    expected = []
    for _, city in load_facts(folder).dropna(subset=["o3", "no2"]).groupby("ville_id"):
        if len(city) >= 48 and city["heure"].nunique() >= 12:
            angle = city["heure"] * np.pi / 12
            features = np.column_stack(
                [
                    np.ones(len(city)),
                    np.log1p(city["no2"]),
                    np.sin(angle),
                    np.cos(angle),
                ]
            )
            coefficients, residuals, rank, _ = np.linalg.lstsq(
                features, np.log1p(city["o3"])
            )
            model = (
                [*coefficients, np.sqrt(residuals[0] / len(city))]
                if rank == 4
                else [np.nan] * 5
            )
            expected.append([len(city), *model])
    assert_close(
        to_indexed_pandas(queries.city_ozone_models(spark, folder), "ville_id"),
        expected,
    )


def test_principal_components(spark, folder):
    log_levels = np.log1p(load_facts(folder, "valid_facts")[GASES].dropna())
    _, singular_values, vectors = np.linalg.svd(
        (log_levels - log_levels.mean()) / log_levels.std(), full_matrices=False
    )
    result = to_indexed_pandas(
        queries.pollutant_components(spark, folder), "component", "pollutant"
    )
    assert len(result) == 24
    for index, vector in enumerate(vectors[:3]):
        variance_ratio = singular_values[index] ** 2 / (singular_values**2).sum()
        expected = [
            (loading * np.sign(max(vector, key=abs)), variance_ratio, len(log_levels))
            for loading in vector
        ]
        assert_close(result.loc[index + 1].loc[GASES], expected)


def test_anomaly_scores(spark, folder):
    facts = load_facts(folder).dropna(subset=GASES)
    log_levels = np.log1p(facts[GASES])
    is_train = facts["timestamp_utc"] < CUTOFF
    deviations = (log_levels[~is_train] - log_levels[is_train].mean()).to_numpy()
    scores = (deviations @ np.linalg.inv(log_levels[is_train].cov()) * deviations).sum(
        axis=1
    )
    result = to_indexed_pandas(queries.reading_anomaly_scores(spark, folder), "fact_id")
    assert_close(result[["score", "unusual"]], np.column_stack([scores, scores > 26]))


def test_degenerate_features_yield_no_components_and_null_scores(spark, small_tables):
    facts_df = read_star(spark, small_tables).timed_facts()
    constant_df = facts_df.withColumn("no", lit(0.3))
    collinear_df = facts_df.withColumn("no", col("co"))
    assert patterns.compute_principal_components(constant_df).count() == 0
    for degenerate_df in (constant_df, collinear_df):
        assert set(
            collect_sorted_rows(
                predictions.compute_anomaly_scores(degenerate_df, CUTOFF),
                "score",
                "unusual",
            )
        ) == {(None, None)}


def held_out(result, facts, label_col):
    """Assert that each fact has the expected role, and return the test rows with no missing pollutants."""
    has_label = facts[label_col].notna()
    expected_roles = has_label[~has_label | (facts["timestamp_utc"] >= CUTOFF)].map(
        {True: "test", False: "fill"}
    )
    assert result["role"].to_dict() == expected_roles.to_dict()
    return result[
        (result["role"] == "test") & facts.loc[result.index, GASES].notna().all(axis=1)
    ]


def test_aqi_classifier_is_accurate_on_held_out_days(spark, tables, awkward_tables):
    test_set = held_out(
        to_indexed_pandas(queries.aqi_classifier(spark, tables), "fact_id"),
        load_facts(tables),
        "aqi",
    )
    assert (test_set["aqi"] == test_set["predicted_aqi"]).mean() > 0.9
    assert (
        to_indexed_pandas(queries.aqi_classifier(spark, awkward_tables), "fact_id")[
            "predicted_aqi"
        ]
        .between(1, 5)
        .all()
    )


def test_imputation_beats_training_mean_baseline(spark, tables, awkward_tables):
    facts = load_facts(tables)
    test_set = held_out(
        to_indexed_pandas(queries.pm10_imputation(spark, tables), "fact_id"),
        facts,
        "pm10",
    )
    training_mean = facts.loc[facts["timestamp_utc"] < CUTOFF, "pm10"].mean()
    assert (test_set["estimate"] - test_set["pm10"]).abs().mean() < 0.7 * (
        training_mean - test_set["pm10"]
    ).abs().mean()
    assert (
        to_indexed_pandas(queries.pm10_imputation(spark, awkward_tables), "fact_id")[
            "estimate"
        ]
        .between(0, 1e308)
        .all()
    )


def test_forecast_beats_persistence_baseline(spark, tables):
    hourly_means = (
        load_facts(tables).groupby(["ville_id", "hour_utc"])["pm2_5"].mean().dropna()
    )
    lagged_means = hourly_means.rename(
        lambda hour: hour + timedelta(hours=6), level="hour_utc"
    )
    examples = pd.concat(
        [hourly_means, lagged_means], axis=1, keys=["actual", "baseline"], join="inner"
    ).sort_index()
    examples = examples[examples.index.get_level_values("hour_utc") >= CUTOFF]
    result = to_indexed_pandas(
        queries.pm2_5_forecast(spark, tables), "ville_id", "hour_utc"
    )
    assert_close(result[["actual", "baseline"]], examples)

    rmsle = np.sqrt(
        (np.log1p(result).sub(np.log1p(result["actual"]), axis=0) ** 2).mean(
            skipna=False
        )
    )
    assert rmsle["forecast"] < 0.95 * rmsle["baseline"]


def test_forecast_does_not_leak_future_data(spark, awkward_tables):
    star = read_star(spark, awkward_tables)
    perturbed_pm2_5 = col("pm2_5") * when(col("timestamp_utc") >= CUTOFF, 3).otherwise(
        1
    )
    perturbed_star = star._replace(
        facts=star.timed_facts()
        .withColumn("pm2_5", perturbed_pm2_5)
        .select(*star.facts.columns)
    )

    def get_earliest_forecasts(input_star):
        forecast_df = predictions.forecast(input_star, CUTOFF)
        return (
            forecast_df.where(col("hour_utc") < CUTOFF + timedelta(hours=6))
            .drop("actual")
            .toArrow()
        )

    expected = get_earliest_forecasts(star)
    assert expected.num_rows
    assert_same_rows(get_earliest_forecasts(perturbed_star), expected)


def test_similar_days_are_nearest_neighbours_from_other_cities(spark, folder):
    curves = (
        load_facts(folder).pivot_table("pm2_5", ["ville_id", "date"], "heure").dropna()
    )
    points = curves.to_numpy()
    city_ids = curves.index.get_level_values("ville_id").to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[city_ids[:, None] == city_ids] = np.inf

    result = to_indexed_pandas(
        queries.similar_city_days(spark, folder), "ville_id", "date", "match_rank"
    )
    match_indices = curves.index.get_indexer(
        list(zip(result["match_ville_id"], result["match_date"]))
    )
    assert_close(result["distance"], np.sort(distances)[:, :3].ravel())
    assert_close(
        result["distance"], distances[np.arange(len(points)).repeat(3), match_indices]
    )


def test_similar_days_approximate_nearest_neighbours_at_scale(spark, data_dir):
    curves = (
        load_facts(f"{data_dir}/sf0.1")
        .pivot_table("pm2_5", ["ville_id", "date"], "heure")
        .dropna()
    )
    points = curves.to_numpy()
    city_ids = curves.index.get_level_values("ville_id").to_numpy()
    exact_distances = [
        np.sort(np.linalg.norm(points[city_ids != city_id] - point, axis=1))[:3]
        for point, city_id in zip(points, city_ids)
    ]
    result = to_indexed_pandas(
        queries.similar_city_days(spark, f"{data_dir}/sf0.1"),
        "ville_id",
        "date",
        "match_rank",
    )
    assert (
        result["distance"] <= 1.1 * np.concatenate(exact_distances) + 1e-9
    ).mean() > 0.95


def test_apportionment_recovers_synthetic_sources(spark):
    rng = np.random.default_rng(2)
    marker_sets = patterns.SOURCE_MARKERS.values()
    profiles = np.array(
        [
            [rng.uniform(3, 9) if name in markers else 0.1 for name in GASES]
            for markers in marker_sets
        ]
    )
    strengths = rng.exponential(size=(400, len(profiles)))
    levels = strengths @ profiles
    rows = [
        (city_id, CUTOFF.date(), co if city_id % 9 else None, *rest)
        for city_id, (co, *rest) in enumerate(levels.tolist())
    ]
    result = patterns.apportion_sources(
        spark.createDataFrame(rows, ["ville_id", "date", *GASES])
    ).toPandas()

    assert (result[["strength", "share", *GASES]] >= 0).all(axis=None)
    assert_close(result.groupby("ville_id")["share"].sum(), np.ones(len(levels)))
    assert np.linalg.norm(
        result.groupby("ville_id")[GASES].sum() - levels
    ) < 0.05 * np.linalg.norm(levels)
    fitted_strengths = result.pivot(
        index="ville_id", columns="source", values="strength"
    )
    for source, true_strengths in zip(patterns.SOURCE_MARKERS, strengths.T):
        assert np.corrcoef(fitted_strengths[source], true_strengths)[0, 1] > 0.95


def test_source_fit_converges_from_poor_initial_guess_or_raises(spark):
    rng = np.random.default_rng(3)
    profiles = np.eye(5)[:, [0, 1, 2, 3, 4, 0, 1, 2]] * rng.uniform(3, 9, 8)
    levels = rng.exponential(size=(300, 5)) ** 2 @ profiles
    daily_df = spark.createDataFrame(pd.DataFrame(levels, columns=GASES)).coalesce(1)
    scale, fitted_profiles = patterns.fit_source_profiles(daily_df)
    assert (
        np.corrcoef(profiles, fitted_profiles * scale)[:5, 5:].max(axis=1) > 0.95
    ).all()
    with pytest.raises(ArithmeticError):
        patterns.fit_source_profiles(daily_df, max_iterations=1)


def test_apportionment_has_low_reconstruction_error(spark, tables):
    daily_means = load_facts(tables).groupby(["ville_id", "date"])[GASES].mean()
    result = to_indexed_pandas(
        queries.source_apportionment(spark, tables), "ville_id", "date", "source"
    )
    reconstructed = result.groupby(["ville_id", "date"])[GASES].sum()
    assert reconstructed.index.equals(daily_means.index)
    assert (
        (reconstructed - daily_means).abs().mean() / daily_means.mean()
    ).mean() < 0.2


@pytest.mark.parametrize("kind", ["rising", "falling", "mostly flat"])
@pytest.mark.parametrize("length", [6, 601, 602])
def test_theil_sen_matches_median_pairwise_slope(kind, length):
    rng = np.random.default_rng(length)
    days = np.sort(rng.choice(np.arange(19_000, 21_000), length, replace=False))
    slope = {"rising": 0.01, "falling": -0.002}.get(kind)
    means = (
        slope * days + rng.normal(size=length).round(1)
        if slope
        else 5.0 + (rng.random(length) < 0.1)
    )
    earlier, later = np.triu_indices(length, 1)
    deltas = means[later] - means[earlier]
    deltas[abs(deltas) < 1e-9] = 0
    expected = (
        (deltas > 0).sum(),
        (deltas < 0).sum(),
        np.median(deltas / (days[later] - days[earlier])),
    )
    assert theil_sen(days, means) == pytest.approx(expected, rel=1e-10, abs=0)
