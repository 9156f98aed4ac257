"""Principal component analysis and source apportionment of the eight pollutants."""

from collections.abc import Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    get,
    lit,
    log1p,
    pandas_udf,
    posexplode,
    struct,
    try_divide,
)

from airloom.functions.measures import all_valid, null_if_invalid
from airloom.operators.moments import compute_moments
from airloom.schemas import POLLUTANTS
from airloom.workspace import materialize

COMPONENT_SCHEMA = "component INT, pollutant STRING, loading DOUBLE, explained_share DOUBLE, readings BIGINT"

# Marker pollutants for each emission source type. They are only used to initialize the fit and label its sources.
SOURCE_MARKERS = {
    "traffic": ("co", "no", "no2"),
    "industry": ("so2", "pm2_5"),
    "dust": ("pm10",),
    "farming": ("nh3",),
    "photochemical": ("o3",),
}
NON_MARKER_WEIGHT = 0.1
MAX_FIT_ITERATIONS = 500
FIT_TOLERANCE = 1e-3
RIDGE_PENALTY = 1e-9


def compute_principal_components(
    facts: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the top principal components of the log-concentration correlation matrix, or no rows if undefined."""
    moments = compute_moments(
        facts.where(all_valid(POLLUTANTS)), [log1p(name) for name in POLLUTANTS]
    )
    rows = []
    if moments.count > len(POLLUTANTS) and not moments.has_constant:
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for component in range(1, num_components + 1):
            vector, explained_share = eigenvectors[:, -component], float(
                eigenvalues[-component]
            ) / len(POLLUTANTS)
            loadings = (vector * np.sign(vector[np.abs(vector).argmax()])).tolist()
            rows += [
                (component, name, loading, explained_share, moments.count)
                for name, loading in zip(POLLUTANTS, loadings)
            ]
    return facts.sparkSession.createDataFrame(rows, COMPONENT_SCHEMA)


class SourceProfiles(NamedTuple):
    """One profile per source in SOURCE_MARKERS: pollutant weights, in units of `scale`, that sum to 1."""

    scale: np.ndarray
    profiles: np.ndarray


def _solve_nnls(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares exactly from the normal equations, one problem per row of `targets`.

    There are few enough unknowns to enumerate every possible support (set of non-zero coefficients).
    """
    best_solution = np.zeros_like(targets)
    best_gain = np.zeros(len(targets))
    for support in map(np.array, product((False, True), repeat=len(gram))):
        mask = np.outer(support, support)
        candidate = targets @ (
            np.linalg.inv(gram * mask + RIDGE_PENALTY * np.eye(len(gram))) * mask
        )
        gain = (candidate * targets).sum(axis=1)
        is_better = (candidate >= 0).all(axis=1) & (gain > best_gain)
        best_solution[is_better], best_gain[is_better] = (
            candidate[is_better],
            gain[is_better],
        )
    return best_solution


def _estimate_source_strengths(profiles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Estimate the source strengths that best fit each row of scaled levels, ignoring missing (NaN) values."""
    strengths = np.zeros((len(levels), len(profiles)))
    observed_mask = ~np.isnan(levels)
    bitmasks = observed_mask @ 2 ** np.arange(len(POLLUTANTS))
    for bitmask in np.unique(bitmasks):
        row_mask = bitmasks == bitmask
        masked_profiles = profiles * observed_mask[row_mask.argmax()]
        strengths[row_mask] = _solve_nnls(
            masked_profiles @ masked_profiles.T,
            np.nan_to_num(levels[row_mask]) @ masked_profiles.T,
        )
    return strengths


def _build_normal_equations(
    sources: SourceProfiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial normal equations for the profiles. City-days are normalized to carry equal weight."""
    for batch in batches:
        levels = (
            np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            / sources.scale
        )
        levels /= np.maximum(np.nansum(levels, axis=1, keepdims=True), RIDGE_PENALTY)
        strengths = _estimate_source_strengths(sources.profiles, levels)
        gram = np.tensordot(
            ~np.isnan(levels).T, strengths[:, :, None] * strengths[:, None, :], 1
        )
        terms = np.dstack([gram, np.nan_to_num(levels).T @ strengths]).ravel()
        yield pa.record_batch({"term": np.arange(terms.size), "value": terms})


def fit_source_profiles(
    city_days: DataFrame, max_iterations: int = MAX_FIT_ITERATIONS
) -> SourceProfiles:
    """Fit source profiles by non-negative matrix factorization of all city-days, using alternating least squares.

    Converges when every weight changes by less than FIT_TOLERANCE; raises ArithmeticError after `max_iterations`.
    """
    scale = np.array(
        [mean or 1.0 for mean in city_days.agg(*map(avg, POLLUTANTS)).first()]
    )
    marker_mask = np.array(
        [
            [name in markers for name in POLLUTANTS]
            for markers in SOURCE_MARKERS.values()
        ]
    )
    initial_weights = np.where(marker_mask, 1.0, NON_MARKER_WEIGHT)
    sources = SourceProfiles(
        scale, initial_weights / initial_weights.sum(axis=1, keepdims=True)
    )
    for _ in range(max_iterations):
        partial_sums = city_days.select(*POLLUTANTS).mapInArrow(
            partial(_build_normal_equations, sources), "term BIGINT, value DOUBLE"
        )
        equations = np.zeros(
            (len(POLLUTANTS), len(initial_weights), len(initial_weights) + 1)
        )
        for term, value in partial_sums.groupBy("term").sum("value").collect():
            equations.flat[term] = value
        solutions = [
            _solve_nnls(system[:, :-1], system[:, -1:].T) for system in equations
        ]
        weights = np.vstack(solutions).T + RIDGE_PENALTY * sources.profiles
        previous_sources = sources
        sources = SourceProfiles(scale, weights / weights.sum(axis=1, keepdims=True))
        if np.abs(sources.profiles - previous_sources.profiles).max() < FIT_TOLERANCE:
            return sources
    raise ArithmeticError(
        f"the source profiles still move after {max_iterations} iterations"
    )


def apportion_sources(timed_facts: DataFrame) -> DataFrame:
    """Return each source's `strength`, `share` of the total and pollutant contributions (ug/m3) per city-day."""
    daily_means = timed_facts.groupBy("ville_id", "date").agg(
        *(avg(null_if_invalid(name)).alias(name) for name in POLLUTANTS)
    )
    city_days = materialize(daily_means.dropna(how="all", subset=POLLUTANTS))
    scale, profiles = fit_source_profiles(city_days)

    @pandas_udf("ARRAY<DOUBLE>")
    def estimate_strengths(levels: pd.DataFrame) -> pd.Series:
        return pd.Series(
            list(_estimate_source_strengths(profiles, levels.to_numpy(float) / scale))
        )

    daily_strengths = city_days.select(
        "ville_id", "date", estimate_strengths(struct(*POLLUTANTS)).alias("strengths")
    )
    total = aggregate("strengths", lit(0.0), lambda acc, x: acc + x)
    exploded = daily_strengths.select(
        "*", total.alias("total"), posexplode("strengths").alias("index", "strength")
    )
    unit_contributions = zip(POLLUTANTS, (profiles * scale).T.tolist())
    return exploded.select(
        "ville_id",
        "date",
        get(lit(list(SOURCE_MARKERS)), "index").alias("source"),
        "strength",
        try_divide("strength", "total").alias("share"),
        *(
            (col("strength") * get(lit(per_unit), "index")).alias(name)
            for name, per_unit in unit_contributions
        ),
    )
