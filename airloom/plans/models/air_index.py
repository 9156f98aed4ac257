"""Learn to predict the API's air quality index (AQI) from pollutant concentrations.

Air quality indices grade each pollutant against breakpoints and report the worst grade. The model has the same form
and learns the breakpoints from histograms in two passes over the facts. The result is independent of partitioning.
"""

from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from airloom.functions.measures import AQI_LEVELS, is_valid
from airloom.schemas import POLLUTANTS

BINS_PER_LOG_UNIT = 50
NUM_BINS = 1000
GRADE_COLUMNS = [f"grade_{name}" for name in POLLUTANTS]
# Cost of a false positive relative to a false negative, per pass. The first pass evaluates each pollutant in
# isolation, so it is stricter.
FALSE_POSITIVE_COSTS = (9, 1)


def _with_grades(facts: DataFrame, breakpoints: np.ndarray) -> DataFrame:
    """Add each pollutant's log-scale bin and the corresponding grade. Missing values get grade 1."""
    bins = {
        f"bin_{name}": when(
            is_valid(name),
            least(floor(log1p(name) * BINS_PER_LOG_UNIT), lit(NUM_BINS - 1)),
        )
        for name in POLLUTANTS
    }
    grades = {
        grade_column: expr(
            "1 + "
            + " + ".join(
                f"if({bin_column} >= {threshold}, 1, 0)" for threshold in thresholds
            )
        )
        for grade_column, bin_column, thresholds in zip(
            GRADE_COLUMNS, bins, breakpoints
        )
    }
    return facts.withColumns(bins).withColumns(grades)


def _build_histogram(labelled_facts: DataFrame, breakpoints: np.ndarray) -> np.ndarray:
    """Count facts by pollutant, bin, worst grade among the other pollutants, and AQI."""
    grade_axis_size = AQI_LEVELS[-1] + 1
    counts = np.zeros((len(POLLUTANTS), NUM_BINS + 1, grade_axis_size, grade_axis_size))

    def flat_index(index: int, name: str) -> Column:
        max_other_grade = greatest(*GRADE_COLUMNS[:index], *GRADE_COLUMNS[index + 1 :])
        return (
            (index * (NUM_BINS + 1) + col(f"bin_{name}")) * grade_axis_size
            + max_other_grade
        ) * grade_axis_size + col("aqi")

    cells = explode(array(*starmap(flat_index, enumerate(POLLUTANTS)))).alias("cell")
    for cell, fact_count in (
        _with_grades(labelled_facts, breakpoints)
        .select(cells)
        .dropna()
        .groupBy("cell")
        .count()
        .collect()
    ):
        counts.flat[cell] = fact_count
    return counts


def fit_breakpoints(labelled_facts: DataFrame) -> np.ndarray:
    """Fit each pollutant's threshold bins for AQI levels 2 to 5, using NUM_BINS for levels it never triggers."""
    breakpoints = np.full((len(POLLUTANTS), len(AQI_LEVELS) - 1), NUM_BINS)
    for cost in FALSE_POSITIVE_COSTS:
        counts = _build_histogram(labelled_facts, breakpoints)
        for level_index, level in enumerate(AQI_LEVELS[1:]):
            others_below_level = counts[:, :, :level].sum(axis=2)
            gain = others_below_level[:, :, level:].sum(
                axis=2
            ) - cost * others_below_level[:, :, :level].sum(axis=2)
            breakpoints[:, level_index] = NUM_BINS - gain[:, ::-1].cumsum(
                axis=1
            ).argmax(axis=1)
        breakpoints = np.minimum.accumulate(breakpoints[:, ::-1], axis=1)[:, ::-1]
    return breakpoints


def with_predicted_index(facts: DataFrame, breakpoints: np.ndarray) -> DataFrame:
    return _with_grades(facts, breakpoints).select(
        *facts.columns, greatest(*GRADE_COLUMNS).alias("predicted_aqi")
    )
