"""Check that each approximate report stays within its error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest

from airloom.plans.sketches import queries
from airloom.statements import load_statement
from tests.support import connect_duckdb


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_dir, awkward_tables):
    return f"{data_dir}/sf0.1" if request.param == "large" else awkward_tables


def fetch_exact_rows(tables_dir, statement_name):
    return connect_duckdb(tables_dir).sql(load_statement(statement_name)).fetchall()


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = {
        row[:2]: row[2:] for row in fetch_exact_rows(folder, "exact_distinct_coverage")
    }
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_coverage(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in exact.items():
        assert estimated[period][0] == row_count
        assert list(estimated[period][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = {
        row[:4]: row[4] for row in fetch_exact_rows(folder, "sorted_monthly_values")
    }
    estimated = {
        row[:4]: row[4:]
        for row in queries.approx_pollutant_percentiles(spark, folder).collect()
    }
    assert estimated.keys() == groups.keys()
    for group, values in groups.items():
        count, *percentiles = estimated[group]
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_busiest_cities_include_all_heavy_hitters_and_no_infrequent_cities(
    spark, folder
):
    counts = dict(fetch_exact_rows(folder, "readings_per_city"))
    total = sum(counts.values())
    reported = {
        row[:2]: row[2:]
        for row in queries.approx_busiest_cities(spark, folder).collect()
    }
    assert reported.keys() >= {
        city for city, row_count in counts.items() if row_count >= 0.01 * total
    }
    for city, (estimate, total_rows) in reported.items():
        assert (
            total_rows == total
            and counts[city] >= 0.005 * total
            and abs(estimate - counts[city]) <= 0.005 * total
        )
