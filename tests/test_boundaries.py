"""Test reports on both sides of each threshold against hand-computed results."""

from datetime import timedelta

import pytest

from airloom.plans.places import queries as places
from airloom.plans.quality import queries as quality
from airloom.plans.reports import queries as reports
from airloom.plans.warehouse import queries as warehouse
from tests.awkward import write_tables
from tests.support import collect_sorted_rows, utc

START = utc("2025-01-01")


def at(hours):
    return START + timedelta(hours=hours)


@pytest.fixture
def star(spark, tmp_path):
    """Provide a function that writes a star schema from (city ID, hours since START, measures) facts and returns its path."""

    def write_star_schema(facts, cities=None):
        time_ids = {
            hours: temps_id
            for temps_id, hours in enumerate(sorted({fact[1] for fact in facts}))
        }
        timestamps = {temps_id: at(hours) for hours, temps_id in time_ids.items()}
        tables = {
            "dim_ville": cities
            or [
                (city_id, f"Town {city_id}", "XA")
                for city_id in {fact[0] for fact in facts}
            ],
            "dim_temps": [
                (temps_id, ts, ts.date(), ts.hour, "Lundi", False, ts.month, ts.year)
                for temps_id, ts in timestamps.items()
            ],
            "fact_aqi": [
                {
                    "fact_id": fact_id,
                    "ville_id": city_id,
                    "temps_id": time_ids[hours],
                    **measures,
                }
                for fact_id, (city_id, hours, measures) in enumerate(facts)
            ],
        }
        return write_tables(tmp_path, tables)

    return write_star_schema


def series(city_id, hours, **measures):
    return [(city_id, hour, measures) for hour in hours]


def test_exceedance_day_requires_18_hours_and_mean_above_limit(spark, star):
    facts = series(1, [*range(17), 0.5], pm2_5=99.0) + series(
        1, range(24, 42), pm2_5=15.0
    )
    facts += series(1, range(48, 66), pm2_5=15.0) + series(1, [48.5], pm2_5=51.0)
    assert collect_sorted_rows(reports.exceedance_days(spark, star(facts))) == [
        (1, 2025, "pm2_5", 2, 1, 16.0)
    ]


def test_gap_fill_interpolates_six_missing_hours_but_not_seven(spark, star):
    facts = (
        series(1, [0], pm2_5=0.0)
        + series(1, [7], pm2_5=7.0)
        + series(1, [15], pm2_5=9.0)
    )
    filled_rows = reports.hourly_gap_fill(spark, star(facts)).sort("hour_utc").collect()
    assert [row.pm2_5 for row in filled_rows] == pytest.approx(
        [0, 1, 2, 3, 4, 5, 6, 7, 9]
    )
    assert [row.readings for row in filled_rows] == [1, 0, 0, 0, 0, 0, 0, 1, 1]


def test_episode_requires_three_consecutive_poor_aqi_hours(spark, star):
    facts = (
        series(1, [0, 1, 3, 4], aqi=5)
        + series(1, [23, 24, 25], aqi=4, pm2_5=8.0)
        + series(1, [26], aqi=6)
    )
    episodes = reports.pollution_episodes(spark, star(facts)).toArrow().to_pylist()
    assert [tuple(row.values()) for row in episodes] == [
        (1, at(23), at(26), 3, 4, 8.0, at(23))
    ]


def test_stuck_run_requires_five_hours_with_gaps_of_at_most_three(spark, star):
    hours_by_city = {1: [22, 25, 27], 2: [22, 25, 26.99], 3: [22, 25.01, 27]}
    facts = [
        fact
        for city_id, hours in hours_by_city.items()
        for fact in series(city_id, hours, pm2_5=3.0)
    ]
    stuck_df = quality.stuck_readings(
        spark, star(facts + series(1, [23], pm2_5=-9999.0))
    )
    assert collect_sorted_rows(stuck_df, "ville_id", "readings", "pm2_5") == [
        (1, 3, 3.0)
    ]


def test_ranking_requires_24_values_and_breaks_ties_by_lowest_id(spark, star):
    december_facts = [
        fact
        for city_id in range(1, 12)
        for fact in series(city_id, range(-24, 0), pm2_5=5.0)
    ]
    january_facts = series(11, range(24), pm2_5=1.0) + series(1, range(23), pm2_5=99.0)
    ranked_df = reports.worst_cities_by_month(
        spark, star(december_facts + january_facts)
    )
    expected = {(12, city_id, city_id, None) for city_id in range(1, 11)} | {
        (1, 1, 11, 11)
    }
    assert (
        set(
            collect_sorted_rows(
                ranked_df, "mois", "city_rank", "ville_id", "previous_rank"
            )
        )
        == expected
    )


def test_rollup_weights_values_equally_and_separates_null_country_from_total(
    spark, star
):
    facts = (
        series(1, [-1], aqi=1, pm2_5=9.0)
        + series(1, [0, 1], aqi=6, pm2_5=3.0)
        + series(2, [0], pm2_5=-1.0)
    )
    rollup_df = reports.calendar_rollup(
        spark, star(facts, [(1, "Alto", None), (2, "Bay", "XA")])
    )
    totals_df = rollup_df.filter("level IN ('country', 'total')")
    assert rollup_df.count() == 9
    assert collect_sorted_rows(
        totals_df,
        "level",
        "pays",
        "readings",
        "cities",
        "aqi_1",
        "aqi_other",
        "mean_pm2_5",
    ) == [
        ("country", "XA", 1, 1, 0, 1, None),
        ("country", None, 3, 1, 1, 2, 5.0),
        ("total", None, 4, 2, 1, 3, 5.0),
    ]


@pytest.mark.parametrize("longitude", [0.0, 0.1], ids=["same site", "nearby"])
def test_outlier_is_excluded_from_its_own_neighbour_estimate(spark, star, longitude):
    cities = [
        (1, "Alto", "XA", 0.0, longitude),
        (2, "Bay", "XA", 0.0, 0.0),
        (3, "Cove", "XA", 0.0, longitude),
    ]
    facts = (
        series(1, [0], pm2_5=10.1)
        + series(2, [0], pm2_5=1e15)
        + series(3, [0], pm2_5=10.1)
    )
    estimates_df = places.neighbour_estimates(spark, star(facts, cities)).filter(
        "ville_id = 2"
    )
    assert collect_sorted_rows(estimates_df, "neighbours", "estimate") == [
        (2, pytest.approx(10.1, rel=1e-14))
    ]


def test_city_merge_prefers_surviving_city_fact_then_highest_id(spark, star):
    cities = [
        (1, "san_José ", "XA"),
        (2, "SAN JOSE\u0301", "XA"),
        (3, "San José", "XA"),
        (4, "San Jose", "XA"),
    ]
    facts = (
        series(2, [0, 1])
        + series(3, [0, 5])
        + series(1, [5])
        + series(4, [0])
        + series(9, [0])
    )
    assert collect_sorted_rows(
        warehouse.city_merge_job(spark, star(facts, cities)),
        "fact_id",
        "ville_id",
        "action",
    ) == [
        (0, 2, "kept"),
        (1, 2, "kept"),
        (2, 2, "set_aside"),
        (3, 2, "set_aside"),
        (4, 2, "moved"),
        (5, 4, "kept"),
        (6, None, "set_aside"),
    ]


def test_catalog_audit_at_coordinate_bounds(spark, tmp_path):
    catalog = [
        (1, "A B", None, 90.0, -180.0),
        (2, "A B", None, 90.1, 0.0),
        (3, "A_B", "XA", 0.0, 0.0),
        (4, None, None),
    ]
    tables_dir = write_tables(
        tmp_path, {"city_catalog": catalog, "dim_ville": [(7, "A B", None)]}
    )
    assert collect_sorted_rows(
        quality.catalog_audit(spark, tables_dir).drop("ville", "pays")
    ) == [
        (1, False, 1, True, True, 7),
        (2, True, 1, True, True, 7),
        (3, False, 3, False, True, None),
        (4, True, 4, False, False, None),
    ]


def write_reading_tables(output_dir, *rows):
    defaults = {"kind": "current", "landed_at": START, "ville": "Alto"}
    records = [
        {**defaults, "seq": seq, "timestamp_utc": at(hours), **row}
        for seq, (hours, row) in enumerate(rows)
    ]
    return write_tables(output_dir, {"reading_rows": records})


def test_classifies_each_duplicate_conflict_type(spark, tmp_path):
    duplicate_rows = [
        (0, {}),
        (0, {"pays": "XA"}),
        (1, {"aqi": 1, "co": 2.0}),
        (1, {"no": 1.0}),
    ]
    duplicate_rows += [(2, {}), (2, {"kind": "history"})]
    conflicts_df = quality.duplicate_conflicts(
        spark, write_reading_tables(tmp_path, *duplicate_rows, (3, {}))
    )
    assert collect_sorted_rows(
        conflicts_df,
        "kept_seq",
        "verdict",
        "value_sets",
        "countries",
        "feeds",
        "lost_values",
    ) == [
        (1, "name_clash", 1, 2, 1, 0),
        (3, "revised", 2, 1, 1, 2),
        (5, "repeat", 1, 1, 2, 0),
    ]


def test_history_match_includes_two_hour_boundary_and_prefers_earlier_on_ties(
    spark, tmp_path
):
    history_rows = [
        (0, {"kind": "history", "aqi": 1, "pm2_5": 4.0}),
        (4, {"kind": "history", "aqi": 2, "pm2_5": 50.0}),
    ]
    current_rows = [(2, {"aqi": 1, "pm2_5": 7.0}), (6.001, {"aqi": 2})]
    agreement_df = quality.current_vs_history(
        spark, write_reading_tables(tmp_path, *history_rows, *current_rows)
    )
    assert collect_sorted_rows(agreement_df) == [("Alto", None, 2, 1, 1, 7200.0, 3.0)]
