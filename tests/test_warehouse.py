import math

import duckdb
import pytest
from pyspark.sql.functions import lit

from airloom import schemas
from airloom.operators.constraints import ConstraintError
from airloom.plans.reports.export import export_wide
from airloom.plans.warehouse import city_merge, loading, queries, rollup
from airloom.plans.warehouse.csv_input import UnreadableLinesError
from airloom.plans.warehouse.loading import LoadReport, Warehouse
from airloom.plans.warehouse.star import read_star
from airloom.sources.clean_csv import HEADER
from airloom.sources.snapshots import PERIOD_DAYS_SETTING
from tests.support import readings, collect_sorted_rows

FIRST_BATCH = [
    {"at": "2025-01-01T08:22:07", "co": 1.0, "aqi": 5},
    {"at": "2025-01-02", "co": 2.0},
    {"ville": "Alto ", "co": math.inf},
    {"pays": None, "co": 4.0},
]
SECOND = [
    {"at": "2025-01-01T08:22:07", "co": None, "aqi": 2, "latitude": 8.0},
    {"at": "2025-01-01T08:57:56", "co": 5.0, "latitude": 9.0},
    {"pays": None, "co": 4.0},
]


@pytest.fixture
def warehouse(spark, settings, tmp_path):
    settings(PERIOD_DAYS_SETTING, "1")
    return Warehouse(spark, str(tmp_path / "star"))


def collect_star_tables(target):
    return [collect_sorted_rows(table) for table in target.star()]


def test_load_rewrites_only_partitions_with_updated_facts(spark, warehouse):
    warehouse.load(readings(spark, *FIRST_BATCH))
    first_day_folder, second_day_folder = sorted(
        warehouse.snapshot().folders(loading.FACT_TABLE)
    )
    load_result = warehouse.load(
        readings(spark, *SECOND, FIRST_BATCH[1], {"at": "2025-01-02T01:00:00"})
    )

    assert load_result.report == LoadReport(
        loaded=5, inserted=2, updated=1, unchanged=2
    )
    folders = warehouse.snapshot().folders(loading.FACT_TABLE)
    assert second_day_folder in folders and first_day_folder not in folders

    before_compaction = collect_star_tables(warehouse)
    snapshot = warehouse.snapshot()
    snapshot.compact()
    snapshot.publish()
    assert (
        len(warehouse.snapshot().folders(loading.FACT_TABLE)) == 2
        and collect_star_tables(warehouse) == before_compaction
    )


def test_invalid_star_is_rejected_with_violating_rows_counted_once_per_constraint(
    spark, warehouse, small_tables
):
    star = read_star(spark, small_tables)
    invalid_df = spark.createDataFrame(
        [{"fact_id": -1, "ville_id": -1, "temps_id": None}] * 2, schemas.FACT_AQI_SCHEMA
    )
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.adopt(star._replace(facts=star.facts.union(invalid_df)))
    checks = ("not_null", "primary_key", "unique", "foreign_key")
    assert exc_info.value.violations == {("fact_aqi", check): 2 for check in checks}
    assert warehouse.snapshot().version == 0


def test_duplicate_city_does_not_block_load_or_duplicate_facts(spark, warehouse):
    warehouse.load(readings(spark, {"co": 1.0}))
    star = warehouse.star()
    duplicate_city_df = star.cities.withColumn("ville_id", lit(-7).cast("bigint"))
    warehouse.adopt(
        star._replace(cities=star.cities.union(duplicate_city_df)), as_is=True
    )
    warehouse.load(readings(spark, {"co": 2.0}, {"at": "2025-01-05", "co": 3.0}))
    assert collect_sorted_rows(warehouse.star().facts, "co") == [(2.0,), (3.0,)]


def test_malformed_lines_are_quarantined_or_abort_strict_load(
    spark, warehouse, tmp_path
):
    def make_csv_df(*lines):
        return spark.createDataFrame(
            list(enumerate([HEADER, *lines])), schemas.CSV_LINE_SCHEMA
        )

    valid_line = "Alto,NA,1,2,2025-01-01T00:00:00Z,2,,,,,,,,"
    mixed_df = make_csv_df(valid_line, "cut,short", valid_line.removeprefix("Alto"))
    assert warehouse.load_csv(make_csv_df("")) is None
    with pytest.raises(UnreadableLinesError):
        warehouse.load_csv(mixed_df, strict=True)
    assert not list(tmp_path.iterdir())

    assert warehouse.load_csv(mixed_df).report.loaded == 1
    assert warehouse.load_csv(make_csv_df("later")).report.loaded == 0
    assert collect_sorted_rows(
        warehouse.snapshot().read(loading.REJECTED_LINES_TABLE)
    ) == [
        (1, "later", "bad_fields", 2),
        (2, "cut,short", "bad_fields", 1),
        (3, valid_line.removeprefix("Alto"), "no_name", 1),
    ]


def test_fact_update_lowers_daily_rollup_maximum(spark, warehouse):
    warehouse.load(readings(spark, *FIRST_BATCH[:2]))
    warehouse.keep_daily_rollup()
    warehouse.load(readings(spark, SECOND[0]))
    assert collect_sorted_rows(
        rollup.read_rollup(warehouse.snapshot()), "max_aqi", "refreshed"
    ) == [(2, True), (None, False)]


def test_monthly_export_overwrites_only_its_partition(spark, warehouse, tmp_path):
    output_dir = str(tmp_path / "wide")
    warehouse.load(
        readings(
            spark, {"at": "2024-12-31", "co": 1.0}, {"at": "2025-01-01", "co": 1.0}
        )
    )
    star = warehouse.star()
    export_wide(star, output_dir)
    updated_star = star._replace(facts=star.facts.withColumn("co", lit(2.0)))
    assert collect_sorted_rows(
        export_wide(updated_star, output_dir, month=(2025, 1)), "annee", "co"
    ) == [(2024, 1.0), (2025, 2.0)]


@pytest.mark.parametrize(
    ("query", "id_column"),
    [
        (queries.dim_city_upsert, "ville_id"),
        (queries.dim_time_insert_new, "temps_id"),
        (queries.fact_upsert, "fact_id"),
    ],
)
def test_surrogate_keys_are_unique_and_existing_keys_are_preserved(
    spark, awkward_tables, query, id_column
):
    ids = collect_sorted_rows(query(spark, awkward_tables), id_column, "stored_id")
    assert len({assigned_id for assigned_id, _ in ids} - {None}) == len(ids)
    assert {stored_id is None for _, stored_id in ids} == {True, False}
    assert all(stored_id in (None, assigned_id) for assigned_id, stored_id in ids)


def test_clean_table_load_excludes_unchanged_readings_from_batch(spark, warehouse):
    warehouse.load_clean_table(readings(spark, *FIRST_BATCH))
    reload_rows = [
        {**FIRST_BATCH[0], "co": 7.0, "latitude": 5.0},
        {**FIRST_BATCH[1], "latitude": 6.0},
        *FIRST_BATCH[2:],
        {"ville": "New"},
    ]
    load_result = warehouse.load_clean_table(readings(spark, *reload_rows))
    assert (load_result.size, load_result.report) == (
        2,
        LoadReport(loaded=5, inserted=1, updated=1, unchanged=3),
    )
    cities_df = warehouse.star().cities
    assert collect_sorted_rows(
        cities_df.filter("nom = 'Alto' AND pays = 'XA'"), "latitude"
    ) == [(6.0,)]
    assert cities_df.filter("ville_id > 0").count() == 4


def test_merge_cities_is_idempotent(spark, warehouse):
    warehouse.load(readings(spark, *FIRST_BATCH))
    warehouse.keep_daily_rollup()
    for _ in range(2):
        city_merge.merge_cities(warehouse)
        assert warehouse.snapshot().version == 3
    assert collect_sorted_rows(
        warehouse.snapshot().read(city_merge.MERGED_CITIES_TABLE), "nom"
    ) == [("Alto ",)]
    assert collect_sorted_rows(
        rollup.read_rollup(warehouse.snapshot()), "nom", "facts"
    ) == [("Alto", 1), ("Alto", 1), ("Alto", 2)]
