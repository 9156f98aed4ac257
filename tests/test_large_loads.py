"""Test that loads with too many rows and timestamps to broadcast give the same results without extra fact shuffles."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, struct, to_csv

from airloom import schemas
from airloom.functions.instants import calendar_columns, format_iso
from airloom.operators import joins, sizing
from airloom.operators.constraints import (
    TableConstraints,
    collect_failed_checks,
    count_violations,
)
from airloom.operators.joins import null_safe_join
from airloom.operators.lookups import KeySet, join_dimension
from airloom.operators.numbering import number_rows
from airloom.plans.inputs import create_seeded_warehouse
from airloom.plans.warehouse.loading import LoadReport
from airloom.registry import discover_queries
from airloom.sources import snapshots
from airloom.sources.tables import read_table
from airloom.statements import load_statement
from airloom.workspace import materialize
from tests.support import assert_matches_sql, connect_duckdb, collect_sorted_rows

CITIES = 100
HOURS = 400
POLLS = 300
READINGS = 2_100
FACT_COUNT = CITIES * HOURS + POLLS
START = 1_735_689_600


@pytest.fixture(autouse=True)
def small_broadcasts(settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_IDS", 500)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic star schema and input tables, and return their directory.

    Facts mix hourly timestamps shared by all cities with unique poll timestamps.
    The input readings include updated, unchanged and new rows.
    """
    root = tmp_path_factory.mktemp("large")
    pollutant_exprs = [f"1D AS {name}" for name in schemas.POLLUTANTS]
    location_exprs = [
        "if(id % 2 = 0, 'XA', NULL) AS pays",
        "1D AS latitude",
        "2D AS longitude",
    ]
    timestamp_expr = f"timestamp_seconds({START} + if(id < {HOURS}, id * 3600, (id - {HOURS}) * 3600 + 7)) AS timestamp_utc"
    time_id_expr = f"if(id < {CITIES * HOURS}, id div {CITIES}, id - {CITIES * HOURS - HOURS}) AS temps_id"
    readings_df = spark.range(READINGS).selectExpr(
        "id AS seq",
        "'history' AS kind",
        f"timestamp_seconds({START} + id) AS landed_at",
        f"'City' || id % {CITIES} AS ville",
        *location_exprs,
        f"timestamp_seconds({START} + id div {CITIES} * 20 * 3600 + if(id % 50 = 0, 7, 0)) AS timestamp_utc",
        "if(id % 7 = 0, 1, 2) AS aqi",
        *pollutant_exprs,
    )
    measurements_sql = (
        f"struct(aqi) AS main, struct({', '.join(schemas.POLLUTANTS)}) AS components"
    )
    documents_df = readings_df.selectExpr(
        "seq || '.json' AS source_name",
        "landed_at",
        "struct(longitude AS lon, latitude AS lat) AS coord",
        f"array(struct({measurements_sql}, unix_seconds(timestamp_utc) AS dt)) AS list",
        "struct(ville, pays, latitude AS lat, longitude AS lon, string(NULL) AS collected_at) AS _meta",
    )
    timestamps_df = spark.range(HOURS + POLLS).selectExpr(
        "id AS temps_id", timestamp_expr
    )
    facts_df = spark.range(FACT_COUNT).selectExpr(
        "id AS fact_id",
        f"id % {CITIES} AS ville_id",
        time_id_expr,
        "1 AS aqi",
        *pollutant_exprs,
    )
    formatted_df = readings_df.withColumn("timestamp_utc", format_iso("timestamp_utc"))
    csv_line = to_csv(struct(*schemas.CLEAN_COLUMNS)).alias("line")
    tables = {
        "dim_ville": spark.range(CITIES).selectExpr(
            "id AS ville_id", "'City' || id AS nom", *location_exprs
        ),
        "dim_temps": timestamps_df.withColumns(calendar_columns("timestamp_utc")),
        "fact_aqi": facts_df,
        "reading_rows": readings_df,
        "clean_lines": formatted_df.select(col("seq").alias("line_no"), csv_line),
        "feed_documents": documents_df,
        "raw_files": documents_df.selectExpr(
            "'City/' || source_name AS path",
            "landed_at AS modified_at",
            "to_json(struct(list, _meta)) AS content",
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), root / f"{name}.parquet", store_schema=False)
    return str(root)


def count_shuffled_rows(tasks):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def count_fact_shuffles(stages):
    """Estimate the number of full fact table shuffles from each stage's shuffle write count."""
    return sum(round(count_shuffled_rows(tasks) / FACT_COUNT) for tasks in stages)


@pytest.fixture
def checked_stages(spark, folder, stage_tasks):
    """Return a function that runs a query, checks it against its reference SQL and returns task metrics per stage."""
    return lambda name: stage_tasks(
        lambda: assert_matches_sql(
            discover_queries()[name](spark, folder), folder, load_statement(name)
        )
    )


def test_large_key_set_filters_exactly_despite_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_IDS", 10)
    stored_df = spark.range(3_000).selectExpr(
        "id", "nullif(id % 2000, 0) AS a", "nullif(string(id % 5), '0') AS b"
    )
    keys_df = stored_df.filter("id % 3 = 0").select("a", "b")
    key_set = KeySet(keys_df, ["a", "b"], 1_000)
    assert (
        key_set.within(stored_df).count()
        < key_set.candidates(stored_df).count()
        < 3_000
    )
    assert collect_sorted_rows(key_set.within(stored_df)) == collect_sorted_rows(
        null_safe_join(stored_df, keys_df, ["a", "b"], "left_semi")
    )
    assert collect_sorted_rows(key_set.outside(stored_df)) == collect_sorted_rows(
        null_safe_join(stored_df, keys_df, ["a", "b"], "left_anti")
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_handles_skewed_null_duplicate_and_unmatched_keys(
    spark, how, nulls_match
):
    df = spark.range(3_000).selectExpr(
        "id", "nullif(if(id < 2000, id % 5 - 1, id - 2000), 0) AS key"
    )
    dimension_df = spark.range(803).selectExpr(
        "nullif(id % 800, 0) AS key", "string(id) AS label"
    )
    expected_df = (
        null_safe_join(df, dimension_df, ["key"], how)
        if nulls_match
        else df.join(dimension_df, "key", how)
    )
    joined_df = join_dimension(df, 3_000, dimension_df, ["key"], how, nulls_match)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_raw_file_stream_avoids_extra_fact_shuffles(checked_stages):
    assert count_fact_shuffles(checked_stages("stream_raw_refresh")) == 1


def test_upsert_classifies_facts_without_extra_shuffles(checked_stages):
    assert count_fact_shuffles(checked_stages("fact_upsert")) == 1


def test_restart_compares_each_distinct_version_once(checked_stages):
    assert count_fact_shuffles(checked_stages("warehouse_restart_job")) == 3


def test_number_rows_is_stable_without_rematerializing_input(spark, stage_plans):
    df = materialize(spark.range(100).repartition(5))
    numbered_df, row_count = number_rows(df, "serial", after=10, materialized=True)
    assert (row_count, len(stage_plans)) == (100, 1)
    row_numbers = dict(numbered_df.collect())
    assert sorted(row_numbers.values()) == list(range(11, 111))
    even_df = numbered_df.join(broadcast(spark.range(0, 100, 2)), "id", "left_semi")
    assert (
        dict(numbered_df.filter("id % 2 = 1").union(even_df).collect()) == row_numbers
    )


def test_csv_load_avoids_extra_fact_shuffles(checked_stages):
    assert count_fact_shuffles(checked_stages("warehouse_load_job")) == 1


def test_clean_table_load_does_not_shuffle_stored_facts(spark, folder, stage_tasks):
    warehouse = create_seeded_warehouse(spark, folder)
    clean_df = read_table(spark, folder, "reading_rows")
    load_results = []
    assert (
        count_fact_shuffles(
            stage_tasks(
                lambda: load_results.append(warehouse.load_clean_table(clean_df))
            )
        )
        == 0
    )
    action_counts = dict(
        connect_duckdb(folder)
        .sql(load_statement("fact_upsert"))
        .aggregate("action, count(*)")
        .fetchall()
    )
    assert load_results[0].report == LoadReport(
        READINGS,
        action_counts["inserted"],
        action_counts["updated"],
        action_counts["same"],
    )


def test_document_stream_avoids_extra_fact_shuffles(checked_stages):
    assert count_fact_shuffles(checked_stages("stream_incremental_refresh")) == 1


def test_rewrite_uses_more_splits_than_regular_scan(
    spark, folder, stage_tasks, settings, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, folder)
    settings("spark.sql.files.minPartitionNum", "1")
    monkeypatch.setattr(snapshots, "REWRITE_SPLIT_BYTES", 1)
    stages = stage_tasks(
        lambda: warehouse.load(read_table(spark, folder, "reading_rows"))
    )
    records_written = [
        task["Output Metrics"]["Records Written"] for tasks in stages for task in tasks
    ]
    assert sum(records_written) > FACT_COUNT > 2 * max(records_written)
    assert warehouse.star().facts.count() == len(
        connect_duckdb(folder).sql(load_statement("fact_upsert"))
    )


def test_constraint_checks_bound_task_size_with_skewed_keys(
    spark, stage_tasks, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2_000)
    df = spark.range(20_000, numPartitions=40).selectExpr(
        "id % 19990 AS id", "if(id % 2 = 0, id, NULL) AS name"
    )
    constraints = {"rows": TableConstraints("id", not_null=["id"], unique=["name"])}
    violations = {}
    stages = stage_tasks(
        lambda: violations.update(
            collect_failed_checks(count_violations({"rows": df}, constraints))
        )
    )
    assert violations == {("rows", "primary_key"): 20, ("rows", "unique"): 10_000}
    assert (
        max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for tasks in stages
            for task in tasks
        )
        < 4_000
    )


def test_daily_summary_build_and_refresh_avoid_extra_fact_shuffles(checked_stages):
    assert count_fact_shuffles(checked_stages("daily_rollup_refresh")) == 1
