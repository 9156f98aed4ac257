"""Check physical plans for column pruning, predicate pushdown, and shuffles and joins that tolerate skew and scale."""

import re

import pytest

from airloom.registry import discover_queries


def get_query_plan(spark, query_name, tables_dir):
    plan = (
        discover_queries()[query_name](spark, tables_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    return re.sub(r"#\d+L?", "", plan)


@pytest.fixture(autouse=True)
def whole_plan_text(settings):
    settings("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("coverage_gaps", "ville_id:bigint,temps_id:bigint"),
        ("hourly_gap_fill", "ville_id:bigint,temps_id:bigint,pm2_5:double"),
        ("clean_summary", "ville:string,timestamp_utc:timestamp"),
    ],
)
def test_scans_prune_unused_columns(spark, small_tables, name, columns):
    assert f"ReadSchema: struct<{columns}>" in get_query_plan(spark, name, small_tables)


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("gap_backfill_plan", "GreaterThanOrEqual(date,2024-10-11)"),
        ("fetch_current", "EqualTo(attempt,1)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_tables, name, condition):
    assert condition in get_query_plan(spark, name, small_tables)


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small_tables):
    _, map_side_plan = get_query_plan(spark, "dedup_keep_last", small_tables).split(
        "Exchange"
    )
    assert "partial_max_by" in map_side_plan


@pytest.mark.parametrize("name", ["rolling_means", "pollution_spikes"])
def test_facts_are_never_shuffled_by_city_alone(spark, small_tables, name):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", get_query_plan(spark, name, small_tables)
    )
    assert shuffle_keys and "ville_id" not in shuffle_keys


@pytest.mark.parametrize(
    "name", ["daily_city_summary", "fact_change_feed", "warehouse_reconciliation"]
)
def test_dimension_joins_do_not_force_broadcast(spark, small_tables, settings, name):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in get_query_plan(spark, name, small_tables)
