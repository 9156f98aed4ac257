"""Check the generic operators against brute-force results, using low thresholds to exercise large-data code paths."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    sort_array,
    timestamp_micros,
)

from airloom.operators.components import connected_components
from airloom.operators.dedup import keep_last
from airloom.operators.joins import salted_lookup
from airloom.operators.medians import with_median_and_mad
from airloom.operators.numbering import number_rows
from airloom.operators.percentiles import exact_percentiles
from airloom.operators.running import running_totals
from airloom.operators.sequences import find_runs, with_next
from airloom.operators.similarity import SearchConfig, find_similar_vectors
from airloom.operators.trailing import with_trailing_mean
from tests.support import collect_sorted_rows


def test_keep_last_does_not_mix_values_across_rows(spark):
    df = spark.createDataFrame(
        [(None, 1, 5.0), (None, 2, None), ("a", 3, 1.0)],
        "key STRING, seq INT, value DOUBLE",
    )
    assert collect_sorted_rows(keep_last(df, ["key"], ["seq"], seen=count("*"))) == [
        ("a", 3, 1.0, 1),
        (None, 2, None, 2),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, settings, partitions
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, row_count = number_rows(
        spark.range(500).repartition(partitions), "number", [desc("id")], after=2**40
    )
    assert row_count == 500
    assert dict(numbered_df.collect()) == {
        value: 2**40 + 500 - value for value in range(500)
    }


@pytest.mark.parametrize("partitions", [9, 60])
def test_row_numbers_are_consecutive_with_empty_partitions(spark, partitions):
    numbered_df = number_rows(spark.range(3, numPartitions=partitions), "number").rows
    assert collect_sorted_rows(numbered_df, "number") == [(1,), (2,), (3,)]


def test_salted_lookup_is_a_null_safe_left_join(spark):
    keys = ["hot"] * 300 + [None, "unknown"]
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "id INT, key STRING")
    lookup_df = spark.createDataFrame([("hot", 1), (None, 2)], "key STRING, value INT")
    values_by_id = dict(
        salted_lookup(skewed_df, lookup_df, ["key"], ["id"])
        .select("id", "value")
        .collect()
    )
    assert [values_by_id[index] for index in range(len(keys))] == [1] * 300 + [2, None]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_runs_and_next_values_are_independent_of_block_size(
    spark, settings, block_size
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", str(1 + 100 // block_size))
    rng = random.Random(block_size)
    positions = sorted(rng.sample(range(400), 200))
    series = [(position, int(rng.random() < 0.25)) for position in positions]
    df = spark.createDataFrame(
        [(None, *point, 1) for point in series],
        "key STRING, place INT, value INT, size INT",
    )
    block_id = floor(col("place") / block_size)

    runs_df = find_runs(
        df,
        ["key"],
        ["place", "value"],
        lambda a, b: a["value"] == b["value"],
        {"size": F.sum},
    )
    groups = [
        list(group) for _, group in itertools.groupby(series, lambda point: point[1])
    ]
    assert sorted(
        collect_sorted_rows(runs_df, "first.place", "last.place", "size")
    ) == [(g[0][0], g[-1][0], len(g)) for g in groups]

    lead_df = with_next(df, ["key"], "place", block_id, col("place"))
    assert sorted(collect_sorted_rows(lead_df, "place", "next")) == list(
        zip(positions, [*positions[1:], None])
    )


@pytest.mark.parametrize("rows_per_task", [20, 1000])
def test_running_totals_are_independent_of_partitioning(spark, rows_per_task):
    rng = random.Random(4)
    series = [
        (key, rng.randrange(-60, 60), rng.choice([None, *range(99)]))
        for key in [None] * 140 + ["few"] * 10
    ]
    df = spark.createDataFrame(
        [(*row, row[2]) for row in series],
        "key STRING, at BIGINT, sum BIGINT, least BIGINT",
    )

    def compute_expected_row(key, current_pos, _):
        values = [
            (pos, value)
            for row_key, pos, value in series
            if row_key == key and value is not None
        ]
        prefix = [value for pos, value in values if pos <= current_pos]
        return (
            key,
            current_pos,
            sum(prefix) if prefix else None,
            min((v for pos, v in values if pos > current_pos), default=None),
        )

    result_df = running_totals(
        df, ["key"], "at", {"sum": F.sum}, {"least": F.min}, rows_per_task
    )
    assert collect_sorted_rows(result_df) == sorted(
        itertools.starmap(compute_expected_row, series), key=repr
    )


def test_median_and_mad_of_small_and_large_groups(spark):
    rng = random.Random(6)
    groups = {
        size: [round(rng.uniform(0, 9), 1) for _ in range(size)]
        for size in (2, 4, 5, 40, 41)
    }
    rows = (
        [(size, value) for size, values in groups.items() for value in values]
        + [(1, None)] * 30
        + [(1, 3.0)]
    )
    stats_df = with_median_and_mad(
        spark.createDataFrame(rows, "key INT, x DOUBLE"), ["key"], ["x"], 3, 10
    )

    assert stats_df.count() == len(rows)
    for size, median, mad in stats_df.drop("x").distinct().collect():
        values = np.array(groups.get(size))
        expected = (
            (np.median(values), np.median(abs(values - np.median(values))))
            if size >= 3
            else (None, None)
        )
        assert (median, mad) == expected


def test_trailing_mean_is_unaffected_by_extreme_value_outside_window(spark):
    series = [
        (-11, 1e300),
        (-10, 2.0),
        (-1, None),
        (0, 4.0),
        (9, 6.0),
        (10, 0.0),
        (40, None),
    ]
    df = spark.createDataFrame(series, "micros BIGINT, value DOUBLE")
    df = df.withColumns({"key": lit(1), "at": timestamp_micros("micros")})
    result_df = with_trailing_mean(df, ["key"], "at", "value", 10, "mean", "values")
    assert sorted(collect_sorted_rows(result_df, "micros", "mean", "values")) == [
        (-11, 1e300, 1),
        (-10, 5e299, 2),
        (-1, 2.0, 1),
        (0, 4.0, 1),
        (9, 5.0, 2),
        (10, 3.0, 2),
        (40, None, 0),
    ]


def test_percentiles_of_large_groups_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "small": [3.0, 1.0, 2.0],
        "wide": [rng.uniform(-1e6, 1e6) for _ in range(300)],
        "packed": [7 + rng.random() * 1e-7 for _ in range(300)] + [7.01],
        None: [0.0] * 200 + [5.0],
    }
    rows = [
        (key, value, None)
        for key, values in groups.items()
        for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "key STRING, value DOUBLE, absent DOUBLE")
    result_df = exact_percentiles(
        df, ["key"], ["absent", "value"], [1, 50, 98], sortable=10
    )

    assert {row[0]: row[1:] for row in result_df.collect()} == {
        key: (
            1,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in (1, 50, 98)
            ),
            max(values),
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("in_one_partition", ["true", "false"])
def test_connected_components_of_chain_star_and_pair_graphs(
    spark, settings, in_one_partition
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", in_one_partition)
    chain_edges = [(node, node + 1) for node in range(80)]
    star_edges = [(100, leaf) for leaf in range(101, 160)]
    edges = [*chain_edges, *star_edges, (200, 201), (201, 200)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), edges_per_task=20
    )
    members_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(row[1] for row in members_df.collect()) == [
        list(range(81)),
        list(range(100, 160)),
        [200, 201],
    ]


def search(spark, vectors, owners, config):
    rows = [
        (index, int(owner), vector.tolist())
        for index, (owner, vector) in enumerate(zip(owners, vectors))
    ]
    df = spark.createDataFrame(rows, "id BIGINT, owner BIGINT, vector ARRAY<DOUBLE>")
    return find_similar_vectors(df, 3, config).toPandas()


def test_two_level_search_is_accurate_with_duplicate_vectors_and_skewed_owners(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 4)) @ rng.normal(size=(4, 24)) + rng.normal(
        size=(1500, 24)
    )
    vectors[:500] = vectors[0]
    owners = np.where(np.arange(1500) % 3 == 0, 0, rng.integers(1, 200, 1500))
    matches = search(
        spark, vectors, owners, SearchConfig(cell_size=24, branching=8, tile_rows=200)
    )

    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    distances[owners[:, None] == owners] = np.inf
    assert (
        len(matches)
        == len(matches.drop_duplicates(["id", "match"]))
        == 3 * len(vectors)
    )
    assert np.allclose(matches["distance"], distances[matches["id"], matches["match"]])
    assert (
        matches["distance"]
        <= 1.1 * np.sort(distances)[matches["id"], matches["rank"] - 1]
    ).mean() > 0.95


def test_search_expands_until_all_available_matches_are_found(spark):
    vectors = np.arange(60.0)[:, None]
    owners = np.array([1] * 58 + [2, 3])
    matches = search(spark, vectors, owners, SearchConfig(cell_size=8, cells_probed=2))
    assert matches.groupby("id").size().tolist() == [2] * 58 + [3, 3]
