import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from airloom.sources.revisions import upsert_rows
from airloom.sources.snapshots import (
    PERIOD_DAYS_SETTING,
    PINNED_VERSION,
    Snapshot,
    Table,
)
from airloom.workspace import get_checkpoint_dir
from tests.support import collect_sorted_rows

DAYS = Table("days", "day DATE, value INT")


def make_dated_df(snapshot, *rows):
    df = snapshot.spark.createDataFrame(
        [(date(2025, 1, day), value) for day, value in rows], DAYS.columns
    )
    return snapshot.with_period(df, col("day"))


@pytest.fixture
def published(spark, settings, tmp_path):
    settings(PERIOD_DAYS_SETTING, "1")
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.append(DAYS, make_dated_df(snapshot, (1, 10), (2, 20)))
    snapshot.publish()
    return lambda: Snapshot(spark, str(tmp_path))


def test_writes_are_invisible_until_published_and_reads_are_snapshot_isolated(
    published,
):
    original_df = published().read(DAYS)
    writer = published()
    writer.replace(DAYS, make_dated_df(writer, (3, 30)))
    assert collect_sorted_rows(published().read(DAYS), "value") == [(10,), (20,)]

    writer.publish()
    assert collect_sorted_rows(published().read(DAYS), "value") == [(30,)]
    assert collect_sorted_rows(original_df, "value") == [(10,), (20,)]


@pytest.mark.parametrize(
    ("value", "values", "folders_kept"),
    [(21, [10, 21], 1), (20, [10, 20], 2), (19, [10, 20], 2)],
)
def test_upsert_rewrites_partition_only_when_a_row_is_updated(
    published, value, values, folders_kept
):
    snapshot = published()
    original_folders = set(snapshot.folders(DAYS))
    upsert_rows(snapshot, DAYS, make_dated_df(snapshot, (2, value)), ["day"], ["value"])
    assert [
        value for (value,) in collect_sorted_rows(snapshot.read(DAYS), "value")
    ] == values
    assert len(original_folders & set(snapshot.folders(DAYS))) == folders_kept


def test_upsert_appends_new_keys_without_rewriting_partitions(published):
    snapshot = published()
    original_folders = set(snapshot.folders(DAYS))
    upsert_rows(
        snapshot, DAYS, make_dated_df(snapshot, (1, 11), (2, 20)), ["day", "value"]
    )
    assert collect_sorted_rows(snapshot.read(DAYS), "value") == [(10,), (11,), (20,)]
    assert original_folders < set(snapshot.folders(DAYS))


def test_upsert_does_not_shuffle_unaffected_rows(published, settings, stage_plans):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    snapshot = published()
    upsert_rows(snapshot, DAYS, make_dated_df(snapshot, (2, 21)), ["day"], ["value"])
    filter_joins = re.findall(
        r"(\w+Join) .*(LeftSemi|LeftAnti)", "\n".join(stage_plans)
    )
    assert filter_joins == [
        ("BroadcastHashJoin", "LeftSemi"),
        ("BroadcastHashJoin", "LeftAnti"),
    ]


def test_superseded_folders_are_unreferenced_by_retained_versions(published):
    snapshot, unpublished = published(), published()
    unpublished.append(DAYS, make_dated_df(unpublished, (3, 30)))
    _, second_day_folder = snapshot.folders(DAYS)
    upsert_rows(snapshot, DAYS, make_dated_df(snapshot, (2, 21)), ["day"], ["value"])
    snapshot.publish()
    assert (snapshot.superseded_folders(1), snapshot.superseded_folders(2)) == (
        [second_day_folder],
        [],
    )
    snapshot.notes[PINNED_VERSION] = 1
    assert snapshot.superseded_folders(1) == []


def test_compaction_leaves_one_folder_per_partition(published):
    snapshot = published()
    snapshot.append(DAYS, make_dated_df(snapshot, (2, 21)))
    snapshot.compact()
    assert len(snapshot.folders(DAYS)) == 2
    assert collect_sorted_rows(snapshot.read(DAYS), "value") == [(10,), (20,), (21,)]


def test_concurrent_publish_fails_for_second_writer(published):
    first_writer = published()
    second_writer = published()
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
