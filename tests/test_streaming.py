import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from airloom import schemas
from airloom.plans.cleaning.rebuild import CleanZone
from airloom.plans.warehouse.loading import Warehouse
from airloom.sources.raw_zone import RawZone, stage_new_files
from airloom.sources.snapshots import PERIOD_DAYS_SETTING, Snapshot
from airloom.sources.tables import read_file_stream, read_table
from airloom.statements import load_statement
from airloom.streaming import alerts, boards, refresh, revisable
from airloom.streaming.runner import replay
from tests.support import (
    assert_matches_sql,
    document,
    raw_files,
    readings,
    collect_sorted_rows,
    utc,
)


@pytest.fixture(autouse=True)
def daily_periods(settings):
    settings(PERIOD_DAYS_SETTING, "1")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends input rows, runs a stream until it catches up, and returns the output snapshot."""

    def run_stream(start_query, df):
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "tables")
        df.write.parquet(input_dir, mode="append")
        start_query(
            read_file_stream(spark, input_dir, df.schema), output_dir
        ).awaitTermination()
        return Snapshot(spark, output_dir)

    return run_stream


@pytest.mark.parametrize(
    ("name", "table", "start", "result"),
    [
        (
            "stream_document_landing",
            "feed_documents",
            refresh.start_landing,
            refresh.landed_documents,
        ),
        (
            "stream_latest_reading",
            "reading_rows",
            boards.start_latest_readings,
            boards.latest_readings,
        ),
        (
            "stream_sliding_means",
            "reading_rows",
            revisable.start_sliding_means,
            revisable.sliding_means,
        ),
        (
            "stream_feed_join",
            "reading_rows",
            revisable.start_mixed_confirmations,
            revisable.confirmations,
        ),
        ("stream_alert_sessions", "reading_rows", alerts.start_alerts, alerts.alerts),
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, awkward_tables, tmp_path, name, table, start, result
):
    replay(
        read_table(spark, awkward_tables, table),
        -unix_micros("landed_at"),
        start,
        str(tmp_path),
        deliveries=3,
    )
    assert_matches_sql(
        result(Snapshot(spark, str(tmp_path))), awkward_tables, load_statement(name)
    )


@pytest.mark.parametrize(
    ("table", "start", "result", "count"),
    [
        (
            "feed_documents",
            refresh.start_landing,
            refresh.landed_documents,
            "deliveries",
        ),
        ("reading_rows", boards.start_ingest_monitor, boards.ingest_hours, "row_count"),
    ],
)
@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_rows_are_processed_exactly_once_after_crash(
    spark,
    small_tables,
    deliver,
    monkeypatch,
    table,
    start,
    result,
    count,
    crash_after_publishing,
):
    input_df = read_table(spark, small_tables, table)
    original_publish = Snapshot.publish

    def simulate_crash(snapshot):
        if crash_after_publishing:
            original_publish(snapshot)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Snapshot, "publish", simulate_crash)
        deliver(start, input_df)
    assert (
        result(deliver(start, input_df)).agg(F.sum(count)).first()[0]
        == 2 * input_df.count()
    )


def test_late_reading_merges_alert_sessions_across_midnight(spark, deliver):
    initial_df = readings(
        spark,
        {"at": "2025-01-01T22:00:00", "aqi": 4},
        {"at": "2025-01-02T02:00:00", "aqi": 4},
    )
    assert alerts.alerts(deliver(alerts.start_alerts, initial_df)).count() == 2
    late_df = readings(
        spark,
        {"at": "2025-01-02T00:00:00", "aqi": 4},
        {"at": "2025-01-01T22:00:00", "aqi": 5},
    )
    assert collect_sorted_rows(
        alerts.alerts(deliver(alerts.start_alerts, late_df)), "instants", "peak_aqi"
    ) == [(3, 5)]


def test_update_retracts_value_from_sliding_windows(spark, deliver):
    def ingest_and_collect_windows(seq, pm2_5):
        snapshot = deliver(
            revisable.start_sliding_means, readings(spark, {"seq": seq, "pm2_5": pm2_5})
        )
        return collect_sorted_rows(revisable.sliding_means(snapshot), "max_pm2_5")

    assert ingest_and_collect_windows(1, 80.0) == [(80.0,)] * 4
    assert ingest_and_collect_windows(2, -9999.0) == []


def test_rejected_file_is_quarantined_once(spark, deliver):
    for _ in range(2):
        snapshot = deliver(refresh.start_cleaning, raw_files(spark, {"a/b.json": "[]"}))
    assert collect_sorted_rows(
        snapshot.read(refresh.REJECTED_FILES), "path", "reason"
    ) == [("a/b.json", "not_object")]


def test_late_backfill_preserves_latest_city_coordinates_and_ids(spark, deliver):
    def load_documents(*documents):
        rows = [
            (
                name,
                utc("2025-01-10"),
                None,
                [{"dt": dt, "main": {"aqi": aqi}}],
                {"ville": city, "lat": float(aqi)},
            )
            for name, city, dt, aqi in documents
        ]
        snapshot = deliver(
            refresh.start_loading,
            spark.createDataFrame(rows, schemas.DELIVERED_DOCUMENT_SCHEMA),
        )
        facts_df = Warehouse(spark, snapshot.root).star().wide()
        return snapshot, collect_sorted_rows(
            facts_df, "aqi", "latitude", "fact_id", "ville_id"
        )

    _, (latest_fact,) = load_documents(("m.json", "Alto", 10**9, 1))
    snapshot, facts = load_documents(
        ("a.json", "Alto", 10**9, 2), ("z.json", "Alto", 0, 3), ("n.json", None, 0, 4)
    )
    assert facts[0] == latest_fact and [fact[:2] for fact in facts] == [
        (1, 1.0),
        (3, 1.0),
    ]
    assert collect_sorted_rows(
        snapshot.read(refresh.UNNAMED_ENTRIES), "source_name"
    ) == [("n.json",)]


def make_same_name_city_document(country, lat, aqi, *timestamps):
    meta = {"ville": "Alto", "pays": country, "lat": lat}
    return document(
        *({"dt": dt, "main": {"aqi": aqi}} for dt in timestamps), _meta=meta
    )


@pytest.mark.parametrize(
    ("stored", "arrivals"),
    [("", "l w"), ("", "w l"), ("", "lw"), ("", "el w"), ("s", "l w")],
    ids=[
        "loser first",
        "winner first",
        "together",
        "with an earlier reading",
        "over a stored fact",
    ],
)
def test_streaming_matches_batch_rebuild_for_same_city_name_in_two_countries(
    spark, deliver, tmp_path, stored, arrivals
):
    contents = {
        "s": make_same_name_city_document("XA", 1, 1, 60),
        "e": make_same_name_city_document("XA", 2, 2, 0),
        "l": make_same_name_city_document("XA", 3, 3, 60),
    }
    contents["w"] = make_same_name_city_document(None, 4, 4, 60)

    def make_files_df(names):
        return raw_files(spark, {f"Alto/{name}.json": contents[name] for name in names})

    def rebuild_and_load(names, *targets):
        clean_zone = CleanZone(spark, str(tmp_path / f"clean-{names}"))
        clean_zone.rebuild(make_files_df(names))
        for target in targets:
            target.load_clean_table(clean_zone.readings())

    streamed, rebuilt = (
        Warehouse(spark, str(tmp_path / name)) for name in ("tables", "rebuilt")
    )
    if stored:
        rebuild_and_load(stored, streamed, rebuilt)
    rebuild_and_load(arrivals.replace(" ", ""), rebuilt)
    for names in arrivals.split():
        deliver(refresh.start_loading_files, make_files_df(names))
    actual, expected = streamed.star(), rebuilt.star()
    assert collect_sorted_rows(
        actual.wide(), *schemas.STORED_READING_COLUMNS
    ) == collect_sorted_rows(expected.wide(), *schemas.STORED_READING_COLUMNS)
    assert collect_sorted_rows(actual.cities.drop("ville_id")) == collect_sorted_rows(
        expected.cities.drop("ville_id")
    )


def test_stream_ingests_only_published_raw_files(spark, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    warehouse = Warehouse(spark, str(tmp_path / "star"))

    def make_files_df(city):
        return raw_files(spark, {f"{city}/a.json": document({"dt": 0}, ville=city)})

    def ingest_and_collect_cities():
        refresh.start_loading_raw_zone(raw_zone, warehouse.root).awaitTermination()
        return collect_sorted_rows(warehouse.star().wide(), "nom")

    raw_zone.add(make_files_df("Published"))
    stage_new_files(raw_zone.snapshot(), make_files_df("Abandoned"))
    pending_snapshot = raw_zone.snapshot()
    stage_new_files(pending_snapshot, make_files_df("Slow"))
    assert ingest_and_collect_cities() == [("Published",)]
    pending_snapshot.publish()
    assert ingest_and_collect_cities() == [("Published",), ("Slow",)]
