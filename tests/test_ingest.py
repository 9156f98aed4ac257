"""Tests for API fetching and raw zone ingestion against a mock service. The URL and API key are dummy values."""

import json
from datetime import date, datetime
from itertools import pairwise
from urllib.parse import parse_qs, urlsplit

import pytest

from airloom import schemas
from airloom.plans.ingest import backfill, extract, queries
from airloom.sources.catalog import read_catalog
from airloom.sources.raw_zone import RawZone, stage_files
from airloom.sources.service import LiveService
from tests.support import raw_files, collect_sorted_rows, utc

API_KEY = "MADE-UP-KEY"
DAY, NEXT_DAY = date(2025, 1, 7), date(2025, 1, 8)


def make_mock_service(statuses_by_latitude, workers=1, body=None):
    """Create a service with a mock transport and a simulated clock.

    Each latitude returns its configured HTTP statuses in order, then 200. None simulates a network failure.
    """
    clock = [1_736_640_000.0]

    def sleep(seconds):
        clock[0] += seconds

    def transport(url, timeout_s):
        parsed_url = urlsplit(url)
        params = {name: value for name, (value,) in parse_qs(parsed_url.query).items()}
        assert params.pop("appid") == API_KEY
        pending_statuses = statuses_by_latitude.get(float(params["lat"]))
        status = pending_statuses.pop(0) if pending_statuses else 200
        if status is None:
            raise TimeoutError(f"no answer from {url}")
        return status, body or json.dumps(
            {"list": [{"dt": 1}], "asked": [parsed_url.path, params, timeout_s]}
        )

    return LiveService(
        "https://air.example.invalid",
        API_KEY,
        workers,
        transport,
        lambda: clock[0],
        sleep,
    )


def make_catalog(spark, num_cities):
    return spark.createDataFrame(
        [(n, f"Town {n}", None, float(n), 2.5) for n in range(num_cities)],
        schemas.CATALOG_SCHEMA,
    )


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


def read_zone_contents(zone):
    return {path: json.loads(content) for path, _, content in zone.files().collect()}


def test_json_catalog_preserves_order_and_types(spark, tmp_path):
    path = tmp_path / "cities.json"
    path.write_text(
        '[\n {"ville": "São Tal", "pays": "NA", "lat": 3, "lon": -4.5},\n {"ville": "Alto"}\n]',
        "utf-8",
    )
    assert collect_sorted_rows(read_catalog(spark, str(path))) == [
        (1, "São Tal", "NA", 3.0, -4.5),
        (2, "Alto", None, None, None),
    ]


def test_missing_catalog_or_api_key_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_catalog(spark, str(tmp_path / "absent.json"))
    with pytest.raises(ValueError, match="API key"):
        LiveService("https://air.example.invalid", "")
    assert API_KEY not in repr(make_mock_service({}))


def test_only_network_failures_are_retried(spark, zone):
    service = make_mock_service(
        {1: [None, None], 2: [None, None, None], 3: [429], 4: [None, 503]}
    )
    outcomes_df = backfill.backfill(
        make_catalog(spark, 5), service.history, zone, DAY, NEXT_DAY
    )

    assert collect_sorted_rows(outcomes_df, "entry_no", "attempts", "cause") == [
        (0, 1, None),
        (1, 3, None),
        (2, 3, "network"),
        (3, 1, "http"),
        (4, 2, "http"),
    ]
    assert backfill.tally(outcomes_df) == (2, 3)
    assert all(
        text and API_KEY not in text
        for (text,) in collect_sorted_rows(backfill.failed_days(zone), "error_text")
    )
    document = read_zone_contents(zone)["Town_0/Town_0_history_2025-01-07.json"]
    expected_params = {
        "lat": "0.0",
        "lon": "2.5",
        "start": "1736208000",
        "end": "1736294400",
    }
    assert document["asked"] == ["/data/2.5/air_pollution/history", expected_params, 20]
    assert document["_meta"] == {
        "ville": "Town 0",
        "pays": None,
        "lat": 0.0,
        "lon": 2.5,
    }


def test_retries_back_off_five_then_ten_seconds(spark):
    service = make_mock_service({0: [None, None]})
    answered_at = service.history(
        backfill.plan_requests(make_catalog(spark, 1), DAY, NEXT_DAY)
    ).first()["answered_at"]
    assert 15 <= answered_at.timestamp() - service.now() < 15 + 3 * 1.1


def test_rate_limit_is_shared_across_workers(spark):
    responses_df = make_mock_service({}, workers=3).history(
        backfill.plan_requests(make_catalog(spark, 30), DAY, NEXT_DAY)
    )
    timestamps = sorted(
        row["answered_at"].timestamp() for row in responses_df.collect()
    )
    assert min(
        later - earlier for earlier, later in pairwise(timestamps)
    ) == pytest.approx(1.1, abs=1e-3)


def test_backfill_rerun_overwrites_only_refetched_files(spark, zone):
    catalog_df = make_catalog(spark, 2)
    backfill.backfill(
        catalog_df,
        make_mock_service({}, body='{"run": 1}').history,
        zone,
        DAY,
        date(2025, 1, 9),
    )
    backfill.backfill(
        catalog_df,
        make_mock_service({1: [500]}, body='{"run": 2}').history,
        zone,
        DAY,
        NEXT_DAY,
    )
    assert [
        document["run"] for _, document in sorted(read_zone_contents(zone).items())
    ] == [2, 1, 1, 1]

    backfill.retry_failed_days(make_mock_service({}, body='{"run": 3}').history, zone)
    assert [
        document["run"] for _, document in sorted(read_zone_contents(zone).items())
    ] == [2, 1, 3, 1]


def test_retry_clears_resolved_failures_and_keeps_highest_entry_on_path_collision(
    spark, zone
):
    catalog_df = make_catalog(spark, 5).replace(
        {"Town 1": "Town 0", "Town 3": "Town 2"}, subset="ville"
    )
    backfill.backfill(
        catalog_df,
        make_mock_service({0: [500], 3: [500], 4: [500]}, body='{"run": 1}').history,
        zone,
        DAY,
        NEXT_DAY,
    )
    retried_df = backfill.retry_failed_days(
        make_mock_service({4: [None, 404]}, body='{"run": 2}').history, zone
    )
    assert collect_sorted_rows(retried_df, "entry_no", "ok", "landed") == [
        (0, True, False),
        (3, True, True),
        (4, False, False),
    ]
    assert [
        document["run"] for _, document in sorted(read_zone_contents(zone).items())
    ] == [1, 2]
    assert collect_sorted_rows(
        backfill.failed_days(zone), "entry_no", "attempts", "http_status"
    ) == [(4, 3, 404)]

    backfill.backfill(catalog_df, make_mock_service({}).history, zone, DAY, NEXT_DAY)
    assert backfill.failed_days(zone).isEmpty()


def test_resumed_backfill_requests_only_missing_files(spark, zone):
    catalog_df = make_catalog(spark, 2)
    backfill.backfill(
        catalog_df, make_mock_service({1: [500]}).history, zone, DAY, NEXT_DAY
    )
    planner = backfill.make_missing_files_planner(zone)
    outcomes_df = backfill.backfill(
        catalog_df, make_mock_service({}).history, zone, DAY, date(2025, 1, 9), planner
    )
    assert collect_sorted_rows(outcomes_df, "entry_no", "day") == [
        (0, NEXT_DAY),
        (1, DAY),
        (1, NEXT_DAY),
    ]


def test_date_range_uses_thirty_day_months_and_exclusive_end(spark):
    assert backfill.resolve_range(end=date(2025, 1, 12)) == (
        date(2024, 10, 14),
        date(2025, 1, 12),
    )
    assert backfill.resolve_range(DAY, NEXT_DAY, months=12) == (DAY, NEXT_DAY)
    catalog_df = make_catalog(spark, 2)
    assert [
        backfill.plan_requests(catalog_df, *date_range).count()
        for date_range in ((DAY, DAY), (NEXT_DAY, DAY))
    ] == [0, 0]


def test_extraction_writes_successful_responses_before_raising(spark, zone):
    fetch = make_mock_service({1: [None]}).current
    with pytest.raises(
        extract.ExtractionError, match=r"Town 1 \(network\)"
    ) as exc_info:
        extract.run_extraction(
            make_catalog(spark, 2),
            fetch,
            zone,
            utc("2025-01-12"),
            attempts=2,
            pause_s=0,
        )

    assert exc_info.value.failed == 1
    assert all(
        text.endswith("appid=***")
        for (text,) in collect_sorted_rows(extract.read_failure_log(zone), "error_text")
    )
    assert collect_sorted_rows(
        extract.read_attempt_log(zone), "attempt", "succeeded", "outcome"
    ) == [(1, 1, "retry"), (2, 1, "gave_up")]
    ((path, document),) = read_zone_contents(zone).items()
    assert path == "Town_0/Town_0_current_20250112T000000Z.json"
    assert document["asked"] == [
        "/data/2.5/air_pollution",
        {"lat": "0.0", "lon": "2.5"},
        15,
    ]
    assert document["_meta"]["collected_at"] == "2025-01-12T00:00:00+00:00"


def test_polling_does_not_overwrite_existing_files(spark, zone):
    for run in (1, 2):
        fetch = make_mock_service({}, body=f'{{"run": {run}}}').current
        extract.extract_current(make_catalog(spark, 1), fetch, zone, utc("2025-01-12"))
    assert [
        json.loads(content)["run"]
        for (content,) in collect_sorted_rows(zone.files(), "content")
    ] == [1]


def test_concurrent_writes_are_both_committed(spark, zone):
    concurrent_batches = [raw_files(spark, {"a/poll.json": "{}"})]

    def stage(snapshot):
        stage_files(snapshot, raw_files(spark, {"a/backfill.json": "{}"}))
        if concurrent_batches:
            zone.add(concurrent_batches.pop())

    zone.land(stage)
    assert sorted(read_zone_contents(zone)) == ["a/backfill.json", "a/poll.json"]


def test_attach_meta_adds_catalog_fields_to_response_body(spark, awkward_tables):
    catalog_df = queries.city_catalog_scan(spark, awkward_tables)
    enriched_df = queries.attach_meta(spark, awkward_tables).join(
        catalog_df, "entry_no"
    )
    rows = enriched_df.join(
        queries.fetch_current(spark, awkward_tables).drop("ville"), "entry_no"
    ).collect()
    assert rows
    for row in rows:
        document = json.loads(row["content"])
        assert (
            datetime.fromisoformat(document["_meta"].pop("collected_at")).timestamp()
            == row["answered_at"].timestamp()
        )
        assert document.pop("_meta") == {
            key: row[key] for key in ("ville", "pays", "lat", "lon")
        }
        assert document == json.loads(row["body"])
