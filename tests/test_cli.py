"""End-to-end CLI tests with a mock HTTP transport. The service URL and API key are dummy values."""

import csv
import json
from functools import partial

import pytest

from airloom import cli
from airloom.plans.warehouse.loading import Warehouse
from airloom.sources.raw_zone import RawZone
from airloom.sources.service import LiveService
from tests.support import document, collect_sorted_rows

FETCH_ARGS = (
    "--catalog {0}/cities.json --service-url https://air.example.invalid --raw {0}/raw"
)
REFRESH_COMMAND = f"refresh {FETCH_ARGS} --clean {{0}}/clean --warehouse {{0}}/star"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    def transport(url, timeout_s):
        entry = (
            {"dt": 3600, "main": {"aqi": 1}}
            if "history" in url
            else {"dt": 7200, "main": {"aqi": 2}}
        )
        return (500, "") if "lat=-1" in url else (200, json.dumps({"list": [entry]}))

    monkeypatch.setenv(cli.API_KEY_VARIABLE, "MADE-UP-KEY")
    monkeypatch.setattr(
        cli,
        "LiveService",
        partial(LiveService, transport=transport, sleep=lambda seconds: None),
    )
    (tmp_path / "cities.json").write_text(
        '[{"ville": "Alto", "pays": "XA", "lat": 1, "lon": 2}]'
    )
    return lambda command: cli.main(command.format(tmp_path).split())


def stored(spark, root):
    return collect_sorted_rows(
        Warehouse(spark, str(root)).star().wide(), "nom", "heure", "aqi"
    )


def test_backfill_and_refresh_populate_warehouse_and_reports(spark, run, tmp_path):
    assert run(f"backfill {FETCH_ARGS} --start 2025-01-07 --end 2025-01-08") == 0
    assert run(REFRESH_COMMAND) == 0
    assert stored(spark, tmp_path / "star") == [("Alto", 1, 1), ("Alto", 2, 2)]

    assert run("compact --root {0}/raw") == 0
    assert run("query daily_city_summary --tables {0}/star --output {0}/report") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "nom", "readings"
    ) == [("Alto", 2)]
    assert run("export --warehouse {0}/star --output {0}/wide --month 1970-01") == 0
    assert (tmp_path / "wide/annee=1970/mois=1").is_dir()


def test_failed_city_aborts_refresh_after_other_cities_are_ingested(
    spark, run, tmp_path
):
    cities = [
        {"ville": "Alto", "lat": 1, "lon": 2},
        {"ville": "Low", "lat": -1, "lon": 2},
    ]
    (tmp_path / "cities.json").write_text(json.dumps(cities))
    assert run(REFRESH_COMMAND) == 1
    assert RawZone(spark, str(tmp_path / "raw")).files().count() == 1
    assert not (tmp_path / "clean").exists() and not (tmp_path / "star").exists()
    assert run(f"backfill {FETCH_ARGS} --start 2025-01-07 --end 2025-01-08") == 0


def test_jobs_fail_fast_on_missing_inputs(run, tmp_path, monkeypatch):
    assert run("load --csv {0}/absent.csv --warehouse {0}/star") == 1
    assert run("load --clean {0}/absent --warehouse {0}/star") == 1
    monkeypatch.delenv(cli.API_KEY_VARIABLE)
    assert run(f"extract {FETCH_ARGS}") == run(f"backfill {FETCH_ARGS}") == 1
    assert [path.name for path in tmp_path.iterdir()] == ["cities.json"]


def test_stream_processes_json_backlog(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    payload = document(
        {"dt": 0, "main": {"aqi": 4}},
        source_name="a.json",
        landed_at="2025-01-10T00:00:00Z",
    )
    (tmp_path / "inbox/batch.json").write_text(payload.replace("\n", ""))
    assert run("stream --inbox {0}/inbox --format json --warehouse {0}/star") == 0
    assert stored(spark, tmp_path / "star") == [("Alto", 0, 4)]

    (tmp_path / "inbox/cut.json").write_text('{"list": [')
    assert run("stream --inbox {0}/inbox --format json --warehouse {0}/star") == 1


def test_stream_loads_raw_zone_incrementally(spark, run, tmp_path):
    stream_command = "stream --raw {0}/raw --warehouse {0}/star"
    assert run(f"extract {FETCH_ARGS}") == run(stream_command) == 0
    assert stored(spark, tmp_path / "star") == [("Alto", 2, 2)]

    assert (
        run(
            f"backfill {FETCH_ARGS} --start 2025-01-07 --end 2025-01-08 --gaps-of {{0}}/star"
        )
        == run(stream_command)
        == 0
    )
    assert stored(spark, tmp_path / "star") == [("Alto", 1, 1), ("Alto", 2, 2)]


def test_failed_days_are_listed_offline_and_can_be_retried(
    run, tmp_path, monkeypatch, capsys
):
    (tmp_path / "cities.json").write_text(
        '[{"ville": "Alto", "lat": 1, "lon": 2}, {"ville": "Low", "lat": -1}]'
    )
    assert run(f"backfill {FETCH_ARGS} --start 2025-01-07 --end 2025-01-08") == 0
    assert (
        run("retry-failed-days --service-url https://air.example.invalid --raw {0}/raw")
        == 0
    )
    monkeypatch.delenv(cli.API_KEY_VARIABLE)
    assert run("failed-days --raw {0}/raw") == 0
    (row,) = csv.DictReader(capsys.readouterr().out.splitlines())
    assert [row[name] for name in ("ville", "day", "cause", "attempts")] == [
        "Low",
        "2025-01-07",
        "http",
        "2",
    ]
    assert "MADE-UP-KEY" not in row["error_text"]
