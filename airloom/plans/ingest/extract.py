"""Hourly extraction: poll every catalog city once and write the responses to the raw zone."""

import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, lit, when

from airloom.functions.instants import utc_date
from airloom.plans.ingest.answers import (
    documents,
    get_failed_requests,
    build_current_documents,
    classify_responses,
)
from airloom.schemas import CATALOG_SCHEMA
from airloom.session import together
from airloom.sources.raw_zone import RawZone, stage_new_files
from airloom.sources.service import FetchFn, join_responses, get_recorded_responses
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table
from airloom.workspace import materialize, materialize_as_table

# The maximum number of attempts per hourly run, and the delay between them.
RUN_ATTEMPTS = 3
RUN_RETRY_PAUSE_S = 300
MAX_FAILURES_IN_MESSAGE = 10

ATTEMPT_LOG_TABLE = Table(
    "extract_attempts",
    "run_at TIMESTAMP, attempt INT, succeeded BIGINT, failed BIGINT, documents BIGINT, outcome STRING",
)
FAILURE_LOG_TABLE = Table(
    "failed_polls",
    f"run_at TIMESTAMP, attempt INT, {CATALOG_SCHEMA}, cause STRING, http_status INT, error_text STRING",
)

# Takes the catalog, the pending runs and the attempt number; returns the requests with their responses and `run_at`.
Poll = Callable[[DataFrame, DataFrame, int], DataFrame]


class ExtractionError(Exception):
    """Raised when some cities could not be fetched. Documents for all other cities have already been written."""

    def __init__(self, failed: int, sample_failures: Sequence[Row]):
        self.failed = failed
        details = ", ".join(
            f"{row['ville']} ({row['cause']})" for row in sample_failures
        )
        super().__init__(
            f"{failed} catalog rows failed, such as {details}; the raw zone's failure log has them all"
        )


def _build_outcomes(responses: DataFrame, attempt: int) -> DataFrame:
    return materialize(
        build_current_documents(classify_responses(responses)).withColumn(
            "attempt", lit(attempt)
        )
    )


def _stage_attempt(
    snapshot: Snapshot, outcomes: DataFrame, log: DataFrame | None = None
) -> None:
    def append_log(table: Table, log_rows: DataFrame | None) -> None:
        if log_rows is not None:
            snapshot.append(table, snapshot.with_period(log_rows, utc_date("run_at")))

    together(
        snapshot.spark,
        lambda: stage_new_files(snapshot, documents(outcomes)),
        lambda: append_log(FAILURE_LOG_TABLE, get_failed_requests(outcomes)),
        lambda: append_log(ATTEMPT_LOG_TABLE, log),
    )


def extract_current(
    catalog: DataFrame, fetch: FetchFn, zone: RawZone, run_at: datetime
) -> DataFrame:
    """Ingest the latest reading for every catalog row and return the outcomes. A failure doesn't block other rows."""
    outcomes = _build_outcomes(
        fetch(catalog).withColumn("run_at", lit(run_at)), attempt=1
    )
    zone.land(partial(_stage_attempt, outcomes=outcomes))
    return outcomes


def make_replay_poller(responses: DataFrame) -> Poll:
    """Return a poller that replays recorded responses for any number of runs."""

    def poll(catalog: DataFrame, runs: DataFrame, attempt: int) -> DataFrame:
        attempt_responses = get_recorded_responses(
            responses.join(runs, "run_at", "left_semi"), attempt
        )
        return join_responses(catalog, attempt_responses, ["lat", "lon"], "inner")

    return poll


def _build_attempt_log_rows(
    runs: DataFrame, outcomes: DataFrame, catalog_size: int, attempt: int, is_last: bool
) -> DataFrame:
    # Add a null-path row per run so that runs with no successes still appear in the aggregate.
    paths = outcomes.select("run_at", "path").unionByName(
        runs, allowMissingColumns=True
    )
    run_counts = paths.groupBy("run_at").agg(
        count("path").alias("succeeded"), count_distinct("path").alias("documents")
    )
    failed_count = catalog_size - col("succeeded")
    outcome = when(failed_count == 0, "done").otherwise(
        "gave_up" if is_last else "retry"
    )
    return run_counts.withColumns(
        {"attempt": lit(attempt), "failed": failed_count, "outcome": outcome}
    )


def extract_with_retries(
    catalog: DataFrame,
    runs: DataFrame,
    poll: Poll,
    zone: RawZone,
    attempts: int = RUN_ATTEMPTS,
    pause_s: float = RUN_RETRY_PAUSE_S,
) -> DataFrame:
    """Run the extraction for each `run_at` in `runs`, retrying the entire run if any of its cities fails.

    Each attempt commits its documents together with its log rows, so its output survives later failures.
    Runs are batched, so the number of passes is independent of the number of runs. Returns the new log rows.
    """
    catalog_size = catalog.count()
    attempt_logs = []
    for attempt in range(1, attempts + 1):
        outcomes = _build_outcomes(poll(catalog, runs, attempt), attempt)
        attempt_logs.append(
            materialize_as_table(
                _build_attempt_log_rows(
                    runs, outcomes, catalog_size, attempt, is_last=attempt == attempts
                )
            )
        )
        zone.land(partial(_stage_attempt, outcomes=outcomes, log=attempt_logs[-1]))
        runs = attempt_logs[-1].filter(col("outcome") == "retry").select("run_at")
        if runs.isEmpty():
            break
        time.sleep(pause_s)
    return reduce(DataFrame.unionByName, attempt_logs)


def run_extraction(
    catalog: DataFrame,
    fetch: FetchFn,
    zone: RawZone,
    run_at: datetime,
    attempts: int = 1,
    pause_s: float = RUN_RETRY_PAUSE_S,
) -> None:
    """Run one hourly extraction. If a city fails the last attempt, raise ExtractionError after writing the rest."""

    def poll(cities: DataFrame, runs: DataFrame, attempt: int) -> DataFrame:
        return fetch(cities).withColumn("run_at", lit(run_at))

    run = catalog.sparkSession.range(1, numPartitions=1).select(
        lit(run_at).alias("run_at")
    )
    attempt_log = extract_with_retries(catalog, run, poll, zone, attempts, pause_s)
    if failed_run := attempt_log.filter(col("outcome") == "gave_up").first():
        failures = read_failure_log(zone).filter(
            (col("run_at") == run_at) & (col("attempt") == attempts)
        )
        raise ExtractionError(
            failed_run["failed"],
            failures.select("ville", "cause").take(MAX_FAILURES_IN_MESSAGE),
        )


def read_attempt_log(zone: RawZone) -> DataFrame:
    return zone.snapshot().read(ATTEMPT_LOG_TABLE).drop(PERIOD_COLUMN)


def read_failure_log(zone: RawZone) -> DataFrame:
    """Return the failed requests from all attempts, with their causes."""
    return zone.snapshot().read(FAILURE_LOG_TABLE).drop(PERIOD_COLUMN)
