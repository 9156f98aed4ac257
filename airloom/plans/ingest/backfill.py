"""Backfill historical data for every catalog city. The job is idempotent, so reruns never create duplicates."""

import logging
from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from airloom.functions.instants import day_bounds
from airloom.functions.names import document_path, history_file_name
from airloom.operators.dedup import keep_last
from airloom.operators.joins import null_safe_join
from airloom.plans.ingest.answers import (
    documents,
    get_failed_requests,
    build_history_documents,
    classify_responses,
    with_landed_flag,
)
from airloom.schemas import CATALOG_SCHEMA
from airloom.session import together
from airloom.sources.raw_zone import RAW_FILES_TABLE, RawZone, stage_files
from airloom.sources.service import HISTORY_ENDPOINT, RETRY_BACKOFF_STEP_S, FetchFn
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table, collect_periods
from airloom.workspace import materialize

log = logging.getLogger(__name__)

# The default date range, and the number of days fetched and committed per batch.
DAYS_PER_MONTH = 30
DEFAULT_MONTHS = 3
DAYS_PER_BATCH = 7

REQUEST_COLUMNS = (
    "entry_no",
    "day",
    "ville",
    "pays",
    "lat",
    "lon",
    "start_epoch",
    "end_epoch",
    "source_name",
)
# A failed request is logged, then logged again with a null `cause` once it succeeds. `holder` is the highest
# catalog `entry_no` that has written a document to the same path.
FAILURE_LOG_TABLE = Table(
    "failed_requests",
    f"{CATALOG_SCHEMA}, day DATE, start_epoch BIGINT, end_epoch BIGINT, source_name STRING, "
    "attempts INT, cause STRING, http_status INT, error_text STRING, holder BIGINT, version INT",
)

# Takes the catalog, the start date and the exclusive end date; returns the requests to make.
RequestPlanner = Callable[[DataFrame, date, date], DataFrame]


def resolve_range(
    start: date | None = None, end: date | None = None, months: int = DEFAULT_MONTHS
) -> tuple[date, date]:
    """Return the start and exclusive end dates. `end` defaults to today in UTC, and `start` overrides `months`."""
    end = end or datetime.now(UTC).date()
    return start or end - timedelta(days=DAYS_PER_MONTH * months), end


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` (inclusive) to `end` (exclusive), or no rows unless `start < end`."""
    return explode(when(start < end, sequence(start, date_sub(end, 1))))


def plan_requests(
    catalog: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Build one history request per catalog row and day. Bounds passed as columns may vary by row."""
    city_days = catalog.withColumn("day", explode_date_range(lit(start), lit(end)))
    requests = city_days.withColumns(
        {**day_bounds("day"), "source_name": history_file_name("ville", col("day"))}
    )
    return requests.select(*REQUEST_COLUMNS)


def _stage_log(snapshot: Snapshot, outcomes: DataFrame) -> None:
    outcomes = snapshot.with_period(outcomes, col("day"))
    path_owners = (
        outcomes.filter("ok")
        .groupBy("source_name")
        .agg(F.max("entry_no").alias("new_holder"))
    )
    log_rows = get_failed_requests(outcomes).join(path_owners, "source_name", "left")
    log_rows = log_rows.withColumn("holder", greatest("holder", "new_holder"))
    if snapshot.folders(FAILURE_LOG_TABLE):
        unresolved = _get_unresolved_failures(
            snapshot.read(FAILURE_LOG_TABLE, collect_periods(outcomes))
        )
        recovered = null_safe_join(
            outcomes.filter("ok"), unresolved, REQUEST_COLUMNS, "left_semi"
        )
        log_rows = log_rows.unionByName(recovered, allowMissingColumns=True)
    snapshot.append(
        FAILURE_LOG_TABLE, log_rows.withColumn("version", lit(snapshot.version + 1))
    )


def _stage_outcomes(snapshot: Snapshot, outcomes: DataFrame) -> None:
    files = documents(outcomes.filter(_can_write_path()))
    together(
        snapshot.spark,
        lambda: stage_files(snapshot, files),
        lambda: _stage_log(snapshot, outcomes),
    )


def _can_write_path() -> Column:
    return col("holder").isNull() | (col("entry_no") > col("holder"))


def _write_responses(responses: DataFrame, zone: RawZone) -> DataFrame:
    outcomes = materialize(build_history_documents(classify_responses(responses)))
    zone.land(partial(_stage_outcomes, outcomes=outcomes))
    log.info(
        "%d documents written; %d requests failed, which the command failed-days lists",
        *tally(outcomes),
    )
    return outcomes


def ingest_requests(requests: DataFrame, fetch: FetchFn, zone: RawZone) -> DataFrame:
    """Run history requests, write the successes and return all outcomes. Failures are logged and modify no raw file."""
    return _write_responses(
        fetch(requests.select(*REQUEST_COLUMNS)).withColumn(
            "holder", lit(None).cast("bigint")
        ),
        zone,
    )


def backfill_in_batches(
    catalog: DataFrame,
    fetch: FetchFn,
    zone: RawZone,
    start: date,
    end: date,
    planner: RequestPlanner = plan_requests,
    days_per_step: int = DAYS_PER_BATCH,
) -> Iterator[DataFrame]:
    """Backfill a date range in batches and yield each batch's outcomes, so an interruption loses at most one batch."""
    for offset in range(0, max((end - start).days, 1), days_per_step):
        batch_start = start + timedelta(days=offset)
        yield ingest_requests(
            planner(
                catalog,
                batch_start,
                min(end, batch_start + timedelta(days=days_per_step)),
            ),
            fetch,
            zone,
        )


def backfill(
    catalog: DataFrame,
    fetch: FetchFn,
    zone: RawZone,
    start: date,
    end: date,
    planner: RequestPlanner = plan_requests,
) -> DataFrame:
    """Backfill a full date range and return the outcome of every request. Failed requests don't fail the job."""
    return reduce(
        DataFrame.unionByName,
        backfill_in_batches(catalog, fetch, zone, start, end, planner),
    )


def make_missing_files_planner(zone: RawZone) -> RequestPlanner:
    """Return a planner that skips city-days with an existing document, to resume a backfill or retry failed days."""

    def plan(catalog: DataFrame, start: date, end: date) -> DataFrame:
        snapshot = zone.snapshot()
        requests = snapshot.with_period(plan_requests(catalog, start, end), col("day"))
        requests_with_path = requests.withColumn(
            "path", document_path("ville", col("source_name"))
        )
        return requests_with_path.join(
            snapshot.read(RAW_FILES_TABLE, collect_periods(requests)),
            "path",
            "left_anti",
        )

    return plan


def tally(outcomes: DataFrame) -> tuple[int, int]:
    """Return the counts of written documents and failed requests."""
    return tuple(outcomes.agg(count_distinct("path"), count_if(~col("ok"))).first())


def _get_unresolved_failures(failure_log: DataFrame) -> DataFrame:
    return keep_last(failure_log, REQUEST_COLUMNS, ["version"]).filter(
        col("cause").isNotNull()
    )


def failed_days(zone: RawZone) -> DataFrame:
    """Return the city-days whose latest request failed, with the `cause` and the zone `version` that logged it."""
    return _get_unresolved_failures(zone.snapshot().read(FAILURE_LOG_TABLE)).drop(
        PERIOD_COLUMN
    )


def retry_failed_days(fetch: FetchFn, zone: RawZone) -> DataFrame:
    """Retry only the `failed_days` and return their outcomes with the `first_cause` and a `landed` flag.

    `attempts` is cumulative across runs. As within a single run, the highest `entry_no` wins a path conflict.
    """
    previous_columns = [
        col("attempts").alias("earlier_attempts"),
        col("cause").alias("first_cause"),
    ]
    responses = fetch(
        failed_days(zone).select(*REQUEST_COLUMNS, "holder", *previous_columns)
    )
    outcomes = _write_responses(
        responses.withColumn("attempts", col("earlier_attempts") + col("attempts")),
        zone,
    )
    return with_landed_flag(outcomes).withColumn(
        "landed", col("landed") & _can_write_path()
    )


def summarize_backfill(outcomes: DataFrame) -> DataFrame:
    """Aggregate request outcomes, API calls and wait time per `day`, plus a grand total row with a null `day`."""
    ok, attempts = col("ok"), col("attempts")
    daily_stats = outcomes.groupBy("day").agg(
        count("*").alias("requests"),
        count_if(ok).alias("succeeded"),
        count_if(~ok).alias("failed"),
        F.sum(attempts).alias("calls"),
        count_if(ok & (attempts > 1)).alias("recovered"),
        count_if(col("http_status") == 429).alias("throttled"),
        F.sum(HISTORY_ENDPOINT.spacing_ms + 1000 * total_backoff_s(attempts)).alias(
            "wait_ms"
        ),
    )
    daily_stats = materialize(daily_stats)
    total = daily_stats.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in daily_stats.columns[1:])
    )
    return daily_stats.unionByName(total, allowMissingColumns=True)


def total_backoff_s(attempts: Column) -> Column:
    """Return the total seconds spent waiting between a request's attempts under linear backoff."""
    return (RETRY_BACKOFF_STEP_S * attempts * (attempts - 1) / 2).cast("int")
