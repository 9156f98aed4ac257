"""Ingestion jobs and their stages, run against recorded responses instead of the live API."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, when

from airloom.functions import instants, names
from airloom.functions.json_values import with_parsed_json
from airloom.plans.ingest import answers, backfill, extract, gaps
from airloom.plans.inputs import (
    BACKFILL_RANGE,
    load_catalog,
    make_current_fetcher,
    create_seeded_raw_zone,
    make_history_fetcher,
    create_raw_zone,
)
from airloom.plans.warehouse.star import read_star
from airloom.sources.raw_zone import RawZone
from airloom.sources.tables import read_table

EXTRACT_RUN = datetime(2025, 1, 12, 1, tzinfo=UTC)
LATEST_RUN = datetime(2025, 1, 12, 2, tzinfo=UTC)
PLANNING_DAY = date(2025, 1, 12)
GAP_PLANNING_DAY = date(2025, 1, 9)


def _fetch_current_outcomes(
    spark: SparkSession, sf_dir: str, run_at: datetime
) -> DataFrame:
    return answers.classify_responses(
        make_current_fetcher(spark, sf_dir, run_at)(load_catalog(spark, sf_dir))
    )


def _fetch_history_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    requests = backfill.plan_requests(load_catalog(spark, sf_dir), *BACKFILL_RANGE)
    return answers.classify_responses(make_history_fetcher(spark, sf_dir)(requests))


def extract_current_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Poll every catalog city, write the documents to a raw zone, and return each city's outcome."""
    fetch = make_current_fetcher(spark, sf_dir, EXTRACT_RUN)
    outcomes = extract.extract_current(
        load_catalog(spark, sf_dir), fetch, create_raw_zone(spark), EXTRACT_RUN
    )
    return answers.with_landed_flag(outcomes).select(
        "entry_no", "ville", "ok", "landed", "path", "collected_at", "entries"
    )


def extract_retry_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay every recorded hourly run with up to three attempts, and return the stored attempt log."""
    responses = read_table(spark, sf_dir, "current_responses")
    runs = responses.select("run_at").distinct()
    zone = create_raw_zone(spark)
    extract.extract_with_retries(
        load_catalog(spark, sf_dir),
        runs,
        extract.make_replay_poller(responses),
        zone,
        pause_s=0,
    )
    return extract.read_attempt_log(zone)


def backfill_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a date range for every catalog city, and return each request's attempt count and outcome."""
    fetch = make_history_fetcher(spark, sf_dir)
    outcomes = backfill.backfill(
        load_catalog(spark, sf_dir), fetch, create_raw_zone(spark), *BACKFILL_RANGE
    )
    backoff_s = backfill.total_backoff_s(col("attempts")).alias("waited_s")
    return answers.with_landed_flag(outcomes).select(
        "entry_no",
        "day",
        "ville",
        "ok",
        "attempts",
        backoff_s,
        "landed",
        "path",
        "entries",
    )


def failed_days_recovery_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a backfill, retry only the city-days in its failure log, and return the retry outcomes."""
    fetch = make_history_fetcher(spark, sf_dir)
    zone = create_raw_zone(spark)
    backfill.backfill(load_catalog(spark, sf_dir), fetch, zone, *BACKFILL_RANGE)
    return backfill.retry_failed_days(fetch, zone).select(
        "entry_no",
        "day",
        "ville",
        "first_cause",
        "cause",
        "attempts",
        "landed",
        "path",
        "entries",
    )


def backfill_replay_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a backfill into a seeded raw zone after its first day, rerun it, and return each file's final state."""
    catalog = load_catalog(spark, sf_dir)
    fetch = make_history_fetcher(spark, sf_dir)
    zone = create_seeded_raw_zone(spark, sf_dir)
    existing_paths = zone.files().select("path", lit(True).alias("existed"))

    next(
        backfill.backfill_in_batches(
            catalog, fetch, zone, *BACKFILL_RANGE, days_per_step=1
        )
    )
    outcomes = backfill.backfill(catalog, fetch, zone, *BACKFILL_RANGE)

    requested_paths = outcomes.groupBy(
        names.document_path("ville", col("source_name")).alias("path")
    ).agg(
        F.max(when(col("ok"), col("entry_no"))).alias("entry_no"),
        lit(True).alias("requested"),
    )
    files = (
        zone.files()
        .join(existing_paths, "path", "left")
        .join(requested_paths, "path", "left")
    )
    was_written = col("entry_no").isNotNull()
    state = (
        when(was_written & col("existed"), "replaced")
        .when(was_written, "added")
        .when(col("requested"), "kept_after_failure")
        .otherwise("untouched")
    )
    return with_parsed_json(
        files.withColumn("fetched", when(was_written, col("content"))),
        "fetched",
        "document",
    ).select(
        "path",
        state.alias("state"),
        "entry_no",
        when(was_written, answers.count_entries(col("document"))).alias("entries"),
        when(~was_written, sha2("content", 256)).alias("content_sha256"),
    )


def backfill_request_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests for the default three-month backfill, with their time bounds and file names."""
    return backfill.plan_requests(
        load_catalog(spark, sf_dir), *backfill.resolve_range(end=PLANNING_DAY)
    )


def gap_backfill_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return backfill ranges covering only the incomplete days of the last three months, to save API quota."""
    date_range = backfill.resolve_range(end=GAP_PLANNING_DAY)
    return gaps.find_incomplete_ranges(
        load_catalog(spark, sf_dir), read_star(spark, sf_dir), *date_range
    ).drop("entry_no")


def gap_backfill_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill only the days with missing hours in the star schema, and return each request's outcome."""
    catalog = load_catalog(spark, sf_dir)
    fetch = make_history_fetcher(spark, sf_dir)
    zone = create_raw_zone(spark)
    planner = gaps.make_incomplete_days_planner(read_star(spark, sf_dir))
    outcomes = backfill.backfill(catalog, fetch, zone, *BACKFILL_RANGE, planner)
    return outcomes.select(
        "entry_no", "day", "ville", "pays", "ok", "attempts", "path", "entries"
    )


def fetch_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failed requests and their causes from the latest poll and the backfill, with API keys redacted."""
    current = answers.get_failed_requests(
        _fetch_current_outcomes(spark, sf_dir, LATEST_RUN)
    ).withColumn("feed", lit("current"))
    history = answers.get_failed_requests(
        _fetch_history_outcomes(spark, sf_dir)
    ).withColumn("feed", lit("history"))
    return current.unionByName(history, allowMissingColumns=True).select(
        "feed",
        "entry_no",
        "day",
        "ville",
        "lat",
        "lon",
        "cause",
        "http_status",
        "error_text",
    )


def fetch_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the backfill's successes, failures, API calls and wait time, per day and in total."""
    return backfill.summarize_backfill(_fetch_history_outcomes(spark, sf_dir))


def city_catalog_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog as the jobs read it, with the slug that names each city's raw zone directory."""
    return load_catalog(spark, sf_dir).withColumn("slug", names.slug("ville"))


def fetch_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the API response for each catalog row in one poll, without writing anything."""
    return _fetch_current_outcomes(spark, sf_dir, EXTRACT_RUN).select(
        "entry_no",
        "ville",
        "answered_at",
        "http_status",
        "ok",
        "cause",
        "body",
        "error_text",
    )


def fetch_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final response to each backfill request after retries, without writing anything."""
    return _fetch_history_outcomes(spark, sf_dir).select(
        "entry_no",
        "day",
        "ville",
        "attempts",
        "http_status",
        "ok",
        "cause",
        "body",
        "error_text",
    )


def attach_meta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw document for each successful poll: the response body enriched with catalog metadata."""
    enriched = answers.build_current_documents(
        _fetch_current_outcomes(spark, sf_dir, EXTRACT_RUN)
    )
    return enriched.filter("ok").select("entry_no", "path", "content")


def _list_raw_files(zone: RawZone) -> DataFrame:
    entry_count = answers.count_entries(col("document")).alias("entries")
    return with_parsed_json(zone.files(), "content", "document").select(
        "path", "modified_at", entry_count
    )


def land_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one poll and read back the files written to the raw zone."""
    zone = create_raw_zone(spark)
    extract.extract_current(
        load_catalog(spark, sf_dir),
        make_current_fetcher(spark, sf_dir, EXTRACT_RUN),
        zone,
        EXTRACT_RUN,
    )
    return _list_raw_files(zone)


def land_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one backfill and read back the files written to the raw zone."""
    zone = create_raw_zone(spark)
    backfill.backfill(
        load_catalog(spark, sf_dir),
        make_history_fetcher(spark, sf_dir),
        zone,
        *BACKFILL_RANGE
    )
    return _list_raw_files(zone)


def backfill_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days to backfill for each city, starting from its latest reading."""
    readings = read_table(spark, sf_dir, "reading_rows").dropna(
        subset=["ville", "timestamp_utc"]
    )
    latest_dates = readings.groupBy("ville", "pays").agg(
        instants.utc_date(F.max("timestamp_utc")).alias("last_day")
    )
    return latest_dates.select(
        "ville",
        "pays",
        backfill.explode_date_range(col("last_day"), lit(PLANNING_DAY)).alias("day"),
    )


def day_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time bounds of the history request that would refetch each reading."""
    readings = read_table(spark, sf_dir, "reading_rows").select(
        "seq", instants.utc_date("timestamp_utc").alias("day")
    )
    return readings.withColumns(instants.day_bounds("day"))


def document_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw zone path of each reading's document."""
    file_name = when(
        col("kind") == "current", names.current_file_name("ville", "landed_at")
    ).otherwise(names.history_file_name("ville", instants.utc_date("timestamp_utc")))
    return read_table(spark, sf_dir, "reading_rows").select(
        "seq", names.document_path("ville", file_name).alias("path")
    )
