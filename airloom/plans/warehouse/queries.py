"""Warehouse jobs and their stages. Jobs write to a new warehouse, so input tables are never modified."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from airloom import schemas
from airloom.functions.instants import calendar_columns, utc_midnight
from airloom.operators.lookups import KeySet
from airloom.operators.merge import ACTION_COLUMN, INSERTED, KEPT, SAME, UPDATED
from airloom.plans import inputs
from airloom.plans.cleaning.readings import flatten
from airloom.plans.cleaning.rebuild import CleanZone
from airloom.plans.ingest import backfill, extract
from airloom.plans.warehouse import (
    audits,
    changes,
    city_merge,
    key_register,
    refresh,
    rollup,
)
from airloom.plans.warehouse.loading import Load, Warehouse
from airloom.plans.warehouse.star import read_star
from airloom.schemas import (
    CALENDAR_COLUMNS,
    CITY_KEY,
    COORDINATES,
    FACT_KEY,
    MEASURES,
    DIM_CITY_KEY,
    STORED_READING_COLUMNS,
)
from airloom.session import together
from airloom.sources.clean_csv import read_lines
from airloom.sources.tables import read_table, ensure_min_partitions
from airloom.workspace import materialize, materialize_as_table, new_temp_path

log = logging.getLogger(__name__)

REFRESH_RUN = datetime(2025, 1, 12, tzinfo=UTC)
FIRST_HANDOVER_CUTOFF = date(2025, 1, 10)
# Start dates of each load in a series, excluding the first.
DATABASE_LOAD_CUTOFFS = (date(2025, 1, 10),)
KEY_LOAD_CUTOFFS = (date(2025, 1, 9), date(2025, 1, 11))
DAILY_LOAD_CUTOFFS = (
    date(2025, 1, 8),
    date(2025, 1, 9),
    date(2025, 1, 10),
    date(2025, 1, 11),
)

NATURAL_KEY = (*DIM_CITY_KEY, "timestamp_utc")


def _get_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "reading_rows")


def _get_incoming_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes.winners(changes.filter_loadable(_get_readings(spark, sf_dir)))


def _split_by_landing_day(
    readings: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split readings by `landed_at` into consecutive batches at the cutoff dates."""
    before = [
        lit(False),
        *(col("landed_at") < utc_midnight(day) for day in cutoffs),
        lit(True),
    ]
    return [
        readings.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before)
    ]


def _facts_with_action(warehouse: Warehouse, load: Load | None) -> DataFrame:
    star = warehouse.star()
    facts = star.facts.withColumn(ACTION_COLUMN, lit(KEPT))
    if load:
        # Inserted facts have ids above the previous high-water mark, so only matched facts need a lookup.
        matched_facts = load.facts.filter(col(ACTION_COLUMN) != INSERTED).select(
            "fact_id", ACTION_COLUMN
        )
        action_lookup = KeySet(
            matched_facts, ["fact_id"], load.report.loaded - load.report.inserted
        )
        default_action = when(col("fact_id") > load.last_stored_id, INSERTED).otherwise(
            KEPT
        )
        facts = action_lookup.attach_to(star.facts).withColumn(
            ACTION_COLUMN, coalesce(ACTION_COLUMN, default_action)
        )
    facts = facts.withColumn(
        "stored_id", when(col(ACTION_COLUMN) != INSERTED, col("fact_id"))
    )
    return star._replace(facts=facts).wide_in_place()


def warehouse_first_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star schema from clean CSV lines and return its facts joined to both dimensions."""
    warehouse = inputs.create_warehouse(spark)
    warehouse.load_csv(ensure_min_partitions(read_table(spark, sf_dir, "clean_lines")))
    columns = [
        "fact_id",
        *FACT_KEY,
        *DIM_CITY_KEY,
        *COORDINATES,
        "timestamp_utc",
        *CALENDAR_COLUMNS,
        *MEASURES,
    ]
    return warehouse.star().wide_in_place().select(*columns)


def warehouse_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load clean CSV lines into a seeded warehouse and return every fact with its merge action."""
    warehouse = inputs.create_seeded_warehouse(spark, sf_dir)
    load = warehouse.load_csv(
        ensure_min_partitions(read_table(spark, sf_dir, "clean_lines"))
    )
    facts = _facts_with_action(warehouse, load).replace(
        [UPDATED, SAME], "matched", ACTION_COLUMN
    )
    return facts.select(*STORED_READING_COLUMNS, ACTION_COLUMN, "stored_id")


def hourly_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run extract, clean and load on a seeded raw zone and warehouse, and return the resulting facts."""
    raw_zone, warehouse = together(
        spark,
        lambda: inputs.create_seeded_raw_zone(spark, sf_dir),
        lambda: inputs.create_seeded_warehouse(spark, sf_dir),
    )
    last_stored_id = warehouse.last_id()
    catalog = inputs.load_catalog(spark, sf_dir)
    fetch = inputs.make_current_fetcher(spark, sf_dir, REFRESH_RUN)
    try:
        refresh.refresh(
            lambda zone: extract.run_extraction(catalog, fetch, zone, REFRESH_RUN),
            raw_zone,
            inputs.create_clean_zone(spark),
            warehouse,
        )
    except extract.ExtractionError as exc:
        log.error("the refresh stopped: %s", exc)
    return (
        warehouse.star()
        .wide_in_place()
        .select(*STORED_READING_COLUMNS, changes.stored_id("fact_id", last_stored_id))
    )


def clean_handover_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two CSV rebuild-and-load cycles through the same path, and return each record with its merge action."""
    files = read_table(spark, sf_dir, "raw_files")
    csv_path = f"{new_temp_path(spark, 'handover')}/clean.csv"
    clean_zone = CleanZone(spark, new_temp_path(spark, "clean"), csv_path)
    warehouse = inputs.create_warehouse(spark)
    records = spark.createDataFrame(
        [], f"run_no INT, {schemas.CLEAN_SCHEMA}, {ACTION_COLUMN} STRING"
    )
    for run_no, run_files in enumerate(
        [files.filter(col("modified_at") < utc_midnight(FIRST_HANDOVER_CUTOFF)), files],
        1,
    ):
        if clean_zone.rebuild(run_files).rows:
            load = warehouse.load_csv(read_lines(spark, csv_path))
            batch_with_action = load.batch.join(
                load.facts.select("serial", ACTION_COLUMN), "serial"
            ).drop("serial")
            records = records.unionByName(
                batch_with_action.withColumn("run_no", lit(run_no))
            )
    return records


def city_merge_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge cities duplicated by spelling variants, and return every fact as kept, moved or set aside."""
    warehouse = inputs.create_seeded_warehouse(spark, sf_dir)
    city_merge.merge_cities(warehouse)
    return city_merge.get_merge_outcomes(warehouse.snapshot())


def backfill_to_warehouse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and load a backfill into a seeded warehouse; return before, after and updated counts per city and day."""
    raw_zone = inputs.create_raw_zone(spark)
    warehouse = inputs.create_seeded_warehouse(spark, sf_dir)
    catalog = inputs.load_catalog(spark, sf_dir)
    fetch = inputs.make_history_fetcher(spark, sf_dir)
    backfill.backfill(catalog, fetch, raw_zone, *inputs.BACKFILL_RANGE)
    clean_zone = inputs.create_clean_zone(spark)
    clean_zone.rebuild(raw_zone.files())
    load = warehouse.load_clean_table(clean_zone.readings())
    return (
        _facts_with_action(warehouse, load)
        .groupBy(*DIM_CITY_KEY, "date")
        .agg(
            count("stored_id").alias("facts_before"),
            count("*").alias("facts_after"),
            count_if(col(ACTION_COLUMN) == UPDATED).alias("revised"),
        )
    )


def warehouse_restart_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Abort a load after writing dimensions, then restart and rerun it; report the published state at each phase."""
    warehouse = inputs.create_seeded_warehouse(spark, sf_dir)
    incoming = materialize(_get_incoming_readings(spark, sf_dir))
    phases = {"before": warehouse.star()}
    warehouse.begin(incoming, materialized=True).write_dimensions()
    phases["stopped"] = warehouse.star()
    for phase in ("restarted", "repeated"):
        warehouse.load(incoming, materialized=True)
        phases[phase] = warehouse.star()
    return audits.compare_phases(phases)


def atomic_batch_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each daily batch atomically, and return every fact with the first and last batch that contained it."""
    warehouse = inputs.create_warehouse(spark)
    batches = _split_by_landing_day(
        _get_readings(spark, sf_dir).filter(col("timestamp_utc").isNotNull()),
        DAILY_LOAD_CUTOFFS,
    )
    results = warehouse.load_each(map(changes.winners, batches))
    batch_fact_ids = [
        load.facts.select("fact_id", lit(batch_no))
        for batch_no, load in enumerate(results, start=1)
        if isinstance(load, Load)
    ]
    batch_ranges = (
        reduce(
            DataFrame.union,
            batch_fact_ids,
            spark.createDataFrame([], "fact_id BIGINT, batch INT").limit(0),
        )
        .groupBy("fact_id")
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
    )
    return (
        warehouse.star()
        .wide()
        .join(batch_ranges, "fact_id")
        .select(*NATURAL_KEY, *MEASURES, "first_batch", "last_batch")
    )


def fact_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the readings into a seeded warehouse and return every fact with its merge action."""
    warehouse = inputs.create_seeded_warehouse(spark, sf_dir)
    load = warehouse.load(_get_incoming_readings(spark, sf_dir))
    return _facts_with_action(warehouse, load).select(
        "fact_id", *NATURAL_KEY, *MEASURES, ACTION_COLUMN, "stored_id"
    )


def _get_max_id(dimension: DataFrame, id_column: str) -> int:
    return dimension.agg(F.max(id_column)).first()[0] or 0


def dim_city_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new cities, update the coordinates of existing ones, and return the resulting dimension."""
    city_dim = read_table(spark, sf_dir, "dim_ville")
    max_id = _get_max_id(city_dim, "ville_id")
    latest_locations = changes.get_latest_city_locations(
        changes.filter_loadable(_get_readings(spark, sf_dir)), "seq"
    )
    merged_df = changes.merged_cities(
        changes.assign_serials(latest_locations, max_id).rows, city_dim
    )
    result_df = materialize_as_table(merged_df).replace(UPDATED, "moved", ACTION_COLUMN)
    return result_df.select(
        *city_dim.columns, ACTION_COLUMN, changes.stored_id("ville_id", max_id)
    )


def dim_time_insert_new(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new timestamps and their calendar columns into the time dimension, and return the result."""
    time_dim = read_table(spark, sf_dir, "dim_temps")
    max_id = _get_max_id(time_dim, "temps_id")
    new_timestamps = changes.new_instants(
        changes.assign_serials(distinct_instants(spark, sf_dir), max_id).rows, time_dim
    )
    return materialize_as_table(time_dim.unionByName(new_timestamps)).select(
        "*", changes.stored_id("temps_id", max_id)
    )


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign stable, consecutive surrogate keys across three successive loads and return the stored key table."""
    root = new_temp_path(spark, "keys")
    for batch in _split_by_landing_day(
        changes.filter_loadable(_get_readings(spark, sf_dir)), KEY_LOAD_CUTOFFS
    ):
        key_register.register_keys(batch, root)
    return key_register.read_keys(spark, root)


def daily_rollup_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the daily rollup for a seeded warehouse, run a load, and return the refreshed rollup."""
    warehouse = inputs.create_seeded_warehouse(spark, sf_dir)
    warehouse.keep_daily_rollup()
    warehouse.load(_get_incoming_readings(spark, sf_dir))
    return rollup.read_rollup(warehouse.snapshot())


def load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a dry-run summary of loading the readings into the input star schema."""
    return audits.preview_load(_get_readings(spark, sf_dir), read_star(spark, sf_dir))


def fact_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored measure value that loading the readings would overwrite."""
    return audits.find_overwritten_values(
        _get_incoming_readings(spark, sf_dir), read_star(spark, sf_dir)
    )


def warehouse_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return discrepancies between the source documents and the warehouse, per city and day."""
    source_df = changes.filter_loadable(
        flatten(read_table(spark, sf_dir, "feed_documents"), "source_name", "landed_at")
    )
    return audits.reconcile(
        changes.winners(source_df, changes.DELIVERY_ORDER), read_star(spark, sf_dir)
    )


def star_tables_init(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts after creating the warehouse tables, populating them, and rerunning table creation."""
    warehouse = inputs.create_warehouse(spark)
    warehouse.create_tables()
    phases = {
        "created": warehouse.star(),
        "filled": warehouse.adopt(read_star(spark, sf_dir), as_is=True).star(),
    }
    warehouse.create_tables()
    return audits.compare_phases({**phases, "created_again": warehouse.star()})


def dim_key_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the surrogate key for every natural key in both dimensions."""
    star = read_star(spark, sf_dir)
    city_keys = star.cities.select(
        lit("dim_ville").alias("table_name"), col("ville_id").alias("id"), *DIM_CITY_KEY
    )
    time_keys = star.instants.selectExpr(
        "'dim_temps' AS table_name", "temps_id AS id", "timestamp_utc"
    )
    return city_keys.unionByName(time_keys, allowMissingColumns=True)


def distinct_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct combinations of city and coordinates in the readings."""
    return _get_readings(spark, sf_dir).select(*CITY_KEY, *COORDINATES).distinct()


def distinct_instants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct non-null timestamps in the readings."""
    return _get_readings(spark, sf_dir).select("timestamp_utc").dropna().distinct()


def dim_time_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct reading timestamp with all its calendar columns."""
    return distinct_instants(spark, sf_dir).withColumns(
        calendar_columns("timestamp_utc")
    )


def _with_calendar(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return (
        _get_readings(spark, sf_dir)
        .withColumns(calendar_columns("timestamp_utc"))
        .select("seq", *columns)
    )


def calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's UTC date, hour, month and year."""
    return _with_calendar(spark, sf_dir, "date", "heure", "mois", "annee")


def weekday_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's UTC weekday name in French."""
    return _with_calendar(spark, sf_dir, "jour_semaine")


def weekend_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each reading falls on a Saturday or Sunday in UTC."""
    return _with_calendar(spark, sf_dir, "est_weekend")


def join_city_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings that match the city dimension, with the city's surrogate key."""
    city_dim = read_table(spark, sf_dir, "dim_ville")
    return changes.with_city_key(_get_readings(spark, sf_dir), city_dim).select(
        "seq", *CITY_KEY, "ville_id"
    )


def join_time_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings that match the time dimension, with the timestamp's surrogate key."""
    time_dim = read_table(spark, sf_dir, "dim_temps")
    return changes.with_time_key(_get_readings(spark, sf_dir), time_dim).select(
        "seq", "timestamp_utc", "temps_id"
    )


def fact_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project incoming readings that match both dimensions to fact rows: two foreign keys and nine measures."""
    star = read_star(spark, sf_dir)
    return changes.with_keys(
        _get_incoming_readings(spark, sf_dir), star.cities, star.instants
    ).select(*FACT_KEY, *MEASURES)
