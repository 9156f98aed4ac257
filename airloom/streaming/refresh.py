"""Streaming versions of the hourly refresh stages, which process new data incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_distinct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from airloom import schemas
from airloom.functions.instants import utc_date
from airloom.functions.names import named_day
from airloom.operators.dedup import keep_last
from airloom.operators.joins import null_safe_join
from airloom.operators.merge import upsert
from airloom.plans.cleaning import validation
from airloom.plans.cleaning.readings import CLEAN_KEY, flatten
from airloom.plans.warehouse import changes, rollup
from airloom.plans.warehouse.changes import DELIVERY_ORDER
from airloom.plans.warehouse.loading import (
    CITY_DIM_TABLE,
    FACT_TABLE,
    Load,
    read_snapshot_star,
)
from airloom.schemas import CITY_KEY, FACT_KEY, READING_KEY, DIM_CITY_KEY
from airloom.session import together
from airloom.sources.raw_zone import RawZone
from airloom.sources.revisions import REPLACED, Keys, upsert_rows
from airloom.sources.snapshots import PERIOD_COLUMN, PINNED_VERSION, Snapshot, Table
from airloom.streaming.runner import start_table_updates
from airloom.workspace import materialize, materialize_as_table

_LINEAGE_SCHEMA = "source_name STRING, landed_at TIMESTAMP, pos INT"

DOCUMENTS = Table("documents", schemas.DELIVERED_DOCUMENT_SCHEMA)
DELIVERIES = Table(
    "deliveries", "source_name STRING, landed_at TIMESTAMP, deliveries BIGINT"
)

CLEAN_READINGS = Table(
    "clean_readings",
    f"{schemas.CLEAN_SCHEMA}, path STRING, pos INT, modified_at TIMESTAMP",
)
REJECTED_FILES = Table(
    "rejected_files", f"{validation.REJECTED_FILE_SCHEMA}, modified_at TIMESTAMP"
)

_READING_LOCATION_SCHEMA = "ville STRING, pays STRING, latitude DOUBLE, longitude DOUBLE, timestamp_utc TIMESTAMP"
FACT_ORIGINS = Table("fact_origins", f"{_READING_LOCATION_SCHEMA}, {_LINEAGE_SCHEMA}")
CITY_PLACES = Table("city_places", FACT_ORIGINS.columns, by_period=False)
UNNAMED_ENTRIES = Table("unnamed_entries", f"{_LINEAGE_SCHEMA}, {schemas.CLEAN_SCHEMA}")


def _ingest_documents(snapshot: Snapshot, documents: DataFrame) -> None:
    documents = snapshot.with_period(documents, named_day("source_name"))
    counts = documents.groupBy("source_name", "landed_at", PERIOD_COLUMN).agg(
        count("*").alias("deliveries")
    )
    together(
        snapshot.spark,
        lambda: upsert_rows(
            snapshot, DOCUMENTS, documents, ["source_name"], ["landed_at"]
        ),
        lambda: snapshot.append(DELIVERIES, counts),
    )


def start_landing(
    documents: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each document and counts deliveries per version."""
    return start_table_updates(documents, root, _ingest_documents, every)


def landed_documents(snapshot: Snapshot) -> DataFrame:
    counts = (
        snapshot.read(DELIVERIES)
        .groupBy("source_name")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count_distinct("landed_at").alias("versions"),
        )
    )
    entry_count = zeroifnull(array_size("list")).alias("entries")
    documents = snapshot.read(DOCUMENTS).select(
        "source_name", "landed_at", "_meta.ville", "_meta.pays", entry_count
    )
    return documents.join(counts, "source_name")


def _quarantine_files(snapshot: Snapshot, inspected: DataFrame) -> None:
    rejected = snapshot.with_period(
        validation.rejected_files(inspected), named_day("path")
    )
    upsert_rows(snapshot, REJECTED_FILES, rejected, ["path"], ["modified_at"])


def _merge_files(snapshot: Snapshot, inspected: DataFrame) -> None:
    readings = flatten(
        validation.get_accepted_documents(inspected), "path", "modified_at"
    )
    readings = snapshot.with_period(readings, utc_date("timestamp_utc"))
    together(
        snapshot.spark,
        lambda: upsert_rows(
            snapshot,
            CLEAN_READINGS,
            readings,
            CLEAN_KEY,
            ["path", "modified_at", "pos"],
        ),
        lambda: _quarantine_files(snapshot, inspected),
    )


def start_cleaning(
    files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the clean and quarantine tables to match a full rebuild from all raw files so far."""
    return start_table_updates(
        validation.validate_files(files), root, _merge_files, every
    )


def clean_readings(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(CLEAN_READINGS).drop("modified_at", PERIOD_COLUMN)


def _get_latest_locations(readings: DataFrame) -> DataFrame:
    return keep_last(
        readings.select(*CITY_PLACES.schema.names),
        CITY_KEY,
        ["timestamp_utc", *DELIVERY_ORDER],
    )


def _deduplicate_and_track_readings(
    snapshot: Snapshot, readings: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the readings that are the latest for their key, and store their lineage to deduplicate later batches."""
    loadable = snapshot.with_period(
        changes.filter_loadable(readings), utc_date("timestamp_utc")
    )
    missing_city = snapshot.with_period(
        readings.filter(col("ville").isNull()), utc_date("landed_at")
    )
    accepted, _ = together(
        snapshot.spark,
        lambda: upsert_rows(
            snapshot, FACT_ORIGINS, loadable, key_columns, DELIVERY_ORDER
        ),
        lambda: upsert_rows(
            snapshot, UNNAMED_ENTRIES, missing_city, DELIVERY_ORDER, ["timestamp_utc"]
        ),
    )
    return accepted


def _load_accepted_readings(snapshot: Snapshot, accepted: DataFrame) -> None:
    """Load readings using each city's latest coordinates across all batches, so a late backfill cannot revert them."""
    locations = snapshot.read(CITY_PLACES)
    snapshot.replace(
        CITY_PLACES,
        _get_latest_locations(
            locations.unionByName(accepted.select(*locations.columns))
        ),
    )
    Load(
        snapshot, accepted, places=snapshot.read(CITY_PLACES), materialized=True
    ).write()


def _load_readings(snapshot: Snapshot, readings: DataFrame) -> None:
    _load_accepted_readings(
        snapshot, _deduplicate_and_track_readings(snapshot, readings, READING_KEY)
    )


def start_loading(
    documents: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally load delivered documents into the warehouse at `root`. Documents may arrive out of order."""
    return start_table_updates(
        flatten(documents, "source_name", "landed_at"), root, _load_readings, every
    )


def _retract_facts(
    snapshot: Snapshot, baseline: Snapshot, superseded: DataFrame, periods: list[int]
) -> None:
    """Restore the facts of superseded readings to their pre-stream state, or delete them if the stream added them."""

    def read_affected_facts(source: Snapshot) -> DataFrame:
        city_dim, time_dim, _ = read_snapshot_star(source, periods)
        fact_keys = materialize(
            changes.with_keys(superseded, city_dim, time_dim).select(
                *FACT_KEY, PERIOD_COLUMN
            )
        )
        return Keys(fact_keys, FACT_KEY).within(source.read(FACT_TABLE, periods))

    unaffected = Keys(read_affected_facts(snapshot), ["fact_id"]).outside(
        snapshot.read_to_rewrite(FACT_TABLE, periods)
    )
    snapshot.append(
        FACT_TABLE, read_affected_facts(baseline), periods, keeping=unaffected
    )


def _retract_locations(
    snapshot: Snapshot, baseline: Snapshot, superseded_keys: Keys
) -> None:
    """Revert each city whose latest reading was superseded to its previous reading or baseline row, or delete it."""
    locations = snapshot.read(CITY_PLACES)
    affected_keys = materialize_as_table(
        superseded_keys.within(locations).select(*CITY_KEY)
    )
    if affected_keys.isEmpty():
        return
    fallbacks = _get_latest_locations(
        null_safe_join(
            snapshot.read(FACT_ORIGINS), affected_keys, CITY_KEY, "left_semi"
        )
    )
    snapshot.replace(
        CITY_PLACES, superseded_keys.outside(locations).unionByName(fallbacks)
    )

    city_dim = snapshot.read(CITY_DIM_TABLE)
    dim_keys = affected_keys.toDF(*DIM_CITY_KEY)
    restored = null_safe_join(
        baseline.read(CITY_DIM_TABLE), dim_keys, DIM_CITY_KEY, "left_semi"
    )
    referenced_ids = snapshot.read(FACT_TABLE).select("ville_id").distinct()
    unused = null_safe_join(city_dim, dim_keys, DIM_CITY_KEY, "left_semi").join(
        referenced_ids, "ville_id", "left_anti"
    )
    snapshot.replace(
        CITY_DIM_TABLE,
        upsert(city_dim.join(unused, "ville_id", "left_anti"), restored, ["ville_id"]),
    )


def _load_files(snapshot: Snapshot, inspected: DataFrame) -> None:
    column_mapping = {"path": "source_name", "modified_at": "landed_at"}
    readings = flatten(
        validation.get_accepted_documents(inspected), *column_mapping
    ).withColumnsRenamed(column_mapping)
    baseline_version = snapshot.notes.setdefault(PINNED_VERSION, snapshot.version)
    accepted, _ = together(
        snapshot.spark,
        lambda: _deduplicate_and_track_readings(snapshot, readings, CLEAN_KEY),
        lambda: _quarantine_files(snapshot, inspected),
    )
    # Cleaning deduplicates on city name and timestamp, so a reading can supersede one from another country.
    country_changed = col(REPLACED).isNotNull() & ~col(REPLACED)["pays"].eqNullSafe(
        col("pays")
    )
    superseded = accepted.filter(country_changed).select(f"{REPLACED}.*")
    superseded_keys = Keys(superseded, READING_KEY)
    if superseded_keys.periods:
        baseline = Snapshot(snapshot.spark, snapshot.root, baseline_version)
        _retract_facts(snapshot, baseline, superseded, superseded_keys.periods)
        _retract_locations(snapshot, baseline, superseded_keys)
        if snapshot.has(rollup.ROLLUP_TABLE):
            rollup.refresh_rollup(
                snapshot,
                read_snapshot_star(snapshot, superseded_keys.periods),
                superseded,
            )
    _load_accepted_readings(snapshot, accepted)


def start_loading_files(
    files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Stream raw files into the warehouse at `root`, matching a full rebuild and load regardless of arrival order."""
    return start_table_updates(
        validation.validate_files(files), root, _load_files, every
    )


def start_loading_raw_zone(
    zone: RawZone, root: str, every: str | None = None
) -> StreamingQuery:
    """Like `start_loading_files`, for a raw zone's published files. Staged or abandoned writes are never read."""

    def load_published_files(snapshot: Snapshot, versions: DataFrame) -> None:
        offsets = snapshot.notes.setdefault("raw_versions", {})
        last_loaded = offsets.get(zone.root, 0)
        last_published = versions.agg(F.max("version")).first()[0] or 0
        if last_published > last_loaded:
            _load_files(
                snapshot,
                materialize(
                    validation.validate_files(
                        zone.files_between(last_loaded, last_published)
                    )
                ),
            )
            offsets[zone.root] = last_published

    return start_table_updates(zone.versions(), root, load_published_files, every)
