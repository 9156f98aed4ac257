"""The cleaning job and its stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    struct,
    to_json,
)

from airloom.functions import instants
from airloom.functions.names import is_document_path
from airloom.plans.cleaning import archive, readings, validation
from airloom.plans.inputs import create_clean_zone, create_raw_zone
from airloom.schemas import CLEAN_COLUMNS
from airloom.sources import clean_csv
from airloom.sources.tables import read_table, ensure_min_partitions
from airloom.workspace import materialize, new_temp_path

DELIVERY_COLUMNS = ("source_name", "landed_at")


def clean_rebuild_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild a clean zone from all raw files and read back its clean table."""
    zone = create_clean_zone(spark)
    zone.rebuild(read_table(spark, sf_dir, "raw_files"))
    return zone.readings()


def raw_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all raw files, quarantine the rejected ones, and return each file's status."""
    validated = materialize(
        validation.validate_files(
            ensure_min_partitions(read_table(spark, sf_dir, "raw_files"))
        )
    )
    validation.rejected_files(validated).write.parquet(
        new_temp_path(spark, "quarantine")
    )
    return validation.get_file_statuses(validated)


def raw_zone_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact all raw files into a verified archive and return its inventory."""
    zone = create_raw_zone(spark)
    archive.archive_files(read_table(spark, sf_dir, "raw_files"), zone)
    return archive.build_file_inventory(zone.files())


def flatten_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten delivered documents into one row per timestamped entry."""
    return readings.flatten(
        read_table(spark, sf_dir, "feed_documents"), *DELIVERY_COLUMNS
    )


def dedup_keep_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each city name and timestamp, with its version count."""
    deduplicated = readings.deduplicate(
        read_table(spark, sf_dir, "reading_rows"), ["seq"], versions=count("*")
    )
    return deduplicated.select(*CLEAN_COLUMNS, "seq", "kind", "versions")


def clean_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the rows kept and dropped by cleaning, and the remaining cities, timestamps and time range."""
    return readings.summarize_cleaning(read_table(spark, sf_dir, "reading_rows"))


def clean_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse clean CSV lines into typed rows, each with a status that identifies any parse failure."""
    return clean_csv.parse_lines(
        ensure_min_partitions(read_table(spark, sf_dir, "clean_lines"))
    ).drop("line")


def json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate delivered documents, round-trip them through JSON, and summarize each parsed document."""
    output_path = new_temp_path(spark, "documents")
    archive.write_documents(
        read_table(spark, sf_dir, "feed_documents").dropDuplicates(
            list(DELIVERY_COLUMNS)
        ),
        output_path,
    )
    return archive.read_documents(spark, output_path).select(
        *DELIVERY_COLUMNS,
        to_json(struct("coord", "list", "_meta"), archive.JSON_OPTIONS).alias(
            "json_text"
        ),
        "_meta.ville",
        "_meta.pays",
        instants.parse_iso(col("_meta.collected_at")).alias("collected_utc"),
        array_size("list").alias("entries"),
        array_min("list.dt").alias("first_dt"),
        array_max("list.dt").alias("last_dt"),
        array_max("list.components.pm2_5").alias("max_pm2_5"),
    )


def sort_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated readings with their row numbers in export order."""
    clean_df = readings.deduplicate(
        read_table(spark, sf_dir, "reading_rows"), ["seq"]
    ).select(*CLEAN_COLUMNS)
    return readings.sort_for_export(clean_df).rows.select("row_no", *CLEAN_COLUMNS)


def clean_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the deduplicated readings as CSV and read them back with the loader."""
    output_path = new_temp_path(spark, "csv")
    clean_csv.write_clean_csv(
        readings.deduplicate(read_table(spark, sf_dir, "reading_rows"), ["seq"]),
        output_path,
    )
    return clean_csv.parse_lines(clean_csv.read_lines(spark, output_path)).select(
        *CLEAN_COLUMNS
    )


def raw_json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each raw document with the declared schema. Return its status and, if accepted, its metadata and entry count."""
    files = read_table(spark, sf_dir, "raw_files").filter(is_document_path(col("path")))
    entry_count = array_size("list").alias("entries")
    return validation.validate_files(ensure_min_partitions(files)).select(
        "path", "status", "_meta.*", entry_count
    )


def union_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings from all accepted polled and backfilled files, before deduplication."""
    validated = validation.validate_files(
        ensure_min_partitions(read_table(spark, sf_dir, "raw_files"))
    )
    return readings.flatten(
        validation.get_accepted_documents(materialize(validated)), "path"
    )


def _read_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return readings.explode_entries(
        read_table(spark, sf_dir, "feed_documents"), *DELIVERY_COLUMNS
    )


def explode_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode delivered documents into one row per entry, including entries without a timestamp."""
    return _read_entries(spark, sf_dir).select(
        *DELIVERY_COLUMNS, "pos", "entry.dt", "entry.main.aqi"
    )


def drop_missing_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivered entries that have a valid timestamp."""
    return readings.filter_timestamped_entries(_read_entries(spark, sf_dir)).select(
        *DELIVERY_COLUMNS, "pos", "entry.dt", "entry.main.aqi"
    )


def epoch_to_utc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each delivered entry's epoch seconds to a UTC timestamp."""
    timestamp_utc = instants.from_epoch(col("entry.dt")).alias("timestamp_utc")
    return _read_entries(spark, sf_dir).select(
        *DELIVERY_COLUMNS, "pos", "entry.dt", timestamp_utc
    )


def iso_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each reading's timestamp and landing time as the ISO 8601 strings used in exports."""
    return read_table(spark, sf_dir, "reading_rows").select(
        "seq",
        instants.format_iso("timestamp_utc").alias("timestamp_text"),
        instants.format_iso("landed_at").alias("landed_text"),
    )


def iso_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each delivered document's collection time as both the raw string and a parsed UTC timestamp."""
    collected_utc = instants.parse_iso(col("_meta.collected_at")).alias("collected_utc")
    return read_table(spark, sf_dir, "feed_documents").select(
        *DELIVERY_COLUMNS, "_meta.collected_at", collected_utc
    )
