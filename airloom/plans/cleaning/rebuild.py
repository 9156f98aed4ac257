"""Full rebuild of the clean zone from the raw zone: the clean table, its CSV export and the quarantine table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from airloom import schemas
from airloom.functions.instants import format_iso
from airloom.plans.cleaning import readings, validation
from airloom.session import together
from airloom.sources.clean_csv import stage_export, publish_export
from airloom.sources.snapshots import Snapshot, Table
from airloom.sources.tables import ensure_min_partitions
from airloom.workspace import materialize

log = logging.getLogger(__name__)

CLEAN_TABLE = Table(
    "readings", f"row_no BIGINT, {schemas.CLEAN_SCHEMA}", by_period=False
)
QUARANTINE_TABLE = Table("quarantine", validation.REJECTED_FILE_SCHEMA, by_period=False)


@dataclass(frozen=True)
class CleanReport:
    rows: int = 0
    cities: int = 0
    first_utc: str | None = None
    last_utc: str | None = None


def _build_report(clean_df: DataFrame) -> CleanReport:
    time_range = (
        format_iso(F.min("timestamp_utc")),
        format_iso(F.max("timestamp_utc")),
    )
    return CleanReport(
        *clean_df.agg(count("*"), count_distinct("ville"), *time_range).first()
    )


class CleanZone:
    """The output of the latest rebuild under `root`. The CSV export is always at `csv_path`."""

    def __init__(self, spark: SparkSession, root: str, csv_path: str | None = None):
        if not root:
            raise ValueError("no clean zone was given")
        self.spark = spark
        self.root = root
        self.csv_path = csv_path or f"{root}/clean.csv"

    def readings(self) -> DataFrame:
        return Snapshot(self.spark, self.root).read(CLEAN_TABLE)

    def quarantine(self) -> DataFrame:
        return Snapshot(self.spark, self.root).read(QUARANTINE_TABLE)

    def rebuild(self, files: DataFrame) -> CleanReport:
        """Overwrite the clean table, quarantine table and CSV export.

        The clean table and export are left unchanged on failure or if there are no valid rows. Duplicates for a city
        and timestamp are resolved by greatest path, then list position: later polls take precedence over earlier
        ones, and backfills over both.
        """
        snapshot = Snapshot(self.spark, self.root)
        validated = materialize(validation.validate_files(ensure_min_partitions(files)))
        flattened = readings.flatten(
            validation.get_accepted_documents(validated), "path"
        )
        (clean_df, row_count), _ = together(
            self.spark,
            lambda: readings.sort_for_export(
                readings.deduplicate(flattened, ["path", "pos"]).drop("path", "pos")
            ),
            lambda: snapshot.replace(
                QUARANTINE_TABLE, validation.rejected_files(validated)
            ),
        )
        report, staged_export = CleanReport(), None
        if row_count:
            report, staged_export, _ = together(
                self.spark,
                lambda: _build_report(clean_df),
                lambda: stage_export(clean_df, self.csv_path),
                lambda: snapshot.replace(CLEAN_TABLE, clean_df),
            )
        snapshot.publish()
        if staged_export:
            publish_export(self.spark, staged_export, self.csv_path)
        log.info("rebuilt %s: %s", self.root, report)
        return report
