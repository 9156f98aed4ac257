"""The raw zone, which stores every ingested document unmodified, keyed by its logical file path.

One file per reading does not scale, so documents are stored in Parquet, partitioned by the date in their file name.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.functions.names import named_day
from airloom.sources.file_tree import read_tree
from airloom.sources.files import require_path
from airloom.sources.revisions import Keys
from airloom.sources.snapshots import (
    VERSIONS_DIR,
    Snapshot,
    Table,
    collect_periods,
    update,
)

# JSON compresses 10x and is slow to validate, so small row groups are needed to spread the work across tasks.
RAW_FILES_TABLE = Table("files", schemas.RAW_FILE_SCHEMA, row_group_mb=2)
VERSIONS_PER_BATCH = 24


def read_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder with one document per file as rows of relative `path`, `modified_at` and `content`."""
    return read_tree(spark, folder, "raw folder")


def stage_new_files(snapshot: Snapshot, files: DataFrame) -> None:
    """Write the files whose paths are not yet in the raw zone, without publishing them."""
    files = snapshot.with_period(files, named_day("path"))
    if snapshot.has(RAW_FILES_TABLE):
        files = files.join(
            snapshot.read(RAW_FILES_TABLE, collect_periods(files)), "path", "left_anti"
        )
    snapshot.append(RAW_FILES_TABLE, files)


def stage_files(snapshot: Snapshot, files: DataFrame) -> None:
    """Upsert files by path. Only periods that already contain a matching path are rewritten."""
    files = snapshot.with_period(files, named_day("path"))
    if not snapshot.has(RAW_FILES_TABLE):
        snapshot.append(RAW_FILES_TABLE, files)
        return
    path_keys = Keys(files, ["path"])
    stale_periods = collect_periods(
        path_keys.within(snapshot.read(RAW_FILES_TABLE, path_keys.periods))
    )
    snapshot.append(
        RAW_FILES_TABLE,
        files,
        stale_periods,
        keeping=path_keys.outside(snapshot.read(RAW_FILES_TABLE, stale_periods)),
    )


class RawZone:
    """Stores files as rows of `path`, `modified_at` and `content`. Paths must be unique per call and in the zone."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("no raw zone was given")
        self.spark = spark
        self.root = root

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def files(self) -> DataFrame:
        return (
            self.snapshot()
            .read(RAW_FILES_TABLE)
            .select("path", "modified_at", "content")
        )

    def land(self, stage: Callable[[Snapshot], object]) -> None:
        """Publish what `stage` writes, retrying on conflict so that hourly polls can run during a long backfill."""
        update(self.spark, self.root, stage)

    def add(self, files: DataFrame) -> None:
        """Insert new files, leaving existing ones unchanged."""
        self.land(lambda snapshot: stage_new_files(snapshot, files))

    def versions(self) -> DataFrame:
        """Return a stream with one row per published `version` of the raw zone."""
        folder = require_path(self.spark, f"{self.root}/{VERSIONS_DIR}", "raw zone")
        reader = self.spark.readStream.options(
            pathGlobFilter="*.json", maxFilesPerTrigger=VERSIONS_PER_BATCH
        )
        return reader.json(folder, "version INT", multiLine=True, mode="FAILFAST")

    def files_between(self, start_version: int, end_version: int) -> DataFrame:
        """Return the files published between `start_version` (exclusive) and `end_version` (inclusive).

        A replay or compaction can cause previously published files to be returned again.
        """
        before, after = (
            Snapshot(self.spark, self.root, version)
            for version in (start_version, end_version)
        )
        new_folders = sorted(
            set(after.folders(RAW_FILES_TABLE)) - set(before.folders(RAW_FILES_TABLE))
        )
        return after.read_folders(RAW_FILES_TABLE, new_folders).select(
            "path", "modified_at", "content"
        )
