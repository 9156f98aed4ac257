"""Atomic commits across multiple Parquet tables.

Every write is staged in a new folder that is invisible to readers. `publish` then commits one small manifest listing
the folders that make up each table. A job that fails before publishing has no visible effect, and readers stay on the
version they opened. Nothing is overwritten or deleted. If two writers conflict, the second to publish fails.

    root/_versions/0000000007.json
    root/fact_aqi/write=w3f9.../period=627/part-....parquet
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, lit, unix_date
from pyspark.sql.types import StructType

from airloom.sources.files import HadoopFileSystem

PERIOD_COLUMN = "period"
PERIOD_DAYS_SETTING = "spark.airloom.periodDays"
DEFAULT_PERIOD_DAYS = 7
VERSIONS_DIR = "_versions"
# Key in `Snapshot.notes` for an earlier version that a job still reads.
PINNED_VERSION = "pinned_version"
MAX_PUBLISH_ATTEMPTS = 3
# Every version of a rewritten period stays on disk, so a high compression ratio is worthwhile.
COMPRESSION = "zstd"
# About a million fact rows, which a task can sort in memory.
REWRITE_SPLIT_BYTES = 16 * 2**20

_UNPARTITIONED = "whole"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Time-partitioned tables also have the partition column `period`."""

    name: str
    columns: str
    by_period: bool = True
    row_group_mb: int = 64

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, {PERIOD_COLUMN} INT" if self.by_period else self.columns
        )


def collect_periods(rows: DataFrame) -> list[int]:
    """Return the sorted distinct periods in `rows`. Safe to collect, as the date range bounds their number."""
    return sorted(
        row[PERIOD_COLUMN] for row in rows.select(PERIOD_COLUMN).distinct().collect()
    )


class Snapshot:
    """A published version of the tables under `root` (the latest by default), plus this instance's staged writes.

    Changes rewrite whole periods (time partitions). The period length is fixed to the value of
    spark.airloom.periodDays when the root is first published.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        if version is None:
            file_names = self._files.names(f"{self.root}/{VERSIONS_DIR}")
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in file_names
                    if name.endswith(".json")
                ),
                default=0,
            )
        manifest = (
            json.loads(self._files.read_text(self._manifest_path(version)))
            if version
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self.notes.setdefault(
            "period_days",
            int(spark.conf.get(PERIOD_DAYS_SETTING, str(DEFAULT_PERIOD_DAYS))),
        )
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._definitions: dict[str, dict] = manifest.get("tables", {})

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{VERSIONS_DIR}/{version:010d}.json"

    def with_period(self, rows: DataFrame, day: Column) -> DataFrame:
        """Add the `period` partition column derived from `day`. Rows with a null day go to period 0."""
        period = floor(unix_date(day) / self.notes["period_days"]).cast("int")
        return rows.withColumn(PERIOD_COLUMN, coalesce(period, lit(0)))

    def has(self, table: Table) -> bool:
        return table.name in self._folders

    def folders(self, table: Table, periods: Iterable[int] | None = None) -> list[str]:
        partitions = self._folders.get(table.name, {})
        selected_periods = list(partitions) if periods is None else map(str, periods)
        return [
            f"{self.root}/{folder}"
            for period in selected_periods
            for folder in partitions.get(period, ())
        ]

    def read(self, table: Table, periods: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to `periods`. The result is empty if the table was never written."""
        return self.read_folders(table, self.folders(table, periods))

    def read_to_rewrite(self, table: Table, periods: Iterable[int]) -> DataFrame:
        """Like `read`, but with smaller splits, because each task of a partitioned write first sorts all its rows.

        Spark creates one split per core for a scan, and these can grow large enough for the sort to spill. A union of
        several scans yields more, smaller splits.
        """
        folders = self.folders(table, periods)
        bytes_per_scan = (
            REWRITE_SPLIT_BYTES * self.spark.sparkContext.defaultParallelism
        )
        num_scans = min(
            sum(map(self._files.size, folders)) // bytes_per_scan + 1, len(folders) or 1
        )
        return reduce(
            DataFrame.union,
            (
                self.read_folders(table, folders[offset::num_scans])
                for offset in range(num_scans)
            ),
        )

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        schema = table.schema
        if not folders:
            return (
                self.spark.range(1)
                .limit(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*folders).select(*schema.names)

    def create(self, table: Table) -> None:
        """Register a table if it does not already exist."""
        self._folders.setdefault(table.name, {})

    def append(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Iterable[int | str] = (),
        keeping: DataFrame | None = None,
    ) -> None:
        """Append rows, overwriting the periods in `replacing` while retaining the existing rows in `keeping`.

        Retained rows are already partitioned by period on disk, so they are copied without a shuffle.
        """
        folder = f"{table.name}/write=w{uuid.uuid4().hex}"
        output_path = f"{self.root}/{folder}"
        rows = rows.select(*table.schema.names)
        options = {
            "parquet.block.size": table.row_group_mb * 2**20,
            "compression": COMPRESSION,
        }
        if table.by_period:
            # Rebalancing coalesces each small period into one file and splits large periods across tasks.
            rows = rows.hint("rebalance", PERIOD_COLUMN)
            rows = rows if keeping is None else rows.unionByName(keeping)
            rows.write.options(**options).partitionBy(PERIOD_COLUMN).parquet(
                output_path
            )
            partition_names = [
                name
                for name in self._files.names(output_path)
                if name.startswith(f"{PERIOD_COLUMN}=")
            ]
            new_folders = {
                name.removeprefix(f"{PERIOD_COLUMN}="): f"{folder}/{name}"
                for name in partition_names
            }
        else:
            rows.write.options(**options).parquet(output_path)
            new_folders = {_UNPARTITIONED: folder}
        self._definitions[table.name] = asdict(table)
        partitions = self._folders.setdefault(table.name, {})
        for period in replacing:
            partitions.pop(str(period), None)
        for period, path in new_folders.items():
            partitions.setdefault(period, []).append(path)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.append(table, rows, replacing=list(self._folders.get(table.name, ())))

    def compact(self) -> None:
        """In every table, compact the periods that appends have fragmented across multiple folders."""
        for name, partitions in self._folders.items():
            if fragmented_periods := [
                period for period, folders in partitions.items() if len(folders) > 1
            ]:
                table = Table(**self._definitions[name])
                self.append(
                    table,
                    self.read(table, fragmented_periods),
                    replacing=fragmented_periods,
                )

    def superseded_folders(self, versions_to_retain: int = 1) -> list[str]:
        """Return the folders referenced by older versions but not by the last `versions_to_retain` or a pinned one.

        These are safe to expire: in-progress writes are not in any manifest, so they are never returned.
        """
        if versions_to_retain < 1:
            raise ValueError("at least the latest version must be kept")

        def get_referenced_folders(versions: Iterable[int]) -> set[str]:
            manifests = (
                Snapshot(self.spark, self.root, version)._folders
                for version in versions
            )
            folder_lists = (
                folders
                for tables in manifests
                for table in tables.values()
                for folders in table.values()
            )
            return {
                f"{self.root}/{folder}"
                for folders in folder_lists
                for folder in folders
            }

        versions = range(1, self.version + 1)
        retained_versions = [
            *versions[-versions_to_retain:],
            self.notes.get(PINNED_VERSION, 0),
        ]
        return sorted(
            filter(
                self._files.exists,
                get_referenced_folders(versions[:-versions_to_retain])
                - get_referenced_folders(retained_versions),
            )
        )

    def publish(self) -> None:
        """Atomically commit all staged writes. Raises FileExistsError if another writer published first."""
        manifest = dict(
            version=self.version + 1,
            notes=self.notes,
            tables=self._definitions,
            folders=self._folders,
        )
        temp_path = f"{self.root}/{VERSIONS_DIR}/{uuid.uuid4().hex}.draft"
        self._files.write_new(temp_path, json.dumps(manifest, indent=1))
        self._files.move_to_new(temp_path, self._manifest_path(self.version + 1))
        self.version += 1


def update(spark: SparkSession, root: str, stage: Callable[[Snapshot], object]) -> None:
    """Run `stage` and publish its writes. On a commit conflict, retry `stage` against the latest version."""
    for retries_left in reversed(range(MAX_PUBLISH_ATTEMPTS)):
        snapshot = Snapshot(spark, root)
        stage(snapshot)
        try:
            snapshot.publish()
            return
        except FileExistsError:
            if not retries_left:
                raise
