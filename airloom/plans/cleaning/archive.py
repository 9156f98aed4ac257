"""Lossless compaction of small raw files into an archive, and JSON serialization of parsed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, substring_index, when

from airloom import schemas
from airloom.functions.instants import utc_date
from airloom.sources.raw_zone import RAW_FILES_TABLE, RawZone, stage_new_files
from airloom.sources.snapshots import Snapshot

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


class ArchiveError(Exception):
    """Raised when source files are missing from the archive or differ from their archived copies."""


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each raw file's location, landing time, size and SHA-256 checksum."""
    return files.select(
        "path",
        "modified_at",
        utc_date("modified_at").alias("landed_on"),
        when(col("path").contains("/"), substring_index("path", "/", 1)).alias(
            "folder"
        ),
        octet_length("content").cast("bigint").alias("bytes"),
        sha2("content", 256).alias("content_sha256"),
    )


def archive_files(files: DataFrame, zone: RawZone) -> None:
    """Compact all files into the zone, including non-document and malformed files. Skip those already archived.

    The snapshot is published only if it contains every source file with a matching checksum.
    """

    def stage_and_verify(snapshot: Snapshot) -> None:
        stage_new_files(snapshot, files)
        unmatched = build_file_inventory(files).join(
            build_file_inventory(snapshot.read(RAW_FILES_TABLE)),
            ["path", "content_sha256"],
            "left_anti",
        )
        if count := unmatched.count():
            raise ArchiveError(
                f"{count} files are missing from the archive or differ from it"
            )

    zone.land(stage_and_verify)


def write_documents(documents: DataFrame, path: str) -> None:
    """Write delivered documents as UTF-8 JSON Lines. Null fields are omitted because validation rejects some explicit nulls."""
    documents.write.options(**JSON_OPTIONS).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(schemas.DELIVERED_DOCUMENT_SCHEMA)
        .options(mode="FAILFAST", **JSON_OPTIONS)
        .json(path)
    )
