"""Recursively read whole small files from a directory, regardless of their names.

Spark's file sources skip empty files and names that start with `_` or `.`, and fail on names containing a colon. Files
named after cities hit all of these cases, so tasks list and read through Arrow's file systems instead, which support
local, HDFS, S3, GCS and Azure paths.
"""

from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airloom.sources.files import require_path
from airloom.workspace import materialize

FILES_PER_TASK = 20_000
_FILES_PER_BATCH = 256


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a base path with a trailing slash."""
    filesystem, path = fs.FileSystem.from_uri(
        quote(root, safe="/:@").replace("s3a://", "s3://", 1)
    )
    return filesystem, f"{path.rstrip('/')}/"


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            entries = filesystem.get_file_info(fs.FileSelector(base_path + folder))
            yield pa.record_batch(
                {
                    "path": pa.array(
                        [
                            f"{folder}/{entry.base_name}".lstrip("/")
                            for entry in entries
                        ],
                        pa.string(),
                    ),
                    "modified_at": pa.array(
                        [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                    ),
                    "is_folder": pa.array(
                        [entry.type == fs.FileType.Directory for entry in entries],
                        pa.bool_(),
                    ),
                }
            )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(root)

    def read_content(path: str) -> bytes | None:
        try:
            with filesystem.open_input_file(base_path + path) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(offset, _FILES_PER_BATCH)
            yield chunk.append_column(
                "content",
                pa.array(map(read_content, chunk["path"].to_pylist()), pa.binary()),
            )


def read_tree(spark: SparkSession, folder: str, description: str) -> DataFrame:
    """Recursively read all files as rows of `path` (relative to `folder`), `modified_at` and `content`.

    Folders at the same depth are listed in parallel. Files are then repartitioned evenly, so one large folder does not
    cause skew. `content` is null if access is denied or the file was deleted after listing.
    """
    root = require_path(spark, folder, description)
    parallelism = spark.sparkContext.defaultParallelism
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    listings = []
    while not folders.isEmpty():
        entries = folders.mapInArrow(
            partial(_list_folders, root),
            "path STRING, modified_at TIMESTAMP, is_folder BOOLEAN",
        )
        listings.append(materialize(entries))
        folders = (
            listings[-1].filter("is_folder").select("path").repartition(parallelism)
        )
    files = (
        reduce(DataFrame.union, listings).filter(~col("is_folder")).drop("is_folder")
    )
    files = files.repartition(max(parallelism, files.count() // FILES_PER_TASK))
    contents = files.mapInArrow(
        partial(_read_files, root), "path STRING, modified_at TIMESTAMP, content BINARY"
    )
    return contents.withColumn("content", col("content").cast("string"))
