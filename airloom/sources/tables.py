"""Batch and streaming readers for input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airloom import schemas
from airloom.sources.snapshots import Snapshot, Table

SCHEMAS = {
    "city_catalog": schemas.CATALOG_SCHEMA,
    "current_responses": schemas.CURRENT_RESPONSE_SCHEMA,
    "history_responses": schemas.HISTORY_RESPONSE_SCHEMA,
    "raw_files": schemas.RAW_FILE_SCHEMA,
    "feed_documents": schemas.DELIVERED_DOCUMENT_SCHEMA,
    "reading_rows": schemas.READING_ROW_SCHEMA,
    "clean_lines": schemas.CSV_LINE_SCHEMA,
    "dim_ville": schemas.DIM_VILLE_SCHEMA,
    "dim_temps": schemas.DIM_TEMPS_SCHEMA,
    "fact_aqi": schemas.FACT_AQI_SCHEMA,
}
BYTES_PER_BATCH = 256 * 2**30


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a single snapshot if `folder` is a warehouse root, otherwise from `<name>.parquet`."""
    snapshot = Snapshot(spark, folder)
    tables = [Table(name, SCHEMAS[name], by_period=False) for name in names]
    if all(map(snapshot.has, tables)):
        return [snapshot.read(table) for table in tables]
    return [
        spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
        for name in names
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_tables(spark, folder, name)[0]


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from files as they arrive in a folder or any of its subfolders.

    A large backlog is split into multiple micro-batches. A record that doesn't match the schema fails the stream
    instead of being silently dropped.
    """
    reader = (
        spark.readStream.format(file_format).schema(schema).option("mode", "FAILFAST")
    )
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    ).load(folder)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, ahead of expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
