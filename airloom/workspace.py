"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.files import HadoopFileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and truncate its lineage. Use for results that have side effects or multiple consumers."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(
    df: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Like `materialize`, but writes Parquet, so size statistics are accurate and another session can read the result.

    The table is written to its own directory, which is deleted when the application exits.
    """
    path = new_temp_path(df.sparkSession, "table")
    df.write.parquet(path)
    HadoopFileSystem(df.sparkSession, path).remove_at_exit(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)
