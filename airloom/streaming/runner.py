"""Write streams to tables with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from airloom.sources.files import HadoopFileSystem
from airloom.sources.snapshots import COMPRESSION, Snapshot, update
from airloom.sources.tables import read_file_stream
from airloom.workspace import materialize, materialize_as_table, new_temp_path

# Starts a query, given a streaming DataFrame and the root path of its output tables.
StartQueryFn = Callable[[DataFrame, str], StreamingQuery]


def start_table_updates(
    stream: DataFrame,
    root: str,
    apply_batch: Callable[[Snapshot, DataFrame], object],
    every: str | None = None,
    is_aggregate: bool = False,
) -> StreamingQuery:
    """Apply each micro-batch to the tables under `root`, at a trigger interval such as "1 hour" or until caught up.

    The batch ID is committed atomically with the batch's writes, so a batch replayed after a crash is skipped.
    The checkpoint is stored under the same root. Aggregations use update mode, so their batches hold only changed rows.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, so read their rows back in the main session.
        batch_df = (
            materialize_as_table(batch_df, spark)
            if is_aggregate
            else materialize(batch_df)
        )
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")

        def stage_batch(snapshot: Snapshot) -> None:
            last_batch_ids = snapshot.notes.setdefault("last_batch", {})
            if batch_id > last_batch_ids.get(query_id, -1):
                apply_batch(snapshot, batch_df)
                last_batch_ids[query_id] = batch_id

        update(batch_df.sparkSession, root, stage_batch)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.outputMode("update" if is_aggregate else "append").start()


def replay(
    df: DataFrame,
    arrival_order: Column,
    start_query: StartQueryFn,
    root: str,
    deliveries: int,
) -> None:
    """Replay a table through the stream that maintains `root`, ordered by the numeric column `arrival_order`.

    Rows are split into `deliveries` chunks of similar size. The query stops after each and resumes from its checkpoint.
    """
    spark = df.sparkSession
    replay_dir = new_temp_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    quantiles = [(index + 1) / deliveries for index in range(deliveries)]
    boundaries = (
        df.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
    )
    delivery_id = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        staging_dir, compression=COMPRESSION
    )

    fs = HadoopFileSystem(spark, replay_dir)
    fs.make_folder(input_dir)
    for name in fs.names(staging_dir):
        if name.startswith("delivery="):
            fs.move_to_new(
                f"{staging_dir}/{name}", f"{input_dir}/{name.replace('=', '-')}"
            )
            start_query(
                read_file_stream(spark, input_dir, df.schema), root
            ).awaitTermination()
