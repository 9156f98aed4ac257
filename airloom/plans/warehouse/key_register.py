"""Assign gap-free surrogate ids to natural keys, for consumers that need ids in key order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, lit

from airloom.functions.instants import utc_date
from airloom.operators.joins import null_safe_join
from airloom.operators.numbering import number_rows
from airloom.schemas import READING_KEY
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table, collect_periods
from airloom.workspace import materialize

KEYS_TABLE = Table(
    "keys",
    "ville STRING, pays STRING, timestamp_utc TIMESTAMP, id BIGINT, first_load INT, last_load INT",
)


def register_keys(readings: DataFrame, root: str) -> None:
    """Assign sequential ids to new keys, after the current maximum. Existing keys keep theirs and consume no new ids.

    New keys are sorted by timestamp, city and country, so their ids don't depend on input partitioning or order.
    """
    snapshot = Snapshot(readings.sparkSession, root)
    load_version = lit(snapshot.version + 1)
    last_id = snapshot.notes.get("last_id", 0)
    keys = materialize(
        snapshot.with_period(
            readings.select(*READING_KEY).distinct(), utc_date("timestamp_utc")
        )
    )
    periods = collect_periods(keys)
    stored = snapshot.read(KEYS_TABLE, periods)

    order = ["timestamp_utc", asc_nulls_last("ville"), asc_nulls_last("pays")]
    new_keys, new_count = number_rows(
        null_safe_join(keys, stored, READING_KEY, "left_anti"),
        "id",
        order,
        after=last_id,
    )
    existing_keys = null_safe_join(
        stored,
        keys.select(*READING_KEY, load_version.alias("seen_in")),
        READING_KEY,
        "left",
    )
    existing_keys = existing_keys.withColumn(
        "last_load", coalesce("seen_in", "last_load")
    ).drop("seen_in")

    new_keys = new_keys.withColumns(
        {"first_load": load_version, "last_load": load_version}
    )
    snapshot.append(KEYS_TABLE, existing_keys.unionByName(new_keys), replacing=periods)
    snapshot.notes["last_id"] = last_id + new_count
    snapshot.publish()


def read_keys(spark: SparkSession, root: str) -> DataFrame:
    return Snapshot(spark, root).read(KEYS_TABLE).drop(PERIOD_COLUMN)
