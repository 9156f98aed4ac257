"""Incrementally maintained daily rollup. Each load recomputes only the affected (city, date) groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from airloom.functions.instants import utc_date
from airloom.functions.measures import null_if_invalid
from airloom.plans.warehouse.star import Star
from airloom.schemas import CITY_KEY, DIM_CITY_KEY
from airloom.sources.revisions import Keys, upsert_rows
from airloom.sources.snapshots import Snapshot, Table
from airloom.workspace import materialize, materialize_as_table

CITY_DAY_KEY = [*DIM_CITY_KEY, "date"]
ROLLUP_TABLE = Table(
    "daily_rollup",
    "nom STRING, pays STRING, date DATE, facts BIGINT, max_aqi INT, mean_pm2_5 DOUBLE, version INT",
)


def _summarize(snapshot: Snapshot, wide_facts: DataFrame) -> DataFrame:
    daily_df = wide_facts.groupBy(*CITY_DAY_KEY).agg(
        count("*").alias("facts"),
        F.max(null_if_invalid("aqi")).alias("max_aqi"),
        avg(null_if_invalid("pm2_5")).alias("mean_pm2_5"),
        lit(snapshot.version + 1).alias("version"),
    )
    return snapshot.with_period(daily_df, col("date"))


def stage_rollup(snapshot: Snapshot, star: Star) -> None:
    """Stage a full rebuild of the rollup from the star schema."""
    snapshot.replace(ROLLUP_TABLE, _summarize(snapshot, star.wide_in_place()))


def refresh_rollup(snapshot: Snapshot, star: Star, batch: DataFrame) -> None:
    """Recompute the batch's (city, date) groups from their facts, since applying deltas cannot lower a maximum."""
    affected_df = materialize_as_table(
        batch.select(*CITY_KEY, utc_date("timestamp_utc"))
        .toDF(*CITY_DAY_KEY)
        .distinct()
    )
    affected_keys = Keys(snapshot.with_period(affected_df, col("date")), CITY_DAY_KEY)
    # Apply the exact key filter after aggregating, so that it shuffles summary rows rather than facts.
    refreshed_df = affected_keys.within(
        _summarize(snapshot, affected_keys.candidates(star.wide_in_place()))
    )
    upsert_rows(snapshot, ROLLUP_TABLE, materialize(refreshed_df), CITY_DAY_KEY)


def read_rollup(snapshot: Snapshot) -> DataFrame:
    """Read the rollup table. `refreshed` flags the rows computed in this snapshot version."""
    refreshed = (col("version") == snapshot.version).alias("refreshed")
    return snapshot.read(ROLLUP_TABLE).select(
        *CITY_DAY_KEY, "facts", "max_aqi", "mean_pm2_5", refreshed
    )
