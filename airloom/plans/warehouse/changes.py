"""Storage-independent logic for computing the star schema changes from a batch of readings.

Each reading in a batch is assigned a `serial` greater than all existing ids. A new fact uses its reading's serial as
its surrogate key, and a new dimension row uses that of one of its readings. Ids are unique and stable, but have gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from airloom.functions.instants import calendar_columns
from airloom.operators.dedup import keep_last
from airloom.operators.lookups import KeySet, join_dimension
from airloom.operators.merge import ACTION_COLUMN, INSERTED, classify_changes
from airloom.operators.numbering import NumberedRows, number_rows
from airloom.schemas import (
    CITY_KEY,
    CLEAN_COLUMNS,
    COORDINATES,
    FACT_KEY,
    MEASURES,
    READING_KEY,
    DIM_CITY_KEY,
)

# Deduplication order for delivered readings with the same city and timestamp: the one that sorts last is kept.
DELIVERY_ORDER = ("source_name", "landed_at", "pos")


class LostRowsError(Exception):
    """Raised when the dimension key lookup drops readings."""


def filter_loadable(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null city and timestamp."""
    return readings.filter(col("ville").isNotNull() & col("timestamp_utc").isNotNull())


def winners(readings: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Deduplicate readings by city and timestamp, as required for a load, keeping the last in `order`."""
    return keep_last(readings.select(*CLEAN_COLUMNS, *order), READING_KEY, order)


def assign_serials(
    readings: DataFrame, last_id: int, materialized: bool = False
) -> NumberedRows:
    return number_rows(readings, "serial", after=last_id, materialized=materialized)


def stored_id(id_column: str, last_stored_id: int) -> Column:
    """Return the id for rows that existed before the load, and null for newly inserted rows."""
    return when(col(id_column) <= last_stored_id, col(id_column)).alias("stored_id")


def get_latest_city_locations(readings: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each city with the coordinates of its latest reading, even if they are null."""
    order = ["timestamp_utc", *tie_breakers]
    return keep_last(readings.select(*CITY_KEY, *COORDINATES, *order), CITY_KEY, order)


def merged_cities(batch: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Return the full city dimension with the batch's latest locations upserted and an `action` on every row."""
    locations = get_latest_city_locations(batch, "serial").drop("timestamp_utc")
    incoming = locations.withColumnsRenamed({"serial": "ville_id", "ville": "nom"})
    return classify_changes(
        incoming, city_dim, DIM_CITY_KEY, COORDINATES, "ville_id", with_kept=True
    )


def new_instants(batch: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Build time dimension rows for the batch's timestamps that are not yet in `time_dim`."""
    incoming = batch.groupBy("timestamp_utc").agg(F.min("serial").alias("temps_id"))
    new_timestamps = incoming.join(time_dim, "timestamp_utc", "left_anti").select(
        "temps_id", "timestamp_utc"
    )
    return new_timestamps.withColumns(calendar_columns("timestamp_utc"))


def with_city_key(
    readings: DataFrame, city_dim: DataFrame, how: str = "inner", size: int = 0
) -> DataFrame:
    city_ids = city_dim.select(col("nom").alias("ville"), "pays", "ville_id")
    return join_dimension(readings, size, city_ids, CITY_KEY, how, nulls_match=True)


def with_time_key(
    readings: DataFrame, time_dim: DataFrame, how: str = "inner", size: int = 0
) -> DataFrame:
    return join_dimension(
        readings,
        size,
        time_dim.select("timestamp_utc", "temps_id"),
        ["timestamp_utc"],
        how,
    )


def with_keys(
    readings: DataFrame,
    city_dim: DataFrame,
    time_dim: DataFrame,
    how: str = "inner",
    size: int = 0,
) -> DataFrame:
    """Add both dimension ids. For materialized readings, pass the row count as `size` to avoid shuffling most rows."""
    return with_time_key(
        with_city_key(readings, city_dim, how, size), time_dim, how, size
    )


def filter_new_or_changed(
    readings: DataFrame,
    size: int,
    city_dim: DataFrame,
    time_dim: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Return the readings that have no stored fact or whose measures differ. `size` is the input row count."""
    keyed = with_keys(readings, city_dim, time_dim, "left", size)
    facts = KeySet(keyed.dropna(subset=FACT_KEY), FACT_KEY, size).candidates(facts)
    joined = keyed.join(
        facts.select(*FACT_KEY, struct(*MEASURES).alias("stored")),
        list(FACT_KEY),
        "left",
    )
    new_or_changed = joined.filter(~struct(*MEASURES).eqNullSafe(col("stored")))
    # A natural key stored under multiple ids fans out in the join, so deduplicate.
    return new_or_changed.select(*CLEAN_COLUMNS).dropDuplicates(list(READING_KEY))


def compute_fact_changes(
    batch: DataFrame,
    size: int,
    city_dim: DataFrame,
    time_dim: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Convert the batch to fact rows with a timestamp and an `action`. The dimensions must already contain its keys."""
    keyed = with_keys(batch, city_dim, time_dim, size=size)
    incoming = keyed.select(
        col("serial").alias("fact_id"), *FACT_KEY, *MEASURES, "serial", "timestamp_utc"
    )
    return classify_changes(
        incoming,
        KeySet(keyed, FACT_KEY, size).candidates(facts),
        FACT_KEY,
        MEASURES,
        "fact_id",
    )


def resolve_duplicate_dimension_keys(facts: DataFrame) -> DataFrame:
    """Correct the output of `compute_fact_changes` when a dimension has multiple ids for one natural key.

    A reading updates every stored fact it matches. If it matches none, it is inserted with the lowest dimension ids.
    """
    is_new = col(ACTION_COLUMN) == INSERTED
    unmatched = facts.filter(is_new).join(facts.filter(~is_new), "serial", "left_anti")
    return facts.filter(~is_new).unionByName(
        keep_last(unmatched, ["serial"], [-col(name) for name in FACT_KEY])
    )


def check_no_rows_lost(input_count: int, keyed_count: int) -> None:
    if keyed_count < input_count:
        raise LostRowsError(
            f"{input_count} readings were sent, but looking up their keys gave {keyed_count} facts"
        )
