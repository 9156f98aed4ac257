"""Merge duplicate city dimension rows caused by spelling variants."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from airloom import schemas
from airloom.operators.constraints import ConstraintError, collect_failed_checks
from airloom.operators.joins import BROADCAST_IDS, salted_lookup
from airloom.plans.quality.names import normalize_name
from airloom.plans.warehouse import rollup
from airloom.plans.warehouse.loading import (
    CITY_DIM_TABLE,
    FACT_TABLE,
    TIME_DIM_TABLE,
    Warehouse,
    read_snapshot_star,
)
from airloom.schemas import MEASURES, DIM_CITY_KEY
from airloom.session import together
from airloom.sources.revisions import Keys
from airloom.sources.snapshots import Snapshot, Table
from airloom.workspace import materialize, materialize_as_table

log = logging.getLogger(__name__)

# Audit tables recording each merge's changes and the warehouse `version` it published.
MERGED_CITIES_TABLE = Table(
    "merged_cities",
    f"{schemas.DIM_VILLE_SCHEMA}, survivor_id BIGINT, version INT",
    by_period=False,
)
MOVED_FACTS_TABLE = Table(
    "moved_facts", "fact_id BIGINT, old_ville_id BIGINT, version INT", by_period=False
)
QUARANTINED_FACTS_TABLE = Table(
    "set_aside_facts",
    f"{schemas.FACT_AQI_SCHEMA}, survivor_id BIGINT, version INT",
    by_period=False,
)


def _with_survivor_id(cities: DataFrame, timed_facts: DataFrame) -> DataFrame:
    """Add `survivor_id`: the city with the most facts in each duplicate group, with ties broken by lowest id."""
    with_counts = cities.join(
        timed_facts.groupBy("ville_id").count(), "ville_id", "left"
    )
    normalized = materialize(
        with_counts.withColumn("folded", normalize_name(col("nom")))
    )
    survivor_id = min_by("ville_id", struct(-zeroifnull("count"), "ville_id")).alias(
        "survivor_id"
    )
    survivors = normalized.groupBy("folded", "pays").agg(survivor_id)
    return salted_lookup(
        normalized, survivors, ["folded", "pays"], ["ville_id"]
    ).select(*cities.columns, "survivor_id")


def _find_affected_facts(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the facts to reassign (`moves` is true) or quarantine, with their `survivor_id`."""
    id_mapping = cities.select("ville_id", "survivor_id")
    survivor_id = col("survivor_id")
    if id_mapping.count() <= BROADCAST_IDS:
        facts = facts.join(broadcast(id_mapping), "ville_id", "left")
    else:
        facts = salted_lookup(facts, id_mapping, ["ville_id"], ["fact_id"])
    facts = facts.withColumn("survivor_id", when(col("timed"), survivor_id))
    retained_fact_id = F.max(struct(col("ville_id") == survivor_id, "fact_id"))[
        "fact_id"
    ].alias("winner")
    grouped = facts.filter(survivor_id.isNotNull()).groupBy("survivor_id", "temps_id")
    conflicts = materialize_as_table(
        grouped.agg(retained_fact_id, count("*").alias("facts")).filter(
            col("facts") > 1
        )
    )
    is_retained = survivor_id.isNotNull() & (
        coalesce("winner", "fact_id") == col("fact_id")
    )
    joined = facts.join(conflicts, ["survivor_id", "temps_id"], "left")
    return joined.filter(~is_retained | (col("ville_id") != survivor_id)).withColumn(
        "moves", is_retained
    )


def _check(snapshot: Snapshot) -> None:
    """Raise on constraint violations, ignoring those in the time dimension, which the merge does not modify."""
    failed_checks = collect_failed_checks(read_snapshot_star(snapshot).violations())
    if blocking_failures := {
        check: rows
        for check, rows in failed_checks.items()
        if check[0] != TIME_DIM_TABLE.name
    }:
        raise ConstraintError(blocking_failures)


def merge_cities(warehouse: Warehouse) -> None:
    """Merge city rows in the same country whose names differ only in case, whitespace or Unicode form.

    Facts are reassigned to the surviving row. If several then share a timestamp, the survivor's own fact is kept, or
    else the one with the highest id. The others are quarantined with all their columns, as are orphaned facts with no
    dimension row. All changes are published atomically, and nothing is published if there is nothing to repair.
    """
    snapshot = warehouse.snapshot()
    time_ids = snapshot.read(TIME_DIM_TABLE).select(
        "temps_id", lit(True).alias("timed")
    )
    facts = snapshot.read(FACT_TABLE).join(time_ids, "temps_id", "left")
    version = lit(snapshot.version + 1)
    cities = materialize_as_table(
        _with_survivor_id(snapshot.read(CITY_DIM_TABLE), facts.filter("timed"))
    )
    is_survivor = col("ville_id") == col("survivor_id")
    affected = materialize(
        _find_affected_facts(facts, cities).withColumn("version", version)
    )
    affected_keys = Keys(affected, ["fact_id"])
    merged_count = cities.filter(~is_survivor).count()
    if not affected_keys.periods and not merged_count:
        return

    moved = affected.filter("moves").withColumns(
        {"old_ville_id": col("ville_id"), "ville_id": col("survivor_id")}
    )
    unaffected = affected_keys.outside(snapshot.read(FACT_TABLE, affected_keys.periods))
    together(
        warehouse.spark,
        lambda: snapshot.replace(CITY_DIM_TABLE, cities.filter(is_survivor)),
        lambda: snapshot.append(
            FACT_TABLE, moved, affected_keys.periods, keeping=unaffected
        ),
        lambda: snapshot.append(
            MERGED_CITIES_TABLE,
            cities.filter(~is_survivor).withColumn("version", version),
        ),
        lambda: snapshot.append(MOVED_FACTS_TABLE, moved),
        lambda: snapshot.append(
            QUARANTINED_FACTS_TABLE, affected.filter(~col("moves"))
        ),
    )
    _check(snapshot)
    if snapshot.has(rollup.ROLLUP_TABLE):
        rollup.stage_rollup(snapshot, read_snapshot_star(snapshot))
    snapshot.publish()
    log.info("merged %d city rows into others in %s", merged_count, warehouse.root)


def get_merge_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every published or quarantined fact with its city before and after all merges and the `action` taken."""
    original_cities = (
        snapshot.read(MOVED_FACTS_TABLE)
        .groupBy("fact_id")
        .agg(min_by("old_ville_id", "version").alias("origin"))
    )
    action = when(col("origin").isNull(), "kept").otherwise("moved")
    published = snapshot.read(FACT_TABLE).join(original_cities, "fact_id", "left")
    published = published.withColumns(
        {"old_ville_id": coalesce("origin", "ville_id"), "action": action}
    )
    quarantined = snapshot.read(QUARANTINED_FACTS_TABLE).withColumns(
        {
            "old_ville_id": col("ville_id"),
            "ville_id": col("survivor_id"),
            "action": lit("set_aside"),
        }
    )
    facts = published.unionByName(quarantined, allowMissingColumns=True)
    enriched = salted_lookup(
        facts, snapshot.read(CITY_DIM_TABLE), ["ville_id"], ["fact_id"]
    )
    return enriched.select(
        "fact_id",
        "old_ville_id",
        "ville_id",
        *DIM_CITY_KEY,
        "temps_id",
        *MEASURES,
        "action",
    )
