"""Read-only audits that compare the star schema with input readings or with its earlier versions."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, bool_or, col, count_if, lit, struct, when

from airloom.functions.instants import utc_date
from airloom.functions.measures import unpivot_by_name
from airloom.operators.dedup import keep_last
from airloom.operators.joins import null_safe_join
from airloom.plans.warehouse import changes
from airloom.plans.warehouse.star import CONSTRAINTS, Star
from airloom.schemas import CITY_KEY, FACT_KEY, MEASURES, READING_KEY, DIM_CITY_KEY


def preview_load(readings: DataFrame, star: Star) -> DataFrame:
    """Dry-run a load and return one row of counts. Readings are deduplicated by key, keeping the highest `seq`."""
    loadable = changes.filter_loadable(readings)
    incoming = keep_last(
        loadable.select(*READING_KEY, "seq", struct(*MEASURES).alias("new")),
        READING_KEY,
        ["seq"],
    )
    stored = star.facts.select(*FACT_KEY, struct(*MEASURES).alias("old"))
    matched = changes.with_keys(incoming, star.cities, star.instants).join(
        stored, list(FACT_KEY)
    )
    has_changed = bool_or(col("new") != col("old"))
    cities = loadable.select(*CITY_KEY).distinct()
    timestamps = loadable.select("timestamp_utc").distinct()
    tagged_dfs = [
        readings.select(lit("input_rows").alias("tally")),
        loadable.select(lit("usable")),
        incoming.select(lit("loaded")),
        matched.groupBy("seq")
        .agg(when(has_changed, "updated").otherwise("unchanged"))
        .drop("seq"),
        changes.with_city_key(cities, star.cities, "left_anti").select(
            lit("new_cities")
        ),
        changes.with_time_key(timestamps, star.instants, "left_anti").select(
            lit("new_instants")
        ),
    ]

    def count(tag: str) -> Column:
        return count_if(col("tally") == tag).alias(tag)

    return reduce(DataFrame.union, tagged_dfs).agg(
        count("input_rows"),
        (count("input_rows") - count("usable")).alias("set_aside"),
        (count("usable") - count("loaded")).alias("superseded"),
        count("loaded"),
        (count("loaded") - count("updated") - count("unchanged")).alias("inserted"),
        *map(count, ("updated", "unchanged", "new_cities", "new_instants")),
    )


def find_overwritten_values(incoming: DataFrame, star: Star) -> DataFrame:
    """Return one row for each stored value that the incoming readings would fill in, set to null or update."""
    keyed = changes.with_keys(incoming, star.cities, star.instants)
    matched = keyed.select(*FACT_KEY, "seq", struct(*MEASURES).alias("new")).join(
        star.facts.select(*FACT_KEY, "fact_id", struct(*MEASURES).alias("old")),
        list(FACT_KEY),
    )
    values = unpivot_by_name(
        "measure",
        MEASURES,
        lambda name: {
            f"{side}_value": col(side)[name].cast("double") for side in ("old", "new")
        },
    )
    old, new = col("old_value"), col("new_value")
    change_type = (
        when(old.isNull(), "filled").when(new.isNull(), "erased").otherwise("revised")
    )
    return (
        matched.filter(col("old") != col("new"))
        .select("fact_id", "seq", values)
        .filter(~old.eqNullSafe(new))
        .select("fact_id", "measure", old, new, change_type.alias("change"), "seq")
    )


def reconcile(readings: DataFrame, star: Star) -> DataFrame:
    """Count the readings and facts that are equal, different or unmatched, per city and day."""
    feed = readings.select(
        col("ville").alias("nom"),
        "pays",
        "timestamp_utc",
        struct(*MEASURES).alias("feed"),
    )
    facts = star.wide().select(
        *DIM_CITY_KEY, "timestamp_utc", struct(*MEASURES).alias("star")
    )
    joined = null_safe_join(feed, facts, [*DIM_CITY_KEY, "timestamp_utc"], "full")
    return joined.groupBy(*DIM_CITY_KEY, utc_date("timestamp_utc").alias("date")).agg(
        count_if(col("feed") == col("star")).alias("equal"),
        count_if(col("feed") != col("star")).alias("different"),
        count_if(col("star").isNull()).alias("only_in_feed"),
        count_if(col("feed").isNull()).alias("only_in_star"),
    )


def _align_versions(versions: dict[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key, with a struct of non-key columns for each table version (null if the key is absent).

    Published files are immutable, so versions with the same plan and input files are shuffled only once.
    """

    def is_same_scan(left: DataFrame, right: DataFrame) -> bool:
        return left is right or (
            left.sameSemantics(right)
            and set(left.inputFiles()) == set(right.inputFiles())
        )

    canonical_names = {
        name: next(n for n in versions if is_same_scan(versions[n], df))
        for name, df in versions.items()
    }
    distinct_versions = {name: versions[name] for name in canonical_names.values()}
    tagged_dfs = [
        df.select(key, struct(*df.drop(key).columns).alias(name))
        for name, df in distinct_versions.items()
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    # Each task reads one version, so partial aggregation has nothing to merge. Repartitioning first avoids its sort.
    aligned = (
        unioned.repartition(key)
        .groupBy(key)
        .agg(*(any_value(name, True).alias(name) for name in distinct_versions))
    )
    return aligned.select(
        key, *(col(source).alias(name) for name, source in canonical_names.items())
    )


def compare_phases(phases: dict[str, Star]) -> DataFrame:
    """Count rows per phase and table, and those added, changed or removed since the previous phase, matched by id."""
    names = list(phases)
    previous_phase = {later: earlier for earlier, later in pairwise(["_start", *names])}

    def build_diff_aggs(phase: str) -> dict:
        current = col(phase)
        previous = col(previous_phase[phase])
        return {
            "row_count": F.count(current),
            "added_rows": count_if(current.isNotNull() & previous.isNull()),
            "changed_rows": count_if(current != previous),
            "removed_rows": count_if(current.isNull() & previous.isNotNull()),
        }

    reports = []
    for (table, constraints), versions in zip(
        CONSTRAINTS.items(), zip(*phases.values())
    ):
        aligned = _align_versions(
            dict(zip(names, versions)), constraints.primary_key
        ).withColumn("_start", col(names[0]))
        reports.append(
            aligned.select(
                lit(table).alias("table_name"),
                unpivot_by_name("phase", names, build_diff_aggs),
            )
        )
    return reduce(DataFrame.union, reports).select(
        "phase", "table_name", "row_count", "added_rows", "changed_rows", "removed_rows"
    )
