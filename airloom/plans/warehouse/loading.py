"""Atomic, incremental loads into a star schema stored as Parquet tables.

A load reads only the period partitions that its readings fall in, appends new rows, and rewrites a partition only if
one of its facts changes. Its cost scales with the batch size, not the warehouse size.
"""

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from airloom import schemas
from airloom.functions.instants import utc_date
from airloom.operators.constraints import ConstraintError, collect_failed_checks
from airloom.operators.lookups import KeySet, join_dimension
from airloom.operators.merge import ACTION_COLUMN, INSERTED, SAME, UPDATED
from airloom.plans.warehouse import changes, rollup
from airloom.plans.warehouse.csv_input import (
    get_loadable_records,
    read_records,
    get_rejected_records,
)
from airloom.plans.warehouse.star import Star
from airloom.session import together
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table, update
from airloom.workspace import materialize

log = logging.getLogger(__name__)

CITY_DIM_TABLE = Table("dim_ville", schemas.DIM_VILLE_SCHEMA, by_period=False)
TIME_DIM_TABLE = Table("dim_temps", schemas.DIM_TEMPS_SCHEMA)
FACT_TABLE = Table("fact_aqi", schemas.FACT_AQI_SCHEMA)
REJECTED_LINES_TABLE = Table(
    "rejected_lines",
    f"{schemas.CSV_LINE_SCHEMA}, reason STRING, version INT",
    by_period=False,
)
UNNAMED_READINGS_TABLE = Table(
    "unnamed_readings", schemas.CLEAN_SCHEMA, by_period=False
)


@dataclass(frozen=True)
class LoadReport:
    """Counts of input readings by merge action. These do not reflect the size of the fact table."""

    loaded: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0

    @classmethod
    def of(cls, action_counts: Counter) -> "LoadReport":
        return cls(
            action_counts.total(),
            action_counts[INSERTED],
            action_counts[UPDATED],
            action_counts[SAME],
        )


def read_snapshot_star(snapshot: Snapshot, periods: list[int] | None = None) -> Star:
    time_dim, facts = (
        snapshot.read(table, periods).drop(PERIOD_COLUMN)
        for table in (TIME_DIM_TABLE, FACT_TABLE)
    )
    return Star(snapshot.read(CITY_DIM_TABLE), time_dim, facts)


class Load:
    """A load of timestamped readings, unique by city and timestamp. Changes are invisible to readers until `publish`.

    After `write`, `facts` holds the batch's facts, each with its merge `action`, and `report` holds their counts.
    `places` are additional readings for existing cities, used only to update those cities' coordinates.
    Set `materialized` when the readings come directly from `materialize`, to avoid copying them again.
    """

    facts: DataFrame
    report: LoadReport

    def __init__(
        self,
        snapshot: Snapshot,
        readings: DataFrame,
        places: DataFrame | None = None,
        materialized: bool = False,
    ):
        self.snapshot = snapshot
        self._places = places
        self.last_stored_id = snapshot.notes.get("last_id", 0)
        clean_df = readings.select(*schemas.CLEAN_COLUMNS)
        self.batch, self.size = changes.assign_serials(
            clean_df, self.last_stored_id, materialized
        )
        snapshot.notes["last_id"] = self.last_stored_id + self.size
        self.periods = self._screen_batch()

    def _with_period(self, df: DataFrame) -> DataFrame:
        return self.snapshot.with_period(df, utc_date("timestamp_utc"))

    def _screen_batch(self) -> list[int]:
        """Return the batch's periods. Null city names would fail final validation, so reject them before any write."""
        city_is_null = col("ville").isNull()
        periods = dict(
            self._with_period(self.batch)
            .groupBy(PERIOD_COLUMN)
            .agg(bool_or(city_is_null))
            .collect()
        )
        if any(periods.values()):
            null_city_count = changes.get_latest_city_locations(
                self.batch.filter(city_is_null)
            ).count()
            raise ConstraintError({(CITY_DIM_TABLE.name, "not_null"): null_city_count})
        return sorted(periods)

    def touched(self) -> Star:
        """Read the star schema for the batch's periods, including this load's staged writes."""
        return read_snapshot_star(self.snapshot, self.periods)

    def _write_cities(self) -> None:
        existing_cities = self.snapshot.read(CITY_DIM_TABLE)
        readings = self.batch
        if self._places is not None:
            # Use the minimum serial so that a new city always takes its id from a batch reading, not from these rows.
            locations = self._places.withColumn("serial", lit(-(2**63)))
            readings = readings.unionByName(locations, allowMissingColumns=True)
        self.snapshot.replace(
            CITY_DIM_TABLE,
            changes.merged_cities(readings, existing_cities).hint("rebalance"),
        )

    def _write_instants(self) -> None:
        new_timestamps = changes.new_instants(
            self.batch, self.snapshot.read(TIME_DIM_TABLE, self.periods)
        )
        self.snapshot.append(TIME_DIM_TABLE, self._with_period(new_timestamps))

    def write_dimensions(self) -> None:
        together(self.snapshot.spark, self._write_cities, self._write_instants)

    def _match_facts(self, star: Star) -> list[int]:
        """Match the batch against existing facts and return the periods that contain updates."""
        self.facts = materialize(
            self._with_period(
                changes.compute_fact_changes(self.batch, self.size, *star)
            )
        )
        counts = self.facts.groupBy(PERIOD_COLUMN, ACTION_COLUMN).count().collect()
        if sum(row["count"] for row in counts) > self.size:
            self.facts = materialize(
                changes.resolve_duplicate_dimension_keys(self.facts)
            )
            counts = self.facts.groupBy(PERIOD_COLUMN, ACTION_COLUMN).count().collect()
        self.report = LoadReport.of(
            sum((Counter({action: count}) for _, action, count in counts), Counter())
        )
        changes.check_no_rows_lost(self.size, self.report.loaded)
        return [period for period, action, _ in counts if action == UPDATED]

    def _write_facts(self, updated_periods: list[int]) -> None:
        updated_keys = KeySet(
            self.facts.filter(col(ACTION_COLUMN) == UPDATED),
            ["fact_id"],
            self.report.updated,
        )
        retained_facts = updated_keys.outside(
            self.snapshot.read_to_rewrite(FACT_TABLE, updated_periods)
        )
        self.snapshot.append(
            FACT_TABLE,
            self.facts.filter(col(ACTION_COLUMN) != SAME),
            updated_periods,
            keeping=retained_facts,
        )

    def _check(self, star: Star) -> None:
        """Validate the staged dimensions and the batch's facts. No other fact shares their keys or ids."""
        violations = collect_failed_checks(star._replace(facts=self.facts).violations())
        if violations and self.snapshot.notes.get("adopted_as_is"):
            published = read_snapshot_star(
                Snapshot(self.snapshot.spark, self.snapshot.root), self.periods
            )
            matched_facts = self.facts.filter(
                col(ACTION_COLUMN) != INSERTED
            ).dropDuplicates(["fact_id"])
            existing_violations = collect_failed_checks(
                published._replace(facts=matched_facts).violations()
            )
            log.warning(
                "violations that the star had before this load: %s",
                dict(existing_violations),
            )
            violations -= existing_violations
        if violations:
            raise ConstraintError(violations)

    def write(self) -> "Load":
        """Write dimensions, then facts. Raise ConstraintError if the result is invalid and must not be published."""
        self.write_dimensions()
        star = self.touched()
        updated_periods = self._match_facts(star)
        together(
            self.snapshot.spark,
            lambda: self._write_facts(updated_periods),
            lambda: self._check(star),
        )
        if self.snapshot.has(rollup.ROLLUP_TABLE):
            rollup.refresh_rollup(self.snapshot, self.touched(), self.batch)
        return self

    def publish(self) -> "Load":
        self.snapshot.publish()
        log.info(
            "published version %d of %s: %s",
            self.snapshot.version,
            self.snapshot.root,
            self.report,
        )
        return self


class Warehouse:
    """A star schema stored under `root`, created by the first load."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("no warehouse was given")
        self.spark = spark
        self.root = root

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def star(self) -> Star:
        """Read the published star schema. The returned DataFrames are isolated from later loads."""
        return read_snapshot_star(self.snapshot())

    def last_id(self) -> int:
        """Return the id high-water mark. No published id exceeds it, and every id assigned later will."""
        return self.snapshot().notes.get("last_id", 0)

    def create_tables(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        snapshot = self.snapshot()
        if missing := [
            table
            for table in (CITY_DIM_TABLE, TIME_DIM_TABLE, FACT_TABLE)
            if not snapshot.has(table)
        ]:
            for table in missing:
                snapshot.create(table)
            snapshot.publish()

    def adopt(self, star: Star, as_is: bool = False) -> "Warehouse":
        """Replace the current tables with an externally built star schema, preserving its ids.

        Any constraint violation rejects the import unless `as_is` is set. In that case, later loads fail only on
        violations that they introduce.
        """
        if not as_is and (violations := collect_failed_checks(star.violations())):
            raise ConstraintError(violations)
        snapshot = self.snapshot()
        date_col = utc_date("timestamp_utc")
        time_dim = star.instants.select("temps_id", "timestamp_utc")

        def write_facts() -> None:
            facts_with_time = join_dimension(
                star.facts, star.facts.count(), time_dim, ["temps_id"], "left"
            )
            snapshot.replace(
                FACT_TABLE, snapshot.with_period(facts_with_time, date_col)
            )

        snapshot.notes["adopted_as_is"] = as_is
        snapshot.notes["last_id"], *_ = together(
            self.spark,
            star.last_id,
            lambda: snapshot.replace(CITY_DIM_TABLE, star.cities),
            lambda: snapshot.replace(
                TIME_DIM_TABLE, snapshot.with_period(star.instants, date_col)
            ),
            write_facts,
        )
        snapshot.publish()
        return self

    def keep_daily_rollup(self) -> None:
        """Create the daily rollup table. Every subsequent load refreshes and publishes it."""
        update(
            self.spark,
            self.root,
            lambda snapshot: rollup.stage_rollup(
                snapshot, read_snapshot_star(snapshot)
            ),
        )

    def begin(self, readings: DataFrame, materialized: bool = False) -> Load:
        return Load(self.snapshot(), readings, materialized=materialized)

    def load(self, readings: DataFrame, materialized: bool = False) -> Load:
        """Atomically upsert cities, insert new timestamps and upsert facts. Rows are never deleted."""
        return self.begin(readings, materialized).write().publish()

    def load_clean_table(self, clean_df: DataFrame) -> Load | None:
        """Load the full clean table, quarantining rows with a null city. Empty input creates nothing.

        Most rows are usually loaded already, so the batch is limited to those that are new or changed.
        """
        snapshot = self.snapshot()
        valid_df = changes.filter_loadable(clean_df)
        period_counts = dict(
            snapshot.with_period(valid_df, utc_date("timestamp_utc"))
            .groupBy(PERIOD_COLUMN)
            .count()
            .collect()
        )
        if not period_counts and clean_df.isEmpty():
            return None
        total = sum(period_counts.values())
        load = Load(
            snapshot,
            changes.filter_new_or_changed(
                valid_df, total, *read_snapshot_star(snapshot, list(period_counts))
            ),
            places=valid_df,
        )
        null_city_df = clean_df.filter(col("ville").isNull())
        together(
            self.spark,
            load.write,
            lambda: snapshot.replace(UNNAMED_READINGS_TABLE, null_city_df),
        )
        report = load.report
        load.report = replace(
            report, loaded=total, unchanged=total - report.inserted - report.updated
        )
        return load.publish()

    def load_csv(self, lines: DataFrame, strict: bool = False) -> Load | None:
        """Load clean CSV lines, keeping the last record for each city and timestamp.

        Lines that are malformed or have no city are quarantined, or abort the load if `strict` is set. If the input
        has no records, create nothing and return None.
        """
        records = read_records(lines, strict)
        if records.isEmpty():
            return None
        load = self.begin(get_loadable_records(records))
        rejected_df = get_rejected_records(records).withColumn(
            "version", lit(load.snapshot.version + 1)
        )
        together(
            self.spark,
            load.write,
            lambda: load.snapshot.append(REJECTED_LINES_TABLE, rejected_df),
        )
        return load.publish()

    def load_each(self, batches: Iterable[DataFrame]) -> list[Load | ConstraintError]:
        """Load batches in order. A batch that violates a constraint is discarded without blocking later ones."""
        results = []
        for batch_no, batch in enumerate(batches, start=1):
            try:
                results.append(self.load(batch))
            except ConstraintError as exc:
                log.warning("batch %d was refused; %s", batch_no, exc)
                results.append(exc)
        return results
