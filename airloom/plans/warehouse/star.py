"""Star schema tables, their constraints and common fact-to-dimension joins."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from airloom.operators.constraints import TableConstraints, count_violations
from airloom.operators.lookups import join_dimension
from airloom.schemas import CALENDAR_COLUMNS, FACT_KEY, DIM_CITY_KEY
from airloom.sources.tables import read_tables

CONSTRAINTS = {
    "dim_ville": TableConstraints(
        "ville_id", not_null=("ville_id", "nom"), unique=DIM_CITY_KEY
    ),
    "dim_temps": TableConstraints(
        "temps_id",
        not_null=("temps_id", "timestamp_utc", *CALENDAR_COLUMNS),
        unique=("timestamp_utc",),
    ),
    "fact_aqi": TableConstraints(
        "fact_id",
        not_null=("fact_id", *FACT_KEY),
        unique=FACT_KEY,
        foreign_keys={"ville_id": "dim_ville", "temps_id": "dim_temps"},
    ),
}


class Star(NamedTuple):
    """The star schema tables: dim_ville, dim_temps and fact_aqi.

    Both dimensions grow with the data, so a dimension is broadcast only if its measured size is small enough.
    Otherwise Spark uses a shuffle join and splits skewed partitions.
    """

    cities: DataFrame
    instants: DataFrame
    facts: DataFrame

    def timed_facts(self) -> DataFrame:
        """Join the facts to the time dimension."""
        return self.facts.join(self.instants, "temps_id")

    def wide(self) -> DataFrame:
        """Join the facts to both dimensions."""
        return self.timed_facts().join(self.cities, "ville_id")

    def wide_in_place(self) -> DataFrame:
        """Return the same rows as `wide`, for full scans. Counts the facts first to avoid shuffling most of them."""
        fact_count = self.facts.count()
        facts_with_time = join_dimension(
            self.facts, fact_count, self.instants, ["temps_id"]
        )
        return join_dimension(facts_with_time, fact_count, self.cities, ["ville_id"])

    def violations(self) -> DataFrame:
        """Count the rows that violate each constraint."""
        return count_violations(dict(zip(CONSTRAINTS, self)), CONSTRAINTS)

    def last_id(self) -> int:
        """Return the maximum id across all tables, or 0 if they are empty."""
        fact_max_ids = self.facts.select(greatest("fact_id", *FACT_KEY))
        ids = (
            self.cities.select("ville_id")
            .union(self.instants.select("temps_id"))
            .union(fact_max_ids)
        )
        return ids.agg(F.max("ville_id")).first()[0] or 0


def read_star(spark: SparkSession, input_dir: str) -> Star:
    return Star(*read_tables(spark, input_dir, *CONSTRAINTS))
