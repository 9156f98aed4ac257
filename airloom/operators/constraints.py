"""Relational constraint checks for tables that have no database to enforce them."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit, spark_partition_id, when

from airloom.operators import sizing
from airloom.operators.joins import null_safe_join

# Keys sampled per task's worth of rows, and the sample count at which a key is treated as hot and salted.
_SAMPLED_KEYS, _FREQUENT_DRAWS = 100, 20


@dataclass(frozen=True)
class TableConstraints:
    primary_key: str
    not_null: Sequence[str]
    unique: Sequence[str]
    # Maps each foreign key column to its parent table, whose primary key has the same name.
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


class ConstraintError(Exception):
    """Raised when tables fail validation. `violations` maps (table, check) to the number of violating rows."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"{table} {check}: {count}"
            for (table, check), count in sorted(violations.items())
        )
        super().__init__(f"rows that violate constraints: {summary}")


def _find_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows with an unmatched foreign key. A row with several unmatched keys is returned once."""
    orphan_dfs = []
    for column, parent in parents.items():
        orphan_dfs.append(df.join(parent.select(column), column, "left_anti"))
        df = df.join(parent.select(column), column, "left_semi")
    return reduce(DataFrame.unionByName, orphan_dfs)


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return keys that occur more than once. The `count` of a hot key may be split across several rows.

    Nearly all keys are distinct and compress so well that partitions sized by bytes would each hold millions in
    memory, so they are repartitioned based on row count first. Sampling only affects where a key is counted.
    """
    columns = keys.columns
    num_partitions = keys.count() // sizing.ROWS_PER_TASK + 1
    if num_partitions == 1:
        return keys.groupBy(*columns).count().filter(col("count") > 1)
    sample_counts = (
        keys.sample(_SAMPLED_KEYS / sizing.ROWS_PER_TASK, seed=0)
        .groupBy(*columns)
        .count()
    )
    flagged = null_safe_join(
        keys,
        broadcast(sample_counts.filter(col("count") >= _FREQUENT_DRAWS)),
        columns,
        "left",
    )
    salted = flagged.select(
        *columns, when(col("count").isNotNull(), spark_partition_id()).alias("_salt")
    )
    repartitioned = salted.repartition(
        max(num_partitions, keys.sparkSession.sparkContext.defaultParallelism),
        *salted.columns,
    )
    return (
        repartitioned.groupBy(*salted.columns)
        .count()
        .filter((col("count") > 1) | col("_salt").isNotNull())
    )


def count_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Count violating rows per `table_name` and `check_name`, including zeros. Uniqueness checks are null-safe."""
    invalid_rows, keys = {}, {}
    for name, rules in constraints.items():
        df = tables[name]
        keys[name, "primary_key"], keys[name, "unique"] = df.select(
            rules.primary_key
        ), df.select(*rules.unique)
        invalid_rows[name, "not_null"] = df.filter(
            " OR ".join(f"{column} IS NULL" for column in rules.not_null)
        )
        if parents := {
            column: tables[parent] for column, parent in rules.foreign_keys.items()
        }:
            invalid_rows[name, "foreign_key"] = _find_orphans(df, parents)
    checks = [*invalid_rows, *keys]

    def union_with_check_id(
        dfs_by_check: Mapping[tuple[str, str], DataFrame],
    ) -> DataFrame:
        tagged = (
            df.withColumn("_check", lit(checks.index(check)))
            for check, df in dfs_by_check.items()
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)

    # Union the keys of all tables so they share one shuffle.
    all_keys = union_with_check_id(keys)
    duplicates = _find_duplicate_keys(all_keys).select("_check", "count")
    zero_counts = all_keys.sparkSession.range(len(checks), numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    counts = duplicates.union(
        union_with_check_id(invalid_rows).select("_check", lit(1))
    ).union(zero_counts)
    totals = counts.groupBy("_check").agg(F.sum("count").alias("violations"))
    table_names, check_names = (
        get(lit(list(names)), "_check") for names in zip(*checks)
    )
    return totals.select(
        table_names.alias("table_name"), check_names.alias("check_name"), "violations"
    )


def collect_failed_checks(violations: DataFrame) -> Counter:
    """Collect the non-zero counts from a `count_violations` result, keyed by (table, check)."""
    return Counter(
        {(table, check): count for table, check, count in violations.collect() if count}
    )
