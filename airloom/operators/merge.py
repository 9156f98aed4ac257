"""Two-step upserts: classify the incoming changes, then apply them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from airloom.operators.joins import null_safe_join

ACTION_COLUMN = "action"
INSERTED = "inserted"
UPDATED = "updated"
SAME = "same"
KEPT = "kept"


def classify_changes(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    id_column: str,
    with_kept: bool = False,
) -> DataFrame:
    """Label each source row as inserted, updated or same in `action`. `with_kept` also includes target-only rows.

    Source rows must be unique by key and each have an unused id. Matched rows take the target's id instead.
    Key and value comparisons are null-safe.
    """
    existing = target.select(
        *key,
        col(id_column).alias("_stored_id"),
        struct(*value_columns).alias("_stored")
    )
    is_target_only = col(id_column).isNull()
    target_values = col("_stored")
    action = (
        when(is_target_only, KEPT)
        .when(col("_stored_id").isNull(), INSERTED)
        .when(struct(*value_columns).eqNullSafe(target_values), SAME)
        .otherwise(UPDATED)
    )
    columns = {id_column: coalesce("_stored_id", id_column), ACTION_COLUMN: action}
    if with_kept:
        columns |= {
            name: when(is_target_only, target_values[name]).otherwise(col(name))
            for name in value_columns
        }
    joined = null_safe_join(source, existing, key, "full" if with_kept else "left")
    return joined.withColumns(columns).drop("_stored_id", "_stored")


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target` by key, replacing matched rows in full."""
    unmatched = null_safe_join(target, source.select(*key), key, "left_anti")
    return unmatched.unionByName(source.select(*target.columns))
