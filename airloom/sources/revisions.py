"""Upsert a batch into a stored table at a cost that scales with the batch size.

The table scan is filtered to the batch's keys. New keys are appended and duplicates are dropped. A period is rewritten
only if one of its rows changes, in which case its other rows are copied without a shuffle. If the batch has too many
keys to broadcast, only the stored rows that might match are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from airloom.operators.dedup import keep_last
from airloom.operators.joins import broadcast_weight, null_safe_join
from airloom.operators.lookups import KeySet
from airloom.sources.snapshots import PERIOD_COLUMN, Snapshot, Table
from airloom.workspace import materialize

REPLACED = "replaced"


class Keys(KeySet):
    """A key set over `columns` that also tracks the `periods` the rows belong to."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        weights_by_period = dict(
            rows.groupBy(PERIOD_COLUMN).agg(F.sum(broadcast_weight(columns))).collect()
        )
        super().__init__(rows, columns, sum(weights_by_period.values()))
        self.periods = sorted(weights_by_period)


def upsert_rows(
    snapshot: Snapshot,
    table: Table,
    rows: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    withdrawn: Column | None = None,
) -> DataFrame:
    """Upsert rows into a table and return the applied changes. The key must determine the period.

    With `order_cols`, the latest row per key is kept, whether existing or incoming. Without them, `rows` must be unique
    by key and replace any existing rows that differ; rows matching `withdrawn` delete their key instead. The `replaced`
    column of the result holds the previous row, or null if there was none.
    """
    columns = table.schema.names
    old_row = col(REPLACED)
    incoming = keep_last(rows, key_cols, order_cols) if order_cols else rows
    existing = snapshot.read(table, [])
    if snapshot.folders(table):
        batch_keys = Keys(rows, key_cols)
        existing = batch_keys.within(snapshot.read(table, batch_keys.periods))
    joined = null_safe_join(
        incoming,
        existing.select(*key_cols, struct(*columns).alias(REPLACED)),
        key_cols,
        "left",
    )
    is_newer = struct(*order_cols) > struct(
        *(old_row[name].alias(name) for name in order_cols)
    )
    changes = materialize(
        joined.filter(
            old_row.isNull() | (is_newer if order_cols else struct(*columns) != old_row)
        )
    )

    upserts = changes if withdrawn is None else changes.filter(~withdrawn)
    if snapshot.folders(table):
        changed_keys = Keys(changes.filter(old_row.isNotNull()), key_cols)
        unchanged_rows = changed_keys.outside(
            snapshot.read_to_rewrite(table, changed_keys.periods)
        )
        snapshot.append(table, upserts, changed_keys.periods, keeping=unchanged_rows)
    else:
        snapshot.append(table, upserts)
    return changes
