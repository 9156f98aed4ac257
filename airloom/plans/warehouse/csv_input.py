"""Parse and validate clean CSV lines for loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airloom.plans.warehouse.changes import winners
from airloom.sources.clean_csv import parse_lines
from airloom.workspace import materialize


class UnreadableLinesError(Exception):
    """Raised when a strict load encounters lines that would be rejected."""


def read_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and materialize lines. Those that are malformed or have no city get a `reason`, and raise if `strict`."""
    status = col("status")
    reason = when(status != "ok", status).when(col("ville").isNull(), "no_name")
    records = parse_lines(lines).withColumn("reason", reason)
    records = materialize(
        records.withColumn("line", when(col("reason").isNotNull(), col("line")))
    )
    if strict and (rejected_count := get_rejected_records(records).count()):
        raise UnreadableLinesError(f"{rejected_count} lines cannot be loaded")
    return records


def get_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull()).select("line_no", "line", "reason")


def get_loadable_records(records: DataFrame) -> DataFrame:
    """Return the last valid record for each city and timestamp."""
    return winners(records.filter(col("reason").isNull()), ["line_no"])
