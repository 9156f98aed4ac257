"""Denormalized export of the star schema for reporting tools, as Parquet partitioned by year and month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airloom.plans.warehouse.star import Star
from airloom.schemas import CALENDAR_COLUMNS, COORDINATES, MEASURES, DIM_CITY_KEY

WIDE_COLUMNS = (
    "fact_id",
    *DIM_CITY_KEY,
    *COORDINATES,
    "timestamp_utc",
    *CALENDAR_COLUMNS,
    *MEASURES,
)


def export_wide(
    star: Star, output_path: str, month: tuple[int, int] | None = None
) -> DataFrame:
    """Export all data or one (year, month) and read the export back. Only the partitions written are overwritten."""
    wide = star.wide().select(*WIDE_COLUMNS)
    if month:
        wide = wide.filter((col("annee") == month[0]) & (col("mois") == month[1]))
    writer = wide.hint("rebalance", "annee", "mois").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(output_path, mode="overwrite", partitionBy=["annee", "mois"])
    return (
        wide.sparkSession.read.schema(wide.schema)
        .parquet(output_path)
        .select(*WIDE_COLUMNS)
    )
