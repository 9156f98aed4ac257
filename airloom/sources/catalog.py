"""Reader for the manually maintained catalog of cities to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode

from airloom import schemas
from airloom.sources.files import require_path


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from a Parquet table, or from a .json file containing an array of {ville, pays, lat, lon}.

    JSON entries are numbered from 1 in file order. A missing or malformed catalog raises an error.
    """
    path = require_path(spark, path, "city catalog")
    if not path.endswith(".json"):
        return spark.read.schema(schemas.CATALOG_SCHEMA).parquet(path)
    cities = from_json(
        "value", f"ARRAY<STRUCT<{schemas.LOCATION_FIELDS}>>", {"mode": "FAILFAST"}
    )
    entries = spark.read.text(path, wholetext=True).select(
        posexplode(cities).alias("place", "city")
    )
    return entries.select((col("place") + 1).cast("bigint").alias("entry_no"), "city.*")
