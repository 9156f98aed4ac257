"""Data quality checks for city catalog entries and name variants."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from airloom.functions.names import slug
from airloom.functions.sphere import is_valid_coordinate
from airloom.operators.joins import null_safe_join, salted_lookup
from airloom.schemas import CITY_KEY, DIM_CITY_KEY
from airloom.workspace import materialize


def audit_catalog(catalog: DataFrame, cities: DataFrame) -> DataFrame:
    """Flag catalog rows that are invalid, duplicated, conflicting, or missing from the city dimension."""
    coordinates = struct("lat", "lon")
    catalog_cities = catalog.groupBy(*CITY_KEY, slug("ville").alias("slug")).agg(
        F.min("entry_no").alias("first_entry_no"),
        (F.min(coordinates) != F.max(coordinates)).alias("coordinate_conflict"),
    )
    slugs = catalog_cities.groupBy("slug").agg((count("*") > 1).alias("slug_clash"))
    city_ids = cities.groupBy(col("nom").alias("ville"), "pays").agg(
        F.min("ville_id").alias("ville_id")
    )
    findings = null_safe_join(
        catalog_cities.join(slugs, "slug", "left"), city_ids, CITY_KEY, "left"
    ).fillna({"slug_clash": False})

    is_invalid = (
        ~coalesce(
            col("ville").isNotNull() & is_valid_coordinate("lat", "lon"), lit(False)
        )
    ).alias("unusable")
    return salted_lookup(catalog, findings, CITY_KEY, ["entry_no"]).select(
        "entry_no",
        *CITY_KEY,
        is_invalid,
        "first_entry_no",
        "coordinate_conflict",
        "slug_clash",
        "ville_id"
    )


@pandas_udf(StringType())
def _normalize_nfc(names: pd.Series) -> pd.Series:
    """Normalize to Unicode NFC. Spark has no built-in function for this."""
    return names.map(
        lambda name: unicodedata.normalize("NFC", name), na_action="ignore"
    )


def normalize_name(name: Column) -> Column:
    """Normalize a name's case, Unicode form, underscores and whitespace. Accents are preserved."""
    return trim(regexp_replace(lower(_normalize_nfc(name)), r"[_\s]+", " "))


def find_name_variants(
    catalog: DataFrame, readings: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return each spelling with the variant count and most frequent spelling for its normalized name and country."""
    occurrences = (
        readings.select(col("ville").alias("nom"), "pays", lit(1).alias("readings"))
        .union(catalog.select(*CITY_KEY, lit(0)))
        .union(cities.select(*DIM_CITY_KEY, lit(0)))
    )
    name_counts = (
        occurrences.where(col("nom").isNotNull())
        .groupBy(*DIM_CITY_KEY)
        .agg(F.sum("readings").alias("readings"))
    )
    spellings = materialize(
        name_counts.withColumn("folded", normalize_name(col("nom")))
    )
    groups = spellings.groupBy("folded", "pays").agg(
        count("*").alias("variants"),
        min_by("nom", struct(-col("readings"), "nom")).alias("proposed"),
    )
    return salted_lookup(spellings, groups, ["folded", "pays"], ["nom"]).select(
        *DIM_CITY_KEY, "folded", "variants", "readings", "proposed"
    )
