"""Raw file validation. A single error rejects the whole file, but an invalid file never fails the scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    from_json,
    greatest,
    is_variant_null,
    lit,
    transform,
    when,
)

from airloom import schemas
from airloom.functions import json_values
from airloom.functions.instants import is_valid_epoch
from airloom.functions.json_values import is_object, get_field, try_cast_variant
from airloom.functions.names import is_document_path

ACCEPTED, IGNORED = "accepted", "ignored"
REJECTED_FILE_SCHEMA = "path STRING, reason STRING, content STRING"

# Severity levels for each part of a document. The highest across all parts determines the file's status.
_FINE, _BAD_VALUE, _BAD_SHAPE = range(3)


def _is_null_or_object(value: Column) -> Column:
    return value.isNull() | is_object(value)


def _validate_meta(meta: Column) -> Column:
    string_checks = [
        json_values.is_null_or_string(get_field(meta, key)) for key in ("ville", "pays")
    ]
    number_checks = [
        json_values.is_null_or_number(get_field(meta, key)) for key in ("lat", "lon")
    ]
    return (
        when(~_is_null_or_object(meta), _BAD_SHAPE)
        .when(reduce(and_, string_checks + number_checks), _FINE)
        .otherwise(_BAD_VALUE)
    )


def _validate_entry(entry: Column) -> Column:
    """Return an entry's severity level. Entries without `dt` always pass because they are dropped downstream."""
    dt = entry["dt"]
    aqi = get_field(entry["main"], "aqi")
    value_checks = [
        json_values.is_null_or_integer(dt)
        & is_valid_epoch(try_cast_variant(dt, "BIGINT")),
        json_values.is_null_or_integer(aqi)
        & try_cast_variant(aqi, "BIGINT").eqNullSafe(try_cast_variant(aqi, "INT")),
        *(
            json_values.is_null_or_number(get_field(entry["components"], name))
            for name in schemas.POLLUTANTS
        ),
    ]
    return (
        when(entry.isNull(), _BAD_SHAPE)
        .when(dt.isNull() | is_variant_null(dt), _FINE)
        .when(
            ~(
                _is_null_or_object(entry["main"])
                & _is_null_or_object(entry["components"])
            ),
            _BAD_SHAPE,
        )
        .when(reduce(and_, value_checks), _FINE)
        .otherwise(_BAD_VALUE)
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Assign each raw file a `status`, and parse the accepted ones into `list` and `_meta`.

    The status is the first that applies: ignored (not a document path), unreadable, not_json, not_object, bad_shape
    (another type or an explicit null where an object or the list is expected), bad_value (wrong type or out of range)
    or accepted. Missing and unknown keys never cause a rejection. Only rejected files keep their `content`.
    """
    with_text = files.withColumn(
        "text", when(is_document_path(col("path")), col("content"))
    )
    json = col("json")
    parsed = json_values.with_parsed_json(
        with_text, "text", "json", parsed_text="text"
    ).withColumns(
        {
            "meta": get_field(json, "_meta"),
            "entries": try_cast_variant(
                json,
                "ARRAY<STRUCT<dt VARIANT, main VARIANT, components VARIANT>>",
                "$.list",
            ),
        }
    )
    list_severity = when(
        col("entries").isNull() & get_field(json, "list").isNotNull(), _BAD_SHAPE
    ).otherwise(array_max(transform("entries", _validate_entry)))
    status = (
        when(~is_document_path(col("path")), IGNORED)
        .when(col("content").isNull(), "unreadable")
        .when(json.isNull(), "not_json")
        .when(~is_object(json), "not_object")
        .otherwise(
            lit([ACCEPTED, "bad_value", "bad_shape"])[
                greatest(_validate_meta(col("meta")), list_severity)
            ]
        )
    )
    is_accepted = col("status") == ACCEPTED
    return parsed.withColumn("status", status).select(
        "path",
        "modified_at",
        "status",
        when(~col("status").isin(ACCEPTED, IGNORED), col("content")).alias("content"),
        when(is_accepted, try_cast_variant(json, schemas.ENTRIES_TYPE, "$.list")).alias(
            "list"
        ),
        # Strings extracted from a variant are decoded in the JVM's default charset, which would corrupt accented names.
        when(
            is_accepted, from_json("text", f"_meta {schemas.META_TYPE}")["_meta"]
        ).alias("_meta"),
    )


def get_accepted_documents(validated: DataFrame) -> DataFrame:
    return validated.filter(col("status") == ACCEPTED).select(
        "path", "modified_at", "list", "_meta"
    )


def rejected_files(validated: DataFrame) -> DataFrame:
    rejected = validated.filter(~col("status").isin(ACCEPTED, IGNORED))
    return rejected.select(
        "path", "modified_at", col("status").alias("reason"), "content"
    )


def get_file_statuses(validated: DataFrame) -> DataFrame:
    """Return each file's status and the number of readings it contributes."""
    reading_count = array_size(F.filter("list", lambda entry: entry["dt"].isNotNull()))
    return validated.select(
        "path", "status", coalesce(reading_count, lit(0)).alias("readings")
    )
