"""Classify API responses and convert the successful ones into raw documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, struct, when

from airloom.functions.instants import format_iso
from airloom.functions.json_values import (
    append_field,
    is_object,
    try_cast_variant,
    with_parsed_json,
)
from airloom.functions.names import current_file_name, document_path
from airloom.operators.dedup import keep_last

META_COLUMNS = ("ville", "pays", "lat", "lon")


def count_entries(document: Column) -> Column:
    """Return the length of a parsed document's `list` array, or 0 if it has no such array."""
    return coalesce(
        array_size(try_cast_variant(document, "ARRAY<STRUCT<>>", "$.list")), lit(0)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add an `ok` flag to each response, with the `cause` for failures and the number of `entries` for successes."""
    cause = (
        when(col("http_status").isNull(), "network")
        .when(col("http_status") >= 400, "http")
        .when(~is_object(col("parsed")), "body")
        .when(col("ville").isNull(), "no_name")
    )
    is_ok = col("cause").isNull()
    classified = with_parsed_json(responses, "body", "parsed").withColumn(
        "cause", cause
    )
    return classified.withColumns(
        {"ok": is_ok, "entries": when(is_ok, count_entries(col("parsed")))}
    ).drop("parsed")


def _label(
    outcomes: DataFrame, file_name: Column, meta_cols: Sequence[str]
) -> DataFrame:
    document_cols = {
        "path": document_path("ville", file_name),
        "content": append_field("body", "_meta", struct(*meta_cols)),
    }
    return outcomes.withColumns(
        {column: when(col("ok"), value) for column, value in document_cols.items()}
    ).drop("body")


def build_current_documents(outcomes: DataFrame) -> DataFrame:
    """Add `path` and `content` to each successful poll. The content is the body plus catalog metadata and the response timestamp."""
    timestamped = outcomes.withColumn(
        "collected_at", when(col("ok"), format_iso("answered_at"))
    )
    return _label(
        timestamped,
        current_file_name("ville", "answered_at"),
        [*META_COLUMNS, "collected_at"],
    )


def build_history_documents(outcomes: DataFrame) -> DataFrame:
    """Add `path` and `content` to each successful city-day request. The content is the body plus catalog metadata."""
    return _label(outcomes, col("source_name"), META_COLUMNS)


def documents(outcomes: DataFrame) -> DataFrame:
    """Return the raw files built from successful outcomes, deduplicated by path to keep the last catalog row."""
    files = outcomes.filter("ok").select(
        "path", col("answered_at").alias("modified_at"), "content", "entry_no"
    )
    return keep_last(files, ["path"], ["entry_no"]).drop("entry_no")


def with_landed_flag(outcomes: DataFrame) -> DataFrame:
    """Add `landed`: whether the outcome's document is the one that `documents` keeps for its path."""
    last_per_path = (
        outcomes.filter("ok")
        .groupBy("path")
        .agg(F.max("entry_no").alias("entry_no"), lit(True).alias("landed"))
    )
    return outcomes.join(last_per_path, ["path", "entry_no"], "left").fillna(
        {"landed": False}
    )


def get_failed_requests(outcomes: DataFrame) -> DataFrame:
    """Return the failed requests with their request columns intact, so they can be retried as is."""
    return outcomes.filter(~col("ok")).drop(
        "ok", "entries", "body", "path", "content", "collected_at"
    )
