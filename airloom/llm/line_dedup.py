"""Line-level deduplication: remove repeated passages by hashing sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airloom.functions.binding import let
from airloom.llm.corpus import document_key, salted_join_groups, text_or_empty
from airloom.workspace import materialize_as_table

WINDOW_LINES = 3


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return a 128-bit hash (`window`) of each non-blank window and its `place`: the document key and start line."""

    def hash_window(lines: Column) -> Column:
        hash128 = struct(
            xxhash64(lines).alias("high"), xxhash64(lit(1), lines).alias("low")
        )
        return when(exists(lines, lambda line: line.rlike(r"\S")), hash128)

    def hash_all_windows(lines: Column) -> Column:
        starts = when(
            size(lines) >= window_lines,
            sequence(lit(1), size(lines) - window_lines + 1),
        )
        return transform(
            starts, lambda start: let(F.slice(lines, start, window_lines), hash_window)
        )

    keyed = documents.select(document_key().alias("key"), "text")
    windows = keyed.select(
        "key", posexplode(let(_split_lines(), hash_all_windows)).alias("line", "window")
    )
    return windows.filter(col("window").isNotNull()).select(
        "window", struct("key", "line").alias("place")
    )


def _find_duplicate_lines(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return the line numbers covered by duplicate windows per document `key`, excluding first occurrences."""
    windows = _hash_line_windows(documents, window_lines)
    groups = windows.groupBy("window").agg(
        F.min("place").alias("first"), count("*").alias("group_size")
    )
    repeated = materialize_as_table(groups.filter(col("group_size") > 1))
    duplicates = salted_join_groups(
        windows, repeated, ["window"], col("place"), "inner"
    ).filter(col("place") != col("first"))
    line_ranges = transform(
        collect_set("place.line"),
        lambda start: sequence(start, start + window_lines - 1),
    )
    line_numbers = sort_array(array_distinct(flatten(line_ranges)))
    return materialize_as_table(
        duplicates.groupBy(col("place.key").alias("key")).agg(
            line_numbers.alias("removed_lines")
        )
    )


def dedup_lines(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and zero-based `removed_lines`.

    Lines are split on line feeds and compared exactly. The first occurrence of a window, ordered by id and then by
    line, is kept. Every line covered by a later occurrence is removed, even within the same document. Texts shorter
    than a window and all-blank windows are ignored. A document with all its lines removed is kept with an empty text.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))

    def drop_duplicate_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_lines),
            lambda i: lines[i],
        )

    keyed = documents.select("doc_id", "text", document_key().alias("key"))
    # The duplicate lines grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return keyed.join(
        _find_duplicate_lines(documents, window_lines).hint("shuffle_hash"),
        "key",
        "left",
    ).select(
        "doc_id",
        array_join(let(_split_lines(), drop_duplicate_lines), "\n").alias("text"),
        size(_split_lines()).alias("n_lines"),
        removed_lines.alias("removed_lines"),
    )
