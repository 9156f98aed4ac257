"""Licence detection by the Dice coefficient of word bigrams against templates. Uses only built-in Spark functions.

A notice is a small part of its document and can have any layout, so each text is split into segments at sentence and
line ends. Every run of consecutive segments is a candidate passage, including paragraphs and the whole text.
To reach a coefficient t, the shorter of two passages needs t / (2 - t) of the bigrams of the longer. That bound prunes
both the candidate passages and the templates each is compared with. Only matches are shuffled.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airloom.functions.binding import let
from airloom.llm.corpus import document_key, text_or_empty
from airloom.llm.license_templates import TEMPLATES, Template

MIN_DICE = 0.85
# Limits the size of the broadcast template table.
MAX_TEMPLATE_CHARACTERS = 1_000_000
LICENSES_SCHEMA = "array<struct<license string, dice double>>"
# Matches the end of a line or sentence.
SEGMENT_END_PATTERN = r"\n|[.!?]\s"
# Prevents floating-point rounding from tightening a bound.
_EPSILON = 1e-9


def _folded(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _extract_words(passage: Column) -> Column:
    return regexp_extract_all(passage, lit(r"[\p{L}\p{N}]+"), 0)


def _hash_bigrams(words: Column) -> Column:
    num_bigrams = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: xxhash64(a, b),
    )


def _number_occurrences(bigrams: Column) -> Column:
    """Hash each bigram with its occurrence number, so that set intersection acts as multiset intersection."""
    return transform(
        bigrams,
        lambda x, i: xxhash64(x, i - F.size(array_remove(F.slice(bigrams, 1, i), x))),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if sum(len(text or "") + 1 for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    rows = [
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    # Use a literal, since a DataFrame created from a list would be read through Python workers.
    literal = from_json(
        lit(json.dumps(rows)),
        "array<struct<template int, license string, text string>>",
    )
    table = spark.range(1, numPartitions=1).select(inline(literal))
    table = table.select(
        "template",
        "license",
        let(_extract_words(_folded(text_or_empty())), _hash_bigrams).alias("wording"),
    )
    return table.filter(F.size("wording") > 0)


def _find_bigram_hits(
    segments: Column, bigrams: Column, vocabulary: list[int]
) -> Column:
    """For each bigram found in `vocabulary`, return the `first` and `last` word index of the segments it spans."""
    words_before = flatten(
        transform(segments, lambda words: sequence(lit(0), F.size(words) - 1))
    )
    words_after = flatten(
        transform(segments, lambda words: sequence(F.size(words) - 1, lit(0)))
    )
    hit_positions = array_compact(
        transform(bigrams, lambda bigram, i: when(bigram.isin(vocabulary), i))
    )

    def expand_to_segments(pos: Column, margins: Column) -> Column:
        return struct(
            (pos - margins[0][pos]).alias("first"),
            (pos + 1 + margins[1][pos + 1]).alias("last"),
        )

    return let(
        array(words_before, words_after),
        lambda margins: transform(
            hit_positions, lambda pos: expand_to_segments(pos, margins)
        ),
    )


def _candidate_passage_sizes(
    hits: Column, hit_idx: Column, max_size: int, min_overlap_ratio: float
) -> Column:
    """Return the sizes of passages starting at hit `hit_idx` whose bigram hit rate is at least `min_overlap_ratio`."""
    start = hits[hit_idx]["first"]

    def size_if_candidate(end_hit: Column, num_prior_hits: Column) -> Column:
        size = end_hit["last"] - start
        return when(
            (size <= max_size) & (num_prior_hits + 1 >= min_overlap_ratio * size), size
        )

    def count_if_feasible(count: int) -> Column:
        """Return `count` if a passage with over `count` / 2 and up to `count` hits could be short enough, else null."""
        return when(
            get(hits, hit_idx + count // 2)["last"] - start
            <= count / min_overlap_ratio,
            count,
        )

    max_hits = coalesce(
        *(count_if_feasible(2**power) for power in range(max_size.bit_length(), -1, -1))
    )
    return array_distinct(
        array_compact(
            transform(F.slice(hits, hit_idx + 1, max_hits), size_if_candidate)
        )
    )


def _find_candidate_passages(
    documents: DataFrame, template_bigrams: list[list[int]], min_overlap_ratio: float
) -> DataFrame:
    """Return the `first` word index, `size` and `bigrams` of each passage that passes the length and overlap filters.

    Overlap is measured against all templates combined. A segment with no template bigrams can only lower the Dice
    coefficient, so passages never start or end with one.
    """
    max_size = math.floor(
        max(map(len, template_bigrams), default=0) / min_overlap_ratio
    )
    vocabulary = sorted(
        {bigram for template in template_bigrams for bigram in template}
    )

    def find_passage_starts(bigrams: Column, hits: Column) -> Column:
        def build_passage_start(hit: Column, hit_idx: Column) -> Column:
            def build_if_nonempty(sizes: Column) -> Column:
                passage_bigrams = F.slice(
                    bigrams, hit["first"] + 1, array_max(sizes)
                ).alias("bigrams")
                return when(
                    F.size(sizes) > 0,
                    struct(
                        hit["first"].alias("first"),
                        sizes.alias("sizes"),
                        passage_bigrams,
                    ),
                )

            is_first_in_segment = ~get(hits, hit_idx - 1)["first"].eqNullSafe(
                hit["first"]
            )
            return when(
                is_first_in_segment,
                let(
                    _candidate_passage_sizes(
                        hits, hit_idx, max_size, min_overlap_ratio
                    ),
                    build_if_nonempty,
                ),
            )

        return array_compact(transform(hits, build_passage_start))

    def generate_candidates(segments: Column) -> Column:
        return let(
            let(flatten(segments), _hash_bigrams),
            lambda bigrams: let(
                _find_bigram_hits(segments, bigrams, vocabulary),
                lambda hits: find_passage_starts(bigrams, hits),
            ),
        )

    segments = F.filter(
        transform(split(_folded(text_or_empty()), SEGMENT_END_PATTERN), _extract_words),
        lambda words: F.size(words) > 0,
    )
    keyed_documents = documents.select(document_key().alias("key"), "text")
    passage_starts = keyed_documents.select(
        "key", inline(let(segments, generate_candidates))
    ).withColumn("bigrams", _number_occurrences(col("bigrams")))
    passages = passage_starts.select(
        "key", "first", "bigrams", explode("sizes").alias("size")
    )
    return passages.withColumn("bigrams", F.slice("bigrams", 1, col("size")))


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a selected match for a different licence.

    Selection is greedy non-maximum suppression: in descending `weight` order, each match is selected unless it overlaps
    one already selected.
    """

    def overlaps(a: Column, b: Column) -> Column:
        return (a["first"] <= b["last"]) & (b["first"] <= a["last"])

    def append_if_disjoint(selected: Column, match: Column) -> Column:
        has_overlap = exists(selected, lambda other: overlaps(other, match))
        return when(has_overlap, selected).otherwise(concat(selected, array(match)))

    def has_no_conflict(match: Column, selected: Column) -> Column:
        return ~exists(
            selected,
            lambda other: overlaps(other, match)
            & (other["license"] != match["license"]),
        )

    position_window = Window.partitionBy("key").orderBy("first", "last")
    is_new_cluster = col("first") > F.max("last").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    clustered = matches.withColumn("apart", is_new_cluster).withColumn(
        "cluster", count_if("apart").over(position_window)
    )
    sortable_match = struct(
        -col("weight"),
        -col("dice"),
        struct("license", "dice", "first", "last").alias("match"),
    )
    clusters = clustered.groupBy("key", "cluster").agg(
        sort_array(collect_list(sortable_match))["match"].alias("rivals")
    )
    selected_matches = aggregate("rivals", F.slice("rivals", 1, 1), append_if_disjoint)
    retained_matches = let(
        selected_matches,
        lambda selected: F.filter(
            "rivals", lambda match: has_no_conflict(match, selected)
        ),
    )
    return clusters.select("key", inline(retained_matches))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's `doc_id` and detected `licenses` (license, dice), best match first.

    Matching ignores case, punctuation, whitespace and the "licence"/"license" spelling, and counts repeated bigrams.
    Each passage is assigned the licence of its best template if the score reaches `min_dice`, with ties broken
    alphabetically. When overlapping passages match different licences, the one with the highest count of shared minus
    unshared bigrams wins, so the first clauses of a BSD 3-Clause licence are not also reported as BSD 2-Clause. A text
    with no match, such as one with fewer than two words, gets an empty list.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the coefficient must be above 0 and at most 1")
    min_overlap_ratio = min_dice / (2 - min_dice) - _EPSILON
    template_table = _build_template_table(documents.sparkSession, templates)
    passages = _find_candidate_passages(
        documents, [row.wording for row in template_table.collect()], min_overlap_ratio
    )

    template_size = F.size("wording")
    compatible_sizes = explode(
        sequence(
            ceil(template_size * min_overlap_ratio),
            floor(template_size / min_overlap_ratio),
        )
    ).alias("size")
    pairs = passages.join(
        broadcast(template_table.select("template", compatible_sizes)), "size"
    )
    pairs = pairs.join(
        broadcast(
            template_table.withColumn("wording", _number_occurrences(col("wording")))
        ),
        "template",
    )
    pairs = pairs.withColumn("shared", F.size(array_intersect("bigrams", "wording")))
    matches = pairs.withColumn(
        "dice", 2 * col("shared") / (col("size") + template_size)
    ).filter(col("dice") >= min_dice)

    last_word = col("first") + col("size")
    weight = 2 * col("shared") - col("size")
    best_match = min_by(
        struct("license", "dice", weight.alias("weight")),
        struct(-col("dice"), "license", -weight),
    )
    best_per_passage = matches.groupBy("key", "first", last_word.alias("last")).agg(
        best_match.alias("match")
    )
    retained_matches = _suppress_overlapping_matches(
        best_per_passage.select("key", "first", "last", "match.*")
    )
    license_scores = retained_matches.groupBy("key", "license").agg(
        F.max("dice").alias("dice")
    )
    sortable_match = struct(-col("dice"), struct("license", "dice").alias("match"))
    document_licenses = license_scores.groupBy("key").agg(
        sort_array(collect_list(sortable_match))["match"].alias("licenses")
    )
    rows = documents.select("doc_id", document_key().alias("key")).join(
        document_licenses, "key", "left"
    )
    return rows.select(
        "doc_id", coalesce("licenses", array().cast(LICENSES_SCHEMA)).alias("licenses")
    )
