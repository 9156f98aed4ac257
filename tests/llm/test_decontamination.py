import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql import Row

from airloom.llm import cgk, queries
from airloom.llm.corpus import read_corpus_table
from airloom.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import collect_by_id, make_corpus, edit_distance, random_words
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        edited[position : position + 1] = rng.choice(
            [[], ["changed"], ["added", edited[position]]]
        )
    return edited


@settings(database=None, deadline=None)
@given(
    some.text("abc", min_size=1, max_size=7), some.text("abc", min_size=1, max_size=12)
)
def test_closest_substring_has_minimum_edit_distance(pattern, text):
    edits, start, end = cgk.find_closest_substring(pattern, text)
    substrings = [text[a:b] for b in range(len(text) + 1) for a in range(b)]
    assert (
        edits
        == edit_distance(pattern, text[start:end])
        == min(edit_distance(pattern, substring) for substring in substrings)
    )


def test_cgk_embeddings_realign_after_insertion():
    symbols = np.random.default_rng(0).integers(1, 2**64, 61, np.uint64)
    embeddings = cgk.embed(np.stack([symbols[1:], symbols[:-1]]), range(200))
    assert (embeddings[..., 0] == embeddings[..., 1]).mean() > 0.6


def test_search_meets_recall_target_at_max_edits():
    rng = random.Random(0)
    tolerance = MatchTolerance()
    items = [
        random_words(seed, length)
        for seed, length in enumerate([5, 9, 15, 30, 45, 60, 64, 65, 150, 400])
    ]
    index = BenchmarkIndex(
        [Row(item_id=n, text=" ".join(item)) for n, item in enumerate(items)], tolerance
    )
    expected_ids = [n for n in range(len(items)) for _ in range(40)]
    variants = [
        apply_random_edits(items[n], tolerance.edits(len(items[n])), rng)
        for n in expected_ids
    ]
    texts = [
        " ".join(
            [
                *random_words(99, rng.randrange(3)),
                *variant,
                *random_words(98, rng.randrange(3)),
            ]
        )
        for variant in variants
    ]

    results = index.search(texts)
    assert sum(map(bool, results)) >= 0.98 * len(texts)
    for n, text, leaks in zip(expected_ids, texts, results):
        for item_id, edits, start, end in leaks:
            assert item_id == n and edits == edit_distance(
                items[n], text[start:end].split()
            )


@pytest.mark.parametrize("block_characters", [10**6, 120])
def test_edit_limit_is_exact_regardless_of_block_size(spark, block_characters):
    first_item = random_words(1, 20)
    second_item = random_words(2, 20)
    question = " ".join(first_item)
    items = [
        (1, question),
        (None, " ".join(second_item)),
        (1, question),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]

    def replace_words(count):
        return " ".join(
            "other" if position in range(1, 3 * count, 3) else word
            for position, word in enumerate(first_item)
        )

    uppercased = ",\n".join(first_item).upper()
    texts = [
        f"😀 {uppercased}!",
        replace_words(4),
        replace_words(5),
        " ".join(first_item[:10]),
        " ".join(first_item[10:]),
        None,
        "too short",
    ]
    texts.append(" ".join(second_item + first_item + first_item))
    documents_df = make_corpus(spark, texts)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = collect_by_id(
        find_leaks(documents_df, benchmark_df, block_characters=block_characters),
        "leaks",
    )
    prefix_length = len(" ".join(second_item))
    assert {doc_id: matches for doc_id, matches in leaks.items() if matches} == {
        0: [(1, 0, 2, 2 + len(uppercased))],
        1: [(1, 4, 0, len(texts[1]))],
        6: [(5, 0, 0, len(texts[6]))],
        7: [
            (None, 0, 0, prefix_length),
            (1, 0, prefix_length + 1, prefix_length + 1 + len(question)),
        ],
    }


def test_short_items_require_exact_word_match(spark):
    items = [
        (1, "zorp"),
        (2, "blin tak"),
        (3, "mub fel dor wex"),
        (4, "Blin, tak!"),
        (5, "?!"),
    ]
    texts = [
        "😀 ZORP zorp",
        "zorps tak blin",
        "tak mub fel other wex",
        "a mub fel,\ndor wex",
        "blin tak",
        None,
    ]
    documents_df = make_corpus(spark, texts).coalesce(1)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = collect_by_id(find_leaks(documents_df, benchmark_df), "leaks")
    assert leaks == {
        0: [(1, 0, 2, 6)],
        1: [],
        2: [],
        3: [(3, 0, 2, 18)],
        4: [(2, 0, 0, 8), (4, 0, 0, 8)],
        5: [],
    }
    assert set(
        collect_by_id(drop_contaminated(documents_df, benchmark_df), "text")
    ) == {1, 2, 5}


def test_leak_at_end_of_long_text_drops_only_contaminated_rows(spark):
    item = " ".join(random_words(1, 30))
    texts = [
        (1, " ".join(random_words(2, 2_000) * 100 + [item])),
        (1, "same id"),
        (None, item),
        (None, "no id"),
    ]
    clean_df = drop_contaminated(
        make_corpus(spark, texts), spark.createDataFrame([(0, item)], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(clean_df) == [(1, "same id"), (None, "no id")]


def test_empty_benchmark_matches_nothing(spark):
    assert collect_sorted_rows(
        find_leaks(
            make_corpus(spark, ["any text at all"]),
            spark.createDataFrame([], ITEMS_SCHEMA),
        )
    ) == [(0, [])]


def test_query_flags_all_verbatim_leaks_with_at_most_one_extra_match(spark, tables):
    items = [
        row.text for row in read_corpus_table(spark, tables, "benchmark").collect()
    ]
    texts = collect_by_id(read_corpus_table(spark, tables, "documents"), "text")
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = set(
        collect_by_id(
            queries.benchmark_leaks(spark, tables).filter("contaminated"), "leaks"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 1
    )
