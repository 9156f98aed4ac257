import random

import pytest

from airloom.llm.line_dedup import dedup_lines
from tests.llm.support import collect_by_id, make_corpus
from tests.support import collect_sorted_rows


def keep_first_occurrences(texts, window_size):
    seen, results = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        results.append(
            "\n".join(
                line
                for index, line in enumerate(lines)
                if index not in duplicate_indices
            )
        )
    return results


@pytest.mark.parametrize("size", [1, 3])
def test_matches_sequential_deduplication_in_id_order(spark, size):
    rng = random.Random(size)
    texts = [
        "\n".join(rng.choices(["a", "b", "ab", "é", "c", "", " "], k=rng.randint(1, 9)))
        for _ in range(150)
    ]
    texts += ["menu\nhome\nabout\n" + str(index) for index in range(400)]
    assert collect_by_id(dedup_lines(make_corpus(spark, texts), size), "text") == dict(
        enumerate(keep_first_occurrences(texts, size))
    )


def test_merges_overlapping_windows_and_preserves_edge_case_rows(spark):
    passage = "a\nb\nc\nd"
    texts = [
        (None, passage),
        (9, f"x\n{passage}\ny\na\nb"),
        (1, passage),
        (1, passage),
        (2, None),
        (3, "ab\n\nc"),
    ]
    assert collect_sorted_rows(dedup_lines(make_corpus(spark, texts))) == [
        (1, passage, 4, []),
        (1, passage, 4, []),
        (2, "", 1, []),
        (3, "ab\n\nc", 3, []),
        (9, "x\ny\na\nb", 8, [1, 2, 3, 4]),
        (None, "", 4, [0, 1, 2, 3]),
    ]


def test_removes_duplicate_lines_within_long_document(spark):
    passage = "\n".join(map(str, range(60_000)))
    assert collect_by_id(
        dedup_lines(make_corpus(spark, [f"{passage}\n{passage}"])), "text"
    ) == {0: passage}
