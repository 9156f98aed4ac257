"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

Item-sized windows of each text are embedded with CGK random walks and hashed by sampling the embedding. A window that
shares a signature with an item is a candidate, which is then verified by exact edit distance. Windows with too few
benchmark bigrams to be within the distance threshold are pruned before embedding, with no loss of recall. Items too
short to allow edits skip the embedding and are matched exactly.

The benchmark is indexed in blocks of bounded size, each broadcast for one pass over the texts. No text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
)

from airloom.llm import cgk
from airloom.llm.corpus import document_key, text_or_empty, exclude_documents
from airloom.llm.words import (
    TokenizedTexts,
    broadcast_with_code,
    map_text_batches,
    concat_ranges,
    mix_bits,
)
from airloom.workspace import materialize_as_table

# Longer items are indexed in equal chunks; any match has at least one chunk within the same edit ratio.
MAX_WINDOW = 64
BLOCK_CHARACTERS = 2_000_000
LEAK_SCHEMA = "struct<item_id long, edits int, start int, end int>"
_WINDOWS_PER_BATCH = 256


class MatchTolerance(NamedTuple):
    """Fuzzy matching thresholds and target recall.

    Up to `edit_share` of an item's words may be replaced, inserted or deleted. Items shorter than `min_words` must match
    exactly, since edited versions would occur in any text by chance. `recall` is the detection rate at the maximum edit
    distance; it is higher with fewer edits, and exact matches are always found.
    """

    edit_share: float = 0.2
    min_words: int = 5
    recall: float = 0.99

    def edits(self, num_words: int) -> int:
        return math.floor(num_words * self.edit_share + 1e-9)


def _window_signatures(
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    width: int,
    num_walks: int,
) -> Iterator:
    """Yield batches of (signatures, window starts). Words from `stops` onward belong to another text and are masked."""
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(offset, offset + _WINDOWS_PER_BATCH)
        positions = starts[batch, None] + np.arange(width)
        windows = (hashes.take(positions, mode="clip") | 1) * (
            positions < stops[batch, None]
        )
        signatures = cgk.compute_signatures(windows, range(num_walks))
        yield signatures[signatures != 0], starts[batch][np.nonzero(signatures)[0]]


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words."""
    ngram_hashes = hashes
    for offset in range(1, width):
        ngram_hashes = mix_bits(ngram_hashes[:-1]) + hashes[offset:]
    return ngram_hashes


class BenchmarkIndex:
    """LSH index of benchmark items, storing sorted signatures and their window start positions per window size.

    Short items are indexed separately for exact lookup, keyed by their tokens and with one hash each.
    """

    def __init__(self, items: Sequence[Row], tolerance: MatchTolerance):
        self.ids = [item.item_id for item in items]
        self.tolerance = tolerance
        words = TokenizedTexts([item.text for item in items])
        self.firsts = words.firsts
        self.owners = words.owners
        hashes = words.hashes()
        self.spellings = [
            words.spellings(item_start, item_end)
            for item_start, item_end in pairwise(words.firsts)
        ]
        chunk_starts = defaultdict(list)
        short_starts = defaultdict(list)
        self.short_items = defaultdict(list)
        for item_idx, (item_start, item_end) in enumerate(
            pairwise(words.firsts.tolist())
        ):
            if item_end - item_start >= tolerance.min_words:
                num_chunks = math.ceil((item_end - item_start) / MAX_WINDOW)
                for start, end in pairwise(
                    item_start + (item_end - item_start) * i // num_chunks
                    for i in range(num_chunks + 1)
                ):
                    chunk_starts[end - start].append(start)
            elif item_end > item_start:
                short_starts[item_end - item_start].append(item_start)
                self.short_items[tuple(self.spellings[item_idx])].append(item_idx)
        self.short_hashes = {
            width: _window_hashes(hashes, width)[starts]
            for width, starts in short_starts.items()
        }

        # Bit w - 1 of a slot is set if a bigram that hashes to it occurs in a window of w words.
        self.pair_widths = np.zeros(4 << len(hashes).bit_length(), np.uint64)
        self.tables, pair_slots = {}, self._pair_slots(hashes)
        for width, starts in chunk_starts.items():
            starts, num_walks = np.array(starts), cgk.estimate_num_walks(
                width, tolerance.edits(width), tolerance.recall
            )
            self.pair_widths[
                pair_slots[starts[:, None] + np.arange(width - 1)]
            ] |= np.uint64(1 << width - 1)
            signature_batches = _window_signatures(
                hashes, starts, starts + width, width, num_walks
            )
            signatures, indexed_starts = map(np.concatenate, zip(*signature_batches))
            order = np.argsort(signatures)
            self.tables[width] = (
                num_walks,
                signatures[order],
                indexed_starts[order].astype(np.int32),
            )

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes[:-1] >> 32) + hashes[1:]).view(np.int64) & (
            len(self.pair_widths) - 1
        )

    def _feasible_starts(self, bigram_positions: np.ndarray, width: int) -> np.ndarray:
        """Return start positions followed by enough benchmark bigrams to match; each edit breaks at most two."""
        max_edits = self.tolerance.edits(width)
        min_bigrams = max(1, width - 1 - 2 * max_edits)
        earliest = bigram_positions[min_bigrams - 1 :] - (width + max_edits - 2)
        latest = bigram_positions[: len(earliest)]
        earliest = np.maximum(earliest, np.append(0, latest + 1)[:-1])
        return concat_ranges(earliest, np.maximum(latest - earliest + 1, 0))

    def _candidates(self, words: TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair that shares a signature to the word positions where the item roughly starts."""
        hashes = words.hashes()
        candidates = defaultdict(set)
        width_masks = self.pair_widths[self._pair_slots(hashes)]
        bigram_positions = np.flatnonzero(width_masks)
        width_masks = width_masks[bigram_positions]
        for width, (num_walks, table, indexed_starts) in self.tables.items():
            starts = self._feasible_starts(
                bigram_positions[width_masks & np.uint64(1 << width - 1) != 0], width
            )
            for signatures, window_starts in _window_signatures(
                hashes, starts, words.firsts[words.owners[starts] + 1], width, num_walks
            ):
                bucket_starts = np.searchsorted(table, signatures)
                is_hit = table.take(bucket_starts, mode="clip") == signatures
                counts = (
                    np.searchsorted(table, signatures[is_hit], side="right")
                    - bucket_starts[is_hit]
                )
                collisions = zip(
                    np.repeat(window_starts[is_hit], counts).tolist(),
                    indexed_starts[
                        concat_ranges(bucket_starts[is_hit], counts)
                    ].tolist(),
                )
                for start, indexed_start in set(collisions):
                    item_idx = self.owners[indexed_start]
                    candidates[words.owners[start], item_idx].add(
                        start - (indexed_start - self.firsts[item_idx])
                    )
        return candidates

    def _verify(
        self,
        words: TokenizedTexts,
        text_idx: int,
        item_idx: int,
        candidate_starts: set[int],
    ) -> tuple[int, int, int]:
        """Return the edit distance and offsets of the item's best match near `candidate_starts`."""
        pattern, matches = self.spellings[item_idx], []
        margin = MAX_WINDOW + 2 * self.tolerance.edits(len(pattern))
        sorted_starts = np.array(sorted(candidate_starts))
        for cluster in np.split(
            sorted_starts,
            np.flatnonzero(np.diff(sorted_starts) > len(pattern) + margin) + 1,
        ):
            low = max(cluster[0] - margin, words.firsts[text_idx])
            high = min(cluster[-1] + len(pattern) + margin, words.firsts[text_idx + 1])
            distance, start, end = cgk.find_closest_substring(
                pattern, words.spellings(low, high)
            )
            matches.append((distance, *words.offsets(low + start, low + end)))
        return min(matches)

    def _short_copies(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each matching (text, short item) pair to the offsets of its first exact match."""
        if not self.short_hashes:
            return {}
        hashes, matches = words.hashes(), {}
        for width, item_hashes in self.short_hashes.items():
            starts = np.flatnonzero(np.isin(_window_hashes(hashes, width), item_hashes))
            for start in starts[
                words.owners[starts] == words.owners[starts + width - 1]
            ].tolist():
                for item_idx in self.short_items.get(
                    tuple(words.spellings(start, start + width)), ()
                ):
                    matches.setdefault(
                        (words.owners[start], item_idx),
                        words.offsets(start, start + width),
                    )
        return matches

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the (item_id, edits, start, end) leaks found in each text."""
        words = TokenizedTexts(texts)
        leaks = [[] for _ in texts]
        for (text_idx, item_idx), candidate_starts in self._candidates(words).items():
            distance, start, end = self._verify(
                words, text_idx, item_idx, candidate_starts
            )
            if distance <= self.tolerance.edits(len(self.spellings[item_idx])):
                leaks[text_idx].append((self.ids[item_idx], distance, start, end))
        for (text_idx, item_idx), offsets in self._short_copies(words).items():
            leaks[text_idx].append((self.ids[item_idx], 0, *offsets))
        return leaks


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_characters: int
) -> Iterator[list[Row]]:
    """Yield one or more deduplicated blocks of items, each within `max_characters`; a longer item gets its own."""
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    block, block_size = {}, 0
    for item in items.toLocalIterator():
        if block and block_size + len(item.text) > max_characters:
            yield list(block)
            block, block_size = {}, 0
        if item not in block:
            block[item], block_size = None, block_size + len(item.text) + 1
    yield list(block)


def _search_benchmark_blocks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_characters: int,
) -> DataFrame:
    if not (
        0 <= tolerance.edit_share <= 0.3
        and tolerance.min_words >= 2
        and 0 < tolerance.recall < 1
    ):
        raise ValueError(
            "the edit share must be 0 to 0.3, items at least 2 words long, and the recall between 0 and 1"
        )

    def search_block(block: list[Row]) -> DataFrame:
        broadcast_index = broadcast_with_code(
            documents.sparkSession, BenchmarkIndex(block, tolerance)
        )
        matches = map_text_batches(
            lambda texts: broadcast_index.value.search(texts), f"array<{LEAK_SCHEMA}>"
        )
        keyed_documents = documents.select(
            "doc_id", document_key().alias("key"), "text"
        )
        leaks = materialize_as_table(
            keyed_documents.select("doc_id", "key", inline(matches))
        )
        broadcast_index.destroy()
        return leaks

    return reduce(
        DataFrame.unionByName,
        map(search_block, _iter_benchmark_blocks(benchmark, block_characters)),
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return each row's `doc_id` and `leaks` (item_id, edits, start, end) against a benchmark of (`item_id`, `text`).

    Matching is word-level and ignores case, whitespace and punctuation. Each matched item is listed once with its
    closest match, the earliest on ties. Offsets are in code points, end exclusive. Duplicate items count once and null
    item ids are preserved. Items with no words (e.g. empty or null text) and an empty benchmark match nothing.
    """
    leaks = _search_benchmark_blocks(documents, benchmark, tolerance, block_characters)
    sorted_leaks = sort_array(collect_set(struct("item_id", "edits", "start", "end")))
    rows = documents.select("doc_id", document_key().alias("key"))
    rows = rows.join(
        leaks.groupBy("key").agg(sorted_leaks.alias("leaks")), "key", "left"
    )
    return rows.select(
        "doc_id",
        coalesce("leaks", array().cast(f"array<{LEAK_SCHEMA}>")).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the documents in which `find_leaks` detects a benchmark item."""
    return exclude_documents(
        documents,
        _search_benchmark_blocks(documents, benchmark, tolerance, block_characters),
    )
