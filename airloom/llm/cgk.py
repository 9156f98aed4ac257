"""Chakraborty-Goldenberg-Koucký (CGK) embedding of edit distance into Hamming distance, with LSH signatures.

A random walk scans a sequence and emits the current symbol at every step. A random bit, determined by the step and the
symbol, decides whether it advances. Walks over two similar sequences lose alignment at an edit and realign by chance,
so most of their output matches. Symbols are non-zero 64-bit values; 0 is padding.
"""

from collections.abc import Hashable, Sequence

import numpy as np

from airloom.llm.words import mix_bits

SIGNATURES_PER_WALK = 8
SAMPLES_PER_SIGNATURE = 3
_TRIALS = 1_000
_WALKS_PER_ROUND = 8


def _seeded_random_values(stream_id: int, walks: range, count: int) -> np.ndarray:
    """Return `count` deterministic pseudorandom values for each walk."""
    seeds = mix_bits(np.array(walks, np.uint64) * 4 + np.uint64(stream_id))
    return mix_bits(seeds[:, None] + np.arange(count, dtype=np.uint64))


def embed(windows: np.ndarray, walks: range) -> np.ndarray:
    """Return the CGK embeddings of `windows`, indexed by (step, walk, row). A symbol takes two steps on average."""
    num_windows, width = windows.shape
    symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(num_windows) * (width + 1), (len(walks), 1))
    embeddings = np.empty((2 * width, len(walks), num_windows), np.uint64)
    for step, multipliers in enumerate(
        (_seeded_random_values(1, walks, 2 * width) | 1).T
    ):
        embeddings[step] = symbols[positions]
        positions += (embeddings[step] * multipliers[:, None]).view(np.int64) < 0
    return embeddings


def compute_signatures(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute LSH signatures per window by hashing sampled embedding steps; a signature that samples padding is 0."""
    shape = (len(walks), SIGNATURES_PER_WALK, SAMPLES_PER_SIGNATURE)
    steps, weights = (
        _seeded_random_values(stream_id, walks, shape[1] * shape[2]).reshape(shape)
        for stream_id in (2, 3)
    )
    embeddings = embed(windows, walks)
    sampled = embeddings[
        (steps % len(embeddings)).astype(np.intp), np.arange(len(walks))[:, None, None]
    ]
    hashes = (sampled * (weights[..., None] | 1)).sum(axis=2) * sampled.all(axis=2)
    return hashes.reshape(-1, len(windows)).T


def _apply_random_edits(
    sequences: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `num_edits` substitutions, insertions or deletions at distinct positions per row, keeping the width."""
    num_sequences, width = sequences.shape
    replace, insert, delete = 1, 2, 3
    edit_types = rng.permuted(
        rng.integers(1, 4, sequences.shape) * (np.arange(width) < num_edits), axis=1
    )
    slots = rng.integers(1, 2**64, (num_sequences, 3 * width), np.uint64)
    keep_mask = np.ones(slots.shape, bool)
    slots[:, 1 : 2 * width : 2] = sequences + (edit_types == replace)
    keep_mask[:, 0 : 2 * width : 2], keep_mask[:, 1 : 2 * width : 2] = (
        edit_types == insert,
        edit_types != delete,
    )
    return np.take_along_axis(
        slots, np.argsort(~keep_mask, axis=1, kind="stable")[:, :width], axis=1
    )


def estimate_num_walks(width: int, num_edits: int, recall: float) -> int:
    """Estimate by simulation how many walks are needed to reach `recall` on copies with `num_edits` random edits."""
    rng = np.random.default_rng(width)
    originals = rng.integers(1, 2**64, (_TRIALS, width), np.uint64)
    edited = _apply_random_edits(originals, num_edits, rng)
    num_walks = 0
    while len(originals) > (1 - recall) * _TRIALS:
        next_walks = range(num_walks, num_walks + _WALKS_PER_ROUND)
        original_sigs, edited_sigs = np.split(
            compute_signatures(np.vstack([originals, edited]), next_walks), 2
        )
        missed = ~((original_sigs == edited_sigs) & (original_sigs != 0)).any(axis=1)
        originals = originals[missed]
        edited = edited[missed]
        num_walks = next_walks.stop
    return num_walks


def _substring_edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> list[int]:
    """Return the pattern's minimum edit distance to a substring ending at each position (Myers' bit-vector method)."""
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distances = [len(pattern)]
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        )
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return distances[1:]


def find_closest_substring(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return the exact edit distance, start and end of the substring of `text` closest to `pattern`.

    Ties are broken by earliest end, then by shortest length.
    """
    distances = _substring_edit_distances(pattern, text)
    min_distance = min(distances)
    end = distances.index(min_distance) + 1
    return (
        min_distance,
        end
        - 1
        - _substring_edit_distances(pattern[::-1], text[:end][::-1]).index(
            min_distance
        ),
        end,
    )
