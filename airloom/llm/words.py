"""Executor-side text processing: size-bounded batching and word tokenization into flat NumPy arrays."""

import pickle
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airloom.llm.corpus import text_or_empty

BYTES_PER_SLICE = 2**19
# Odd multipliers with well-mixed bits, for hashing modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xD6E8FEB86659FD93
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling less than `target_size` when its last item is excluded."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts[i]` and have length `counts[i]`."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and each would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to call `release_memory` after its last batch."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package installed."""

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


def map_text_batches(
    batch_fn: Callable[[list[str]], Iterable], result_type: str
) -> Column:
    """Apply `batch_fn` to batches of the `text` column in an Arrow UDF. It must return one result per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @releasing_memory
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_by_size(pc.binary_length(texts).to_numpy(), BYTES_PER_SLICE)
            yield pa.array(
                [
                    result
                    for chunk in chunks
                    for result in batch_fn(texts[chunk].to_pylist())
                ],
                arrow_type,
            )

    return arrow_udf(apply, spark_type)(make_valid_utf8(text_or_empty()))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a 64-bit hash finalizer so that each input bit affects all output bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * np.uint64(_MIXER)
    return values ^ (values >> 32)


def _character_class(character: str) -> int:
    if character.isalnum():
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    return _LETTER if unicodedata.category(character).startswith("M") else _SEPARATOR


class TokenizedTexts:
    """A batch of texts split into case-insensitive words: runs of letters, marks and digits, or single ideographs.

    Texts are concatenated with a newline around each. `starts`, `ends` and `text_starts` are code point offsets into
    the result. Text i spans word indices `firsts[i]:firsts[i + 1]`, and `owners` maps each word to its text index.
    """

    def __init__(self, texts: Sequence[str]):
        self._codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._codes))
        char_classes = self.per_character(_character_class, np.uint8)
        is_boundary = (char_classes[:-1] != _LETTER) | (char_classes[1:] != _LETTER)
        self.starts = np.flatnonzero(is_boundary & (char_classes[1:] != _SEPARATOR)) + 1
        self.ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _SEPARATOR)) + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

        # Prefix sums of code * base**position give any substring's hash with one subtraction and one multiplication.
        self._folded = self.per_character(
            lambda character: ord(character.lower()[0]), np.uint32
        )
        powers = np.cumprod(np.full(len(self._codes), _BASE, np.uint64))
        self._to_origin = powers[::-1][self.starts] * np.uint64(
            pow(_BASE, -len(powers), 2**64)
        )
        self._sums = np.cumsum(
            np.multiply(powers, self._folded, out=powers), out=powers
        )

    def per_character(self, char_fn: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `char_fn` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [char_fn(chr(code)) for code in self._alphabet]
        return lookup[self._codes]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_length` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return mix_bits(
            (self._sums[ends - 1] - self._sums[self.starts - 1]) * self._to_origin
        )

    def spellings(self, start: int, stop: int) -> list[bytes]:
        """Return the lowercased words in `start:stop` as bytes, for exact comparison."""
        return [
            self._folded[a:b].tobytes()
            for a, b in zip(self.starts[start:stop], self.ends[start:stop])
        ]

    def offsets(self, start: int, stop: int) -> tuple[int, int]:
        """Return the zero-based, end-exclusive code point offsets of a word span within its source text."""
        text_start = self.text_starts[self.owners[start]]
        return int(self.starts[start] - text_start), int(
            self.ends[stop - 1] - text_start
        )
