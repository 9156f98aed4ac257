"""Load a byte-level BPE vocabulary and encode individual words as token ids."""

import heapq
import json
import re
import string
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from airloom.operators.joins import BROADCAST_IDS

# Byte-level vocabularies map these bytes to the same code point. All other bytes map to code points from 256 up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER_BYTES = [value for value in range(256) if value not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(n): byte for n, byte in enumerate(_OTHER_BYTES, 256)
}
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _crosses_word_boundary(added: dict) -> bool:
    is_context_sensitive = any(
        added.get(flag) for flag in ("lstrip", "rstrip", "single_word")
    )
    return (
        is_context_sensitive
        or added["content"][:1].isalpha()
        or any(map(str.isspace, added["content"]))
    )


class Vocabulary:
    """A BPE vocabulary loaded from a `tokenizers` JSON file. Executors do not need access to the file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        is_byte_level = (model["type"], pre_tokenizer.get("type")) == (
            "BPE",
            "ByteLevel",
        ) and pre_tokenizer.get("use_regex", True)
        has_unsupported_options = (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, _MODEL_OPTIONS))
        )
        if (
            not is_byte_level
            or has_unsupported_options
            or any(map(_crosses_word_boundary, added_tokens))
        ):
            raise ValueError(
                f"{path} is no byte-level tokenizer that encodes each word on its own"
            )
        if len(model["vocab"]) > BROADCAST_IDS:
            raise ValueError(f"{path} has more than {BROADCAST_IDS} pieces")

        self._ids = ids = model["vocab"] | {
            token["content"]: token["id"] for token in added_tokens
        }
        self.largest_id = max(ids.values())
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged = [ids[left + right] for left, right in merges]
        self._byte_ids = {byte: ids[char] for char, byte in _CHAR_TO_BYTE.items()}
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        # Digits and punctuation marks that can start a word without splitting a special token.
        special_suffix_chars = "".join(token[1:] for token in special_tokens)
        self.marks = bytes(
            ord(char)
            for char in string.digits + string.punctuation
            if char not in special_suffix_chars
        )

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply BPE merges in rank order, leftmost first. A heap keeps this fast for very long words."""
        get_rank = self._ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapq.heapify(heap)
        # The trailing None is the sentinel for both ends of the linked list. None also marks ids removed by a merge.
        ids, prev_pos, next_pos = (
            [*ids, None],
            [*range(-1, len(ids))],
            [*range(1, len(ids) + 1)],
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) == rank:
                ids[pos], ids[right], next_pos[pos], prev_pos[next_pos[right]] = (
                    self._merged[rank],
                    None,
                    next_pos[right],
                    pos,
                )
                if (rank := get_rank((ids[prev_pos[pos]], ids[pos]))) is not None:
                    heapq.heappush(heap, (rank, prev_pos[pos]))
                if (rank := get_rank((ids[pos], ids[next_pos[pos]]))) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id is not None]

    def encode_word(self, word: str) -> list[int]:
        """Encode a word as token ids. Anything but a plain Latin word is first split by the tokenizer's own rules."""
        if _LATIN_WORD.fullmatch(word):
            return self._merge([self._byte_ids[byte] for byte in word.encode()])
        ids = []
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                ids.append(self._ids[part])
            else:
                for pre_token, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._merge([self._ids[char] for char in pre_token])
        return ids

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with each token's `id` and its bytes in `piece`."""
        ids = self._ids
        pieces = [
            (
                bytes(map(_CHAR_TO_BYTE.get, text))
                if set(text) <= _CHAR_TO_BYTE.keys()
                else text.encode()
            )
            for text in ids
        ]
        return spark.createDataFrame(
            pa.table({"id": pa.array(ids.values(), pa.int32()), "piece": pieces})
        )
