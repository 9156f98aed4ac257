"""Cutting texts at places where a byte-level tokenizer is sure to cut too, so that each word encodes on its own.

Leaving out a cut is always safe, because the tokenizer's own rules are applied to each distinct word afterwards.
"""

from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airloom.llm.varints import lengths_to_offsets

_ASCII_SPACES = b" \t\n\v\f\r"
_SPACE, _OTHER, _LETTER = range(3)


def _character_class(character: str) -> int:
    """Classify a character as whitespace if Unicode 3.2 or the current version does, and a letter only if both do."""
    legacy_category = ucd_3_2_0.category(character)[0]
    if (
        character.isspace()
        or legacy_category == "Z"
        or character == "\N{MONGOLIAN VOWEL SEPARATOR}"
    ):
        return _SPACE
    return _LETTER if character.isalpha() and legacy_category == "L" else _OTHER


_CHARACTER_CLASSES = np.array(
    [_character_class(chr(code)) for code in range(2**16)], np.uint8
)


def _character_classes_before(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the class of the UTF-8 character ending at each offset. Four-byte characters are classed as _OTHER."""
    code_points = data.take(offsets - 1, mode="clip").astype(np.uint16)
    multibyte = np.flatnonzero(code_points > 127)
    last, second_last, third_last = (
        data.take(offsets[multibyte] - i, mode="clip").astype(np.uint16)
        for i in (1, 2, 3)
    )
    low_bits = (second_last & 63) << 6 | last & 63
    code_points[multibyte] = np.select(
        [second_last >= 0xC0, third_last >= 0xE0],
        [low_bits, (third_last & 15) << 12 | low_bits],
        0,
    )
    return _CHARACTER_CLASSES[code_points]


def split_words(texts: pa.Array, punctuation: bytes) -> pa.ListArray:
    """Split each text into words that concatenate back to the original. Texts must be non-null, valid UTF-8.

    Splits occur before a whitespace run that starts with ASCII whitespace, and between a letter and a following ASCII
    `punctuation` character.
    """
    text_offsets = lengths_to_offsets(pc.binary_length(texts))
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    # For each byte that can start a word, the minimum class required of the preceding character.
    min_prev_class = np.zeros(256, np.uint8)
    min_prev_class[list(_ASCII_SPACES)], min_prev_class[list(punctuation)] = (
        _OTHER,
        _LETTER,
    )
    candidates = np.flatnonzero(min_prev_class[data] > 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _character_classes_before(data, candidates) >= min_prev_class[data[candidates]]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)
