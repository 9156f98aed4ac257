import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from airloom.llm import bpe, queries, varints
from airloom.llm.corpus import read_corpus_table
from airloom.llm.splitting import split_words
from airloom.llm.vocabulary import Vocabulary
from tests.llm.support import collect_by_id, make_corpus, random_words
from tests.support import collect_sorted_rows

# Includes letters and digits from a newer Unicode version than Java supports.
FRAGMENTS = [
    *"aZé1٣'.<|😀漢\u0301\x00 \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u200b\U00011f04\U00011f50"
]
FRAGMENTS += ["'s", "'ll", "'S", "the", "  ", "\n\n", "...", "2024", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.mark.parametrize("common_words", [0, 300, bpe.MAX_COMMON_WORDS])
def test_encode_matches_reference_for_any_broadcast_size(
    spark, vocabulary, library, common_words
):
    rng = random.Random(common_words)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1_500)]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (1, "same id"),
        (None, "no id"),
        (-1, None),
    ]
    rows.append(
        (-2, " ".join(random_words(0, 20_000) * 12) + " " * 5_000 + "x" * 5_000)
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        bpe.encode(make_corpus(spark, rows), vocabulary, common_words=common_words)
    ) == sorted(expected, key=repr)


def test_split_words_preserves_reference_pre_tokenization(vocabulary, library):
    def pre_tokenize(text):
        return [
            pre_token for pre_token, _ in library.pre_tokenizer.pre_tokenize_str(text)
        ]

    characters = map(
        chr, [*range(0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x110000, 997)]
    )
    texts = ["", *(f"{character}, a{character}  b" for character in characters), ""]
    for text, words in zip(
        texts, split_words(pa.array(texts), vocabulary.marks).to_pylist(), strict=True
    ):
        assert [
            pre_token for word in words for pre_token in pre_tokenize(word)
        ] == pre_tokenize(text)


def test_split_words_is_independent_of_adjacent_rows(vocabulary):
    rng = random.Random(2)
    texts = pa.array(
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(4))) for _ in range(1_000)
    )
    expected = [
        split_words(texts[i : i + 1], vocabulary.marks)[0].as_py()
        for i in range(len(texts))
    ]
    assert split_words(texts, vocabulary.marks).to_pylist() == expected


def test_special_tokens_are_not_split(library, tmp_path):
    tokenizer = Tokenizer.from_str(library.to_str())
    text = "a<pad>b, c[extra_1]d>e_1"
    tokenizer.add_special_tokens(["<pad>", "[extra_1]"])
    tokenizer.save(str(tmp_path / "extended.json"))
    vocabulary = Vocabulary(str(tmp_path / "extended.json"))
    words = split_words(pa.array([text]), vocabulary.marks)[0].as_py()
    assert [
        token_id for word in words for token_id in vocabulary.encode_word(word)
    ] == tokenizer.encode(text).ids


def test_varints_use_one_byte_per_seven_bits():
    values = np.array([2**31 - 1, 0, 127, 128, 16_383, 16_384], np.int32)
    offsets = np.array([0, 1, 1, 3, 6])
    packed = varints.pack(values, offsets)
    assert list(map(len, packed)) == [5, 0, 2, 7]
    assert all(map(np.array_equal, varints.unpack(packed), (values, offsets)))


def test_word_table_has_one_row_per_word(spark, vocabulary):
    table = bpe.build_word_table(
        make_corpus(spark, ["the cat, the cat", "the cat"]), vocabulary
    )
    assert collect_sorted_rows(table, "word", "uses") == [
        (" cat", 3),
        (" the", 1),
        (",", 1),
        ("the", 2),
    ]


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(0)
    rows = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(count)]
        for count in [*range(200), 35_000]
    ]
    rows += [[50_256], None, [None, 64, -1]]
    decoded = bpe.decode(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, ids array<int>"),
        vocabulary,
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in rows[:-2]] + [
        "",
        "a",
    ]
    assert collect_by_id(decoded, "text") == dict(enumerate(expected))


def test_round_trip_reuses_cached_tokens_across_batches(
    spark, settings, vocabulary, library
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (1, "same id"),
        (None, "no id"),
        (-1, None),
    ]
    rows.append((-2, " ".join(random_words(0, 2_000) * 40)))
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        bpe.round_trip(make_corpus(spark, rows), vocabulary, {"ids": col("ids")})
    ) == sorted(expected, key=repr)


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, small_tables, library
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in collect_by_id(
        read_corpus_table(spark, small_tables, "documents"), "text"
    ).items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, small_tables)) == sorted(
        expected, key=repr
    )


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="no byte-level tokenizer"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
