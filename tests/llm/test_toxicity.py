import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from airloom.llm import crf, queries, toxicity
from airloom.llm.corpus import read_corpus_table
from airloom.llm.token_labels import select_discriminative_stems
from airloom.llm.words import TokenizedTexts
from tests.llm.support import collect_by_id, make_corpus, random_words

# Synthetic test data: "grumble" with any suffix is a placeholder for a toxic word.
TOXIC_WORDS = ["grumble", "grumbles", "grumbler", "grumbled"]


@pytest.fixture(scope="module")
def model(spark):
    sequences = [(random_words(seed, 8), [0] * 8) for seed in range(400)]
    for seed, (tokens, tags) in enumerate(sequences[:120]):
        for position in range(seed % 7, seed % 7 + 1 + seed % 2):
            tokens[position], tags[position] = (
                random.Random(seed + position).choice(TOXIC_WORDS),
                1,
            )
    invalid_sequences = [
        (None, None),
        (["a"], None),
        (["a", "b"], [1]),
        ([], []),
        ([None, "x y"], [None, 0]),
    ]
    training_df = spark.createDataFrame(
        sequences + invalid_sequences, "tokens array<string>, tags array<int>"
    )
    return toxicity.ToxicityModel(toxicity.fit_on_tokens(training_df))


@pytest.mark.parametrize("length", range(1, 10))
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    transitions = rng.normal(0, 2, length) * (rng.random(length) < 0.7)
    transitions[-1] = 0
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=length)))
    pair_indicators = tag_sequences * np.roll(tag_sequences, -1, axis=1)
    weights = np.exp(tag_sequences @ scores + pair_indicators @ transitions)

    unary_marginals, pairwise_marginals, log_partition = crf.forward_backward(
        scores, transitions
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals[:-1] == pytest.approx(
        (weights @ pair_indicators / weights.sum())[:-1]
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_word_hashes_are_position_independent():
    words = TokenizedTexts(["Émile, émile!", "", "😀 x ÉMILE 漢字"])
    assert words.firsts.tolist() == [0, 2, 2, 6]
    assert len(set(words.hashes()[[0, 1, 3]])) == 1 and len(set(words.hashes())) == 4
    assert words.hashes(3)[0] == TokenizedTexts(["émi"]).hashes()[0]
    assert words.offsets(3, 5) == (4, 11)


def test_spans_use_code_point_offsets_and_cover_unseen_suffixes(spark, model):
    text = "😀 well, GRUMBLER grumbles! fine. grumblest"
    (spans,) = collect_by_id(
        toxicity.score_toxicity(make_corpus(spark, [text]), model), "spans"
    ).values()
    assert [text[span.start : span.end] for span in spans] == [
        "GRUMBLER grumbles",
        "grumblest",
    ]


def test_drops_long_document_ending_in_single_toxic_word(spark, model):
    long_text = " ".join(random_words(1, 2_000) * 100)
    documents_df = make_corpus(
        spark, [long_text, f"{long_text} grumble", "", None, "?!"]
    )
    scores = collect_by_id(toxicity.score_toxicity(documents_df, model), "score")
    assert [
        doc_id for doc_id, score in scores.items() if score >= toxicity.THRESHOLD
    ] == [1]
    assert 0 < scores[2] == scores[3] == scores[4]
    assert sorted(
        collect_by_id(toxicity.drop_toxic(documents_df, model), "doc_id")
    ) == [0, 2, 3, 4]


def test_stem_selection_ignores_words_that_only_cooccur_with_toxic_words(spark):
    texts = [(" ".join(random_words(seed, 20)), 0) for seed in range(300)]
    texts += [
        (
            " ".join(
                [*random_words(1000 + n, 20), TOXIC_WORDS[n % 4], "bystander" * (n < 8)]
            ),
            1,
        )
        for n in range(30)
    ]
    (stem,) = select_discriminative_stems(
        spark.createDataFrame(texts, "text string, label int")
    )
    assert "grumble".startswith(stem)


def test_keeps_all_documents_when_trained_without_toxic_examples(spark):
    documents_df = make_corpus(
        spark, ["some words", None, (0, "a shared id"), (None, "no id")]
    )
    labels_df = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1), (77, 1)], "doc_id long, toxic int"
    )
    assert (
        toxicity.drop_toxic(
            documents_df, toxicity.fit_toxicity(documents_df, labels_df)
        ).count()
        == 4
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tables, tmp_path):
    labels_df = read_corpus_table(spark, tables, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")

    scored_pdf = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    )
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.55 and positive_rates[0] < 0.1
