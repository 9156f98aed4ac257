"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The model is fitted on a bounded sample. Scoring is one pass over the texts, with no shuffle.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    col,
    desc,
    exp,
    lit,
    size,
    xxhash64,
)

from airloom.llm.corpus import clean_binary_labels, text_or_empty
from airloom.llm.crf import Tagger, fit_tagger, minimize
from airloom.llm.token_labels import label_tokens
from airloom.llm.words import TokenizedTexts, broadcast_with_code, map_text_batches
from airloom.workspace import materialize

THRESHOLD = 0.3
MAX_DOCUMENTS = 10_000
MAX_SEQUENCES = 18_000
# Prior bias and weights for a text's top three marginals. Before calibration, only the highest affects the score.
PRIOR_CALIBRATION = (-4.0, 8.0, 0.0, 0.0)
_NUM_TOP_MARGINALS = len(PRIOR_CALIBRATION) - 1


class ToxicityModel(NamedTuple):
    tagger: Tagger
    calibration: tuple[float, ...] = PRIOR_CALIBRATION


def _tag_texts(tagger: Tagger, texts: list[str]) -> Iterable[tuple]:
    """Return each text's top marginals and its spans of consecutive words with toxicity probability >= 0.5."""
    words = TokenizedTexts(texts)
    marginals = tagger.marginals(words)
    spans = [[] for _ in texts]
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    run_boundaries = (
        np.flatnonzero(np.diff(toxic_indices + words.owners[toxic_indices]) > 1) + 1
    )
    for run in filter(len, np.split(toxic_indices, run_boundaries)):
        spans[words.owners[run[0]]].append(
            (*words.offsets(run[0], run[-1] + 1), marginals[run].max())
        )

    top_marginals = np.zeros((len(texts), _NUM_TOP_MARGINALS))
    has_words = np.diff(words.firsts) > 0
    for maxima in top_marginals.T:
        maxima[has_words] = np.maximum.reduceat(marginals, words.firsts[:-1][has_words])
        max_indices = np.flatnonzero(marginals == maxima[words.owners])
        marginals[max_indices[np.diff(words.owners[max_indices], prepend=-1) > 0]] = 0
    return zip(top_marginals.tolist(), spans)


def _tagging_column(spark: SparkSession, tagger: Tagger) -> Column:
    broadcast_tagger = broadcast_with_code(spark, tagger)
    schema = "peaks array<double>, spans array<struct<start int, end int, probability double>>"
    return map_text_batches(
        lambda texts: _tag_texts(broadcast_tagger.value, texts), schema
    )


def _fit_sample(sample: list[Row]) -> Tagger:
    sequences = [[token or "" for token in row.tokens] for row in sample if row.tokens]
    words = TokenizedTexts([" ".join(tokens) for tokens in sequences])
    token_ends = np.cumsum([len(token) + 1 for tokens in sequences for token in tokens])
    tags = np.array([tag == 1 for row in sample for tag in row.tags], float)
    return fit_tagger(words, tags[np.searchsorted(token_ends, words.starts)])


def fit_on_tokens(labelled: DataFrame, max_sequences: int = MAX_SEQUENCES) -> Tagger:
    """Fit the tagger on sentence-length sequences of `tokens` and their `tags`, 1 for toxic and 0 for non-toxic.

    At most `max_sequences` are sampled: a third with a toxic token, a third without, and a third hard negatives, the
    non-toxic sequences scored highest by an initial fit on the first two. Sequences whose arrays are null or differ in
    length are skipped. A null token is treated as empty and a null tag as 0.
    """
    valid = labelled.select("tokens", "tags").filter(size("tokens") == size("tags"))
    is_toxic = array_contains("tags", 1).eqNullSafe(True)
    random_key = xxhash64("tokens", "tags")

    def collect_sample(df: DataFrame, *order_by: Column) -> list[Row]:
        return (
            df.orderBy(*order_by, random_key)
            .limit(max_sequences // 3)
            .select("tokens", "tags")
            .collect()
        )

    negatives = valid.filter(~is_toxic).withColumn("text", array_join("tokens", " "))
    sample = collect_sample(valid.filter(is_toxic)) + collect_sample(negatives)
    # Round so that floating-point noise in the marginals does not affect the ranking.
    max_marginal = F.round(
        _tagging_column(labelled.sparkSession, _fit_sample(sample))["peaks"][0], 9
    )
    return _fit_sample(
        sample
        + collect_sample(
            negatives.withColumn("suspicion", max_marginal), desc("suspicion")
        )
    )


def _calibrate(examples: DataFrame, tagger: Tagger) -> tuple[float, ...]:
    """Fit a logistic regression of the document labels on the top marginals."""
    rows = sorted(
        examples.select(
            "label", _tagging_column(examples.sparkSession, tagger)["peaks"]
        ).collect()
    )
    labels = np.array([label for label, _ in rows])
    features = np.array([[1.0, *top_marginals] for _, top_marginals in rows]).reshape(
        -1, _NUM_TOP_MARGINALS + 1
    )

    def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ (PRIOR_CALIBRATION + delta)
        log_normalizers = np.logaddexp(0, logits)
        gradient = (np.exp(logits - log_normalizers) - labels) @ features
        return (
            log_normalizers.sum() - labels @ logits + delta @ delta / 2,
            gradient + delta,
        )

    return tuple(
        (
            PRIOR_CALIBRATION + minimize(loss_and_gradient, _NUM_TOP_MARGINALS + 1)
        ).tolist()
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = MAX_DOCUMENTS,
    max_sequences: int = MAX_SEQUENCES,
) -> ToxicityModel:
    """Fit the model from document-level labels, given as (`doc_id`, `label_col`).

    Training uses at most `max_documents` labelled ids, deduplicated by text. Token labels are derived by
    `label_tokens`. Null labels are ignored. With no toxic examples, the model flags nothing as toxic.
    """
    matched_labels = clean_binary_labels(labels, label_col).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    one_per_id = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    distinct_texts = one_per_id.groupBy("text").agg(F.max("label").alias("label"))
    examples = materialize(
        distinct_texts.repartition(
            documents.sparkSession.sparkContext.defaultParallelism
        )
    )
    tagger = fit_on_tokens(materialize(label_tokens(examples)), max_sequences)
    return ToxicityModel(tagger, _calibrate(examples, tagger))


def _calibrated_score(top_marginals: Column, model: ToxicityModel) -> Column:
    bias, *weights = model.calibration
    return 1 / (
        1
        + exp(
            -sum(
                (top_marginals[i] * weight for i, weight in enumerate(weights)),
                lit(bias),
            )
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, and toxic `spans` (start, end, probability).

    A span is a run of words that each have toxicity probability >= 0.5. Offsets are in code points, end exclusive. The
    score uses only the top marginals, so surrounding non-toxic text does not dilute it. A text with no words has no
    spans and is scored as if all its marginals were 0.
    """
    tagged = documents.select(
        "doc_id", _tagging_column(documents.sparkSession, model.tagger).alias("tagged")
    )
    return tagged.select(
        "doc_id",
        _calibrated_score(col("tagged.peaks"), model).alias("score"),
        "tagged.spans",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows with a toxicity score below `threshold`."""
    return documents.filter(
        _calibrated_score(
            _tagging_column(documents.sparkSession, model.tagger)["peaks"], model
        )
        < threshold
    )
