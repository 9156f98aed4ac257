"""A quality classifier: regularised quadratic discriminant analysis (QDA) over document features.

Numeric features are extracted in one pass over the texts. Class means and covariances are aggregated over all labelled
rows, and scoring is a native column expression.
"""

import math
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, exp, expr

from airloom.llm.corpus import clean_binary_labels
from airloom.llm.words import TokenizedTexts, map_text_batches

SIZE_FEATURES = ("characters", "word_length", "line_length", "sentence_length")
CHARACTER_RATIO_FEATURES = (
    "capitals",
    "digits",
    "spaces",
    "stops",
    "punctuation",
    "symbols",
)
WORD_RATIO_FEATURES = (
    "short_words",
    "echoed_words",
    "distinct_words",
    "commonest_word",
)
FEATURE_COLUMNS = (
    *SIZE_FEATURES,
    *CHARACTER_RATIO_FEATURES,
    *WORD_RATIO_FEATURES,
    "repeated_lines",
)
SHRINKAGE = 0.1
# Keeps the covariance matrix invertible when a feature is constant.
_MIN_VARIANCE = 1e-6


def _character_class(character: str) -> int:
    """Return the class index in CHARACTER_RATIO_FEATURES, or one past the end for a lowercase or caseless letter."""
    is_terminator = character in ".!?。！？"
    is_punctuation = character in ",;:'\"()-’“”«»、，"
    checks = [
        character.isupper(),
        character.isdigit(),
        character.isspace(),
        is_terminator,
        is_punctuation,
        not character.isalpha(),
    ]
    return [*checks, True].index(True)


def _compute_features(texts: list[str]) -> list[tuple]:
    words = TokenizedTexts(texts)
    char_classes = words.per_character(_character_class, np.uint8)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    sizes, ratios = [], []
    for text, offset, (start, stop) in zip(
        texts, words.text_starts, pairwise(words.firsts)
    ):
        char_counts = np.bincount(
            char_classes[offset : offset + len(text)],
            minlength=len(CHARACTER_RATIO_FEATURES) + 1,
        )[:-1]
        word_hashes = hashes[start:stop]
        word_lengths = lengths[start:stop]
        num_words = max(stop - start, 1)
        frequencies = np.unique(word_hashes, return_counts=True)[1]
        lines = [line for line in text.split("\n") if line.strip()] or [""]
        num_sentences = char_counts[CHARACTER_RATIO_FEATURES.index("stops")] + 1
        sizes.append(
            [
                len(text),
                word_lengths.sum() / num_words,
                len(text) / len(lines),
                len(word_hashes) / num_sentences,
            ]
        )
        word_counts = np.array(
            [
                (word_lengths <= 3).sum(),
                (word_hashes[1:] == word_hashes[:-1]).sum(),
                len(frequencies),
                frequencies.max(initial=0),
            ]
        )
        ratios.append(
            [
                *char_counts / max(len(text), 1),
                *word_counts / num_words,
                1 - len(set(lines)) / len(lines),
            ]
        )
    return list(
        map(tuple, np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).tolist())
    )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and FEATURE_COLUMNS: log1p of the sizes and arcsine square root of the ratios.

    Both transforms bring the values closer to a normal distribution. All features are 0 for an empty text.
    """
    features = map_text_batches(
        _compute_features, ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    )
    return documents.select("doc_id", features.alias("values")).select(
        "doc_id", "values.*"
    )


class Gaussian(NamedTuple):
    """A class-conditional Gaussian. `whitener` is its covariance's inverse Cholesky factor, computed at fit time."""

    log_prior: float
    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self) -> Column:
        """Return log(prior * density), up to a constant shared by all classes."""
        centred = [
            f"({name} - {float(mean)!r}D)"
            for name, mean in zip(FEATURE_COLUMNS, self.mean)
        ]
        whitened = [
            " + ".join(f"{float(w)!r}D * {x}" for w, x in zip(row, centred) if w)
            for row in self.whitener
        ]
        mahalanobis_sq = expr(
            " + ".join(f"pow({component}, 2)" for component in whitened)
        )
        return (
            self.log_prior
            + float(np.log(np.diag(self.whitener)).sum())
            - mahalanobis_sq / 2
        )


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian


def _class_moments(
    labelled: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the count, mean and covariance for each label present in the data."""
    product_exprs = ", ".join(
        f"avg({a} * {b})" for a, b in combinations_with_replacement(FEATURE_COLUMNS, 2)
    )
    aggregates = labelled.groupBy("label").agg(
        F.count("*"), array(*map(avg, FEATURE_COLUMNS)), expr(f"array({product_exprs})")
    )
    moments = {}
    for label, count, mean, upper_triangle in aggregates.collect():
        second_moment = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
        second_moment[np.triu_indices(len(FEATURE_COLUMNS))] = upper_triangle
        moments[label] = (
            count,
            np.array(mean),
            second_moment + np.triu(second_moment, 1).T - np.outer(mean, mean),
        )
    return moments


def fit_quality(
    features: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit one Gaussian per class on all `extract_document_features` rows labelled 0 or 1 by (`doc_id`, `label_col`).

    Each covariance is shrunk towards the pooled variances, by `shrinkage` and further for a class with few examples.
    Null labels are ignored. If either class is missing, every score is the smoothed fraction of positive labels.
    """
    moments = _class_moments(
        features.select("doc_id", *FEATURE_COLUMNS).join(
            clean_binary_labels(labels, label_col), "doc_id"
        )
    )
    counts = [moments[label][0] if label in moments else 0 for label in (0, 1)]
    num_features = len(FEATURE_COLUMNS)
    if not all(counts):
        return QualityModel(
            *(
                Gaussian(
                    math.log1p(count), np.zeros(num_features), np.eye(num_features)
                )
                for count in counts
            )
        )
    pooled_variances = sum(
        count * np.diag(covariance) for count, _, covariance in moments.values()
    ) / sum(counts)

    def fit_gaussian(count: int, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        weight = (1 - shrinkage) * count / (count + num_features)
        factor = np.linalg.cholesky(
            weight * covariance
            + (1 - weight) * np.diag(pooled_variances + _MIN_VARIANCE)
        )
        return Gaussian(math.log1p(count), mean, np.tril(np.linalg.inv(factor)))

    return QualityModel(fit_gaussian(*moments[0]), fit_gaussian(*moments[1]))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of good quality, for each `extract_document_features` row."""
    log_odds_poor = model.poor.log_density() - model.good.log_density()
    return features.select("doc_id", (1 / (1 + exp(log_odds_poor))).alias("score"))
