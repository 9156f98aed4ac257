import numpy as np
import pandas as pd
import pytest

from airloom.llm import quality, queries
from airloom.llm.corpus import read_corpus_table
from tests.llm.support import collect_by_id, make_corpus

LABELS_SCHEMA = "doc_id long, quality int"


def test_extracts_features_from_short_text(spark):
    features_df = quality.extract_document_features(
        make_corpus(spark, ["Go go, 42!\nlonger $\nlonger $", "", None])
    ).sort("doc_id")
    text_features, empty_features, null_features = (
        row.asDict() for row in features_df.drop("doc_id").collect()
    )
    assert [
        np.expm1(text_features[name]) for name in quality.SIZE_FEATURES
    ] == pytest.approx([28, 18 / 5, 28 / 3, 5 / 2])
    ratios = [
        np.sin(text_features[name]) ** 2
        for name in quality.FEATURE_COLUMNS
        if name not in quality.SIZE_FEATURES
    ]
    assert ratios == pytest.approx(
        [
            1 / 28,
            2 / 28,
            6 / 28,
            1 / 28,
            1 / 28,
            2 / 28,
            3 / 5,
            2 / 5,
            3 / 5,
            2 / 5,
            1 / 3,
        ]
    )
    assert (
        empty_features == null_features == dict.fromkeys(quality.FEATURE_COLUMNS, 0.0)
    )


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    num_features = len(quality.FEATURE_COLUMNS)
    labels = (np.arange(120) % 3 > 0).astype(int)
    features = (
        rng.normal(size=(120, num_features))
        @ rng.normal(size=(num_features, num_features))
        * (1 + labels[:, None] / 5)
    )
    features_df = spark.createDataFrame(
        pd.DataFrame(features, columns=quality.FEATURE_COLUMNS).reset_index(
            names="doc_id"
        )
    )
    model = quality.fit_quality(
        features_df,
        spark.createDataFrame(list(enumerate(labels.tolist())), LABELS_SCHEMA),
    )

    samples_by_class = [features[labels == label] for label in (0, 1)]
    pooled_variance = sum(
        len(samples) * samples.var(axis=0) for samples in samples_by_class
    ) / len(features)
    densities = []
    for samples in samples_by_class:
        empirical_weight = (
            (1 - quality.SHRINKAGE) * len(samples) / (len(samples) + num_features)
        )
        covariance = empirical_weight * np.cov(samples.T, bias=True) + (
            1 - empirical_weight
        ) * np.diag(pooled_variance)
        centred = features - samples.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    expected = dict(enumerate(densities[1] / sum(densities)))
    assert collect_by_id(
        quality.score_quality(features_df, model), "score"
    ) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(0, 1), (0, 1), (1, None), (None, 0)], 2 / 3)]
)
def test_scores_fall_back_to_prior_when_class_is_missing(spark, labels, score):
    features_df = quality.extract_document_features(
        make_corpus(spark, ["Some words.", None])
    )
    model = quality.fit_quality(
        features_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert collect_by_id(
        quality.score_quality(features_df, model), "score"
    ) == pytest.approx({0: score, 1: score})


def test_fits_with_one_example_per_class(spark):
    features_df = quality.extract_document_features(
        make_corpus(spark, ["A fine sentence.", "$$$ ||| $$$", "", "x" * 10**6])
    )
    model = quality.fit_quality(
        features_df, spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    )
    scores = collect_by_id(quality.score_quality(features_df, model), "score")
    assert (
        scores[0] > 0.99
        and scores[1] < 0.01
        and all(0 <= score <= 1 for score in scores.values())
    )


def test_classifies_held_out_documents(spark, tables):
    scored_pdf = (
        queries.quality_scores(spark, tables)
        .join(read_corpus_table(spark, tables, "labels"), "doc_id")
        .toPandas()
    )
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.1
