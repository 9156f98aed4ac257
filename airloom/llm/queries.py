"""Queries that run each corpus operator on a folder containing the `documents`, `labels` and `benchmark` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from airloom.llm import (
    bpe,
    decontamination,
    exact_dedup,
    line_dedup,
    quality,
    sharding,
    simhash,
    toxicity,
)
from airloom.llm.corpus import read_corpus_table, text_or_empty, with_setting
from airloom.llm.license_scan import scan_licenses
from airloom.llm.secret_scan import STRONG_RULES, scan_secrets
from airloom.llm.vocabulary import Vocabulary
from airloom.workspace import materialize_as_table

NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.5
VOCABULARY_FILE = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def _format_structs(items: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return array_join(
        transform(items, lambda item: concat_ws(":", *(item[name] for name in fields))),
        ",",
    )


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,257-token vocabulary from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out one of four folds."""
    return toxicity.fit_toxicity(
        documents, read_corpus_table(spark, folder, "labels").filter(~_in_fold(2, 4))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. The `held_out` quarter is excluded from training."""
    documents = _read_documents(spark, folder)
    scores = toxicity.score_toxicity(
        documents, train_toxicity_model(spark, documents, folder)
    )
    return _select_predictions(scores, _in_fold(2, 4), toxicity.THRESHOLD, "spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and list their `leaks` as item:start:end:edits."""
    findings = decontamination.find_leaks(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    leaks = _format_structs("leaks", "item_id", "start", "end", "edits")
    return findings.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), leaks.alias("leaks")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ids_sha256 = sha2(btrim(to_json("ids"), lit("[]")), 256)
    summary_cols = {"n_tokens": size("ids").cast("long"), "ids_sha256": ids_sha256}
    # Each task runs two Python workers at once, so use small batches to limit their memory. The setting only applies
    # inside this block, so the result must be materialized here.
    with with_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"):
        decoded = bpe.round_trip(
            _read_documents(spark, folder), load_default_vocabulary(), summary_cols
        )
        return materialize_as_table(
            decoded.select(
                "doc_id", *summary_cols, sha2("text", 256).alias("decoded_sha256")
            )
        )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    components = simhash.find_near_duplicates(_read_documents(spark, folder))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and stratified by source."""
    metrics = {
        "size": octet_length(text_or_empty()).cast("long") + 1,
        "text_crc32": crc32(text_or_empty()),
    }
    documents = _read_documents(spark, folder).withColumns(metrics)
    assigned = sharding.assign_shards(documents, NUM_SHARDS, carry=[*metrics, "source"])
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", *metrics, strategy, "shard", "slot", grown_shard, "source"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality. The `held_out` third is excluded from training."""
    features = materialize_as_table(
        quality.extract_document_features(_read_documents(spark, folder))
    )
    model = quality.fit_quality(
        features, read_corpus_table(spark, folder, "labels").filter(~_in_fold(1, 3))
    )
    return _select_predictions(
        quality.score_quality(features, model), _in_fold(1, 3), QUALITY_THRESHOLD
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's strong-rule findings, and all its `spans` as kind:start:end."""

    def filter_spans(*rule_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*rule_names))

    strong_names = [rule.name for rule in STRONG_RULES]
    fields = ("kind", "start", "end")
    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in strong_names
        ),
        sha2(_format_structs(filter_spans(*strong_names), *fields), 256).alias(
            "base_sha256"
        ),
        _format_structs("spans", *fields).alias("spans"),
        size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate three-line passages from the documents, keeping the first occurrence."""
    return line_dedup.dedup_lines(_read_documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep, which is the group's largest."""
    documents = _read_documents(spark, folder).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    groups = exact_dedup.find_exact_duplicates(
        documents, keep_largest=True, carry=["text_sha256"]
    )
    return groups.select("doc_id", *exact_dedup.RESULT_COLUMNS, "text_sha256")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching `license` and `dice` coefficient (null if none), and all its `licenses`."""
    best_match = get("licenses", 0)
    findings = scan_licenses(_read_documents(spark, folder))
    return findings.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


# DuckDB SQL equivalent of `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
