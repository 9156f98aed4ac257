"""Convert raw documents to training tokens: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the directory containing `labels` and `benchmark`.
All stages except the last preserve the input schema. Nulls, duplicate rows and empty tables are handled as described
in `airloom.llm`. Exact deduplication keeps one copy of duplicate rows and treats null and empty texts as equal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from airloom.llm import bpe
from airloom.llm.corpus import read_corpus_table, text_or_empty, with_setting
from airloom.llm.decontamination import drop_contaminated
from airloom.llm.exact_dedup import drop_exact_duplicates
from airloom.llm.queries import load_default_vocabulary, train_toxicity_model
from airloom.llm.simhash import drop_near_duplicates
from airloom.llm.toxicity import drop_toxic
from airloom.workspace import materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (4-word shingle SimHashes, linked at Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, its token count, and whether the tokens decode to the original text."""
    vocabulary = load_default_vocabulary()
    hashed_docs = docs.withColumn("digest", sha2(text_or_empty(), 256))
    # Earlier stages have filled the executor heaps, leaving little memory outside the JVM. Materializing the token IDs
    # limits each task to one Python worker, and small Arrow batches limit that worker's memory usage.
    with with_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"):
        encoded = materialize_as_table(
            bpe.encode(hashed_docs, vocabulary, carry=("digest",))
        )
    decoded_sha256 = sha2("text", 256)
    return bpe.decode(encoded, vocabulary, carry=("ids", "digest")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        decoded_sha256.alias("decoded_sha256"),
        (decoded_sha256 == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
