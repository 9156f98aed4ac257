"""Byte-level BPE encoding and decoding, using lookup tables of distinct words and token pieces.

Each task pre-tokenizes its texts into words, Spark groups them, and each distinct word is encoded once. Its token IDs
are then joined back to every occurrence. The most frequent words, which would be hot keys, use a map-side join against
a size-limited broadcast; all other words use a shuffle join.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airloom.llm.corpus import (
    passthrough_struct,
    document_key,
    text_or_empty,
    with_setting,
)
from airloom.llm.splitting import split_words
from airloom.llm.varints import lengths_to_offsets, pack, unpack
from airloom.llm.vocabulary import Vocabulary
from airloom.llm.words import (
    concat_ranges,
    release_memory,
    releasing_memory,
    slice_by_size,
)
from airloom.workspace import materialize_as_table

MAX_COMMON_WORDS = 1_000_000
MAX_COMMON_WORD_BYTES = 32
_BYTES_PER_BATCH = 2**22
_WORDS_PER_BATCH = 200_000


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch], marks: bytes
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield size-limited slices of each batch, paired with their `text` column split into words."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
        ):
            yield batch[chunk], split_words(batch["text"][chunk], marks)


def _count_words(documents: DataFrame, marks: bytes) -> DataFrame:
    @releasing_memory
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, words in _pretokenize_batches(batches, marks):
            yield pa.record_batch(
                words.flatten().value_counts().flatten(), names=["word", "uses"]
            )

    partial_counts = documents.select(_valid_utf8_text()).mapInArrow(
        count_batch_words, "word string, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` with its frequency (`uses`) and its varint-encoded token `ids`."""
    # Broadcast as bytes, so that a worker holds the deserialized tables only while it runs a task.
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(vocabulary)
    )

    @releasing_memory
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_word = cloudpickle.loads(vocab_broadcast.value).encode_word
        for words in batches:
            token_ids = pa.array(
                map(encode_word, words.to_pylist()), pa.list_(pa.int32())
            )
            yield pa.array(
                pack(
                    token_ids.flatten().to_numpy(),
                    lengths_to_offsets(token_ids.value_lengths()),
                ),
                pa.binary(),
            )

    word_counts = _count_words(documents, vocabulary.marks)
    return word_counts.withColumn("ids", arrow_udf(encode_words, "binary")("word"))


def _is_common(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most `limit` of the most frequent short words.

    The frequency cutoff comes from a histogram, which avoids sorting the table. Words that occur once are excluded,
    since a word needed by only one task is not worth broadcasting.
    """
    is_eligible = (col("uses") > 1) & (octet_length("word") <= MAX_COMMON_WORD_BYTES)
    tie_break = pmod(xxhash64("word"), lit(1024)) / 1024
    bucket = when(is_eligible, floor(32 * log2(col("uses") + tie_break)))
    histogram = sorted(
        word_table.groupBy(bucket).count().dropna().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    top_buckets = [
        value for (value, _), total in zip(histogram, running_totals) if total <= limit
    ]
    return (bucket >= top_buckets[-1]).eqNullSafe(True) if top_buckets else lit(False)


def _broadcast_by_frequency(word_table: DataFrame) -> Broadcast:
    """Broadcast the `word` and `ids` columns as compressed Parquet, sorted by descending frequency."""
    table = word_table.toArrow().sort_by(
        [("uses", "descending"), ("word", "ascending")]
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        table.select(["word", "ids"]), sink, compression="zstd", use_dictionary=False
    )
    return word_table.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())


def _read_broadcast_column(broadcast: Broadcast, name: str) -> pa.Array:
    return (
        pq.ParquetFile(pa.BufferReader(broadcast.value))
        .read([name], use_threads=False)[name]
        .combine_chunks()
    )


def _rank_words(
    word_lists: pa.Array, ranked_words: pa.Array
) -> Iterator[tuple[bytes, list[str]]]:
    """For each word list, yield its packed 1-based ranks in `ranked_words` and the unmatched words, which rank 0."""
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths())
    # The batch's distinct words are the smaller side of this join, so the hash table is built on them.
    encoded = words.dictionary_encode()
    matches = pc.index_in(ranked_words, value_set=encoded.dictionary)
    rank_lookup = np.zeros(len(encoded.dictionary), np.int32)
    rank_lookup[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid()) + 1
    ranks = rank_lookup[encoded.indices.to_numpy()]
    rare_positions = np.flatnonzero(ranks == 0)
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, offsets), words.take(rare_positions)
    )
    for chunk in slice_by_size(np.diff(offsets), _WORDS_PER_BATCH):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        yield from zip(
            pack(
                ranks[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
            ),
            rare_words[chunk].to_pylist(),
        )


def _encode_as_word_ranks(
    documents: DataFrame,
    marks: bytes,
    common_broadcast: Broadcast,
    carry: Sequence[str],
) -> DataFrame:
    """Encode each text as its word `ranks` and `rare_words`, repartitioned by document `key`.

    This encoding is about a third of the size of the text, and is the only form in which texts are shuffled.
    """

    @releasing_memory
    def rank_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked_words = _read_broadcast_column(common_broadcast, "word")
        for batch, words in _pretokenize_batches(batches, marks):
            ranks, rare_words = zip(*_rank_words(words, ranked_words))
            ranked_batch = batch.drop_columns("text").append_column(
                "ranks", pa.array(ranks, pa.binary())
            )
            yield ranked_batch.append_column(
                "rare_words", pa.array(rare_words, pa.list_(pa.string()))
            )

    keyed_df = documents.select(
        document_key().alias("key"),
        passthrough_struct(carry, ["ids"]).alias("row"),
        _valid_utf8_text(),
    )
    schema = keyed_df.select(
        "key", "row", lit(b"").alias("ranks"), array("text").alias("rare_words")
    ).schema
    return keyed_df.mapInArrow(rank_batch_words, schema.toNullable()).repartition("key")


def _explode_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per rare word. Unlike `posexplode`, this prevents column pruning, so Spark reuses the input shuffle."""
    for batch in batches:
        words = batch["rare_words"]
        counts = batch["rare_words"].value_lengths().to_numpy()
        keys = batch["key"].take(pc.list_parent_indices(words))
        positions = concat_ranges(0, counts).astype(np.int32)
        yield pa.record_batch(
            {"key": keys, "position": positions, "word": words.flatten()}
        )


def _take_unseen_ids(
    ids: np.ndarray, offsets: np.ndarray, seen: np.ndarray
) -> pa.Array:
    """For each sequence, return the token IDs that occur for the first time, and mark them in `seen` in place."""
    unseen_positions = np.flatnonzero(~seen[ids])
    first_positions = np.sort(
        unseen_positions[np.unique(ids[unseen_positions], return_index=True)[1]]
    )
    seen[ids[first_positions]] = True
    return pa.ListArray.from_arrays(
        np.searchsorted(first_positions, offsets), ids[first_positions]
    )


def _encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str],
    common_words: int,
) -> DataFrame:
    """Return each `row` with its token `ids`, and in `needed` the IDs not seen in any earlier row of the same task."""
    # Clean up the word shuffle files as soon as the table is written, instead of waiting for garbage collection.
    with with_setting(
        documents.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        word_table = materialize_as_table(build_word_table(documents, vocabulary))
    is_common = _is_common(word_table, common_words)
    common_broadcast = _broadcast_by_frequency(word_table.filter(is_common))
    release_memory()
    ranked_df = _encode_as_word_ranks(
        documents, vocabulary.marks, common_broadcast, carry
    )

    exploded_schema = ranked_df.select(
        "key", posexplode("rare_words").alias("position", "word")
    ).schema
    rare_df = (
        ranked_df.mapInArrow(_explode_rare_words, exploded_schema)
        .join(word_table.filter(~is_common), "word")
        .repartition("key")
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    joined_df = ranked_df.join(
        rare_df.groupBy("key").agg(ordered_ids.alias("rare")), "key", "left"
    )
    id_count = vocabulary.largest_id + 1

    @releasing_memory
    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_ids = _read_broadcast_column(common_broadcast, "ids")
        seen = np.zeros(id_count, bool)
        for batch in batches:
            if not batch["rare"].value_lengths().fill_null(0).equals(batch["expected"]):
                raise ValueError(
                    "the documents changed after their words were collected"
                )
            id_lookup = pa.concat_arrays(
                [common_ids, batch["rare"].flatten().cast(common_ids.type)]
            )
            rare_offset = len(common_ids)
            for chunk in slice_by_size(
                pc.binary_length(batch["ranks"]).to_numpy(), _WORDS_PER_BATCH
            ):
                ranks, offsets = unpack(batch["ranks"][chunk].to_pylist())
                packed_ids = id_lookup.take(
                    np.where(ranks > 0, ranks, rare_offset + np.cumsum(ranks == 0)) - 1
                )
                rare_offset += np.count_nonzero(ranks == 0)
                flat_ids, offsets = unpack(
                    pc.binary_join(
                        pa.ListArray.from_arrays(offsets, packed_ids), b""
                    ).to_pylist()
                )
                ids = pa.ListArray.from_arrays(offsets, flat_ids)
                new_ids = _take_unseen_ids(flat_ids, offsets, seen)
                yield pa.record_batch(
                    {"row": batch["row"][chunk], "ids": ids, "needed": new_ids}
                )

    id_list = lit(None).cast("array<int>")
    schema = ranked_df.select(
        "row", id_list.alias("ids"), id_list.alias("needed")
    ).schema
    return joined_df.select(
        "row", "ranks", "rare", size("rare_words").alias("expected")
    ).mapInArrow(assemble_token_ids, schema)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = (),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id`, the `carry` columns and token `ids` (empty for empty text).

    The IDs match those of the tokenizers library without added special tokens, truncation or padding. A special token
    that appears literally in a text gets its own ID. `common_words` limits the broadcast size and never changes the result.
    """
    return _encode_documents(documents, vocabulary, carry, common_words).select(
        "row.*", "ids"
    )


@releasing_memory
def _assemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces in token order. Each task caches distinct pieces; a `text` must not arrive before its pieces."""
    cached_pieces = []
    for batch in batches:
        pieces = pa.concat_batches([*cached_pieces, batch.select(["id", "piece"])])
        pieces = pieces.take(pc.index_in(pieces["id"].unique(), value_set=pieces["id"]))
        cached_pieces, (rows, ids) = [pieces], batch["text"].drop_null().flatten()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        for chunk in slice_by_size(lengths, _WORDS_PER_BATCH):
            ordered_pieces = pieces["piece"].take(
                pc.index_in(ids[chunk].flatten(), value_set=pieces["id"])
            )
            text_bytes = pc.binary_join(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths[chunk]), ordered_pieces
                ),
                b"",
            ).to_pylist()
            yield pa.record_batch(
                {
                    "row": rows[chunk],
                    "text": [data.decode(errors="replace") for data in text_bytes],
                }
            )


def _decode_rows(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the fields of each `row` with the `text` decoded from its `ids`.

    Every token ID must appear in `needed`, either in that row or in an earlier row of the same task.
    """
    exploded_df = df.withColumn("last", size("needed") - 1).select(
        "*", posexplode_outer("needed").alias("nth", "id")
    )
    pieces_df = exploded_df.join(
        F.broadcast(vocabulary.pieces(df.sparkSession)), "id", "left"
    ).select(
        "id",
        coalesce("piece", lit(b"")).alias("piece"),
        when(
            col("nth").isNull() | (col("nth") == col("last")), struct("row", "ids")
        ).alias("text"),
    )
    schema = df.select("row", lit("").alias("text")).schema
    return pieces_df.mapInArrow(_assemble_texts, schema).select("row.*", "text")


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id`, the `carry` columns and `text`.

    Each text's distinct IDs are broadcast-joined to the token pieces, so they stay together in one task. Special
    tokens are decoded literally, null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    df = encoded_df.select(
        passthrough_struct(carry, ["text"]).alias("row"),
        "ids",
        array_distinct("ids").alias("needed"),
    )
    return _decode_rows(df, vocabulary)


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    metrics: Mapping[str, Column],
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Encode and then decode each row, returning `doc_id`, the `metrics` computed on its `ids`, and the decoded `text`.

    Partitioning and row order are preserved between the steps, so each task joins a token ID to its piece only once.
    """
    encoded_df = _encode_documents(documents, vocabulary, (), common_words)
    row = struct(
        "row.doc_id", *(metric.alias(name) for name, metric in metrics.items())
    )
    return _decode_rows(encoded_df.withColumn("row", row), vocabulary)
