"""Near-duplicate detection with SimHash, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index generates candidate pairs
that share bytes at the same positions. Candidates with at least that many matching bytes are then verified by exact
Hamming distance. There are no false negatives, and identical fingerprints are indexed once.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)
from xxhash import xxh64_intdigest

from airloom.llm.corpus import (
    document_key,
    salted_join_groups,
    text_or_empty,
    exclude_documents,
)
from airloom.llm.words import concat_ranges, slice_by_size
from airloom.operators.components import (
    connected_components,
    min_connected_nodes,
    relabel,
)
from airloom.workspace import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
FINGERPRINT_BYTES = 8
FINGERPRINTS_PER_TILE = 1_000
_PAIRS_PER_BATCH = 500_000


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
    hashes = np.array(
        [xxh64_intdigest(shingle, SEED) for shingle in map(b" ".join, shingles)], "<u8"
    )
    bit_counts = np.unpackbits(
        hashes.view(np.uint8).reshape(-1, FINGERPRINT_BYTES), axis=1
    ).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint(shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text`: the bits set in over half of its word shingles' XXH64 hashes.

    Repeated shingles count each time. Words are split on ASCII whitespace and only A to Z are lowercased. A text with
    fewer than `shingle_size` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return arrow_udf(fingerprint_batch, "long")(text_or_empty().cast("binary"))


def _build_postings(
    fingerprints: DataFrame, max_distance: int, term_bytes: int
) -> DataFrame:
    """Emit one posting per fingerprint and term: a combination of `term_bytes` `positions` and their `bytes`.

    A matching pair differs in at most `max_distance` bytes, so indexing `max_distance + term_bytes` positions suffices.
    """
    position_sets = combinations(range(max_distance + term_bytes), term_bytes)
    masks = [
        int.from_bytes(
            bytes(255 * (i in positions) for i in range(FINGERPRINT_BYTES)), signed=True
        )
        for positions in position_sets
    ]
    terms = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    return fingerprints.select(
        "fingerprint", posexplode(terms).alias("positions", "bytes")
    )


def _tile_postings(postings: DataFrame, tile_size: int) -> DataFrame:
    """Split multi-entry posting lists into pairs of blocks (`left`, `right`) of about `tile_size` entries each."""
    term_cols = ["positions", "bytes"]
    term_counts = (
        postings.groupBy(*term_cols)
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    candidates = salted_join_groups(
        postings,
        materialize_as_table(term_counts),
        term_cols,
        col("fingerprint"),
        "inner",
    )
    num_blocks = ceil(col("group_size") / tile_size)
    assigned = candidates.withColumn("own", pmod(F.hash("fingerprint"), num_blocks))
    assigned = assigned.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
    block, other_block = col("own"), col("other")
    tiles = assigned.groupBy(
        *term_cols, least(block, other_block), greatest(block, other_block)
    ).agg(
        collect_list(when(block <= other_block, col("fingerprint"))).alias("left"),
        collect_list(when(block >= other_block, col("fingerprint"))).alias("right"),
    )
    return tiles.select("left", "right")


def _spanning_forest_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce `edges` to a spanning forest with the same connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[min_connected_nodes(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        left, right = (column.flatten().to_numpy() for column in tiles.columns)
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy() for column in tiles.columns
        )
        pair_counts = np.repeat(right_sizes, left_sizes)
        right_offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
        for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
            pairs = np.stack(
                [
                    np.repeat(left[chunk], pair_counts[chunk]),
                    right[concat_ranges(right_offsets[chunk], pair_counts[chunk])],
                ]
            )
            byte_matches = pairs[0].view(np.uint8) == pairs[1].view(np.uint8)
            match_counts = np.bitwise_count(byte_matches.view(np.uint64))
            pairs = pairs[:, match_counts >= FINGERPRINT_BYTES - max_distance]
            hamming_distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield _spanning_forest_edges(pairs[:, hamming_distance <= max_distance])


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    term_bytes: int | None = None,
    tile_size: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct fingerprints, with the connectivity of all pairs within `max_distance`.

    A single-byte posting list holds 1/256 of all fingerprints, which would make the work quadratic. Each term therefore
    combines `term_bytes` positional bytes, by default enough to keep posting lists short; the value does not affect the
    result. Long lists are tiled across tasks, and each task returns a spanning forest instead of every matching pair.
    """
    min_matching_bytes = FINGERPRINT_BYTES - max_distance
    term_bytes = term_bytes or min(
        min_matching_bytes, math.ceil(math.log(fingerprints.count() + 2, 256))
    )
    if not 1 <= term_bytes <= min_matching_bytes <= FINGERPRINT_BYTES:
        raise ValueError(
            "the distance must be 0 to 7 bits, and a term 1 to (8 - distance) bytes"
        )
    tiles = _tile_postings(
        _build_postings(fingerprints, max_distance, term_bytes), tile_size
    )
    return tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "a long, b long"
    )


def _assign_components(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    columns = [
        "doc_id",
        document_key().alias("key"),
        fingerprint(shingle_size).alias("fingerprint"),
    ]
    fingerprinted = materialize_as_table(documents.select(*columns))
    min_id_aggs = [F.min("doc_id").alias("doc_id"), F.min("key").alias("key")]
    distinct = materialize_as_table(
        fingerprinted.groupBy("fingerprint").agg(
            *min_id_aggs, count("*").alias("copies")
        )
    )

    labels = connected_components(
        build_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    members = materialize_as_table(
        relabel(distinct.withColumn("root", col("fingerprint")), "root", labels)
    )
    component_aggs = [
        F.min("doc_id").alias("component_id"),
        F.min("key").alias("first"),
        count("*").alias("group_size"),
    ]
    components = (
        members.groupBy("root")
        .agg(*component_aggs, F.sum("copies").alias("rows"))
        .filter(col("rows") > 1)
    )
    assignments = salted_join_groups(
        members, materialize_as_table(components), ["root"], col("fingerprint"), "inner"
    )
    assignments = assignments.select(
        "fingerprint", "component_id", "first", col("copies").alias("group_size")
    )
    return salted_join_groups(
        fingerprinted,
        materialize_as_table(assignments),
        ["fingerprint"],
        col("key"),
        "left",
    ).select(
        "doc_id",
        "key",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        (coalesce("first", "key") == col("key")).alias("kept"),
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` and `kept` flag.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, including texts with no words.
    Each connected component is identified by its smallest document id, and that document is kept.
    """
    return _assign_components(documents, shingle_size, max_distance).drop("key")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per connected component, as selected by `find_near_duplicates`."""
    return exclude_documents(
        documents,
        _assign_components(documents, shingle_size, max_distance).filter(~col("kept")),
    )
