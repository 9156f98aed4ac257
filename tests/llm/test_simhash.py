import random
import re
import string

import pytest
from xxhash import xxh64_intdigest

from airloom.llm import queries, simhash
from airloom.llm.corpus import read_corpus_table
from tests.llm.support import collect_by_id, make_corpus, random_words
from tests.support import collect_sorted_rows


def plain_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a  B\x0bc",
        "a b c d e",
        "É é x\x1cy İ 😀 z w",
        "x y " * 9,
        "\x00 a",
    ]
    fingerprints = collect_by_id(
        make_corpus(spark, texts).withColumn("bits", simhash.fingerprint()), "bits"
    )
    assert [fingerprints[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


def test_query_matches_all_pairs_comparison(spark, small_tables):
    texts = collect_by_id(read_corpus_table(spark, small_tables, "documents"), "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    roots = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, root == doc_id)
        for doc_id, root in roots.items()
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, small_tables)
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("distance", "term_bytes", "tile_size"),
    [(4, 1, 40), (4, 3, 1000), (4, 4, 7), (1, None, 9)],
)
def test_index_yields_same_components_as_brute_force(
    spark, distance, term_bytes, tile_size
):
    rng, values = random.Random(distance), {0, 2**64 - 1}
    for cluster_size in [300, *[4] * 80]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            perturbed_bytes = rng.sample(range(8), rng.randint(0, 5))
            values.add(
                centre
                ^ sum(1 << 8 * byte + rng.randrange(8) for byte in perturbed_bytes)
            )
    values = [value - 2**63 for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    actual_edges = simhash.build_fingerprint_edges(
        fingerprints_df, distance, term_bytes, tile_size
    ).collect()
    reference_edges = [
        (a, b) for a in values for b in values if hamming_distance(a, b) <= distance
    ]
    assert find_connected_components(values, actual_edges) == find_connected_components(
        values, reference_edges
    )


def test_keeps_one_document_per_component(spark):
    original = " ".join(random_words(1, 50_000))
    unrelated = " ".join(random_words(2, 40))
    texts = [
        (8, original),
        (3, original.upper() + " more"),
        (None, original),
        (8, unrelated),
        (5, ""),
        (6, None),
    ]
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(make_corpus(spark, texts))
    ) == [texts[1], texts[4], texts[3]]


def test_rejects_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="0 to 7 bits"):
        simhash.build_fingerprint_edges(
            spark.range(1).toDF("fingerprint"), max_distance=8
        )
