import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hearthrisk.llm import queries, simhash
from hearthrisk.llm.components import find_connected_components
from hearthrisk.llm.corpus import read_documents
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    has_same_rows,
    split_words,
)


def reference_fingerprint(text, shingle_size=3):
    words = split_words(text, lower=True)
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_components(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    return reference_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = hamming_components({fingerprint for _, fingerprint in fingerprints})
    for doc_id, fingerprint in fingerprints:
        members = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(set(members) - {None}, default=None), len(
            members
        )


def test_sample_corpus_groups_match_reference(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in reference_groups(rows)
    ]
    assert has_same_rows(queries.simhash_groups(spark, small_dir), expected)


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    rows = [*make_edge_case_rows(), (90, generate_text(1, 30_000) + " and an ending")]
    groups = list(reference_groups(rows))
    signed_groups = [
        (doc_id, fingerprint - (fingerprint >> 63 << 64), *group)
        for doc_id, fingerprint, *group in groups
    ]
    docs_df = make_documents_df(spark, rows)
    assert has_same_rows(simhash.group_near_duplicates(docs_df), signed_groups)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id, _) in zip(rows, groups)
        if doc_id == canonical_id
    }
    assert has_same_rows(
        deduplicated_df.select("doc_id", "text"), canonical_rows
    ) and 90 not in dict(canonical_rows)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingles_span_chunk_boundaries_in_long_text(width):
    text = "x" * 1_048_570 + " a B c d e f " + "y" * 1_100_000 + " g"
    assert simhash._simhash(text.encode(), width) == reference_fingerprint(text, width)


@pytest.mark.parametrize("distance, max_bucket", [(3, 1_024), (3, 16), (1, 2)])
def test_oversized_buckets_preserve_connected_components(
    spark, low_limits, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = set()
    for _ in range(4):
        centre, noise_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 19)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(noise_bits, rng.randrange(7)))
            for _ in range(120)
        }
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints * 2], "fingerprint bigint"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, distance, max_bucket
    ).collect()
    assert reference_components(fingerprints, edges) == hamming_components(
        fingerprints, distance
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert has_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(make_documents_df(spark, [])).isEmpty()
