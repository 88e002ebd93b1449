"""Test SimHash fingerprints, bit-sliced comparison and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rosterlake.llm.bit_slices import find_pairs_within_radius
from rosterlake.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_components,
    find_spanning_edges,
)
from tests.llm.prose import split_lowercase_words, generate_prose
from tests.scale import simulate_large_scale


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(fingerprints, radius: int) -> dict[int, frozenset[int]]:
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def generate_fingerprints(rng: random.Random, count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return list(dict.fromkeys(fingerprints))


@pytest.fixture(scope="module")
def near_copies(odd_rows):
    rng, rows = random.Random(5), list(odd_rows)
    for cluster in range(12):
        words = generate_prose(rng, 300).split()
        for variant in range(8):
            rows.append((variant * 100 + cluster, " ".join(words)))
            words[rng.randrange(300)] = "changed"
    return rows + [(doc_id, rows[-1][1].upper()) for doc_id in range(2000, 2060)]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = [5, 5, *generate_fingerprints(random.Random(radius), 400)]
    groups = np.searchsorted(
        [3, 4, 64, 70, 300], np.arange(len(fingerprints)), side="right"
    )
    actual = [
        pair
        for indices in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), groups, radius
        )
        for pair in zip(*indices)
    ]
    pairs = (
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if groups[i] == groups[j]
    )
    assert actual == [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [1, 10**8, 10**11, 10**15])
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(count):
    rng = random.Random(6)
    masks = build_bucket_masks(count, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_slicing_skewed_buckets_preserves_components(frame):
    fingerprints = (
        np.array(generate_fingerprints(random.Random(7), 600), np.uint64)
        .view(np.int64)
        .tolist()
    )
    distinct_df = frame("first_id long, fingerprint long", *enumerate(fingerprints))
    edges_df = find_spanning_edges(
        distinct_df, len(fingerprints), 4, slice_size=4
    ).select("node.fingerprint", "root.fingerprint")
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_clusters(fingerprints, 4)


def test_components_match_brute_force(documents, near_copies):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in near_copies
    ]
    clusters = reference_clusters([value for _, value in fingerprints], 4)
    assert max(map(len, clusters.values())) > 2

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in clusters[value] and doc_id is not None
            ),
            default=None,
        )

    actual = find_near_duplicate_components(documents(near_copies)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    )


def test_deduplication_keeps_one_row_per_cluster(spark, documents, near_copies):
    docs_df = documents(near_copies)
    clusters = reference_clusters(
        [reference_fingerprint(text) for _, text in near_copies], 4
    )
    with simulate_large_scale(spark):
        deduplicated_df = drop_near_duplicates(docs_df)
        rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        clusters[reference_fingerprint(row.text)] for row in rows
    ) == Counter(set(clusters.values()))
    assert set(range(12)) | {9001, 9009, None} <= {row.doc_id for row in rows}


def test_empty_input_returns_no_components(documents):
    assert find_near_duplicate_components(documents([])).collect() == []
