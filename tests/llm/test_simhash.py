import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stagelake.llm import simhash
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(size):
    """Generate signed fingerprints clustered around three random centers."""
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(0, 6)))
        for _ in range(size)
    )
    return sorted({(rng.choice(centers) ^ mask) - 2**63 for mask in flip_masks})


def test_pivot_filter_prunes_most_distant_pairs_and_keeps_all_near_pairs():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    fingerprints[200:] = fingerprints[:200] ^ np.uint64(0b10101)
    candidates = np.hstack(
        list(simhash.pivot_candidate_pairs(np.zeros(400), fingerprints, 3))
    )
    assert {(i, i + 200) for i in range(200)} <= {
        tuple(sorted(pair)) for pair in candidates.T.tolist()
    }
    assert candidates.shape[1] < 210


@pytest.mark.parametrize("distance, bucket_rows", [(3, 60), (3, 10_000), (1, 20)])
def test_bucket_splitting_preserves_connected_components(
    spark, configure, distance, bucket_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    fingerprints = make_clustered_fingerprints(700)
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash.find_fingerprint_edges(
        fingerprints_df, distance, bucket_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    bucket_sizes_df = (
        simhash.assign_buckets(fingerprints_df, distance, bucket_rows)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.filter(f"count > {bucket_rows}").isEmpty()


def test_components_match_brute_force(spark, without_broadcasts):
    base_words = generate_text(9, 600).split(" ")
    edited_rows = [
        (100 + i, " ".join(["edit"] * (i % 7) + base_words[3 * i :])) for i in range(30)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        *((doc_id, "one hot text") for doc_id in range(1000, 1300)),
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 3)
    )
    assert max(map(len, components.values())) > 3

    expected = []
    for (doc_id, *_), fingerprint in zip(rows, fingerprints):
        component_doc_ids = {
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        }
        min_doc_id = min(component_doc_ids - {None}, default=None)
        expected.append(
            (doc_id, f"{fingerprint:016x}", min_doc_id, doc_id == min_doc_id)
        )
    assert to_multiset(
        simhash.find_near_duplicates(make_documents_df(spark, rows)).drop("text_hash")
    ) == to_multiset(expected)
