"""Near-duplicate detection with 64-bit SimHash fingerprints and pivot filtering.

By the triangle inequality, two fingerprints cannot match if their Hamming distances to any pivot differ by more
than the threshold. Pairs are pruned with a table of pivot distances, and only the remaining candidates are compared.

To distribute the search without missing a match, the bits are split into ``max_distance + 1`` bands. Matching
fingerprints must agree on a whole band, so they share that band's bucket. Oversized buckets are split
recursively on the bits that still vary within them, until every distance table is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    lpad,
    xxhash64,
)

from stagelake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from stagelake.llm.grouping import join_lookup, apply_dedup_decisions
from stagelake.llm.texts import document_id, make_text_udf, text_hash
from stagelake.operators.components import connected_components
from stagelake.sources.scratch import materialize

BUCKET_ROWS = 1024

_SEED = 42
# Walsh codes: any two differ in 32 bits, so the distances to them are uncorrelated.
PIVOTS = np.array(
    [
        sum(((code & bit).bit_count() % 2) << bit for bit in range(64))
        for code in range(32, 64)
    ],
    np.uint64,
)


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [
        _shingle_hashes(text, shingle_words)
        for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    ]
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes], np.int64)
    offsets = 256 * offsets_to_segment_ids(lengths_to_offsets(sizes))
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    majority_bits = [
        2
        * (
            np.bincount(offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ byte_to_bits
        )
        > sizes[:, None]
        for byte in np.concatenate([np.zeros(0, "<u8"), *hashes])
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    return pa.array(
        np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")
    )


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "bigint")(
        text
    )


def pivot_candidate_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within each bucket that pass every pivot filter, as two rows of indices.

    Rows are sorted by distance to the first pivot, so each scan stops once the gap exceeds ``max_distance``.
    """
    table = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    order = np.lexsort([table[0], buckets])
    buckets, table = buckets[order], table[:, order]
    active = np.arange(len(order))
    for step in count(1):
        active = active[active + step < len(order)]
        ahead = active + step
        active = active[
            (buckets[ahead] == buckets[active])
            & (table[0, ahead] - table[0, active] <= max_distance)
        ]
        if not len(active):
            return
        candidates = active
        for distances in table[1:]:
            candidates = candidates[
                np.abs(distances[candidates + step] - distances[candidates])
                <= max_distance
            ]
        yield order[[candidates, candidates + step]]


def _spanning_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to a spanning forest, with one edge from each non-root fingerprint to its component's root."""
    fingerprints, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    root = np.arange(len(fingerprints))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    has_parent = root != np.arange(len(fingerprints))
    return [fingerprints[has_parent], fingerprints[root[has_parent]]]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by bucket so that no bucket spans two batches."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(
            rows, np.flatnonzero(run_start_mask(rows[0]))[-1:]
        )
        yield complete
    yield pending


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for buckets, signed in _rebatch_by_bucket(batches):
        fingerprints = signed.astype(np.uint64)
        verified = [
            pairs[
                :,
                np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
                <= max_distance,
            ]
            for pairs in pivot_candidate_pairs(buckets, fingerprints, max_distance)
        ]
        if verified:
            yield pa.record_batch(
                _spanning_edges(signed[np.hstack(verified)]), ["a", "b"]
            )


def _split_bit_masks(bits_expr: str, n_masks: int) -> Column:
    """Distribute the set bits of the SQL expression ``bits_expr`` round-robin across ``n_masks`` masks."""
    set_bits = f"filter(sequence(0, 63), place -> getbit({bits_expr}, place) = 1)"
    mask_bits = f"filter({set_bits}, (place, turn) -> turn % {n_masks} = part)"
    mask = f"aggregate({mask_bits}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    return expr(f"transform(sequence(0, {n_masks - 1}), part -> {mask})").alias("parts")


def assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Replicate distinct fingerprints into buckets so that every pair within ``max_distance`` shares a bucket.

    A bucket exceeds ``bucket_rows`` rows only if so few bits vary that all its fingerprints match each other.
    """
    n_bands = max_distance + 1
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_split_bit_masks("-1L", n_bands))
        .first()
        .parts
    )
    masks = lit(initial_masks).cast("array<bigint>").alias("parts")
    rows_to_split = fingerprints.select(lit(0).alias("bucket"), "fingerprint", masks)
    finalized = []
    while True:
        bucket = xxhash64("bucket", "part", expr("fingerprint & part")).alias("bucket")
        bucketed = rows_to_split.withColumn("part", explode("parts")).select(
            bucket, "fingerprint"
        )
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("n"), varying_bits)
        oversized = sizes.filter(
            (col("n") > bucket_rows) & (bit_count("varying") > max_distance)
        )
        split_masks = materialize(
            oversized.select("bucket", _split_bit_masks("varying", n_bands))
        )
        if split_masks.isEmpty():
            return reduce(DataFrame.union, finalized, bucketed)
        joined = materialize(
            join_lookup(bucketed, split_masks, "bucket", spread=["fingerprint"])
        )
        finalized.append(joined.filter("parts IS NULL").select("bucket", "fingerprint"))
        rows_to_split = joined.filter("parts IS NOT NULL")


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    bucketed = (
        assign_buckets(fingerprints, max_distance, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return bucketed.mapInArrow(
        partial(_find_bucket_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``kept`` and ``text_hash`` per row.

    ``component_id`` is the smallest ``doc_id`` reachable over edges of Hamming distance at most ``max_distance``,
    and that document is marked ``kept``. Identical fingerprints are deduplicated before the search.

    Texts with no words share fingerprint 0 and are matched like any other. Null IDs sort last. Duplicate rows
    all get the same result.
    """
    fingerprints = materialize(
        docs.select(
            document_id(), text_hash(), fingerprint("text", shingle_words).alias("node")
        )
    )
    distinct = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        )
    )
    edges = find_fingerprint_edges(
        distinct.select(col("node").alias("fingerprint")), max_distance, bucket_rows
    )

    duplicates = distinct.join(connected_components(edges), "node", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    members = materialize(
        duplicates.select(
            "node", "first_id", coalesce("component", "node").alias("component")
        )
    )
    canonical_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("leader"))
    )
    id_lookup = materialize(
        join_lookup(members, canonical_ids, "component", spread=["node"]).select(
            "node", "leader"
        )
    )

    component_id = coalesce("leader", "doc_id")
    return join_lookup(fingerprints, id_lookup, "node", spread=["doc_id"]).select(
        "doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, preserving all columns.

    If several rows have that ID and the same text, only one is kept.
    """
    return apply_dedup_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
