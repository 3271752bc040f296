"""Exact deduplication using an index of cuckoo filters, sharded by text digest.

Texts are duplicates if they are identical after ASCII lowercasing. A filter miss means the digest is new, so its
text is never compared. Filter hits are verified by bucketing the texts by digest and comparing them in full.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    substring,
    translate,
)

from stagelake.llm.cuckoo import CuckooFilter, CountedKeySet
from stagelake.llm.grouping import (
    LOOKUP_BROADCAST_BYTES,
    join_lookup,
    apply_dedup_decisions,
)
from stagelake.llm.texts import document_id, make_text_udf, text_hash, sanitize_text
from stagelake.operators.joins import broadcast_if_small, join_null_safe
from stagelake.sources.locations import read_marker, write_marker
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import empty_table, scan_parquet, write_partitioned

KEYS_PER_SHARD = 1 << 20

_CONTENT_BUCKETS = 64
_ENTRY_SCHEMA = "doc_id bigint, text_hash bigint, text_sha256 string, key bigint"
_CONTENT_SCHEMA = f"{_ENTRY_SCHEMA}, text string, bucket int"
_SHARD_SCHEMA = "shard bigint, slots binary, keys array<bigint>, copies array<bigint>, hits array<bigint>"


def _sha256_digests(texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(text).hexdigest() for text in lowercased], pa.string()
    )


def _normalized_text() -> Column:
    return translate("text", string.ascii_uppercase, string.ascii_lowercase).alias(
        "normalized"
    )


def _with_dedup_keys(docs: DataFrame) -> DataFrame:
    """Convert documents to index rows. The filter ``key`` is the first 60 bits of the SHA-256 digest."""
    digest = make_text_udf(_sha256_digests, "string")("text").alias("text_sha256")
    # Keep the key non-nullable, or joins would infer a not-null filter that hashes every text again.
    key = coalesce(conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint"), lit(0))
    hashed_docs = docs.select(document_id(), text_hash(), digest, sanitize_text())
    return hashed_docs.withColumns(
        {"key": key, "bucket": (key % _CONTENT_BUCKETS).cast("int")}
    )


def _preaggregate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count keys within each partition so that large duplicate groups do not skew a shard."""
    if keys := [batch["key"].to_numpy() for batch in batches]:
        yield pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["key", "copies"]
        )


def _load_filter(shard: pa.Table) -> CuckooFilter:
    if not len(shard):
        return CuckooFilter.empty()
    return CuckooFilter(np.frombuffer(shard["slots"][0].as_py(), "<u2").copy())


def _load_key_set(shard: pa.Table) -> CountedKeySet:
    if not len(shard):
        return CountedKeySet.empty()
    return CountedKeySet(
        _load_filter(shard),
        *(shard[name][0].values.to_numpy() for name in ("keys", "copies", "hits")),
    )


@dataclass(frozen=True)
class DedupIndex:
    """An immutable index of the current documents in a corpus. Updates return a new index.

    ``shards`` has one row per filter, ``entries`` has one row per document, and ``content`` is ``entries`` plus
    the text. Until the index is saved, texts are read from the inserted DataFrames.
    """

    shard_count: int
    shards: DataFrame
    entries: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> DedupIndex:
        """Create an empty index sharded for ``expected_documents``. The filters grow if that count is exceeded."""
        # Use several shards per task to balance the hash partitioning.
        min_shards = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        tables = (
            empty_table(spark, schema)
            for schema in (_SHARD_SCHEMA, _ENTRY_SCHEMA, _CONTENT_SCHEMA)
        )
        return cls(max(min_shards, expected_documents // KEYS_PER_SHARD), *tables)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> DedupIndex:
        """Load a saved index."""
        schemas = {
            "shards": _SHARD_SCHEMA,
            "entries": _ENTRY_SCHEMA,
            "content": _CONTENT_SCHEMA,
        }
        tables = (
            scan_parquet(spark, f"{location}/{name}", schema)
            for name, schema in schemas.items()
        )
        return cls(int(read_marker(spark, f"{location}/shard_count")), *tables)

    def save(self, location: str) -> DedupIndex:
        """Write the index to a new directory, partitioning texts by digest bucket, and return the reloaded index."""
        spark = self.shards.sparkSession
        self.shards.write.parquet(f"{location}/shards")
        self.entries.write.parquet(f"{location}/entries")
        write_partitioned(
            self.content, f"{location}/content", ["bucket"], replace="nothing"
        )
        write_marker(spark, f"{location}/shard_count", str(self.shard_count))
        return self.load(spark, location)

    def _per_shard(
        self, shards: DataFrame, keys: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        sharded_keys = keys.withColumn("shard", col("key") % self.shard_count)
        return materialize(
            shards.groupBy("shard")
            .cogroup(sharded_keys.groupBy("shard"))
            .applyInArrow(func, schema)
        )

    def _changed_shards(self, entries: DataFrame, update_fn: Callable) -> DataFrame:
        def update_shard(
            group_key: tuple, shard: pa.Table, key_counts: pa.Table
        ) -> pa.Table:
            key_set = _load_key_set(shard)
            update_fn(
                key_set, key_counts["key"].to_numpy(), key_counts["copies"].to_numpy()
            )
            arrays = (
                pa.array([values], pa.list_(pa.int64()))
                for values in (key_set.keys, key_set.copies, key_set.hits)
            )
            return pa.table(
                [[group_key[0].as_py()], [key_set.cuckoo.slots.tobytes()], *arrays],
                shard.column_names,
            )

        key_counts = entries.select("key").mapInArrow(
            _preaggregate_keys, "key bigint, copies bigint"
        )
        return self._per_shard(self.shards, key_counts, update_shard, _SHARD_SCHEMA)

    def insert(self, docs: DataFrame) -> DedupIndex:
        """Return a new index with every row of ``docs`` added."""
        new_rows = _with_dedup_keys(docs)
        entries = materialize(new_rows.select(self.entries.columns))
        shards = self._changed_shards(entries, CountedKeySet.add)
        return DedupIndex(
            self.shard_count,
            shards,
            self.entries.union(entries),
            self.content.unionByName(new_rows),
        )

    def delete(self, docs: DataFrame) -> DedupIndex:
        """Return a new index without the documents whose ``doc_id`` is in ``docs``. Unknown IDs are ignored."""
        ids = broadcast_if_small(
            materialize(docs.select(document_id()).distinct()), LOOKUP_BROADCAST_BYTES
        )
        shards = self._changed_shards(
            join_null_safe(self.entries, ids, ["doc_id"], "left_semi"),
            CountedKeySet.remove,
        )
        remaining = (
            join_null_safe(table, ids, ["doc_id"], "left_anti")
            for table in (self.entries, self.content)
        )
        return DedupIndex(self.shard_count, shards, *remaining)

    def _verified(self, hits: DataFrame, content: DataFrame) -> DataFrame:
        """Return one row per distinct text matching the materialized keys in ``hits``, using map-side aggregation."""
        candidates = join_lookup(content, hits, "key", spread=["doc_id"], how="inner")
        groups = candidates.groupBy("text_sha256", _normalized_text())
        return groups.agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``group_size`` for each row of ``docs`` whose text is in the index.

        Probing reads only the filters, and verification reads only the buckets that have hits.
        """

        def probe_shard(shard: pa.Table, query_keys: pa.Table) -> pa.Table:
            return query_keys.select(["key"]).filter(
                _load_filter(shard).contains(query_keys["key"].to_numpy())
            )

        query_docs = _with_dedup_keys(docs)
        filters = self.shards.select("shard", "slots")
        hits = self._per_shard(
            filters, query_docs.select("key").distinct(), probe_shard, "key bigint"
        )
        buckets = [
            bucket
            for (bucket,) in hits.select(col("key") % _CONTENT_BUCKETS)
            .distinct()
            .collect()
        ]
        indexed_groups = materialize(
            self._verified(hits, self.content.filter(col("bucket").isin(buckets)))
        )
        candidates = join_lookup(
            query_docs, indexed_groups, "text_sha256", spread=["doc_id"], how="inner"
        )
        return candidates.filter(_normalized_text() == col("normalized")).select(
            "doc_id", "keep_id", "group_size"
        )

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` per entry."""
        hits = self.shards.select(explode("hits").alias("key"))
        duplicate_groups = materialize(
            self._verified(hits, self.content)
            .filter("group_size > 1")
            .drop("normalized")
        )
        keep_id = coalesce("keep_id", "doc_id")
        return join_lookup(
            self.entries, duplicate_groups, "text_sha256", spread=["doc_id"]
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "text_sha256",
            "text_hash",
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return a dedup decision per row (see ``DedupIndex.verdicts``), keeping the largest ``doc_id`` per text.

    Null and empty texts are treated as equal, and null IDs sort lowest. Repeated rows each count toward
    ``group_size`` and receive the same decision.
    """
    return DedupIndex.empty(docs.sparkSession, docs.count()).insert(docs).verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per text, as chosen by ``find_exact_duplicates``, preserving all columns."""
    return apply_dedup_decisions(
        docs, find_exact_duplicates(docs).filter("group_size > 1")
    )
