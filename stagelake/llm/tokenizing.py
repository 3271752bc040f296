"""Corpus tokenization that encodes each distinct word once instead of at every occurrence.

Texts are split into chunks (a word plus its leading whitespace) at boundaries that no token crosses.
Spark counts chunks across the corpus. The most frequent are encoded once and broadcast as a cache, and each
task encodes its own cache misses. This avoids shuffling the texts, and the resulting token ids never depend
on the cache contents.

Token ids are represented as binary values of packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from stagelake.functions.quoting import column
from stagelake.llm.arrays import (
    WHITESPACE,
    SpanHasher,
    lengths_to_offsets,
    byte_lookup_table,
    factorize,
    find_sorted,
    concat_segments,
    pack_binary,
    unpack_binary,
)
from stagelake.llm.grouping import most_frequent
from stagelake.llm.texts import (
    BLOCK_BYTES,
    iter_block_slices,
    document_id,
    map_blocks,
    release_memory,
    sanitize_text,
)
from stagelake.operators.partitioning import target_task_count
from stagelake.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")
SHARED_CHUNK_BYTES = 10 << 20

# Chunks are deduplicated per block, so larger blocks send fewer rows to the count aggregation.
_COUNTING_BLOCK_BYTES = 32 << 20
# Each distinct chunk is looked up once per block, so larger blocks need fewer lookups per byte.
_ENCODING_BLOCK_BYTES = 4 << 20
_CHUNKS_PER_CALL = 256

_LETTERS = byte_lookup_table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = byte_lookup_table(b".,;:!?#$%&*")

# The last two UTF-8 bytes of each non-ASCII character that a split pattern may treat as whitespace.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "\u180e"
]

# Normalizers whose output for a chunk does not depend on the surrounding text.
_CHUNK_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

ChunkEncoder = Callable[[pa.Array], pa.Array]
"""Maps an array of distinct UTF-8 chunks to the token ids of each chunk."""


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def token_count(ids: Column | str = "ids") -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(column(ids)) / ID_TYPE.itemsize).cast("bigint")


def id_list(ids: Column | str = "ids") -> Column:
    """Convert binary token ids to ``array<int>``. Null becomes an empty array."""

    def to_lists(values: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(values)
        return pa.ListArray.from_arrays(
            (offsets // ID_TYPE.itemsize).astype(np.int32), data.view("<i4")
        )

    return arrow_udf(to_lists, "array<int>")(column(ids))


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks; return the flat chunk array and each text's offsets into it.

    Splits occur at the start of a whitespace run and where punctuation follows an ASCII letter.
    """
    data, text_offsets = unpack_binary(texts)
    byte_classes = (WHITESPACE + 2 * _LETTERS + 3 * _PUNCTUATION).astype(np.uint8)[data]
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((prev_class != 1) & (next_class == 1)) | (
        (prev_class == 2) & (next_class == 3)
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[multibyte_ends - 2].astype(np.uint16) << 8 | data[multibyte_ends - 1]
    )
    is_boundary[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return pack_binary(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _pipeline_steps(step: dict | None, key: str) -> list[dict]:
    return step.get(key, [step]) if step else []


def _is_chunk_safe(config: dict) -> bool:
    """Return whether encoding chunk by chunk is guaranteed to match encoding the whole text for this config."""
    pre_tokenizers = _pipeline_steps(config["pre_tokenizer"], "pretokenizers")

    def splits_words(step: dict) -> bool:
        return step.get("use_regex", False) or step.get("pattern") == {
            "Regex": _WORD_PATTERN
        }

    def is_chunk_safe_token(token: dict) -> bool:
        uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not uses_context and bool(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"])
        )

    return (
        all(
            step in _CHUNK_SAFE_NORMALIZERS
            for step in _pipeline_steps(config["normalizer"], "normalizers")
        )
        and any(map(splits_words, pre_tokenizers))
        and all(
            splits_words(step) or step["type"] == "ByteLevel" for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(map(is_chunk_safe_token, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _encode_with_hf_tokenizer(
    chunks: pa.Array, tokenizer: Broadcast[Tokenizer], match_special: bool
) -> pa.Array:
    """Encode chunks with Hugging Face ``tokenizers``. Each worker loads the broadcast once for all its tasks."""
    # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # This setting is not serialized with the tokenizer, so set it on the worker.
    tokenizer.value.encode_special_tokens = not match_special
    encoded = [pa.array([], pa.binary())]
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        strings = chunks.slice(start, _CHUNKS_PER_CALL).cast(pa.string()).to_pylist()
        ids = [
            result.ids
            for result in tokenizer.value.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        encoded.append(
            pack_binary(
                np.fromiter(chain.from_iterable(ids), ID_TYPE),
                lengths_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(encoded)


def _frequent_chunks(docs_df: DataFrame, limit_bytes: int) -> DataFrame:
    """Return the chunks that occur in the most blocks (at least two), up to ``limit_bytes`` in total."""

    def get_distinct_chunks(block: pa.RecordBatch) -> list[pa.Array]:
        arrays = [
            split_chunks(block["text"][rows])[0].unique()
            for rows in iter_block_slices(block["text"], BLOCK_BYTES)
        ]
        return [pa.chunked_array(arrays).unique()]

    chunks_df = map_blocks(
        docs_df.select(sanitize_text()),
        get_distinct_chunks,
        "chunk binary",
        block_bytes=_COUNTING_BLOCK_BYTES,
    )
    counts_df = materialize(chunks_df.groupBy("chunk").count().filter("count > 1"))
    return most_frequent(counts_df, octet_length("chunk"), limit_bytes).select("chunk")


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(chunks)
    return SpanHasher(data)(offsets[:-1], offsets[1:]).astype(np.int64)


def _lookup_chunk_indices(cached_hashes: pa.Array, chunks: pa.Array) -> pa.Array:
    """Return the index of each chunk's hash in the sorted ``cached_hashes``, or null if absent."""
    hashes = _hash_chunks(chunks)
    # Look up keys in ascending order to traverse the table once and avoid a CPU cache miss per lookup.
    order = np.argsort(hashes)
    indices = np.empty_like(order)
    indices[order] = find_sorted(cached_hashes.to_numpy(), hashes[order])
    return pa.array(indices, mask=indices == len(cached_hashes))


@dataclass(frozen=True)
class CorpusEncoder:
    """Tokenizes blocks of texts. Correct for any input, but fastest on the corpus it was prepared for."""

    encode_block: Callable[[pa.Array], pa.Array]
    vocabulary_size: int
    block_bytes: int = BLOCK_BYTES

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch], end_id: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Encode Arrow batches as ``encode`` does, so a task can consume the ids without a second Python worker."""
        suffix = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            for block in iter_block_slices(batch["text"], self.block_bytes):
                ids = pc.binary_join_element_wise(
                    self.encode_block(batch["text"][block]), suffix, b""
                )
                yield pa.record_batch([batch["doc_id"][block], ids], ["doc_id", "ids"])
            del batch
            release_memory()

    def encode(self, docs_df: DataFrame, end_id: int | None = None) -> DataFrame:
        """Return ``doc_id`` and binary ``ids`` for each row in input order, appending ``end_id`` if given."""
        texts_df = docs_df.select(document_id(), sanitize_text())
        return texts_df.mapInArrow(
            partial(self.encode_batches, end_id=end_id), "doc_id bigint, ids binary"
        )


def prepare_encoder(
    docs_df: DataFrame,
    encode_chunks: ChunkEncoder,
    vocabulary_size: int,
    shared_bytes: int,
) -> CorpusEncoder:
    """Build an encoder that pre-encodes and broadcasts up to ``shared_bytes`` of the most frequent chunks."""
    spark = docs_df.sparkSession
    chunks_df = _frequent_chunks(docs_df, shared_bytes).repartition(
        target_task_count(spark)
    )

    def build_cache_entries(block: pa.RecordBatch) -> list:
        return [
            _hash_chunks(block["chunk"]),
            block["chunk"],
            encode_chunks(block["chunk"]),
        ]

    table = map_blocks(
        chunks_df, build_cache_entries, "hash bigint, chunk binary, ids binary", "chunk"
    ).toArrow()
    cache = spark.sparkContext.broadcast(
        [array.combine_chunks() for array in table.sort_by("hash").columns]
    )

    def encode_block(texts: pa.Array) -> pa.Array:
        cached_hashes, cached_chunks, cached_ids = cache.value
        chunks, offsets = split_chunks(texts)
        codes, distinct_chunks = factorize(chunks)
        cache_indices = _lookup_chunk_indices(cached_hashes, distinct_chunks)
        is_cache_miss = pc.not_equal(
            cached_chunks.take(cache_indices), distinct_chunks
        ).fill_null(True)
        candidate_ids = cached_ids.take(cache_indices).cast(pa.binary())
        ids = pc.replace_with_mask(
            candidate_ids,
            is_cache_miss,
            encode_chunks(distinct_chunks.filter(is_cache_miss)),
        )
        return concat_segments(ids.take(codes), offsets)

    return CorpusEncoder(encode_block, vocabulary_size, _ENCODING_BLOCK_BYTES)


def prepare_hf_encoder(
    docs_df: DataFrame,
    path: Path | str,
    shared_bytes: int = SHARED_CHUNK_BYTES,
    match_special: bool = False,
) -> CorpusEncoder:
    """Build an encoder that matches Hugging Face ``tokenizers`` for this file with ``add_special_tokens=False``.

    By default, special token strings are encoded as plain text to prevent control token injection. Set
    ``match_special`` to encode them as special tokens when the texts contain them intentionally.

    Executors do not need a copy of the file. If tokens could cross chunk boundaries, the encoder falls back to
    encoding whole texts.
    """
    config_json = Path(path).read_text("utf-8")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary_size = max(tokenizer.get_vocab().values()) + 1
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)
    encode = partial(
        _encode_with_hf_tokenizer,
        tokenizer=broadcast_tokenizer,
        match_special=match_special,
    )
    if _is_chunk_safe(json.loads(config_json)):
        return prepare_encoder(docs_df, encode, vocabulary_size, shared_bytes)
    return CorpusEncoder(encode, vocabulary_size)
