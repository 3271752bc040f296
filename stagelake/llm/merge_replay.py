"""Byte-level BPE that replays a vocabulary's merges over all distinct words of a corpus at once.

An inverted index maps each pair of adjacent tokens to the positions where it occurs. Merges are applied in
rank order, each vectorized over all its positions, and only the pairs adjacent to a merge are reindexed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import BinaryType, StructField, StructType

from stagelake.llm.arrays import (
    lengths_to_offsets,
    factorize,
    find_sorted,
    concat_segments,
    offsets_to_segment_ids,
    pack_binary,
    run_start_mask,
    unpack_binary,
)
from stagelake.llm.texts import (
    BLOCK_BYTES,
    iter_block_slices,
    document_id,
    map_blocks,
    sanitize_text,
)
from stagelake.llm.tokenizing import (
    ID_TYPE,
    SHARED_CHUNK_BYTES,
    CorpusEncoder,
    prepare_encoder,
)

# Pre-tokenization pattern for byte-level vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NONE = -1
# A replay has a fixed overhead per rank regardless of word count, so texts and words are processed in large blocks.
_TEXT_BLOCK_BYTES = 6 << 20
_REPLAY_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank, plus every token pair whose concatenation is also a token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary that uses each token's rank as its id. Every single byte must be a token."""
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            tokens=pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary()),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=np.array([pair for pair, _ in merges], np.int64),
            pair_ranks=np.array([*(rank for _, rank in merges), _NONE], np.int32),
        )

    @classmethod
    def load(cls, path: Path | str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        return self.pair_ranks[
            find_sorted(self.pairs, left.astype(np.int64) << 32 | right)
        ]


class _MergeState:
    """Words stored as linked lists of tokens, with an inverted index from merge rank to pair positions."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self.bounds = unpack_binary(words)
        self.vocabulary = vocabulary
        self.word = offsets_to_segment_ids(self.bounds)
        # The extra element at position -1 is a sentinel for anything outside the word.
        self.token = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
        self.pair_rank = np.full_like(self.token, _NONE)
        self.before = np.arange(-1, len(data), dtype=np.int32)
        self.after = self.before + 2
        self.before[self.bounds[:-1]] = self.after[self.bounds[1:] - 1] = _NONE
        self.postings: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []
        self._index(np.arange(len(data), dtype=np.int32))

    def _index(self, positions: np.ndarray) -> np.ndarray:
        """Index the pairs that now start at ``positions`` and return their ranks. Older entries become stale."""
        ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        self.pair_rank[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        entry_ranks = entries >> 32
        entry_positions = entries.astype(np.int32)
        starts = np.flatnonzero(run_start_mask(entry_ranks)).tolist()
        for rank, start, end in zip(
            entry_ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.postings:
                heapq.heappush(self.waiting, rank)
            self.postings.setdefault(rank, []).append(entry_positions[start:end])
        return ranks

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one starting from the left."""
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        self.token[positions] = rank
        self.token[right_positions] = self.pair_rank[right_positions] = _NONE
        self.after[positions] = self.after[right_positions]
        self.before[self.after[positions]] = positions

    def run(self, one_by_one: bool) -> np.ndarray:
        """Apply all merges and return a mask of the words where a merge created a higher-priority pair."""
        out_of_order = np.zeros(len(self.bounds) - 1, bool)

        def flag_out_of_order(positions: np.ndarray, ranks: np.ndarray) -> None:
            out_of_order[self.word[positions[(ranks != _NONE) & (ranks < rank)]]] = True

        while self.waiting:
            rank = heapq.heappop(self.waiting)
            candidates = np.sort(np.concatenate(self.postings.pop(rank)))
            candidates = candidates[
                (self.pair_rank[candidates] == rank) & run_start_mask(candidates)
            ]
            if not len(candidates):
                continue
            merged = (
                candidates[run_start_mask(self.word[candidates])]
                if one_by_one
                else self._without_overlaps(candidates)
            )
            # Adjacent merges form an intermediate pair: the first one's result and the second one's left token.
            adjacent = merged[1:][self.after[self.after[merged[:-1]]] == merged[1:]]
            if len(adjacent):
                flag_out_of_order(
                    adjacent,
                    self.vocabulary.merged(
                        np.full_like(adjacent, rank), self.token[adjacent]
                    ),
                )
            self._merge(merged, rank)
            predecessors = self.before[merged]
            affected = np.concatenate(
                [
                    candidates if one_by_one else merged,
                    predecessors[predecessors != _NONE],
                ]
            )
            flag_out_of_order(affected, self._index(affected))
        return out_of_order

    def ids(self) -> pa.Array:
        active_positions = np.flatnonzero(self.token != _NONE)
        return pack_binary(
            self.token[active_positions].astype(ID_TYPE),
            np.searchsorted(active_positions, self.bounds),
        )


def replay_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each word as binary token ids. Words must be non-empty; an in-vocabulary word maps to its own token.

    If the vocabulary's ranks differ from its training order, a merge can create a pair that takes priority
    over the word's remaining merges of the same rank. Such words fall back to one merge at a time.
    """
    batch_state = _MergeState(words, vocabulary)
    out_of_order = batch_state.run(one_by_one=False)
    fallback_state = _MergeState(words.filter(out_of_order), vocabulary)
    fallback_state.run(one_by_one=True)
    ids = pc.replace_with_mask(batch_state.ids(), out_of_order, fallback_state.ids())
    vocab_indices = pc.index_in(words, vocabulary.tokens)
    whole_word_ids = pack_binary(
        vocab_indices.fill_null(0).to_numpy().astype(ID_TYPE), np.arange(len(words) + 1)
    )
    return pc.if_else(vocab_indices.is_valid(), whole_word_ids, ids)


def _build_corpus_encoder(
    docs: DataFrame, vocabulary: Vocabulary, shared_bytes: int
) -> CorpusEncoder:
    def encode_chunks(chunks: pa.Array) -> pa.Array:
        encoded = []
        for block in iter_block_slices(chunks, _REPLAY_BLOCK_BYTES):
            matches = list(
                map(
                    regex.compile(SPLIT_PATTERN).findall,
                    chunks[block].cast(pa.string()).to_pylist(),
                )
            )
            codes, words = factorize(
                pa.array(chain.from_iterable(matches), pa.binary())
            )
            ids = replay_merges(words, vocabulary).take(codes)
            encoded.append(
                concat_segments(ids, lengths_to_offsets(list(map(len, matches))))
            )
        return pa.concat_arrays(encoded)

    encoder = prepare_encoder(docs, encode_chunks, len(vocabulary.tokens), shared_bytes)
    return replace(encoder, block_bytes=_TEXT_BLOCK_BYTES)


def _decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(ids)
    token_bytes = tokens.take(data.view(ID_TYPE))
    if token_bytes.null_count:
        raise ValueError("an id is not in the vocabulary")
    return concat_segments(token_bytes, offsets // ID_TYPE.itemsize)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, shared_bytes: int = SHARED_CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and binary ``ids`` for every row, matching ``tiktoken`` without special tokens.

    Merges are replayed over a lookup table of the corpus's common words, of which ``shared_bytes`` are
    broadcast, and in each task over the distinct words missing from that table. Null or empty text produces
    no tokens. Rows with a null or duplicate ``doc_id`` are encoded normally.
    """
    return _build_corpus_encoder(docs, vocabulary, shared_bytes).encode(docs)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the binary ``ids`` to bytes in the ``decoded`` column. Null ``ids`` are treated as empty.

    An out-of-vocabulary id fails the job.
    """
    tokens = vocabulary.tokens

    def decode_block(block: pa.RecordBatch) -> list[pa.Array]:
        return [*block.columns, _decode_ids(block["ids"], tokens)]

    input_df = encoded_df.drop("decoded").withColumn("ids", coalesce("ids", lit(b"")))
    return map_blocks(
        input_df,
        decode_block,
        StructType([*input_df.schema, StructField("decoded", BinaryType())]),
        "ids",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, shared_bytes: int = SHARED_CHUNK_BYTES
) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` so that each task uses a single Python worker."""
    encoder = _build_corpus_encoder(docs, vocabulary, shared_bytes)
    tokens = vocabulary.tokens

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in encoder.encode_batches(batches, end_id=None):
            for block in iter_block_slices(encoded["ids"], BLOCK_BYTES):
                yield encoded[block].append_column(
                    "decoded", _decode_ids(encoded["ids"][block], tokens)
                )

    texts_df = docs.select(document_id(), sanitize_text())
    return texts_df.mapInArrow(
        encode_and_decode, "doc_id bigint, ids binary, decoded binary"
    )
