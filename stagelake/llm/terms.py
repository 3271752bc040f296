"""Extract words and stems from texts, and select the terms that predict a label.

A term is a lowercased word, or a prefix of four to seven characters followed by the wildcard ``*``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from stagelake.llm.arrays import (
    lengths_to_offsets,
    byte_lookup_table,
    factorize,
    offsets_to_segment_ids,
    split_words,
)
from stagelake.llm.texts import map_blocks, make_text_udf

_STEM_LENGTHS = (4, 5, 6, 7)
_SEPARATORS = ~byte_lookup_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
# A term gets full weight at one occurrence per this many words. Long texts contain many rare words by chance.
_FULL_WEIGHT_WORDS = 200


class TermWeights(NamedTuple):
    """A sparse document-term matrix, sorted by text. Weights are between 0 and 1."""

    text: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class TokenizedTexts:
    """A block of texts tokenized into words and stems."""

    def __init__(self, texts: pa.Array):
        self.lowered = pc.utf8_lower(texts)
        cleaned = pc.replace_substring_regex(
            self.lowered, r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        words, offsets = split_words(cleaned, _SEPARATORS)
        self.n_words = np.diff(offsets)
        self.text_of_word = offsets_to_segment_ids(offsets)
        self.codes, distinct = factorize(words.view(pa.string()))
        lengths = pc.utf8_length(distinct)
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(distinct, 0, size),
                pc.if_else(pc.greater_equal(lengths, size), "*", None),
                "",
            )
            for size in _STEM_LENGTHS
        )
        self._terms = pa.concat_arrays([distinct, *stems])

    def vocabulary(self) -> pa.Array:
        """Return the distinct terms in the block."""
        return self._terms.drop_null().unique()

    def places(self, vocabulary: pa.Array) -> np.ndarray:
        """Return vocabulary indices (-1 if absent): one column per distinct word, with rows for it and its stems."""
        return (
            pc.index_in(self._terms, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .reshape(1 + len(_STEM_LENGTHS), -1)
        )

    def weights(self, vocabulary: pa.Array) -> TermWeights:
        """Return the length-normalized frequency of each vocabulary term in each text, capped at 1."""
        vocab_indices = self.places(vocabulary)
        in_vocab = (vocab_indices >= 0).any(axis=0)[self.codes]
        term_ids = vocab_indices[:, self.codes[in_vocab]]
        pairs, counts = np.unique(
            (self.text_of_word[in_vocab] << 32 | term_ids)[term_ids >= 0],
            return_counts=True,
        )
        text_ids = pairs >> 32
        return TermWeights(
            text_ids,
            pairs & 0xFFFFFFFF,
            np.minimum(1, counts * _FULL_WEIGHT_WORDS / self.n_words[text_ids]),
        )


def select_predictive_terms(
    examples: DataFrame, limit: int, min_precision: float
) -> list[str]:
    """Return up to ``limit`` terms that best predict a high ``target``, which ranges from 0 to 1."""

    def sum_term_weights(block: pa.RecordBatch) -> list:
        tokenized = TokenizedTexts(block["text"])
        vocabulary = tokenized.vocabulary()
        text_ids, term_ids, weights = tokenized.weights(vocabulary)
        positive_weights = weights * block["target"].to_numpy()[text_ids]
        return [
            vocabulary,
            *(
                np.bincount(term_ids, values, len(vocabulary))
                for values in (positive_weights, weights)
            ),
        ]

    partial_sums = map_blocks(
        examples,
        sum_term_weights,
        "term string, marked double, total double",
        block_bytes=2 << 20,
    )
    sums = partial_sums.groupBy("term").agg(
        F.sum("marked").alias("marked"), F.sum("total").alias("total")
    )
    precision = col("marked") / (col("total") + 1)
    score = F.round(col("marked") * precision**3, 6)
    ranked = sums.filter(F.round(precision, 9) > min_precision).orderBy(
        score.desc(), "term"
    )
    return [row.term for row in ranked.select("term").take(limit)]


def collect_weights(
    sample: DataFrame, vocabulary: Sequence[str]
) -> tuple[pa.Table, TermWeights]:
    """Collect a bounded sample to the driver; return its columns other than ``text``, and its term weights."""
    terms = pa.array(vocabulary, pa.string())

    def vectorize(texts: pa.Array) -> pa.Array:
        text_ids, term_ids, values = TokenizedTexts(texts).weights(terms)
        entries = pa.StructArray.from_arrays(
            [term_ids.astype(np.int32), values.astype(np.float32)], ["term", "weight"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))).astype(
                np.int32
            ),
            entries,
        )

    weights = make_text_udf(vectorize, "array<struct<term: int, weight: float>>")(
        "text"
    )
    table = sample.withColumns({"weights": weights, "text": xxhash64("text")}).toArrow()
    table = table.sort_by([("text", "ascending"), ("target", "ascending")])
    vectors = table["weights"].combine_chunks()
    entries = (vectors.flatten().field(name).to_numpy() for name in ("term", "weight"))
    return table.drop_columns(["text", "weights"]), TermWeights(
        vectors.value_parent_indices().to_numpy(), *entries
    )
