"""Document-level character, word, line and repetition counts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stagelake.llm.arrays import (
    WHITESPACE,
    byte_lookup_table,
    factorize,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    unpack_binary,
)
from stagelake.llm.texts import make_text_udf

# Byte mask for each character count. UTF-8 continuation bytes (0x80 to 0xBF) are excluded.
_COUNTED_BYTES = {
    "word_chars": ~(WHITESPACE | byte_lookup_table(bytes(range(0x80, 0xC0)))),
    "n_symbols": byte_lookup_table(b"#*$%&|<>"),
    "n_capitals": byte_lookup_table(string.ascii_uppercase.encode()),
    "n_digits": byte_lookup_table(string.digits.encode()),
    "n_stops": byte_lookup_table(b".!?"),
}
_LINE_BREAK = byte_lookup_table(b"\n")

COUNTS = (*_COUNTED_BYTES, "n_words", "n_repeat_words", "n_lines", "n_dup_lines")


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of integers so that equal pairs get the same code."""
    return factorize(first.astype(np.int64) << 32 | second)[0]


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    # The same word gets a different code in each text, so a trigram spanning two texts never repeats.
    codes = _factorize_pairs(offsets_to_segment_ids(offsets), factorize(words)[0])
    trigrams = _factorize_pairs(_factorize_pairs(codes[:-2], codes[1:-1]), codes[2:])
    repeated = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    covered = np.zeros(len(codes), bool)
    covered[repeated[:, None] + np.arange(3)] = True
    return [np.diff(offsets), segment_sums(covered, offsets)]


def _line_counts(texts: pa.Array) -> list[np.ndarray]:
    lines, offsets = split_words(texts, _LINE_BREAK)
    has_word = ~pc.ascii_is_space(lines.view(pa.string())).to_numpy(
        zero_copy_only=False
    )
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            _factorize_pairs(offsets_to_segment_ids(offsets), factorize(lines)[0]),
            return_index=True,
        )[1]
    ] = False
    return [segment_sums(has_word, offsets), segment_sums(is_duplicate, offsets)]


def _compute_counts(texts: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(texts)
    histograms = np.bincount(
        256 * offsets_to_segment_ids(offsets) + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    char_counts = [
        histograms[:, byte_mask].sum(axis=1) for byte_mask in _COUNTED_BYTES.values()
    ]
    return pa.StructArray.from_arrays(
        [*char_counts, *_word_counts(texts), *_line_counts(texts)], COUNTS
    )


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of exact counts, all 0 for a null or empty text. Words are split on ASCII whitespace.

    ``word_chars`` counts the characters in words, ``n_symbols`` any of ``#*$%&|<>``, ``n_capitals`` A to Z,
    ``n_digits`` 0 to 9 and ``n_stops`` any of ``.!?``. ``n_words`` counts words, and ``n_repeat_words`` those
    in a trigram that occurs more than once in the text. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line.
    """
    return make_text_udf(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )(text)
