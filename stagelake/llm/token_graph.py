"""Build skip-chain graphs from texts: tokens with context features, linked to neighbors and repeated mentions.

Only tokens with an uppercase letter, a digit or internal punctuation, and those in a known span, become nodes.
All other words are treated as ordinary text and provide context features for their neighbors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stagelake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    span_hashes,
    run_start_mask,
)
from stagelake.llm.pii_patterns import KINDS, Span, is_card_number
from stagelake.llm.skip_chain import Graph
from stagelake.llm.texts import code_points, map_characters

LABELS = ("ordinary", *KINDS)

_SMALL, _CAPITAL, _DIGIT, _JOINER = 1, 2, 4, 8
_MIN_LINKED_LENGTH = 3


class NodeSpans(NamedTuple):
    """The location of each graph node: the index of its text and its character span in that text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _character_class(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    return _JOINER if character in "._-+@/" else 0


def _token_spans(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and class bitmasks of alphanumeric runs, allowing single internal joiners."""
    is_alnum = (classes & (_SMALL | _CAPITAL | _DIGIT)) > 0
    in_token = is_alnum | (
        (classes == _JOINER) & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
    )
    starts, ends = (
        np.flatnonzero(in_token != np.roll(in_token, 1)).reshape(-1, 2).T.copy()
    )
    return starts, ends, np.bitwise_or.reduceat(classes * in_token, starts)


def span_labels(
    tokens: NodeSpans, spans: Sequence[Sequence[Span]], default: int
) -> np.ndarray:
    """Label each token from the first span in its text that overlaps it, or with ``default`` if none does."""
    labels = np.full(len(tokens.text), default)
    starts, ends = (tokens.text << 32 | offset for offset in (tokens.start, tokens.end))
    for text_id, text_spans in enumerate(spans):
        for kind, start, end in reversed(text_spans):
            covered = slice(
                ends.searchsorted(text_id << 32 | start, "right"),
                starts.searchsorted(text_id << 32 | end),
            )
            labels[covered] = LABELS.index(kind)
    return labels


def _token_hashes(
    codes: np.ndarray,
    lowered: np.ndarray,
    classes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
):
    """Return exact and normalized token hashes. Normalizing lowercases and drops joiners and anything after ``@``."""
    offsets = lengths_to_offsets(ends - starts)
    token_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(offsets[-1]) + (starts - offsets[:-1])[token_ids]
    at_signs = np.cumsum(codes[positions] == ord("@"))
    keep_mask = (classes[positions] != _JOINER) & (
        at_signs == at_signs[offsets[:-1]][token_ids]
    )
    normalized_offsets = lengths_to_offsets(segment_sums(keep_mask, offsets))
    exact_hashes = span_hashes(codes[positions], offsets[:-1], offsets[1:])
    return exact_hashes, span_hashes(
        lowered[positions[keep_mask]], normalized_offsets[:-1], normalized_offsets[1:]
    )


def _skip_edges(keys: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Link each node in ``candidates`` to the previous and the first candidate with the same key.

    This keeps any two mentions at most two edges apart, with an edge count linear in the number of mentions.
    """
    nodes = candidates[np.argsort(keys[candidates], kind="stable")]
    positions = np.arange(len(nodes))
    first = np.maximum.accumulate(np.where(run_start_mask(keys[nodes]), positions, 0))
    after_first = positions[positions > first]
    after_second = positions[positions > first + 1]
    return nodes[
        np.hstack([[after_first - 1, after_first], [first[after_second], after_second]])
    ]


def build_graph(
    texts: Sequence[str], known_spans: Sequence[Sequence[Span]]
) -> tuple[Graph, NodeSpans]:
    """Build the graph for a block of texts, clamping nodes in each text's ``known_spans`` to the span's label.

    Edge types: neighbors separated by one space, other neighbors, identical mentions, similar mentions.
    """
    codes, offsets = code_points(texts)
    classes = map_characters(codes, _character_class, np.uint8)
    lowered = map_characters(
        codes, lambda character: ord(character.lower()[0]), np.uint32
    )
    starts, ends, class_masks = _token_spans(classes)
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    tokens = NodeSpans(text_ids, starts - offsets[text_ids], ends - offsets[text_ids])
    fixed_labels = span_labels(tokens, known_spans, default=-1)
    is_node = (class_masks != _SMALL) | (fixed_labels >= 0)
    nodes = np.flatnonzero(is_node)

    word_hashes = span_hashes(lowered, starts, ends)
    word_shapes = 16 * classes[starts] + class_masks

    def get_neighbor(
        values: np.ndarray, step: int, default: np.ndarray | int = 0
    ) -> np.ndarray:
        neighbor = np.clip(nodes + step, 0, max(len(text_ids) - 1, 0))
        return np.where(
            (neighbor == nodes + step) & (text_ids[neighbor] == text_ids[nodes]),
            values[neighbor],
            default,
        )

    exact_hashes, normalized_hashes = _token_hashes(
        codes, lowered, classes, starts[nodes], ends[nodes]
    )
    text_salt = mix64(text_ids.astype(np.uint64) + 1)
    keys = normalized_hashes ^ text_salt[nodes]
    seen_lowercase = np.asarray(
        pc.is_in(keys, pa.array((word_hashes ^ text_salt)[~is_node]))
    ).astype(np.uint64)
    lengths = (ends - starts)[nodes]
    is_card = np.zeros(len(nodes), np.uint64)
    for i in np.flatnonzero(
        (lengths >= 14) & (class_masks[nodes] | _JOINER == _DIGIT | _JOINER)
    ):
        is_card[i] = is_card_number(
            texts[text_ids[nodes[i]]][tokens.start[nodes[i]] : tokens.end[nodes[i]]]
        )

    shape = word_shapes[nodes]
    length_bin = np.searchsorted([2, 3, 5, 8, 13, 20, 32], lengths, "right").astype(
        np.uint64
    )
    gap_starts = np.append(
        get_neighbor(ends, -1, offsets[text_ids[nodes]]), ends[nodes]
    )
    gap_ends = np.append(
        starts[nodes], get_neighbor(starts, 1, offsets[text_ids[nodes] + 1])
    )
    gap_before, gap_after = np.split(span_hashes(lowered, gap_starts, gap_ends), 2)
    prev_word = get_neighbor(word_hashes, -1)
    prev2_word = get_neighbor(word_hashes, -2)
    adjacent_repeat = (
        (word_hashes[nodes] == prev_word)
        | (word_hashes[nodes] == get_neighbor(word_hashes, 1))
    ).astype(np.uint64)
    # The prior that most tokens are ordinary should apply once per entity, not again at each later mention.
    skip_edges = _skip_edges(
        keys, np.flatnonzero((lengths >= _MIN_LINKED_LENGTH) & (adjacent_repeat == 0))
    )
    repeat_type = np.zeros(len(nodes), np.uint64)
    repeat_type[skip_edges[1]] = 1
    repeat_type[skip_edges[1, prev_word[skip_edges[0]] == prev_word[skip_edges[1]]]] = 2
    conjunctions = [
        (repeat_type, adjacent_repeat),
        (shape, length_bin, is_card),
        (shape, seen_lowercase),
        (shape, gap_before),
        (shape, gap_after),
        (shape, get_neighbor(word_shapes, -1), get_neighbor(word_shapes, 1)),
        (word_hashes[nodes],),
        (prev_word,),
        (prev_word, gap_before),
        (prev_word, prev2_word),
        (prev2_word, get_neighbor(word_shapes, -1)),
    ]
    features = np.zeros((len(conjunctions), len(nodes)), np.uint64)
    for index, parts in enumerate(conjunctions):
        for part in parts:
            features[index] = mix64(features[index] + part + np.uint64(index << 32))

    adjacent = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(text_ids[nodes]) == 0))
    chain = np.array([adjacent, adjacent + 1])
    single_space = (starts[nodes[chain[1]]] - ends[nodes[chain[0]]] == 1) & (
        codes[ends[nodes[chain[0]]]] == ord(" ")
    )
    identical = exact_hashes[skip_edges[0]] == exact_hashes[skip_edges[1]]
    edges = [
        chain[:, single_space],
        chain[:, ~single_space],
        skip_edges[:, identical],
        skip_edges[:, ~identical],
    ]
    return Graph(features, fixed_labels[nodes], edges), NodeSpans(
        *(values[nodes] for values in tokens)
    )
