"""Array arithmetic that tasks use to treat a block of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Tell for each element whether it differs from the one before it."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and their bounds. The bytes are not copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per run of ``data``: the inverse of ``unpack``, for elements of any width."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each run of binary values."""
    data, value_bounds = unpack_binary(values)
    return pack_binary(data, value_bounds[bounds])


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values in the order in which they appear; return each value's number, and them."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """The runs of bytes between ``separators`` in all texts, and the bounds of each text's among them."""
    data, bounds = unpack_binary(texts)
    inside = ~separators.take(data)
    changes = np.append(run_start_mask(inside), True)
    changes[bounds] = True
    edges = np.flatnonzero(changes)
    is_word = inside[edges[:-1]]
    return pack_binary(data, edges).filter(is_word), np.searchsorted(
        edges[:-1][is_word], bounds
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys one to one, with the finalizer of SplitMix64."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


class SpanHasher:
    """Hashes any span of an array in constant time, from prefix sums of a polynomial."""

    def __init__(self, codes: np.ndarray):
        self._powers = np.cumprod(np.full(len(codes) + 1, HASH_BASE, np.uint64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(HASH_BASE, -len(codes), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._unshift
        )


def span_hashes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int = 1 << 18
) -> np.ndarray:
    """What ``SpanHasher`` gives, with prefix sums only over the spans that start in one window at a time."""
    hashes = np.zeros(len(starts), np.uint64)
    order = np.argsort(starts, kind="stable")
    for own in np.split(order, np.flatnonzero(run_start_mask(starts[order] // window)))[
        1:
    ]:
        first = starts[own[0]]
        hashes[own] = SpanHasher(codes[first : ends[own].max()])(
            starts[own] - first, ends[own] - first
        )
    return hashes


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table; the table's length for a key that it lacks."""
    places = np.searchsorted(table, keys)
    if len(table):
        places[table.take(places, mode="clip") != keys] = len(table)
    return places
