"""Zstandard dictionaries, which let small frames compress nearly as well as one long stream."""

from __future__ import annotations

from collections.abc import Iterable

import zstandard

DICTIONARY_BYTES = 110 << 10
SAMPLE_ROWS = 2000
# Longer values compress well without a dictionary, so they are not worth sampling.
SAMPLE_BYTES = 16 << 10

_LEVEL = 3


def train_dictionary(samples: Iterable[bytes]) -> bytes:
    """Train a dictionary on deduplicated samples, regardless of order. Return empty bytes if there are too few."""
    unique_samples = sorted(set(samples) - {b""})
    size = min(DICTIONARY_BYTES, sum(map(len, unique_samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, unique_samples, k=256, d=6, level=_LEVEL, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


class Codec:
    """Factory for compressors and decompressors that share a dictionary. Pass empty bytes for no dictionary."""

    def __init__(self, dictionary: bytes):
        self._options = (
            {"dict_data": zstandard.ZstdCompressionDict(dictionary)}
            if dictionary
            else {}
        )

    def compressor(self) -> zstandard.ZstdCompressor:
        """Create a compressor that writes the content size, dictionary ID and a checksum to each frame."""
        return zstandard.ZstdCompressor(
            level=_LEVEL, write_checksum=True, **self._options
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        """It refuses frames of another dictionary, and frames whose size or checksum is wrong."""
        return zstandard.ZstdDecompressor(**self._options)
