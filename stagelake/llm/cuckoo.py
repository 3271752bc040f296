"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for 64-bit keys."""

from __future__ import annotations

import numpy as np

from stagelake.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 100
_FIRST_BUCKETS = 64
_KEYS_PER_BATCH = 1024


class CuckooFilter:
    """Stores each key's 16-bit fingerprint (tag) in one of two buckets. False positive rate: about 1 in 8,000."""

    def __init__(self, slots: np.ndarray):
        """Initialize from an array of tags, where 0 marks an empty slot. The bucket count must be a power of two."""
        self.slots = slots.reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def empty(cls, num_buckets: int = _FIRST_BUCKETS) -> CuckooFilter:
        """Create an empty filter."""
        return cls(np.zeros(num_buckets * _SLOTS_PER_BUCKET, "<u2"))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.slots))).astype(np.int64)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64))
        return self._bucket(hashes), ((hashes >> 32) % 0xFFFF + 1).astype(np.uint16)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(mix64(tags.astype(np.uint64)))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        buckets, tags = self._locate(keys)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, tags)]]
        )
        return (candidates == tags[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, in which case tags were lost and the filter must be rebuilt."""
        if len(keys) > self.slots.size:
            return False
        buckets, tags = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(tags):
                break
            # Insert one tag per bucket per iteration. A full bucket evicts a tag to its alternate bucket.
            bucket_idx, tag_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[bucket_idx] == 0
            slot_idx = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET),
            )
            self.slots[bucket_idx, slot_idx], tags[tag_idx] = (
                tags[tag_idx],
                self.slots[bucket_idx, slot_idx],
            )
            buckets = self._other(buckets, tags)[tags != 0]
            tags = tags[tags != 0]
        return not len(tags)

    def delete(self, keys: np.ndarray) -> None:
        """Remove one tag per key. Deleting a key that was never inserted may remove another key's tag."""
        buckets, tags = self._locate(keys)
        # A bucket pair holds at most eight identical tags, and each key alternates between its two buckets.
        for _ in range(4 * _SLOTS_PER_BUCKET):
            matches = self.slots[buckets] == tags[:, None]
            match_idx = np.flatnonzero(matches.any(axis=1))
            slot_idx = buckets[match_idx] * _SLOTS_PER_BUCKET + matches[
                match_idx
            ].argmax(axis=1)
            slots_to_clear, first_idx = np.unique(slot_idx, return_index=True)
            self.slots.flat[slots_to_clear] = 0
            buckets, tags = (
                np.delete(values, match_idx[first_idx])
                for values in (self._other(buckets, tags), tags)
            )


class CountedKeySet:
    """A cuckoo filter backed by reference-counted keys, to support resizing and deleting keys at count zero.

    ``keys`` is sorted and ``copies`` holds their counts. ``hits`` holds the live keys flagged as candidate
    duplicates on insertion: every key with a count above one, plus a few false positives.
    """

    def __init__(
        self,
        cuckoo: CuckooFilter,
        keys: np.ndarray,
        counts: np.ndarray,
        hits: np.ndarray,
    ):
        self.cuckoo = cuckoo
        self.keys = keys
        self.copies = counts
        self.hits = hits

    @classmethod
    def empty(cls) -> CountedKeySet:
        """Create an empty key set with a minimum-size filter."""
        return cls(CuckooFilter.empty(), *np.zeros((3, 0), np.int64))

    def _insert(self, keys: np.ndarray, inserted_keys: list[np.ndarray]) -> None:
        inserted_keys.append(keys)
        while not self.cuckoo.insert(keys):
            keys = np.concatenate(inserted_keys)
            min_buckets = 1 << (len(keys) // _SLOTS_PER_BUCKET).bit_length()
            self.cuckoo = CuckooFilter.empty(
                max(2 * len(self.cuckoo.slots), min_buckets)
            )

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add keys with the given counts. Insert misses into the filter and record hits for verification."""
        inserted_keys = [self.keys]
        hits = [self.hits, keys[counts > 1]]
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            batch_keys, batch_counts = np.unique(
                keys[start : start + _KEYS_PER_BATCH], return_counts=True
            )
            is_hit = self.cuckoo.contains(batch_keys)
            hits.append(batch_keys[is_hit | (batch_counts > 1)])
            self._insert(batch_keys[~is_hit], inserted_keys)
        self.hits = np.unique(np.concatenate(hits))
        # A false positive needs its own tag, or deleting the colliding key would cause a false negative.
        self._insert(
            np.setdiff1d(self.hits, np.concatenate(inserted_keys)), inserted_keys
        )
        self.keys, inverse_idx = np.unique(
            np.concatenate([self.keys, keys]), return_inverse=True
        )
        self.copies = np.bincount(
            inverse_idx, np.concatenate([self.copies, counts])
        ).astype(np.int64)

    def remove(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Decrement the counts of previously added keys, deleting a key from the filter when it reaches zero."""
        remaining = self.copies - np.bincount(
            np.searchsorted(self.keys, keys), counts, len(self.keys)
        )
        self.cuckoo.delete(self.keys[remaining == 0])
        self.keys, self.copies = self.keys[remaining > 0], remaining[
            remaining > 0
        ].astype(np.int64)
        self.hits = np.intersect1d(self.hits, self.keys)
