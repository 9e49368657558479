"""A vectorized cuckoo filter (Fan et al., 2014) for 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from modelkeel.llm.arrays import splitmix64

SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


@dataclass
class CuckooFilter:
    """Cuckoo filter with 16-bit fingerprints and a power-of-two bucket count. Zero marks an empty slot.

    Lookups have no false negatives and a false positive rate of at most 1 in 8,000.
    """

    slots: np.ndarray

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from the given hashes with a load factor of at most 0.5."""
        n_buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Deserialize a filter from the output of ``to_bytes``."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialize the filter's slots to bytes."""
        return self.slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._locate(hashes)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False on overflow, in which case entries are lost and the filter must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        if len(fingerprints) > np.count_nonzero(self.slots == 0):
            return False
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return True
            # Insert one fingerprint per bucket, evicting if full. Evicted and pending ones try their alternate bucket.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET),
            )
            fingerprints[indices], self.slots[targets, slot] = (
                self.slots[targets, slot],
                fingerprints[indices],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(buckets, fingerprints)[fingerprints != 0],
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other hash can cause false negatives."""
        fingerprints, buckets = self._locate(hashes)
        while len(fingerprints):
            in_bucket = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            targets, indices = np.unique(buckets, return_index=True)
            is_match = self.slots[targets] == fingerprints[indices, None]
            if not is_match.any(axis=1).all():
                raise KeyError(
                    "The filter was asked to delete a hash that it doesn't hold."
                )
            self.slots[targets, is_match.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = splitmix64(hashes.view(np.uint64))
        return ((mixed >> 40) % 0xFFFF + 1).astype(np.uint16), mixed & (
            len(self.slots) - 1
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ splitmix64(fingerprints.astype(np.uint64))) & (
            len(self.slots) - 1
        )
