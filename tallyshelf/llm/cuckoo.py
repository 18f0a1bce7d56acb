"""A cuckoo filter (Fan et al., 2014): approximate set membership with deletion, using about two bytes per hash.

There are no false negatives, and the false positive rate is about 1 in 8,000. All operations are vectorized.
"""

from dataclasses import dataclass

import numpy as np

from tallyshelf.llm.batches import run_start_mask, splitmix64

SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_EVICTIONS = 200


@dataclass
class CuckooFilter:
    """`slots[bucket]` holds 16-bit fingerprints followed by zero padding. Each hash has two candidate buckets."""

    slots: np.ndarray

    @staticmethod
    def buckets_for(capacity: int) -> int:
        """Return the power-of-two bucket count needed to hold `capacity` items."""
        return 1 << int(capacity / SLOTS_PER_BUCKET / _MAX_LOAD_FACTOR).bit_length()

    @classmethod
    def load(cls, serialized: bytes | None, num_buckets: int) -> "CuckooFilter":
        """Deserialize a filter from `to_bytes` output, or create an empty filter if there is none."""
        return cls(
            np.frombuffer(
                serialized or bytes(2 * SLOTS_PER_BUCKET * num_buckets), "<u2"
            )
            .reshape(num_buckets, -1)
            .copy()
        )

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(hashes)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, hashes: np.ndarray) -> None:
        """Insert new hashes. If eviction cannot find a free slot, all buckets are widened so that no entry is lost."""
        buckets, fingerprints = self._place(*self._locate(hashes))
        evictions = 0
        while len(fingerprints):
            bucket_size = self.slots.shape[1]
            if evictions == _MAX_EVICTIONS or len(
                fingerprints
            ) > self.slots.size - np.count_nonzero(self.slots):
                self.slots, evictions = (
                    np.pad(self.slots, ((0, 0), (0, bucket_size // 2))),
                    0,
                )
            buckets, fingerprints = self._place(
                self._other(buckets, fingerprints), fingerprints
            )
            is_first = run_start_mask(buckets)
            slot = evictions % bucket_size
            evictions = evictions + 1
            fingerprints[is_first], self.slots[buckets[is_first], slot] = (
                self.slots[buckets[is_first], slot],
                fingerprints[is_first],
            )

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Colliding hashes each store their own fingerprint, so the others remain."""
        buckets, fingerprints = self._locate(hashes)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            if not self._holds(buckets, fingerprints).all():
                raise KeyError("only members can be deleted from a cuckoo filter")
            flat_indices = buckets * self.slots.shape[1] + (
                self.slots[buckets] == fingerprints[:, None]
            ).argmax(axis=1)
            flat_indices, deleted_indices = np.unique(flat_indices, return_index=True)
            self.slots.flat[flat_indices] = 0
            buckets = np.delete(buckets, deleted_indices)
            fingerprints = np.delete(fingerprints, deleted_indices)
        self.slots = np.sort(self.slots, axis=1)[:, ::-1].copy()

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & (len(self.slots) - 1), ((hashes >> 32) % 0xFFFF + 1).astype(
            np.uint16
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            splitmix64(fingerprints.astype(np.uint64)).view(np.int64)
            & (len(self.slots) - 1)
        )

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self.slots[buckets] == fingerprints[:, None]).any(axis=1)

    def _place(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert fingerprints into free slots and return the entries that did not fit, sorted by bucket."""
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        rank_in_bucket = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
        slot_indices = np.count_nonzero(self.slots[buckets], axis=1) + rank_in_bucket
        fits = slot_indices < self.slots.shape[1]
        self.slots[buckets[fits], slot_indices[fits]] = fingerprints[fits]
        return buckets[~fits], fingerprints[~fits]
