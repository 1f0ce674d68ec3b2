"""A cuckoo filter (Fan et al., CoNEXT 2014) that can be updated in tasks and queried from SQL.

Each 64-bit hash maps to a short fingerprint, which is stored in one of two candidate buckets.
Unlike a Bloom filter, it supports deletion, provided the hash was previously inserted.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SLOTS = 4
MAX_FINGERPRINT = 2**15 - 1
EMPTY_SLOT = 0
HASH_MULTIPLIER = 0x5BD1E995
MAX_EVICTIONS = 500


class CuckooFilter:
    """Fingerprints stored in ``slots`` in bucket order. The bucket count must be a power of two."""

    def __init__(self, slots: list[int]):
        self.slots = slots
        self._mask = len(slots) // BUCKET_SLOTS - 1

    @classmethod
    def of(cls, hashes: Sequence[int]) -> CuckooFilter:
        """Build a filter from ``hashes`` with a load factor of at most 0.5."""
        num_buckets = 1 << (2 * len(hashes) // BUCKET_SLOTS).bit_length()
        while not all(
            map(
                (
                    cuckoo_filter := cls([EMPTY_SLOT] * num_buckets * BUCKET_SLOTS)
                ).insert,
                hashes,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    def insert(self, hash_value: int) -> bool:
        """Insert a hash and return whether it succeeded.

        On failure, an evicted fingerprint has been lost and the filter must be rebuilt.
        """
        fingerprint, bucket = self._place(hash_value)
        if self._swap(bucket, EMPTY_SLOT, fingerprint) or self._swap(
            self._other(bucket, fingerprint), EMPTY_SLOT, fingerprint
        ):
            return True
        for victim in random.Random(hash_value).choices(
            range(BUCKET_SLOTS), k=MAX_EVICTIONS
        ):
            slot = bucket * BUCKET_SLOTS + victim
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, EMPTY_SLOT, fingerprint):
                return True
        return False

    def delete(self, hash_value: int) -> bool:
        """Remove one occurrence of a hash and return whether it was found."""
        fingerprint, bucket = self._place(hash_value)
        return self._swap(bucket, fingerprint, EMPTY_SLOT) or self._swap(
            self._other(bucket, fingerprint), fingerprint, EMPTY_SLOT
        )

    def _place(self, hash_value: int) -> tuple[int, int]:
        return (hash_value >> 32) % MAX_FINGERPRINT + 1, hash_value & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * HASH_MULTIPLIER) & self._mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * BUCKET_SLOTS, (bucket + 1) * BUCKET_SLOTS):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False


def might_contain(slots: str, hash_expr: str) -> Column:
    """Test whether the filter in the array ``slots`` may contain ``hash_expr``.

    The false positive rate is about 1 in 4,000.
    """
    fingerprint = f"(pmod(shiftright({hash_expr}, 32), {MAX_FINGERPRINT}) + 1)"
    mask = f"(size({slots}) div {BUCKET_SLOTS} - 1)"
    candidates = [
        f"get({slots}, int(({bucket} & {mask}) * {BUCKET_SLOTS} + {slot}))"
        for bucket in (
            hash_expr,
            f"({hash_expr} ^ ({fingerprint} * {HASH_MULTIPLIER}))",
        )
        for slot in range(BUCKET_SLOTS)
    ]
    return F.expr(f"{fingerprint} IN ({', '.join(candidates)})")
