"""A minimal perfect hash function built from levels of bit arrays (BBHash; Limasset et al., 2017).

Each level allocates two bits per remaining key. A key that hashes to a position without a collision sets
that bit; colliding keys fall through to the next level. A key's slot is the rank of its bit (the number
of set bits before it), so n keys map to slots 0 to n - 1 using about 3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

from holdlog.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash keyed on rows of 64-bit words. `level_bytes` holds the size of each level in `bits`."""

    bits: bytes
    level_bytes: list[int]

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must differ")
        levels = []
        while len(keys):
            n_bits = 8 * (len(keys) * _BITS_PER_KEY // 8 + 1)
            positions = _bit_positions(keys, len(levels), n_bits)
            has_one_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_one_key).tobytes())
            keys = keys[~has_one_key[positions]]
        return cls(b"".join(levels), [len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original key set gets -1 or another key's slot."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = lengths_to_offsets(is_set)
        level_offsets = 8 * lengths_to_offsets(self.level_bytes)
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, n_bytes in enumerate(self.level_bytes):
            positions = level_offsets[level] + _bit_positions(
                keys[unresolved], level, 8 * n_bytes
            )
            is_hit = is_set[positions]
            slots[unresolved[is_hit]] = ranks[positions[is_hit]]
            unresolved = unresolved[~is_hit]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = mix64(hashes + word)
    return (hashes % n_bits).astype(np.int64)
