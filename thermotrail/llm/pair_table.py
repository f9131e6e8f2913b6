"""A hash map from token id pairs to integers, with vectorised lookups."""

from collections.abc import Mapping

import numpy as np

from thermotrail.llm.arrays import GOLDEN_GAMMA

_EMPTY_KEY = np.uint64(2**64 - 1)


class PairTable:
    """A hash table with linear probing and a load factor of at most 0.25. Unknown pairs map to ``missing``."""

    def __init__(self, entries: Mapping[tuple[int, int], int], missing: int):
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(2**self._bits, _EMPTY_KEY)
        self._values = np.full(2**self._bits, missing, np.int32)
        keys = _pack_keys(*np.array(list(entries), np.int32).reshape(-1, 2).T)
        values = np.array(list(entries.values()), np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_KEY
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the value of each (``left``, ``right``) pair."""
        keys = _pack_keys(left, right).ravel()
        slots = self._home(keys)
        collisions = self._displaced(slots, keys)
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            collisions = collisions[
                self._displaced(slots[collisions], keys[collisions])
            ]
        return self._values[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)

    def _displaced(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return np.flatnonzero((stored_keys != keys) & (stored_keys != _EMPTY_KEY))


def _pack_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)
