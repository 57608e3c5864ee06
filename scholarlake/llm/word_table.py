"""A fixed-size table of words a worker has met, for results that depend on the word alone."""

from __future__ import annotations

import numpy as np

_SPREAD = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


class WordTable:
    """Maps 64-bit word hashes to slots.

    Each word has two possible slots; a new word takes the free one, or
    replaces the word in its second.  Memory stays the same however many
    words come."""

    def __init__(self, slots: int):
        if slots & (slots - 1):
            raise ValueError("slots must be a power of two")
        self.shift = np.uint64(64 - slots.bit_length() + 1)
        self.keys = np.zeros(slots, np.uint64)

    def _slot(self, key: np.ndarray, choice: int) -> np.ndarray:
        return ((key * _SPREAD[choice]) >> self.shift).astype(np.int64)

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each word, and the indexes of the words that are not in the table."""
        key = key | np.uint64(1)
        slot = self._slot(key, 0)
        miss = np.flatnonzero(self.keys[slot] != key)
        if len(miss):
            slot[miss] = self._slot(key[miss], 1)
            miss = miss[self.keys[slot[miss]] != key[miss]]
        return slot, miss

    def add(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enter distinct new words; returns slots and the index of the word that each one now holds."""
        key = key | np.uint64(1)
        slot = self._slot(key, 0)
        slot = np.where(self.keys[slot] == 0, slot, self._slot(key, 1))
        slot, which = np.unique(slot, return_index=True)
        self.keys[slot] = key[which]
        return slot, which

    def clear(self) -> None:
        self.keys[:] = 0
