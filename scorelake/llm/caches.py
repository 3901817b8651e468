"""What a worker remembers of words that it has worked out."""

from __future__ import annotations

from sys import getsizeof

CACHE_BYTES = 64 << 20
# About what a dictionary entry takes beside its key and value.
ENTRY_BYTES = 100


class WordCache(dict):
    """A dictionary that starts anew when its words and values take more than
    ``limit`` bytes, however long a word is."""

    def __init__(self, limit: int = CACHE_BYTES):
        super().__init__()
        self._limit, self._held = limit, 0

    def keep(self, word: str, value, size: int = 0) -> None:
        """Remember ``value``, which takes ``size`` bytes beyond a small object."""
        self._held += getsizeof(word) + size + ENTRY_BYTES
        if self._held > self._limit:
            self.clear()
            self._held = 0
        self[word] = value
