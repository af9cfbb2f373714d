"""Token ids of whole texts, encoding every distinct word once for each Python worker."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable
from functools import cache

import pyarrow as pa

#: Words remembered at once (about 120 MB); beyond that the cache starts anew.
LIMIT = 1 << 19
_kept: list[Callable] = []


def kept(make: Callable) -> Callable:
    """Make each encoder once in a Python worker and keep it for later tasks, until ``release_memory``."""
    out = cache(make)
    _kept.append(out)
    return out


class WordCache:
    """``encode_words`` gives the ids of words as little-endian unsigned 32-bit integers."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of each text, given as its words."""
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > LIMIT:
            self.known = {}
            new = set().union(*texts)
        new = list(new)
        self.known.update(zip(new, self.encode_words(new), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]


def release_memory() -> None:
    """Give back what tasks have left in this Python worker, which Spark uses again for later stages.

    That is encoders with the words they remember, and freed memory that the allocators hold.
    """
    for encoders in _kept:
        encoders.cache_clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
