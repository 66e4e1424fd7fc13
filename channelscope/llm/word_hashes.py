"""64-bit hashes of the words of many texts at once.

All bytes of a batch are hashed with one running polynomial, and a word's hash is
the difference between its two ends.  Only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BYTES_AT_ONCE = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# Bytes between words: white space, or everything but ASCII letters, digits and
# all that lies beyond ASCII.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit depending on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHasher:
    def __init__(self, between: bytes = WHITE_SPACE):
        self.is_word = np.ones(256, bool)
        self.is_word[list(between)] = False
        self.values = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
        self.values[65:91] = self.values[97:123]
        self._grow(_BYTES_AT_ONCE)

    def _grow(self, size: int) -> None:
        self.powers = np.cumprod(np.full(size, _MULTIPLIER, np.uint64))
        self.inverses = np.cumprod(np.full(size, _INVERSE, np.uint64))

    def _hash(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        if len(data) > len(self.powers):
            self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        inside = np.concatenate(([False], self.is_word[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        borders = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts]))
        yield from np.split(hashes, borders[:-1])

    def hashes(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The word hashes of each text, in order; none for a null text."""
        waiting: list[bytes] = []
        size = 0
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            if waiting and size + len(data) + len(waiting) >= _BYTES_AT_ONCE:
                yield from self._hash(waiting)
                waiting, size = [], 0
            waiting.append(data)
            size += len(data)
        if waiting:
            yield from self._hash(waiting)
