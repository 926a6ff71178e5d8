"""Hashing every word of a batch of texts with array arithmetic.

A word is a maximal run of characters other than the space and the
control characters 9 to 13. Its hash is a polynomial over its UTF-8 bytes
modulo 2**64, taken from one running sum over the whole batch, so no
Python code runs per word.
"""

from __future__ import annotations

import numpy as np

from adlens.llm.corpus import mix

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_SHINGLE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)

SHINGLE_WORDS = 5


def _power_table(kind: str, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        factors = np.full(size, _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        factors[0] = 1
        table = _powers[kind] = np.cumprod(factors)
    return table[:size]


class Words:
    """The words of several texts: ``hashes``, and for text ``i`` the words
    ``first[i]`` up to ``first[i + 1]``."""

    def __init__(self, texts: list[str], letters_only: bool = False, digits: bool = False):
        """ASCII capitals count as small letters. With ``letters_only``,
        ASCII characters other than letters also separate words, except for
        digits if ``digits`` is set."""
        parts = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        capital = (data >= 65) & (data <= 90)
        data = data + capital.astype(np.uint8) * np.uint8(32)
        if letters_only:
            gap = (data < 97) | ((data > 122) & (data < 128))
            if digits:
                gap &= (data < 48) | (data > 57)
        else:
            gap = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.data = data
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", len(data)), out=total[1:])
        self._total = total
        self.hashes = self.part(self.ends - self.starts)
        self.text_starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def part(self, lengths: np.ndarray) -> np.ndarray:
        """Hashes of the first ``lengths`` bytes of each word."""
        ends = self.starts + lengths
        return mix((self._total[ends] - self._total[self.starts]) * _power_table("down", len(self.data))[self.starts])


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct five-word shingles.

    A text of one to four words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = Words(texts)
    h, first = words.hashes, words.first
    if len(h) >= SHINGLE_WORDS:
        rolled = sum(h[i : len(h) - SHINGLE_WORDS + 1 + i] * _SHINGLE[i] for i in range(SHINGLE_WORDS))
        rolled = mix(rolled)
    found = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            found.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            whole = (h[a:b] * _SHINGLE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            found.append(mix(np.array([whole], np.uint64)))
        else:
            found.append(np.empty(0, np.uint64))
    return found
