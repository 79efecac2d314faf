"""Vectorised word splitting and hashing of UTF-8 text.

Words are runs of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). With ``letters``, they are runs of
ASCII letters and non-ASCII characters instead.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from cellwright.llm.tables import mixed

#: Bytes hashed at a time; a longer word is still hashed whole.
SLICE = 1 << 18
_FACTOR = 0xD6E8FEB86659FD93
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@lru_cache(maxsize=None)
def _byte_tables(letters: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which byte separates words, and a 64-bit symbol for every byte."""
    split = np.ones(256, bool) if letters else np.zeros(256, bool)
    split[[9, 10, 11, 12, 13, 32]] = True
    if letters:
        split[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return split, mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=4)
def powers(length: int, factor: int = _FACTOR) -> np.ndarray:
    """``factor ** i`` modulo 2**64 for ``i`` below ``length``."""
    out = np.full(length, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _capacity(length: int) -> int:
    return max(SLICE * 2, 1 << (length - 1).bit_length() if length else 1)


def window_sums(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``symbols[start:end]`` for every pair, independent of its place."""
    size = _capacity(len(symbols) + 1)
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(size)[: len(symbols)], out=total[1:], dtype=np.uint64)
    return (total[ends] - total[starts]) * powers(size, _INVERSE)[starts]


def word_spans(text: bytes, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of ``text``."""
    space, _ = _byte_tables(letters)
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~space[np.frombuffer(text, np.uint8)]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(text: bytes, letters: bool = False, stem: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word, in order, or of its first ``stem`` bytes."""
    space, symbols = _byte_tables(letters)
    data = np.frombuffer(text, np.uint8)
    out, start = [np.empty(0, np.uint64)], 0
    while start < len(text):
        end = min(start + SLICE, len(text))
        while end < len(text) and not space[data[end]]:
            end += 1
        firsts, lasts = word_spans(text[start:end], letters)
        if stem:
            lasts = np.minimum(lasts, firsts + stem)
        out.append(mixed(window_sums(symbols[data[start:end]], firsts, lasts)))
        start = end
    return np.concatenate(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return mixed(window_sums(words, starts, starts + width))
