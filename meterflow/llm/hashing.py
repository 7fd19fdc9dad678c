"""Hashes of the words and letter groups of a text, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Longest piece of text that is worked on at once.
WINDOW = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        length = 1 << (size - 1).bit_length()
        factors = np.full((2, length), 1, np.uint64)
        factors[0, 1:], factors[1, 1:] = _FACTOR, pow(_FACTOR, -1, 1 << 64)
        _powers, _inverses = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers, _inverses


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes = hashes * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def windows(text: str | None) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of a text in pieces of at most ``WINDOW``, cut after white space.

    Only a word longer than a window is cut inside.
    """
    data = (text or "").encode("utf-8", "replace")
    start = 0
    while start < len(data):
        end = start + WINDOW
        if end < len(data):
            cut = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end))
            end = cut + 1 if cut >= start else end
        yield np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)
        start = end


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order; words stand between bytes up to 0x20.

    A running sum of bytes times rising powers gives every word's polynomial hash as a
    difference of two entries, shifted back to power zero.
    """
    powers, inverses = _power_tables(len(data) + 1)
    inside = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverses[starts])


def letter_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` bytes in a row."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    wide, size = data.astype(np.uint64), len(data) - n + 1
    hashes = np.full(size, n, np.uint64)
    for i in range(n):
        hashes = hashes * np.uint64(257) + wide[i : i + size]
    return _mixed(hashes)
