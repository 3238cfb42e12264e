"""Stable 64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

SPACES = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])
#: Digits, lower-case letters and every byte of longer UTF-8 characters.
LETTERS_AND_DIGITS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words after lower-casing A-Z, and where each text's words start and end.

    A word is a longest run of ``word_bytes``; a null text has none.
    """
    parts = [(t or "").encode("utf-8", "replace").lower() + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    cuts = np.searchsorted(starts, np.cumsum([0, *map(len, parts)]))
    if not len(starts):
        return np.empty(0, np.uint64), cuts
    lengths = ends - starts
    letters = np.flatnonzero(inside)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    value = (data[letters].astype(np.uint64) + np.uint64(1)) * POWERS[place & 0xFFFF]
    if lengths.max() > len(POWERS):
        value *= mixed((place >> 16).astype(np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(value, first)), cuts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mixed(total)
