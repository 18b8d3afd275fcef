"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def padded_characters(texts: Sequence[str], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case characters of all texts with ``padding`` zeros after each, and each text's start."""
    lowered = [text.lower() for text in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + padding
    joined = ("\0" * padding).join([*lowered, ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes


def hashed_ngrams(characters: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket (below ``2**bits``) of the n-gram that starts at each character.

    Padding starts no n-gram; its bucket is ``2**bits``.  N-grams at the end of a
    text take in padding, so they never reach into the next text.
    """
    outside = characters == 0
    for size in sizes:
        hashed = np.full(len(characters), size, np.uint32)
        for at in range(size):
            hashed *= np.uint32(0x01000193)
            hashed[:len(characters) - at] ^= characters[at:] * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x85EBCA6B)
        hashed >>= np.uint32(32 - bits)
        hashed[outside] = 1 << bits
        yield hashed
