"""Text normalization and n-gram hashing on arrays of Unicode code points."""

from collections.abc import Iterator, Sequence
from unicodedata import category

import numpy as np

SPACE = ord(" ")
# Long texts are hashed in chunks of this many symbols to bound memory usage.
CHUNK_SIZE = 1 << 16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NORMALIZED_CODE_POINTS = 0x20000


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ngram_hashes(symbols: np.ndarray, max_order: int) -> list[np.ndarray]:
    """Return an array of 32-bit n-gram hashes for each n from 1 to ``max_order``. Callers should use the high bits."""
    hashes = [(symbols + _HASH_MULTIPLIER) * _HASH_MULTIPLIER]
    for offset in range(1, max_order):
        hashes.append((hashes[-1][:-1] ^ symbols[offset:]) * _HASH_MULTIPLIER)
    return hashes


def ngram_buckets(
    symbols: np.ndarray, orders: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """Yield, per chunk, the hash buckets in ``[0, 2 ** bits)`` of all n-grams of the given orders."""
    for start in range(0, len(symbols), CHUNK_SIZE):
        hashes = ngram_hashes(
            symbols[start : start + CHUNK_SIZE + max(orders) - 1], max(orders)
        )
        yield np.concatenate([hashes[order - 1][:CHUNK_SIZE] for order in orders]) >> (
            32 - bits
        )


class TextNormalizer:
    """Lower-cases text and collapses each run of characters outside the given Unicode categories into one space."""

    def __init__(self, categories: str):
        characters = map(chr, range(_NORMALIZED_CODE_POINTS))
        normalized = (
            ord(char.lower()[0]) if category(char)[0] in categories else SPACE
            for char in characters
        )
        # Store the mapping as deltas. The trailing zero covers the higher planes, which hold caseless ideographs.
        self.shifts = np.append(
            np.fromiter(normalized, np.int64) - np.arange(_NORMALIZED_CODE_POINTS), 0
        ).astype(np.uint32)

    def __call__(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized symbols and their positions in the input."""
        normalized = symbols + self.shifts.take(symbols, mode="clip")
        keep_mask = normalized != SPACE
        keep_mask[1:] |= normalized[:-1] != SPACE
        keep_mask[:1] = True
        positions = np.flatnonzero(keep_mask)
        return normalized[positions], positions
