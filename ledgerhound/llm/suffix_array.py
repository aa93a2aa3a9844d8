"""Suffix and LCP array construction for a text shard, and merging of sorted windows across shards."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerhound.llm.arrays import find_sorted, run_starts

# A group, a rank and a position are packed into a single 63-bit sort key.
POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << POSITION_BITS) - 1
# Kasai's algorithm is vectorized across lanes, each covering this many consecutive positions.
LANE_LENGTH = 32


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). Suffixes are first sorted by as many
    symbols as fit in one key. Each pass then doubles the sorted depth and re-sorts only the groups that are still tied.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    code_bits = max(int(codes[-1]).bit_length(), 1)
    depth = 2 * POSITION_BITS // code_bits
    padded = np.append(codes[data], np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= code_bits
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    # A suffix's rank is the 1-based index of its group's first slot. Rank 0 is reserved for the empty suffix.
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = keys << POSITION_BITS | suffixes
        packed.sort()
        suffixes = packed & MAX_SHARD_BYTES
        is_group_start = run_starts(packed >> POSITION_BITS)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        order[slots] = suffixes
        ranks[suffixes] = group_ranks

        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << POSITION_BITS | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return order


def byte_words(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, from 0 to ``len(data)`` inclusive."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``limit``.

    Follows Kasai et al., "Linear-time longest-common-prefix computation" (2001): in text order, the LCP drops by at
    most one from one suffix to the next, so each comparison resumes from there. Bytes are compared eight at a time.
    """
    size = len(data)
    words = byte_words(data)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    lcp_by_position = np.empty(size, np.int64)
    lcp = np.zeros(-(-size // LANE_LENGTH), np.int64)
    for step in range(min(LANE_LENGTH, size)):
        positions = np.arange(step, size, LANE_LENGTH)
        prev_positions = predecessors[step::LANE_LENGTH]
        max_lcp = np.minimum(size - np.maximum(positions, prev_positions), limit)
        lcp = np.clip(lcp[: len(positions)] - 1, 0, max_lcp)
        active_lanes = np.flatnonzero(lcp < max_lcp)
        while len(active_lanes):
            matched = lcp[active_lanes]
            difference = (
                words[positions[active_lanes] + matched]
                ^ words[prev_positions[active_lanes] + matched]
            )
            matched += np.bitwise_count(~difference & (difference - 1)) >> 3
            lcp[active_lanes] = matched
            active_lanes = active_lanes[
                (difference == 0) & (matched < max_lcp[active_lanes])
            ]
        lcp_by_position[step::LANE_LENGTH] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_position[order]


def windows_at(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the ``window``-byte substrings at ``starts``. They sort in the same order as their suffixes."""
    return sliding_window_view(data, window)[starts].view(f"S{window}").ravel()


@dataclass
class SortedWindows:
    """Distinct windows from the shards merged so far, in suffix order, with the first document containing each."""

    windows: np.ndarray
    first_docs: np.ndarray

    def merge(self, other: "SortedWindows") -> np.ndarray:
        """Merge in a shard of later documents by binary search, and return the first document ID per incoming window."""
        indices, found = find_sorted(self.windows, other.windows)
        first_docs = other.first_docs.copy()
        first_docs[found] = self.first_docs[indices[found]]
        self.windows = np.insert(self.windows, indices[~found], other.windows[~found])
        self.first_docs = np.insert(
            self.first_docs, indices[~found], first_docs[~found]
        )
        return first_docs
