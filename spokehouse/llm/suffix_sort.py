"""Suffix array construction using merge sort, with prefix hashes for O(log depth) comparisons."""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokehouse.llm.arrays import mix64, powers, prefix_hashes, concat_ranges


class SuffixComparer:
    """Compares suffixes of `data`, each at least `depth` long, by their first `depth` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self.data, self.depth = data, depth
        self.powers = powers(base, len(data))
        self.prefixes = prefix_hashes(data, self.powers)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Binary search prefix hashes for the common prefix length of suffixes at `a` and `b`."""
        # Substring hashes are scaled by base ** position, so cross-multiply before comparing them.
        scale_a, scale_b = self.powers[b], self.powers[a]
        start_diff = self.prefixes[a] * scale_a - self.prefixes[b] * scale_b
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            length = np.minimum(lcp + (1 << bit), self.depth)
            end_diff = (
                self.prefixes[a + length] * scale_a
                - self.prefixes[b + length] * scale_b
            )
            lcp = np.where(end_diff == start_diff, length, lcp)
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether the suffix at `a` sorts strictly before the suffix at `b`."""
        offset = np.minimum(self.common_extension(a, b), self.depth - 1)
        return self.data[a + offset] < self.data[b + offset]


def suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    depth: int,
    bases=None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes within each group.

    `group_offsets` holds each group's offset in `starts`, followed by the total length. Returns the
    sorted starts and each suffix's longest common prefix (LCP) length with its predecessor in the
    group.

    The result is verified against the raw bytes. If a hash collision corrupted it, the sort is
    retried with the next hash base in `bases`, so the result is always exact.
    """
    non_first = concat_ranges(group_offsets[:-1] + 1, np.diff(group_offsets) - 1)
    for base in bases or (int(mix64(np.array([n]))[0]) | 1 for n in count(1)):
        comparer = SuffixComparer(data, depth, base)
        sorted_starts = _mergesort(starts, group_offsets, comparer)
        previous = sorted_starts[non_first - 1]
        current = sorted_starts[non_first]
        lcp = np.zeros(len(starts), np.int64)
        lcp[non_first] = comparer.common_extension(previous, current)
        if _verify_order_and_lcp(data, previous, current, lcp[non_first], depth):
            return sorted_starts, lcp
    raise ArithmeticError("The hashes of different strings collided under every base")


def _mergesort(
    starts: np.ndarray, offsets: np.ndarray, comparer: SuffixComparer
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorised across all groups."""
    starts = starts.copy()
    sizes = np.diff(offsets)
    width = 1
    while (unsorted := sizes > width).any():
        indices = concat_ranges(offsets[:-1][unsorted], sizes[unsorted])
        merge_pos = (indices - np.repeat(offsets[:-1][unsorted], sizes[unsorted])) & (
            2 * width - 1
        )
        suffixes = starts[indices]
        in_right_run = merge_pos >= width
        right_idx = np.flatnonzero(in_right_run)
        left_end = right_idx - merge_pos[right_idx] + width

        # Binary search the left run for the insertion point of each suffix in the right run.
        low = left_end - width
        high = left_end.copy()
        active = np.arange(len(right_idx))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = comparer.precedes(suffixes[right_idx[active]], suffixes[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
            active = active[low[active] < high[active]]

        from_right = np.zeros(len(indices), bool)
        from_right[right_idx - (left_end - low)] = True
        starts[indices[from_right]], starts[indices[~from_right]] = (
            suffixes[right_idx],
            suffixes[~in_right_run],
        )
        width *= 2
    return starts


def _verify_order_and_lcp(
    data: np.ndarray,
    previous: np.ndarray,
    current: np.ndarray,
    lcp: np.ndarray,
    depth: int,
) -> bool:
    """Check the sort order and LCP lengths of adjacent suffixes against the raw bytes."""
    if not len(previous):
        return True
    windows = sliding_window_view(data, depth)
    mismatches = windows[previous] != windows[current]
    first_mismatch = mismatches.argmax(axis=1)
    previous_byte = data[previous + first_mismatch]
    current_byte = data[current + first_mismatch]
    exact_lcp = np.where(previous_byte == current_byte, depth, first_mismatch)
    return np.array_equal(lcp, exact_lcp) and bool(
        (previous_byte <= current_byte).all()
    )
