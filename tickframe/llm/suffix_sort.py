"""Vectorized suffix sorting using polynomial hashes.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common extension
(LCE) of two suffixes, and the next byte determines their order. A mergesort uses this as a logarithmic-time
comparator. The result is verified against the raw bytes, so hash collisions affect run time but not correctness.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from tickframe.llm.arrays import changes, parent_indices, run_bounds

# Hashes are polynomials modulo 2^64 in an odd base; this one is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

_VERIFIED_BYTES = 4 * 1024 * 1024

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, used to derive the hash of any substring."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self._base = base
        self._powers = _powers(base, len(data))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._prefixes[1:])

    def of_all(self, length: int) -> np.ndarray:
        """Return the rolling hash of every full window of ``length`` bytes."""
        shifted = self._prefixes[length:] - self._prefixes[:-length]
        return shifted * _powers(pow(self._base, -1, 2**64), len(shifted))

    def common_extension(
        self, one: np.ndarray, other: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the LCE length for each pair of positions, capped at ``depth`` bytes."""
        prefix_one = self._prefixes[one]
        prefix_other = self._prefixes[other]
        scale_one = self._powers[other]
        scale_other = self._powers[one]
        lengths = np.zeros_like(one)
        for bit in reversed(range(depth.bit_length())):
            candidate = np.minimum(lengths + (1 << bit), depth)
            hash_one = (self._prefixes[one + candidate] - prefix_one) * scale_one
            hash_other = (
                self._prefixes[other + candidate] - prefix_other
            ) * scale_other
            lengths = np.where(hash_one == hash_other, candidate, lengths)
        return lengths


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket and then by their first ``depth`` bytes, which must exist.

    Returns the sort order, as indices into ``starts``, and the length of each sorted suffix's longest common
    prefix (LCP) with its predecessor. The LCP is 0 for the first suffix in a bucket.
    """
    by_bucket = np.argsort(buckets)
    bounds = run_bounds(buckets[by_bucket])
    non_first = np.flatnonzero(~changes(buckets[by_bucket]))
    hashed_lce = partial(PrefixHashes(data, base).common_extension, depth=depth)
    exact_lce = partial(_common_prefix_lengths, data, depth)

    def precedes(lce: Extension, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        one, other = starts[one], starts[other]
        offset = np.minimum(lce(one, other), depth - 1)
        return data[one + offset] < data[other + offset]

    lcp = np.zeros(len(starts), np.int64)
    for lce in (hashed_lce, exact_lce):
        order = _mergesort(by_bucket, bounds, partial(precedes, lce))
        lcp[non_first] = exact_lce(
            starts[order[non_first]], starts[order[non_first - 1]]
        )
        if not precedes(
            lambda *_: lcp[non_first], order[non_first], order[non_first - 1]
        ).any():
            break
    return order, lcp


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _common_prefix_lengths(
    data: np.ndarray, depth: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    lengths = np.empty(len(one), np.int64)
    batch_size = max(1, _VERIFIED_BYTES // depth)
    for start in range(0, len(one), batch_size):
        windows = np.lib.stride_tricks.sliding_window_view(data, depth)
        pairs = slice(start, start + batch_size)
        mismatches = windows[one[pairs]] != windows[other[pairs]]
        lengths[pairs] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
    return lengths


def _mergesort(
    items: np.ndarray, bounds: np.ndarray, precedes: Extension
) -> np.ndarray:
    """Sort each list with a bottom-up mergesort, merging all run pairs of the same width in one pass."""
    items = items.copy()
    list_ids = parent_indices(bounds)
    indices = np.arange(len(items))
    positions = indices - bounds[list_ids]
    list_sizes = np.diff(bounds)[list_ids]
    width = 1
    while (unsorted := list_sizes > width).any():
        indices = indices[unsorted]
        positions = positions[unsorted]
        list_sizes = list_sizes[unsorted]
        current = items[indices]
        left_starts = np.flatnonzero(
            (positions % (2 * width) == 0) & (positions + width < list_sizes)
        )
        left_indices = left_starts[:, None] + np.arange(width)
        right_sizes = np.minimum(
            width, list_sizes[left_starts] - positions[left_starts] - width
        )
        targets = (
            left_indices
            + _merge_ranks(current, left_starts, width, right_sizes, precedes)
        ).ravel()
        items[indices[targets]] = current[left_indices.ravel()]
        items[np.delete(indices, targets)] = np.delete(current, left_indices.ravel())
        width *= 2
    return items


def _merge_ranks(
    items: np.ndarray,
    left_starts: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
    precedes: Extension,
) -> np.ndarray:
    """For each item in a left run, count the items in the matching right run that sort before it.

    Items are ranked at decreasing strides, with each binary search bounded by two known ranks. This keeps the
    amortized number of comparisons per item constant.
    """
    ranks = np.zeros((len(left_starts), width + 2), np.int64)
    ranks[:, -1] = right_sizes
    for bit in reversed(range(width.bit_length())):
        stride = 1 << bit
        columns = np.arange(stride, width + 1, 2 * stride)
        low = ranks[:, columns - stride].ravel()
        high = ranks[:, np.minimum(columns + stride, width + 1)].ravel()
        left_items = items[left_starts[:, None] + columns - 1].ravel()
        right_starts = np.repeat(left_starts + width, len(columns))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            right_precedes = precedes(
                items[right_starts[active] + middle], left_items[active]
            )
            low[active[right_precedes]] = middle[right_precedes] + 1
            high[active[~right_precedes]] = middle[~right_precedes]
        ranks[:, columns] = low.reshape(len(left_starts), len(columns))
    return ranks[:, 1:-1]
