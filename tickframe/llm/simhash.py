"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from itertools import combinations, pairwise

import numpy as np

from tickframe.llm.arrays import sizes_to_bounds, concat_ranges

MAX_WINDOW = 255

_CANDIDATE_BATCH_SIZE = 1_000_000


class SlidingSimHash:
    """Per-bit prefix sums over a sequence of 64-bit feature hashes.

    Each counter takes one byte, and eight are packed into a 64-bit integer and added at once. Carries between
    counters cancel when two prefix sums are subtracted, provided a window contains at most 255 features.
    """

    def __init__(self, features: np.ndarray):
        self._running = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=self._running[1:],
        )

    def fingerprints(self, window: int, stride: int = 1) -> np.ndarray:
        """Return the fingerprint (per-bit majority vote) of each window starting at a multiple of ``stride``."""
        counts = (self._running[window::stride] - self._running[:-window:stride]).view(
            np.uint8
        )
        return np.packbits(counts > window // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into ``n_blocks`` blocks. Any two within Hamming distance ``radius`` differ by at most
    ``radius // n_blocks`` bits in some block, so indexing all such variants of each block guarantees full recall.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(
            64 * block // n_blocks for block in range(n_blocks + 1)
        ):
            bits, mask = [1 << bit for bit in range(high - low)], (
                1 << (high - low)
            ) - 1
            flip_masks = np.array(
                [
                    sum(combo)
                    for k in range(radius // n_blocks + 1)
                    for combo in combinations(bits, k)
                ]
            )
            keys = (
                ((fingerprints >> low) & mask).astype(np.int64)[:, None] ^ flip_masks
            ).ravel()
            sizes = np.bincount(keys, minlength=mask + 1).astype(np.int32)
            entries = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (low, mask, sizes_to_bounds(sizes).astype(np.int32), sizes, entries)
            )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the Hamming radius."""
        pairs = [np.empty(0, np.int64)]
        for low, mask, starts, sizes, entries in self._tables:
            keys = ((queries >> low) & mask).view(np.int64)
            n_hits = sizes[keys]
            for batch in np.array_split(
                np.flatnonzero(n_hits), 1 + n_hits.sum() // _CANDIDATE_BATCH_SIZE
            ):
                entry = entries[concat_ranges(starts[keys[batch]], n_hits[batch])]
                query = np.repeat(batch, n_hits[batch])
                matches = np.flatnonzero(
                    np.bitwise_count(self._fingerprints[entry] ^ queries[query])
                    <= self._radius
                )
                pairs.append(query[matches] * len(self._fingerprints) + entry[matches])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))
