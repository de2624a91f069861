"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickframe.llm.arrays import changes, parent_indices, mix_hashes

# Any odd multiplier works for combining word hashes; this is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace: the space and the characters from tab to carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )._without_empty()

    @classmethod
    def lower_case(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters, then split on ASCII whitespace."""
        return cls.of(pc.ascii_lower(texts))

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace the vocabulary element-wise, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )._without_empty()

    def _without_empty(self) -> Words:
        empty = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        return Words(
            self.vocabulary,
            np.delete(self.codes, empty),
            self.bounds - np.searchsorted(empty, self.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across processes."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``size``-word shingle hashes. A shorter text is a single shingle."""
        remaining = self.bounds[1:][parent_indices(self.bounds)] - np.arange(
            len(self.codes)
        )
        is_shingle_start = remaining >= size
        is_shingle_start[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        starts = np.flatnonzero(is_shingle_start)
        return distinct(
            ngram_hashes(self.hashes(), size, remaining)[starts],
            np.searchsorted(starts, self.bounds),
        )


def ngram_hashes(
    word_hashes: np.ndarray, size: int, remaining: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each position, truncated to ``remaining`` words if given."""
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    combined = np.zeros_like(word_hashes)
    for offset in range(size):
        shifted = padded[offset : offset + len(word_hashes)]
        combined = combined * _HASH_MULTIPLIER + (
            shifted if remaining is None else shifted * (remaining > offset)
        )
    return mix_hashes(combined)


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the flattened values and their new bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    unique_indices = np.flatnonzero(changes(values, parent_indices(bounds)))
    return values[unique_indices], np.searchsorted(unique_indices, bounds)
