"""Encode text as unit-length embeddings using a pluggable model."""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickframe.operators.blocks import to_list_array, normalize_rows
from tickframe.operators.collection import EMBEDDING_DIMENSION

# Hash each word to several features so that a single collision does not make two words look alike.
_HASHES_PER_WORD = 8
# The most frequent words tend to be short, so words of up to three characters are down-weighted.
_SHORT_WORD_LENGTH = 3
_SHORT_WEIGHT, _FULL_WEIGHT = 4, 16


@dataclass(frozen=True)
class Encoder:
    """A text embedding model. ``load`` runs once per task and returns a function mapping texts to an embedding matrix."""

    dimension: int
    load: Callable[[], Callable[[list[str]], np.ndarray]]

    def encode(self, text: Column) -> Column:
        """The unit vector of each text, as ``array<float>``. Null counts as the empty text."""

        @arrow_udf("array<float>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load()
            for texts in batches:
                embeddings = np.asarray(
                    model(texts.fill_null("").to_pylist()), dtype=np.float64
                )
                if embeddings.shape != (len(texts), self.dimension):
                    raise ValueError(
                        f"Expected {len(texts)} vectors of {self.dimension} values: {embeddings.shape}"
                    )
                yield to_list_array(normalize_rows(embeddings).astype(np.float32))

        return encode_batches(text)


def create_hashing_encoder(dimension: int = EMBEDDING_DIMENSION) -> Encoder:
    """Create the default encoder, which applies signed feature hashing to the full text (Weinberger et al., 2009).

    It needs no model file and ignores case and punctuation. Matching is lexical, not semantic.
    """
    return Encoder(dimension, lambda: partial(_hash_words, dimension=dimension))


def _hash_words(texts: list[str], dimension: int) -> np.ndarray:
    normalized_texts = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts
    ]
    tokens = pc.split_pattern_regex(
        pa.array(normalized_texts, pa.large_string()), r"[^\pL\pN\pM]+"
    )
    encoded_tokens = tokens.flatten().dictionary_encode()
    vocabulary = encoded_tokens.dictionary.to_pylist()
    digests = b"".join(
        hashlib.blake2b(word.encode(), digest_size=4 * _HASHES_PER_WORD).digest()
        for word in vocabulary
    )
    hashes = (
        np.frombuffer(digests, "<u4")
        .reshape(len(vocabulary), _HASHES_PER_WORD)
        .astype(np.int64)
    )
    weights = np.array(
        [
            (
                _FULL_WEIGHT
                if len(word) > _SHORT_WORD_LENGTH
                else _SHORT_WEIGHT * bool(word)
            )
            for word in vocabulary
        ]
    )

    text_word_keys = (
        pc.list_parent_indices(tokens).to_numpy() * len(vocabulary)
        + encoded_tokens.indices.to_numpy()
    )
    text_word_keys, term_counts = np.unique(text_word_keys, return_counts=True)
    text_indices, word_indices = np.divmod(text_word_keys, len(vocabulary))
    # Integer weights sum exactly, so a text's embedding does not depend on the other texts in its batch.
    signed_weights = (
        np.rint(weights[word_indices] * (1 + np.log(term_counts)))[:, None]
        * (1 - 2 * (hashes & 1))[word_indices]
    )
    flat_indices = (
        text_indices[:, None] * dimension + ((hashes >> 1) % dimension)[word_indices]
    )
    embeddings = np.bincount(
        flat_indices.ravel(), signed_weights.ravel(), len(texts) * dimension
    ).reshape(len(texts), dimension)
    embeddings[~embeddings.any(axis=1), 0] = 1
    return embeddings
