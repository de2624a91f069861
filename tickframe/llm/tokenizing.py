"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickframe.llm.arrays import from_lists, to_lists
from tickframe.llm.batches import broadcast
from tickframe.llm.words import Words

SLICE_BYTES = 3 * 1024 * 1024

_CACHE_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 1024
_PROBE_TEXT = " One  TWO,\tthree's\n4.5, \r\n(five).\x0b\x0cé. e.g., it'll. U.S. . "


def _normalize_words(words: pa.Array) -> Words:
    """ASCII-lowercase plain Latin words and split off a trailing period or comma to shrink the vocabulary."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return Words.of(
        pc.if_else(
            pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"),
            normalized,
            words,
        )
    )


class TextEncoder:
    """Tokenizer wrapper that encodes each distinct word once when a probe shows whitespace is only a delimiter.

    Otherwise it encodes whole texts; both paths produce the same ids. Special token strings are treated as
    ordinary text. When broadcast, an encoder reuses its size-bounded word cache across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def shared(cls, spark: SparkSession, tokenizer_path: str) -> Broadcast:
        """Read the tokenizer file on the driver and broadcast an encoder, so executors do not need the file."""
        return broadcast(spark, cls(Path(tokenizer_path).read_text(encoding="utf-8")))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task has one core, and the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the per-text bounds."""
        if self._splitter:
            words = Words.of(texts)
            parts = self._splitter(words.vocabulary.cast(pa.string()))
            token_lists = _concat_word_tokens(
                _concat_word_tokens(self._look_up(parts.vocabulary), parts), words
            )
        else:
            token_lists = pa.array(
                map(self._encode_whole, texts.to_pylist()), self._ids.type
            )
        ids, bounds = from_lists(token_lists)
        return np.insert(ids, bounds[1:], end_id).astype(
            "<u4", copy=False
        ), bounds + np.arange(len(bounds))

    @cached_property
    def _splitter(self) -> Callable[[pa.Array], Words] | None:
        """The most aggressive pre-tokenizer that preserves the probe text's token ids, or ``None``."""
        for split in (_normalize_words, Words.of):
            parts = split(pa.array(_PROBE_TEXT.split()))
            if np.array_equal(
                _concat_word_tokens(
                    self._encode_each(parts.vocabulary), parts
                ).flatten(),
                self._encode_whole(_PROBE_TEXT),
            ):
                return split
        return None

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        encoded_batches = [self._ids[:0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded_batches.append(to_lists(np.array(encoding.ids, np.uint32), bounds))
        return pa.concat_arrays(encoded_batches)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def _concat_word_tokens(token_lists: pa.ListArray, words: Words) -> pa.ListArray:
    """Concatenate per-word token ids into one list per text."""
    ids, bounds = from_lists(token_lists.take(words.codes))
    return to_lists(ids, bounds[words.bounds])
