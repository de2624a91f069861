"""Training and document scoring for the log-bilinear language model.

Tokens are ASCII-lowercased words, plus an end token after each text. All training tokens are counted and trained on.
The most frequent words get their own *unit* in the network. Every other word, seen or unseen, is hashed to a shared
unit by its two-character prefix and gets a share of that unit's probability proportional to its count plus one. Word
probabilities therefore sum to one, allowing for one unseen word per shared unit.

Each task trains a replica of the network on its partition, and the replicas are averaged a few times per epoch. Counts
for a bounded number of frequent words are broadcast; the rest are looked up with a join.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from tickframe.llm.arrays import parent_indices, to_lists
from tickframe.llm.batches import broadcast, map_texts, iter_text_slices
from tickframe.llm.corpus import deduplicate_texts
from tickframe.llm.log_bilinear import Architecture, LogBilinear
from tickframe.llm.words import Words
from tickframe.session import materialize

# Words never contain whitespace, so this token cannot collide with one.
END_TOKEN = "\n"

_SLICE_BYTES = 3 * 1024 * 1024
_MAX_BROADCAST_WORD_LENGTH = 64
_TRAINING_PARTITIONS = 16


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent words by descending count. The first ``shared_units`` units are prefix buckets; word units follow."""

    words: pa.Array
    counts: np.ndarray
    shared_units: int
    unit_masses: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 for out-of-vocabulary words."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        prefixes = (
            pc.utf8_slice_codeunits(words, 0, 2).cast(pa.binary()).dictionary_encode()
        )
        prefix_units = np.array(
            [
                zlib.crc32(prefix) % self.shared_units
                for prefix in prefixes.dictionary.to_pylist()
            ],
            np.int32,
        )
        has_own_unit = ranks < min(
            len(self.words), len(self.unit_masses) - self.shared_units
        )
        units = np.where(
            has_own_unit,
            self.shared_units + ranks,
            prefix_units[prefixes.indices.to_numpy()],
        )
        return units, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has ``distinct_tokens`` rows of ``word`` and ``count``, summing to ``tokens``."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    vocabulary: Broadcast
    network: LogBilinear


def train(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    averagings: int = 3,
    broadcast_words: int = 200_000,
) -> LanguageModel:
    """Train on the full text of every row. Null text is treated as empty, and empty input yields a uniform model."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    partial_counts = map_texts(
        texts, _count_tokens, "word string, count long", 2 * _SLICE_BYTES
    ).where("count > 0")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct_tokens = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    vocabulary = _build_vocabulary(counts, architecture, broadcast_words)
    vocabulary_bc = broadcast(spark, vocabulary)
    network = LogBilinear(
        architecture, vocabulary.unit_masses / vocabulary.unit_masses.sum()
    )
    for round_num in range(epochs * averagings):
        round_texts = texts.where(
            pmod(xxhash64("doc_id"), lit(averagings)) == round_num % averagings
        )
        network = _train_and_average(round_texts, network, vocabulary_bc, round_num)
    return LanguageModel(counts, n_tokens, n_distinct_tokens, vocabulary_bc, network)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of a unigram model with
    add-one smoothing. ``n_known`` counts the tokens seen in training. Null or empty text is scored as just the end
    token. Null ids are dropped and duplicate ids are scored once.
    """
    vocabulary_bc = model.vocabulary
    network_bc = broadcast(docs.sparkSession, model.network)
    partial_sums = materialize(
        map_texts(
            deduplicate_texts(docs),
            lambda batch: _score_slice(batch, vocabulary_bc.value, network_bc.value),
            "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double, rare array<string>",
            _SLICE_BYTES,
        )
    )
    rare_counts = partial_sums.select("doc_id", explode("rare").alias("word")).join(
        model.counts.hint("shuffle_hash"), "word"
    )
    rare_sums = rare_counts.groupBy("doc_id").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_logs"),
    )

    log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
    return partial_sums.join(rare_sums, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.lower_case(texts)
    return Words(
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(batch: pa.RecordBatch) -> tuple:
    tokens = _tokenize(batch["text"])
    return tokens.vocabulary, np.bincount(tokens.codes)


def _build_vocabulary(
    counts: DataFrame, architecture: Architecture, broadcast_words: int
) -> _Vocabulary:
    short_words = counts.where(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    top_words = (
        short_words.orderBy(desc("count"), "word").limit(broadcast_words).toArrow()
    )
    words = top_words["word"].combine_chunks()
    word_counts = top_words["count"].to_numpy()

    shared_units = architecture.units // 16
    masses = np.zeros(architecture.units)
    masses[:shared_units] = 1
    prefix_unit = crc32(substring("word", 1, 2).cast("binary")) % shared_units
    for unit, mass in (
        counts.groupBy(prefix_unit).agg(F.sum(col("count") + 1)).collect()
    ):
        masses[unit] += mass

    # Subtract the mass of words that have their own unit from their shared prefix unit.
    word_masses = word_counts[: architecture.units - shared_units] + 1
    prefix_units, _ = _Vocabulary(
        words[:0], word_counts[:0], shared_units, masses
    ).look_up(words[: len(word_masses)])
    np.subtract.at(masses, prefix_units, word_masses)
    masses[shared_units : shared_units + len(word_masses)] = word_masses
    return _Vocabulary(words, word_counts, shared_units, masses)


def _train_and_average(
    texts: DataFrame, network: LogBilinear, vocabulary_bc: Broadcast, round_num: int
) -> LogBilinear:
    """Train one replica per task, then average their parameters, weighted by the number of tokens each processed."""
    network_bc = broadcast(texts.sparkSession, network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network_bc.value.with_parameters(network_bc.value.parameters)
        n_tokens = 0
        squared_grads = np.ones(len(replica.parameters), np.float32)
        rng = np.random.default_rng([round_num, TaskContext.get().partitionId()])
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            replica.learn(
                vocabulary_bc.value.look_up(tokens.vocabulary)[0][tokens.codes],
                tokens.bounds,
                squared_grads,
                rng,
            )
            n_tokens += len(tokens.codes)
        if n_tokens:
            parts = np.array_split(replica.parameters.ravel(), _TRAINING_PARTITIONS)
            yield pa.record_batch(
                {
                    "part": range(len(parts)),
                    "tokens": [n_tokens] * len(parts),
                    "values": parts,
                }
            )

    def average_parameters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0, 0
        for batch in batches:
            token_counts = batch["tokens"].to_numpy()
            weighted_sum += token_counts @ batch["values"].flatten().to_numpy().reshape(
                len(batch), -1
            )
            n_tokens += token_counts.sum()
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "tokens": [n_tokens],
                "values": [(weighted_sum / n_tokens).astype(np.float32)],
            }
        )

    schema = "part long, tokens long, values array<float>"
    averaged = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("part")
        .applyInArrow(average_parameters, schema)
        .toArrow()
        .sort_by("part")
    )
    return (
        network.with_parameters(
            averaged["values"].combine_chunks().flatten().to_numpy()
        )
        if len(averaged)
        else network
    )


def _score_slice(
    batch: pa.RecordBatch, vocabulary: _Vocabulary, network: LogBilinear
) -> tuple:
    """Compute partial scores per document. A token's probability is ``(count + 1) * P(unit) / unit mass``."""
    tokens = _tokenize(batch["text"])
    units, counts = (
        column[tokens.codes] for column in vocabulary.look_up(tokens.vocabulary)
    )
    log_shares = network.log10_probabilities(units, tokens.bounds) - np.log10(
        vocabulary.unit_masses[units]
    )
    doc_indices = parent_indices(tokens.bounds)
    rare_positions = np.flatnonzero(counts == 0)
    rare_bounds = np.searchsorted(rare_positions, tokens.bounds)
    return (
        batch["doc_id"],
        np.diff(tokens.bounds),
        np.diff(tokens.bounds - rare_bounds),
        np.bincount(doc_indices, np.log10(counts + 1)),
        np.bincount(doc_indices, log_shares),
        to_lists(tokens.vocabulary.take(tokens.codes[rare_positions]), rare_bounds),
    )
