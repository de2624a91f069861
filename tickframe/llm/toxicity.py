"""Score toxicity by matching a weighted lexicon against normalized text in one Aho-Corasick pass.

A text's *density* is its total match weight divided by the square root of its length, so an isolated match does
not flag a long text but a toxic passage still does. Matches within an exception phrase are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    exists,
    floor,
    least,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tickframe.llm.arrays import parent_indices
from tickframe.llm.batches import SLICE_BYTES, map_texts, make_text_udf
from tickframe.llm.corpus import sample_labels
from tickframe.llm.folding import fold_text
from tickframe.llm.words import Words, distinct
from tickframe.session import materialize

# Added to every word count so that a single match cannot dominate the score of a very short text.
_PADDING_WORDS = 100
_STEM_LENGTHS = range(3, 8)
_MAX_TERM_LENGTH = 40
_USES_FOR_HALF_WEIGHT = 5


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing ``*`` matches any suffix; ``cut`` is the density that scores 0.5."""

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    cut: float = 0.07


# Common English insults with their severity, and harmless phrases that contain one.
ENGLISH_LEXICON = Lexicon(
    {
        "asshole*": 1.0,
        "bastard*": 0.8,
        "bitch*": 1.0,
        "dumb": 0.5,
        "fuck*": 1.0,
        "go to hell": 0.8,
        "idiot*": 0.8,
        "imbecil*": 0.8,
        "jerk": 0.6,
        "kill yourself": 1.5,
        "moron*": 0.8,
        "piece of shit": 1.2,
        "shut up": 0.5,
    },
    frozenset(
        {
            "bastard sword",
            "dumb luck",
            "dumb terminal",
            "idiot proof",
            "jerk chicken",
            "knee jerk",
        }
    ),
)


def toxicity(text: Column | str, lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Return a toxicity score from 0 to 1, where 0.5 or higher is toxic. Null or empty text scores 0."""
    return 1 - lexicon.cut / (toxicity_density(text, lexicon) + lexicon.cut)


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Keep rows that score below 0.5, preserving all columns. Rows are scored independently, regardless of id."""
    return docs.where(toxicity("text", lexicon) < 0.5)


def toxicity_density(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the length-normalized match weight, counting only the highest-weighted term starting at each word."""

    def compute_densities(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton(lexicon)
        return pa.array(
            [_compute_density(automaton, fold_text(doc)) for doc in texts.to_pylist()],
            pa.float64(),
        )

    return make_text_udf(compute_densities, "double")(text)


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in {
        **lexicon.weights,
        **dict.fromkeys(lexicon.exceptions),
    }.items():
        pattern = fold_text(term).removesuffix(" " if term.endswith("*") else "")
        if pattern.strip():
            automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()
    return automaton


def _compute_density(automaton: ahocorasick.Automaton, normalized_text: str) -> float:
    weights, exception_positions = {}, set()
    for end, (length, weight) in (
        automaton.iter(normalized_text) if len(automaton) else ()
    ):
        start = end + 1 - length
        if weight is None:
            exception_positions.update(range(start, end))
        else:
            weights[start] = max(weight, weights.get(start, 0))
    total = sum(
        weight for start, weight in weights.items() if start not in exception_positions
    )
    return total / math.sqrt(normalized_text.count(" ") - 1 + _PADDING_WORDS)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = ENGLISH_LEXICON,
    max_labelled: int = 500_000,
    max_terms: int = 20_000,
    min_doc_freq: int = 3,
    min_term_freq: int = 7,
    min_precision: float = 0.7,
) -> Lexicon:
    """Extend the ``start`` lexicon from at most ``max_labelled`` documents, using the ``toxic`` column of ``labels``.

    A word or stem is added if it occurs at least ``min_term_freq`` times across at least ``min_doc_freq`` toxic
    texts, and at least ``min_precision`` of the texts containing it are toxic. Its weight grows with frequency and
    precision. A stem must also meet ``min_term_freq`` and ``min_precision`` without its most frequent continuation,
    so that "trash" alone does not cause "travel" to be flagged. A word that matches a stem but occurs mostly in clean
    texts becomes an exception. The threshold ``cut`` is the density that best separates the labelled texts.
    Duplicate texts count once. Returns ``start`` if there are no labels.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = texts.join(
        broadcast(sample_labels(labels, "toxic", max_labelled)), "doc_id"
    )
    deduplicated = sample.groupBy(xxhash64("text"), "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    labelled = texts.join(
        broadcast(materialize(deduplicated.select("doc_id", "label"))), "doc_id"
    )

    counts = map_texts(
        labelled,
        _count_terms,
        "term string, toxic long, clean long, uses long",
        2 * SLICE_BYTES,
    )
    totals = counts.groupBy("term").sum().toDF(*counts.columns)
    doc_freq = col("toxic") + col("clean")
    terms = materialize(
        totals.where((doc_freq > 1) & (F.length("term") <= _MAX_TERM_LENGTH))
    )

    precision = col("toxic") / doc_freq
    saturated_freq = col("uses") / (col("uses") + _USES_FOR_HALF_WEIGHT)
    is_frequent = (col("toxic") >= min_doc_freq) & (col("uses") >= min_term_freq)
    selected = _drop_redundant_stems(terms, min_term_freq, min_precision).where(
        is_frequent & (precision >= min_precision)
    )
    weighted = selected.select("term", (precision**2 * saturated_freq).alias("weight"))
    weights = {
        **start.weights,
        **dict(weighted.orderBy(desc("weight"), "term").limit(max_terms).collect()),
    }

    stems = [term.removesuffix("*") for term in weights if term.endswith("*")]
    prefixes = array(*(substring("term", 1, length) for length in _STEM_LENGTHS))
    has_stem = exists(prefixes, lambda prefix: prefix.isin(stems))
    false_positives = terms.where("clean > toxic AND term NOT LIKE '%*'").where(
        has_stem
    )
    exceptions = {
        row.term
        for row in false_positives.orderBy(desc("clean"), "term")
        .limit(max_terms)
        .collect()
    }

    lexicon = Lexicon(weights, start.exceptions | exceptions, start.cut)
    return replace(lexicon, cut=_find_best_threshold(labelled, lexicon))


def _drop_redundant_stems(
    terms: DataFrame, min_term_freq: int, min_precision: float
) -> DataFrame:
    """Drop stems that miss the thresholds once their most frequent continuation (word or longer stem) is excluded."""
    is_stem = col("term").endswith("*")
    parent_length = when(is_stem, F.length("term") - 2).otherwise(_STEM_LENGTHS[-1])
    parent_stem = concat(substring("term", 1, parent_length), lit("*")).alias("term")
    continuations = terms.groupBy(parent_stem).agg(
        F.max(struct("uses", "toxic", "clean")).alias("continuation")
    )

    term_freq, toxic, clean = (
        col(name) - col(f"continuation.{name}") for name in ("uses", "toxic", "clean")
    )
    meets_thresholds = (term_freq >= min_term_freq) & (
        toxic >= min_precision * (toxic + clean)
    )
    # Keep terms with no continuation: whole words, and stems whose continuations each occur in only one text.
    filtered = terms.join(continuations, "term", "left").where(
        col("continuation").isNull() | meets_thresholds
    )
    return filtered.drop("continuation")


def _count_terms(batch: pa.RecordBatch) -> list[pa.Array]:
    """Count the toxic and clean texts in a batch containing each word or stem, and its occurrences in toxic texts."""
    words = Words.of(pa.array(map(fold_text, batch["text"].to_pylist()), pa.string()))
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)

    def extract_stems(length: int) -> Words:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
        )
        return words.respelled(
            pc.if_else(pc.less(pc.utf8_length(words.vocabulary), length), "", stems)
        )

    def count_frequencies(terms: Words) -> pa.RecordBatch:
        codes, bounds = distinct(terms.codes, terms.bounds)
        counts = np.bincount(
            2 * codes + is_toxic[parent_indices(bounds)],
            minlength=2 * len(terms.vocabulary),
        )
        freqs = np.bincount(
            terms.codes[is_toxic[parent_indices(terms.bounds)]],
            minlength=len(terms.vocabulary),
        )
        return pa.record_batch(
            {
                "term": terms.vocabulary,
                "toxic": counts[1::2],
                "clean": counts[::2],
                "uses": freqs,
            }
        )

    return pa.concat_batches(
        [
            count_frequencies(terms)
            for terms in (words, *map(extract_stems, _STEM_LENGTHS))
        ]
    ).columns


def _find_best_threshold(labelled: DataFrame, lexicon: Lexicon) -> float:
    """Return the median of the thresholds with the fewest errors, using a density histogram with 0.001-wide bins."""
    density_bin = least(floor(toxicity_density("text", lexicon) * 1000), lit(1000))
    bin_counts = (
        labelled.select("label", density_bin.alias("level"))
        .groupBy("label", "level")
        .count()
    )
    histogram = np.zeros((2, 1001), np.int64)
    for label, bin_index, doc_count in bin_counts.collect():
        histogram[int(label), bin_index] = doc_count
    clean, toxic = histogram
    if not (clean.any() and toxic[1:].any()):
        return lexicon.cut
    errors = np.cumsum(toxic - clean)[:-1]
    return float(np.median(np.flatnonzero(errors == errors.min())) + 1) / 1000
