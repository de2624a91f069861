"""Benchmark contamination detection using weighted shingle containment.

An item's anchors are its highest-weight shingles, chosen so that the remaining shingles cannot reach the similarity
threshold (prefix filtering). Every leak therefore contains an anchor, regardless of how it was edited. Each document
shingle is looked up in the anchor index, and all passages around a hit are verified exactly against the item.

The corpus is never shuffled. The benchmark is broadcast in size-bounded shards, with one corpus scan per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickframe.llm.arrays import (
    sizes_to_bounds,
    from_lists,
    parent_indices,
    concat_ranges,
    run_bounds,
    to_lists,
)
from tickframe.llm.batches import broadcast, map_texts
from tickframe.llm.words import Words, ngram_hashes
from tickframe.session import materialize

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, first_word long, similarity double"
)
_SLOT_MASK = 2**22 - 1
_MAX_BROADCAST_LEAKS = 1_000_000


@dataclass(frozen=True)
class MatchSettings:
    """``similarity`` is the minimum fraction of an item's shingle weight that a passage must contain. A passage can be
    up to twice as long as the item to allow for inserted words. ``shard_words`` affects only the index size.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    shard_words: int = 100_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find the best-matching passage for each document and each benchmark item it contains.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``first_word`` and ``similarity``. Case, punctuation and whitespace
    are ignored. Shingles shared by many items are down-weighted, so a common prompt alone is not a leak. Null or
    empty texts and items shorter than one shingle never match. Rows in both tables are processed independently,
    even if their ids are null or duplicated.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    ).fillna("", "text")
    items = materialize(_weighted_items(benchmark, settings))
    n_shards = 1 + (items.agg(F.sum("n_words")).first()[0] or 0) // settings.shard_words

    def scan_shard(shard: int) -> DataFrame:
        shard_items = items.where(pmod("key", lit(n_shards)) == shard).toArrow()
        index = broadcast(docs.sparkSession, _ItemIndex(shard_items, settings))
        return map_texts(texts, lambda batch: index.value.leaks(batch), _LEAKS_SCHEMA)

    return materialize(
        reduce(DataFrame.union, map(scan_shard, range(n_shards))).distinct()
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    leaked_hashes = find_leaks(docs, benchmark, settings).select("text_hash").distinct()
    hinted_hashes = (
        F.broadcast(leaked_hashes)
        if leaked_hashes.count() <= _MAX_BROADCAST_LEAKS
        else leaked_hashes
    )
    return docs.join(
        hinted_hashes, xxhash64(docs["text"]) == leaked_hashes["text_hash"], "left_anti"
    )


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.respelled(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", "")
    )


def _weighted_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return each item's word count, sorted shingles, and their IDF weights over the whole benchmark."""

    def hash_shingles(batch: pa.RecordBatch) -> tuple:
        words = _normalize_words(batch["text"])
        shingles, bounds = words.shingle_sets(settings.shingle_words)
        n_words = np.diff(words.bounds).astype(np.int64)
        return (
            batch["key"],
            batch["item_id"],
            n_words,
            to_lists(shingles.view(np.int64), bounds),
        )

    distinct_items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    keyed_items = distinct_items.withColumn("key", xxhash64("item_id", "text"))
    all_items = map_texts(
        keyed_items,
        hash_shingles,
        "key long, item_id long, n_words long, shingles array<long>",
    )
    items = materialize(
        all_items.where(col("n_words") >= max(2, settings.shingle_words))
    )

    item_shingles = items.select("key", explode("shingles").alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    sorted_shingles = sort_array(collect_list(struct("shingle", "weight")))
    weighted_sets = (
        item_shingles.join(weights, "shingle")
        .groupBy("key")
        .agg(sorted_shingles.alias("set"))
    )
    return items.join(weighted_sets, "key").select(
        "key", "item_id", "n_words", "set.shingle", "set.weight"
    )


def _select_anchors(
    shingles: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """Select enough top-weight shingles that the rest cannot reach ``threshold``. Rounding can only add an anchor."""
    order = np.argsort(weights)
    return shingles[
        order[np.cumsum(weights[order]) >= (threshold - 1e-9) * weights.sum()]
    ]


def _passage_weights(
    positions: np.ndarray, shingles: np.ndarray, weights: np.ndarray, span: int
) -> np.ndarray:
    """Sum the weights of the distinct shingles in the window ``[p, p + span]`` for each of the sorted ``positions``."""
    order = np.argsort(shingles, kind="stable")
    repeats = np.flatnonzero(np.diff(shingles[order]) == 0)
    # An occurrence counts only toward windows that contain it and start after the shingle's previous occurrence.
    first_window = np.searchsorted(positions, positions - span)
    np.maximum.at(first_window, order[repeats + 1], order[repeats] + 1)
    return (
        np.cumsum(np.bincount(first_window, weights, len(positions)) - weights)
        + weights
    )


class _ItemIndex:
    """Index of one benchmark shard. Lookup tables are built lazily on executors, so only the items are broadcast."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        def split_by_item(column: str) -> list[np.ndarray]:
            values, bounds = from_lists(items[column].combine_chunks())
            return np.split(values, bounds[1:])[:-1]

        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        self._shingles, self._weights = map(split_by_item, ("shingle", "weight"))
        n_words = items["n_words"].to_numpy()
        self._reaches = n_words + 2 * (n_words // 2) - settings.shingle_words

    @cached_property
    def _anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted anchors, their item indices, and a bitmap of their low bits that avoids most binary searches."""
        threshold = self._settings.similarity
        anchors_by_item = [
            _select_anchors(*item, threshold)
            for item in zip(self._shingles, self._weights, strict=True)
        ]
        anchors = np.concatenate([np.empty(0, np.int64), *anchors_by_item])
        order = np.argsort(anchors)
        bitmap = np.zeros(_SLOT_MASK + 1, bool)
        bitmap[anchors & _SLOT_MASK] = True
        return (
            anchors[order],
            parent_indices(sizes_to_bounds(list(map(len, anchors_by_item))))[order],
            bitmap,
        )

    def leaks(self, batch: pa.RecordBatch) -> list:
        words = _normalize_words(batch["text"])
        shingles = ngram_hashes(words.hashes(), self._settings.shingle_words).view(
            np.int64
        )
        matches = {}
        for row, item, start, end in self._candidates(shingles, words.bounds):
            position, similarity = self._verified(item, shingles[start:end])
            if similarity >= self._settings.similarity:
                matches[row, item] = start + position - words.bounds[row], similarity
        rows = pa.array([row for row, _ in matches], pa.int64())
        first_words, similarities = (
            zip(*matches.values(), strict=True) if matches else ((), ())
        )
        item_ids = [self._ids[item] for _, item in matches]
        return [
            batch["doc_id"].take(rows),
            batch["text_hash"].take(rows),
            item_ids,
            first_words,
            similarities,
        ]

    def _candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield each row and item that share an anchor, with a range covering all passages that contain one."""
        anchors, anchor_items, bitmap = self._anchors
        row_ends = bounds[1:] - self._settings.shingle_words + 1
        positions = np.flatnonzero(bitmap[shingles & _SLOT_MASK])
        rows = np.searchsorted(bounds, positions, side="right") - 1
        low, high = (
            np.searchsorted(anchors, shingles[positions], side=side)
            for side in ("left", "right")
        )
        hits = np.flatnonzero((low < high) & (positions < row_ends[rows]))
        for hits_start, hits_end in pairwise(run_bounds(rows[hits])):
            row_hits, row = hits[hits_start:hits_end], int(rows[hits[hits_start]])
            # Only the first and last occurrence of each anchor in a text affect the range.
            boundary_hits = np.union1d(
                *(
                    ordered[np.unique(low[ordered], return_index=True)[1]]
                    for ordered in (row_hits, row_hits[::-1])
                )
            )
            item_counts = high[boundary_hits] - low[boundary_hits]
            items = anchor_items[concat_ranges(low[boundary_hits], item_counts)]
            hit_positions = positions[boundary_hits].repeat(item_counts)
            order = np.argsort(items, kind="stable")
            items = items[order]
            hit_positions = hit_positions[order]
            for start, end in pairwise(run_bounds(items)):
                item = int(items[start])
                span = self._reaches[items[start]]
                yield row, item, max(bounds[row], hit_positions[start] - span), min(
                    row_ends[row], hit_positions[end - 1] + span + 1
                )

    def _verified(self, item: int, text_shingles: np.ndarray) -> tuple[int, float]:
        """Return the first match position in the earliest best passage, and that passage's share of the item weight."""
        shingles = self._shingles[item]
        weights = self._weights[item]
        span = self._reaches[item]
        indices = np.searchsorted(shingles, text_shingles).clip(max=len(shingles) - 1)
        positions = np.flatnonzero(shingles[indices] == text_shingles)
        matched_indices = indices[positions]
        passage_weights = _passage_weights(
            positions, matched_indices, weights[matched_indices], span
        )
        start = positions[np.argmax(passage_weights >= passage_weights.max() - 1e-9)]
        passage_indices = np.unique(
            matched_indices[(positions >= start) & (positions <= start + span)]
        )
        return start, math.fsum(weights[passage_indices]) / math.fsum(weights)
