"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the minimum hash of its n-grams of about
half that length. Equal windows have equal anchors, so the suffix array can be partitioned by anchor and each partition
sorted independently. Consecutive windows usually share an anchor and are shuffled together as one *snippet*.

1. Identify exact duplicates of earlier documents by SHA-256.
2. Shuffle only the anchors, a few bytes per snippet, to find those that occur in multiple documents.
3. Shuffle the snippets of those anchors and sort their suffixes (``suffix_sort``). Adjacent suffixes whose
   common prefix covers a full window are duplicates.
4. Join the duplicate windows back to their documents and remove them.

Hashes only determine where a window is sorted. Duplicate windows are detected by comparing bytes.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    octet_length,
    sha2,
    when,
)

from tickframe.llm.arrays import (
    sizes_to_bounds,
    changes,
    from_binary,
    from_lists,
    parent_indices,
    concat_ranges,
    run_bounds,
    mix_hashes,
    to_binary,
    to_lists,
)
from tickframe.llm.batches import map_texts, map_group_batches
from tickframe.llm.corpus import deduplicate_texts, prepare_for_skew_join
from tickframe.llm.suffix_sort import PrefixHashes, sort_suffixes
from tickframe.session import materialize

_SLICE_BYTES = 1024 * 1024
_HASHED_BYTES = 64 * 1024
_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
_SNIPPET_WINDOWS = 64
_RADIX_BYTES = 8
_SAMPLES_PER_HOT_ANCHOR = 50
_MAX_HOT_ANCHORS = 1_000_000


@dataclass(frozen=True)
class _SearchContext:
    min_bytes: int
    buckets: int
    hot_anchors: Broadcast


class _Snippets(NamedTuple):
    """Runs of windows that share an anchor, each with its row index, byte offset in the batch and window count."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def where(self, mask: np.ndarray) -> "_Snippets":
        return _Snippets(*(column[mask] for column in self))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, skew_threshold: int = 50_000
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal removed spans, as ``start`` and exclusive ``end``) and
    ``kept`` (the remaining bytes). Text is processed as UTF-8 bytes, so a span may split a character. Matches are
    computed on the original input and never cross document boundaries. Substrings repeated only within one document
    are retained. Null text is treated as empty, null ids are dropped and ids are deduplicated.

    Anchors with roughly ``skew_threshold`` snippets or more are distributed across tasks per window. This
    affects partitioning but not the result.
    """
    texts = deduplicate_texts(docs)
    digests = materialize(
        texts.select(
            "doc_id", octet_length("text").alias("size"), sha2("text", 256).alias("sha")
        )
    )
    originals = (
        digests.where(col("size") >= min_bytes)
        .groupBy("sha")
        .agg(F.min("doc_id").alias("original"))
    )
    duplicates = (
        digests.join(prepare_for_skew_join(originals), "sha")
        .where("doc_id > original")
        .select("doc_id", "original")
    )

    # The texts are read three times below. Partition by id so that all three reads reuse one shuffle.
    partitioned = texts.repartition("doc_id").join(
        duplicates.hint("shuffle_hash"), "doc_id", "left"
    )
    search_texts = partitioned.select(
        "doc_id",
        when(col("original").isNull(), col("text")).otherwise("").alias("text"),
    )
    search = _SearchContext(
        min_bytes,
        buckets=1
        + (digests.agg(F.sum("size")).first()[0] or 0) // _TEXT_BYTES_PER_BUCKET,
        hot_anchors=docs.sparkSession.sparkContext.broadcast(
            _find_hot_anchors(texts, min_bytes, skew_threshold)
        ),
    )

    keyed_texts = search_texts.join(
        _find_shared_anchors(search_texts, search).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    snippets = map_texts(
        # Sort so that snippet routing is deterministic across task retries.
        keyed_texts.sortWithinPartitions("doc_id"),
        partial(_find_shared_snippets, search),
        "route long, doc_id long, start int, windows int, snippet binary",
        _SLICE_BYTES,
    )
    repeated_spans = map_group_batches(
        snippets,
        "route",
        partial(_find_repeated_spans, min_bytes),
        "doc_id long, span long",
    )
    spans_by_doc = repeated_spans.groupBy("doc_id").agg(
        collect_list("span").alias("spans")
    )

    full_span = array(octet_length("text").cast("long"))
    texts_with_spans = partitioned.join(
        spans_by_doc.hint("shuffle_hash"), "doc_id", "left"
    ).select(
        "doc_id",
        "text",
        when(col("original").isNull(), col("spans"))
        .otherwise(full_span)
        .alias("spans"),
    )
    return map_texts(
        texts_with_spans,
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        _SLICE_BYTES,
    )


def _window_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute each window's anchor as a sliding minimum of n-gram hashes, doubling the width on each pass."""
    ngram_size = min_bytes // 2 + 1
    min_hashes = mix_hashes(PrefixHashes(data).of_all(ngram_size))
    width = 1
    n_ngrams = min_bytes - ngram_size + 1
    while width < n_ngrams:
        step = min(width, n_ngrams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _extract_snippets(
    data: np.ndarray, bounds: np.ndarray, min_bytes: int
) -> _Snippets:
    """Group all windows into snippets. Hashes are computed in chunks to limit memory use on long texts."""
    ends = np.maximum(bounds[:-1], bounds[1:] - min_bytes + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = is_boundary[ends] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - min_bytes + 1, _HASHED_BYTES):
        anchor = _window_anchors(
            data[chunk_start : chunk_start + _HASHED_BYTES + min_bytes - 1], min_bytes
        )
        run_starts = np.flatnonzero(
            changes(anchor) | is_boundary[chunk_start : chunk_start + len(anchor)]
        )
        starts.append(chunk_start + run_starts)
        anchors.append(mix_hashes(anchor[run_starts]))

    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    row = parent_indices(np.searchsorted(start, bounds))
    n_windows = np.diff(start, append=len(data) - min_bytes + 1) * (start < ends[row])
    n_splits = -(-n_windows // _SNIPPET_WINDOWS)
    run = parent_indices(sizes_to_bounds(n_splits))
    offset = concat_ranges(np.zeros_like(n_splits), n_splits) * _SNIPPET_WINDOWS
    return _Snippets(
        anchor[run].view(np.int64),
        row[run],
        start[run] + offset,
        np.minimum(n_windows[run] - offset, _SNIPPET_WINDOWS),
    )


def _find_hot_anchors(
    texts: DataFrame, min_bytes: int, skew_threshold: int
) -> np.ndarray:
    """Sample the texts and return, in sorted order, the anchors that are too frequent for a single task."""
    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / skew_threshold)
    sampled = map_texts(
        texts.sample(fraction, seed=0),
        lambda batch: [
            _extract_snippets(*from_binary(batch["text"]), min_bytes).anchor
        ],
        "anchor long",
    )
    hot_anchors = (
        sampled.groupBy("anchor")
        .count()
        .where(col("count") >= skew_threshold * fraction)
    )
    return np.sort(
        hot_anchors.orderBy(desc("count"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys[np.searchsorted(sorted_keys[:-1], values)] == values


def _find_shared_anchors(texts: DataFrame, search: _SearchContext) -> DataFrame:
    """Return, per document, the ``keys`` of anchors that also occur in another document.

    An anchor's high 32 bits select its bucket, and its low 32 bits are its key within the bucket. Key collisions
    only add a few false-positive candidate snippets.
    """

    def emit_postings(batch: pa.RecordBatch) -> tuple:
        snippets = _extract_snippets(*from_binary(batch["text"]), search.min_bytes)
        snippets = snippets.where(
            ~_isin_sorted(snippets.anchor, search.hot_anchors.value)
        )
        bucket = (snippets.anchor >> 32) % search.buckets
        order = np.argsort(bucket, kind="stable")
        bounds = run_bounds(bucket[order])
        keys = snippets.anchor[order].astype(np.int32)
        ids = batch["doc_id"].to_numpy()[snippets.row[order]]
        return bucket[order[bounds[:-1]]], to_lists(keys, bounds), to_lists(ids, bounds)

    def find_shared_keys(bucket: pa.Table) -> pa.Table:
        keys, ids = (
            bucket[name].combine_chunks().flatten().to_numpy()
            for name in ("keys", "ids")
        )
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        bounds = run_bounds(keys)
        in_multiple_docs = np.minimum.reduceat(ids, bounds[:-1]) < np.maximum.reduceat(
            ids, bounds[:-1]
        )
        is_shared = np.repeat(in_multiple_docs, np.diff(bounds))
        return pa.table({"doc_id": ids[is_shared], "key": keys[is_shared]})

    postings = map_texts(
        texts,
        emit_postings,
        "bucket long, keys array<int>, ids array<long>",
        _SLICE_BYTES,
    )
    shared_keys = postings.groupBy("bucket").applyInArrow(
        find_shared_keys, "doc_id long, key int"
    )
    return shared_keys.groupBy("doc_id").agg(collect_list("key").alias("keys"))


def _find_shared_snippets(search: _SearchContext, batch: pa.RecordBatch) -> tuple:
    """Return candidate duplicate snippets, each with ``route``, its partition key for the suffix sort.

    A snippet that occurs in an earlier document of the same batch is a known duplicate. It is emitted without its
    bytes and partitioned by its document id, so that boilerplate does not cause skew.
    """
    data, bounds = from_binary(batch["text"])
    snippets = _extract_snippets(data, bounds, search.min_bytes)
    keys, key_bounds = from_lists(batch["keys"])
    is_hot = _isin_sorted(snippets.anchor, search.hot_anchors.value)
    is_shared = _isin_sorted(
        (snippets.row << 32) + snippets.anchor.astype(np.int32),
        np.sort((parent_indices(key_bounds) << 32) + keys),
    )
    candidates = snippets.where(is_shared & ~is_hot)
    if is_hot.any():
        hot_windows = _explode_windows(snippets.where(is_hot), data, search.min_bytes)
        candidates = _Snippets(
            *map(np.concatenate, zip(candidates, hot_windows, strict=True))
        )

    ids = batch["doc_id"].to_numpy()[candidates.row]
    sizes = candidates.windows + search.min_bytes - 1
    distinct, codes, min_ids = _deduplicate_snippets(
        _gather_substrings(data, candidates.start, sizes), ids
    )
    is_duplicate = min_ids[codes] < ids
    return (
        np.where(is_duplicate, ids, candidates.anchor),
        ids,
        candidates.start - bounds[candidates.row],
        candidates.windows,
        distinct.take(pa.array(codes, mask=is_duplicate)),
    )


def _explode_windows(
    snippets: _Snippets, data: np.ndarray, min_bytes: int
) -> _Snippets:
    """Return one snippet per window, using the hash of the full window as its anchor."""
    start = concat_ranges(snippets.start, snippets.windows)
    anchor = PrefixHashes(data).of_all(min_bytes)[start].view(np.int64)
    return _Snippets(
        anchor, np.repeat(snippets.row, snippets.windows), start, np.ones_like(start)
    )


def _gather_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Gather the given byte ranges in chunks, because the indices take eight times as much memory as the bytes."""
    chunks = (
        np.array_split(column, 1 + sizes.sum() // _SLICE_BYTES)
        for column in (starts, sizes)
    )
    return to_binary(
        np.concatenate(
            [data[concat_ranges(*chunk)] for chunk in zip(*chunks, strict=True)]
        ),
        sizes_to_bounds(sizes),
    )


def _deduplicate_snippets(
    snippets: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct snippets, each row's dictionary code, and the minimum document id per distinct snippet."""
    encoded = snippets.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, codes, min_ids


def _find_repeated_spans(min_bytes: int, batch: pa.RecordBatch) -> tuple:
    """Return the document id and byte span, packed as ``start << 32 | end``, of each run of duplicate windows."""
    ids, starts, n_windows = (
        batch[name].to_numpy() for name in ("doc_id", "start", "windows")
    )
    needs_check = batch["snippet"].is_valid().to_numpy(zero_copy_only=False)
    row = parent_indices(sizes_to_bounds(n_windows))
    position = concat_ranges(starts, n_windows)
    is_duplicate = ~needs_check[row]
    is_duplicate[needs_check[row]] = (
        _min_id_per_window(batch.filter(needs_check), min_bytes)
        < ids[row[needs_check[row]]]
    )

    bounds = run_bounds(row, is_duplicate)
    first = bounds[:-1][is_duplicate[bounds[:-1]]]
    last = bounds[1:][is_duplicate[bounds[:-1]]] - 1
    return ids[row[first]], position[first] << 32 | position[last] + min_bytes


def _min_id_per_window(batch: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Sort suffixes to find, for each window of each snippet, the minimum document id containing the same bytes."""
    distinct, codes, min_ids = _deduplicate_snippets(
        batch["snippet"], batch["doc_id"].to_numpy()
    )
    data, bounds = from_binary(distinct)
    n_windows = np.diff(bounds) - min_bytes + 1
    routes = np.empty(len(distinct), np.int64)
    routes[codes] = batch["route"].to_numpy()

    suffixes = concat_ranges(bounds[:-1], n_windows)
    prefix_hashes = (
        PrefixHashes(data).of_all(min(_RADIX_BYTES, min_bytes))[suffixes].view(np.int64)
    )
    order, lcp = sort_suffixes(
        data, suffixes, np.repeat(routes, n_windows) ^ prefix_hashes, min_bytes
    )
    group_bounds = np.append(np.flatnonzero(lcp < min_bytes), len(order))
    window_min_ids = np.empty(len(order), np.int64)
    window_min_ids[order] = np.repeat(
        np.minimum.reduceat(np.repeat(min_ids, n_windows)[order], group_bounds[:-1]),
        np.diff(group_bounds),
    )
    return window_min_ids[
        concat_ranges(sizes_to_bounds(n_windows)[codes], n_windows[codes])
    ]


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    data, bounds = from_binary(batch["text"])
    spans, span_bounds = from_lists(batch["spans"])
    starts, ends = np.divmod(spans, 1 << 32) + bounds[parent_indices(span_bounds)]
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, np.int32(1))
    np.add.at(coverage_deltas, ends, np.int32(-1))
    is_covered = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    split_points = np.union1d(run_bounds(is_covered), bounds)
    starts = split_points[:-1][is_covered[split_points[:-1]]]
    ends = split_points[1:][is_covered[split_points[:-1]]]
    span_bounds = np.searchsorted(starts, bounds)
    doc_start = bounds[parent_indices(span_bounds)]
    removed = to_lists(
        pa.StructArray.from_arrays(
            [starts - doc_start, ends - doc_start], ["start", "end"]
        ),
        span_bounds,
    )
    remaining_bytes = to_binary(
        data[~is_covered], bounds - sizes_to_bounds(ends - starts)[span_bounds]
    )
    return batch["doc_id"], np.diff(bounds), removed, remaining_bytes
