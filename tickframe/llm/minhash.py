"""Near-duplicate document detection using an inverted index over MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index each representative under every (coordinate, value) pair of its signature. Two similar documents
   collide in at least ``min_matches`` of these posting lists.
3. Apply a prefix filter: with posting lists sorted by ascending length, a similar pair must collide in one of the
   first few lists of both documents. Only those lists are self-joined. Long lists, caused by boilerplate, are
   skipped, and a pair's collisions in them are counted by comparing the two signatures.
4. Verify pairs with enough collisions against their full shingle sets.

The join runs in two passes. The first compares each document only with the most central document in its posting
lists, which connects a cluster of near duplicates in linear time. The second self-joins each list in full, skipping
pairs that are already connected. Candidates are never capped, and tasks emit only a spanning forest of verified links.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickframe.llm.arrays import (
    sizes_to_bounds,
    from_lists,
    concat_ranges,
    mix_hashes,
    to_lists,
)
from tickframe.llm.batches import map_groups, map_texts
from tickframe.llm.components import connected_components, local_connected_components
from tickframe.llm.corpus import deduplicate_texts, prepare_for_skew_join, filter_by_ids
from tickframe.llm.tiles import assign_tiles, pairs_to_compare
from tickframe.llm.words import Words
from tickframe.session import materialize

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, set_hash binary, signature array<long>"
)
_SHINGLES_SCHEMA = "doc_id long, shingles array<long>"
# When sizing tiles, a document adds one extra unit of load per this many shingles.
_SHINGLES_PER_LOAD = 4096


@dataclass(frozen=True)
class MinHashSettings:
    """``percent`` is the Jaccard similarity threshold for a link, and ``miss_rate`` bounds the false negative
    probability for a pair exactly at that threshold. ``chunk_size`` only affects task size.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 96
    miss_rate: float = 1e-6
    chunk_size: int = 256

    @property
    def min_matches(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``, derived from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(probability <= self.miss_rate for probability in cdf))


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are compared by their distinct word shingles after ASCII lowercasing; a text shorter than a shingle
    counts as one shingle. ``component_id`` is the smallest id in the connected component, and that document is
    marked ``kept``. Null or blank texts have no shingles and never match. Null ids are dropped and repeated ids
    are deduplicated.
    """
    texts = deduplicate_texts(docs)
    signatures = materialize(
        map_texts(texts, partial(_compute_signatures, settings), _SIGNATURES_SCHEMA)
    )
    min_ids = signatures.groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    members = materialize(
        signatures.join(prepare_for_skew_join(min_ids), "set_hash").select(
            "doc_id", "n_shingles", "node"
        )
    )
    distinct_sets = filter_by_ids(
        signatures, members.where("doc_id = node AND n_shingles > 0")
    )

    candidates = materialize(_with_prefixes(distinct_sets, settings))
    shingles = materialize(
        map_texts(
            filter_by_ids(texts, candidates),
            partial(_compute_shingles, settings),
            _SHINGLES_SCHEMA,
        )
    )
    find_links = partial(
        _merge_lists, candidates=candidates, shingles=shingles, settings=settings
    )

    postings = _build_postings(candidates)
    initial_components = connected_components(find_links(_group_by_centre(postings)))
    labelled_postings = postings.join(
        initial_components.toDF("doc_id", "family"), "doc_id", "left"
    )
    remaining_links = find_links(
        labelled_postings.withColumn("side", coalesce("family", "doc_id"))
    )
    components = connected_components(initial_components.union(remaining_links))

    component = coalesce("component", "node")
    return members.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster, with all its columns and one row per id."""
    kept_docs = filter_by_ids(docs, near_duplicates(docs, settings).where("kept"))
    if kept_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept_docs
    max_text_row = max_by(struct("*"), coalesce("text", lit("")))
    return kept_docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def _compute_signatures(settings: MinHashSettings, batch: pa.RecordBatch) -> tuple:
    shingles, bounds = Words.lower_case(batch["text"]).shingle_sets(
        settings.shingle_words
    )
    sizes = np.diff(bounds)
    # Shingle hashes are uniform, so multiplying by an odd number is as good as a random permutation.
    multipliers = (
        mix_hashes(np.arange(1, settings.coordinates + 1, dtype=np.uint64)) | 1
    )
    starts = bounds[:-1][sizes > 0]
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    set_hashes = [
        (
            xxhash.xxh3_128_digest(shingles[start:end])
            if end > start
            else b"empty %d" % doc_id
        )
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(bounds), strict=True
        )
    ]
    signatures = to_lists(
        min_hashes.ravel().view(np.int64),
        sizes_to_bounds((sizes > 0) * settings.coordinates),
    )
    return batch["doc_id"], sizes, set_hashes, signatures


def _compute_shingles(settings: MinHashSettings, batch: pa.RecordBatch) -> tuple:
    shingles, bounds = Words.lower_case(batch["text"]).shingle_sets(
        settings.shingle_words
    )
    return batch["doc_id"], to_lists(shingles.view(np.int64), bounds)


def _with_prefixes(signatures: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Keep documents with enough collisions to match, adding the coordinates of their shortest lists as ``prefix``.

    ``centrality`` is a document's total number of collisions with other documents.
    """
    postings = signatures.select(
        "doc_id", posexplode("signature").alias("coordinate", "value")
    )
    list_lengths = (
        postings.groupBy("coordinate", "value")
        .agg(count("*").alias("length"))
        .where("length > 1")
    )
    collisions = postings.join(
        prepare_for_skew_join(list_lengths).hint("shuffle_hash"),
        ["coordinate", "value"],
    ).groupBy("doc_id")
    sorted_lists = collisions.agg(
        sort_array(collect_list(struct("length", "coordinate"))).alias("lists"),
        F.sum(col("length") - 1).alias("centrality"),
    )
    prefix_size = size("lists") - settings.min_matches + 1
    prefixes = materialize(
        sorted_lists.where(prefix_size > 0).select(
            "doc_id",
            "centrality",
            F.slice("lists.coordinate", 1, prefix_size).alias("prefix"),
        )
    )
    return filter_by_ids(signatures, prefixes).drop("set_hash").join(prefixes, "doc_id")


def _build_postings(candidates: DataFrame) -> DataFrame:
    """Explode each document's prefix into one posting per coordinate, with the preceding coordinates as ``earlier``."""
    return candidates.select(
        "*", posexplode("prefix").alias("place", "coordinate")
    ).select(
        xxhash64("coordinate", get("signature", "coordinate")).alias("group"),
        "doc_id",
        "n_shingles",
        "centrality",
        F.slice("prefix", 1, col("place")).alias("earlier"),
    )


def _group_by_centre(postings: DataFrame) -> DataFrame:
    """Group documents (``side`` 0) with the most central document in their posting lists (``side`` 1)."""
    sort_key = struct("centrality", "doc_id", "n_shingles")
    centres = prepare_for_skew_join(
        postings.groupBy("group").agg(F.max(sort_key).alias("centre"))
    )
    assignments = (
        postings.join(centres, "group")
        .groupBy("doc_id", "n_shingles")
        .agg(F.max("centre").alias("centre"))
    )
    members = assignments.where("doc_id != centre.doc_id").withColumn(
        "group", col("centre.doc_id")
    )
    both_sides = members.select(
        "group", "doc_id", "n_shingles", lit(0).alias("side")
    ).union(
        members.select("group", "centre.doc_id", "centre.n_shingles", lit(1)).distinct()
    )
    return materialize(both_sides).withColumn("earlier", array().cast("array<int>"))


def _merge_lists(
    lists: DataFrame,
    candidates: DataFrame,
    shingles: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return verified links connecting all similar documents that share a posting list and differ in ``side``."""
    entries = lists.select("group", "doc_id", "n_shingles", "side", "earlier")
    tiles = assign_tiles(
        entries,
        "doc_id",
        1 + floor(col("n_shingles") / _SHINGLES_PER_LOAD),
        settings.chunk_size,
    )
    candidate_pairs = map_groups(
        tiles.join(candidates.select("doc_id", "signature"), "doc_id"),
        "tile",
        partial(_count_collisions, settings.percent, settings.min_matches),
        "tile long, doc_id long, partners array<long>",
    )
    verify = partial(_verify_pairs, settings.percent)
    return map_groups(
        candidate_pairs.join(shingles, "doc_id"), "tile", verify, "one long, other long"
    )


def _count_collisions(percent: int, min_matches: int, tile: pa.RecordBatch) -> tuple:
    """Return the tile's documents in pairs with enough collisions, listing each pair under only one of the two."""
    # Sort so that a retried task lists each pair under the same document.
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    earlier_coords, bounds = from_lists(tile["earlier"])
    pairs = pairs_to_compare(tile) & (
        100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    )
    for row in np.flatnonzero(pairs.any(axis=1)):
        partners = np.flatnonzero(pairs[row])
        collisions = signatures[partners] == signatures[row]
        shares_earlier_list = collisions[
            :, earlier_coords[bounds[row] : bounds[row + 1]]
        ].any(axis=1)
        pairs[row, partners] = ~shares_earlier_list & (
            collisions.sum(axis=1) >= min_matches
        )
    is_candidate = pairs.any(axis=0) | pairs.any(axis=1)
    partners = to_lists(
        ids[pairs.nonzero()[1]], sizes_to_bounds(pairs[is_candidate].sum(axis=1))
    )
    return tile["tile"].to_numpy()[is_candidate], ids[is_candidate], partners


def _verify_pairs(percent: int, tile: pa.RecordBatch) -> tuple:
    """Verify a tile's pairs by exact Jaccard similarity and link each document to the smallest id in its component."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    partner_ids, partner_bounds = from_lists(tile["partners"])
    encoded = tile["shingles"].flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    bounds = sizes_to_bounds(sizes)

    adjacency = np.zeros((len(ids), len(ids)), bool)
    in_set = np.zeros(len(encoded.dictionary), bool)
    for row in np.flatnonzero(np.diff(partner_bounds)):
        row_codes = codes[bounds[row] : bounds[row + 1]]
        partners = np.searchsorted(
            ids, partner_ids[partner_bounds[row] : partner_bounds[row + 1]]
        )
        in_set[row_codes] = True
        is_shared = in_set[codes[concat_ranges(bounds[partners], sizes[partners])]]
        in_set[row_codes] = False
        overlap = np.add.reduceat(
            is_shared, sizes_to_bounds(sizes[partners])[:-1], dtype=np.int64
        )
        adjacency[row, partners] = 100 * overlap >= percent * (
            sizes[row] + sizes[partners] - overlap
        )
    return ids, local_connected_components(ids, *adjacency.nonzero())
