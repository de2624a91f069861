"""Approximate nearest neighbour search with a hierarchical k-means tree (Muja and Lowe, 2014).

The tree gains a level for every thousandfold increase in collection size, so leaf sizes stay bounded and the cost
per query stays nearly constant. A search probes a query's ``beam`` nearest leaves and scores their members exactly.
The beam width is increased until trial queries reach the target recall, measured against exact search.
Poorly clustered vectors need a wide beam and benefit little from the index, but use the same code path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    least,
    lit,
    sort_array,
)
from pyspark.sql.types import StructType

from tickframe.operators import search
from tickframe.operators.blocks import (
    to_matrix,
    to_packed_bytes,
    to_list_array,
    compute_direction_keys,
    map_blocks,
    compare_broadcast,
    compare_by_key,
    pack_embeddings,
    iter_dot_products,
    normalize_rows,
)
from tickframe.operators.cells import (
    MAX_CELLS_PER_SPLIT,
    is_sampled,
    init_centroids,
    sum_unit_vectors,
)
from tickframe.operators.keys import get_top_n_per_key
from tickframe.operators.unions import union_all
from tickframe.session import materialize

MAX_LEAF_SIZE = 1024

_INITIAL_TRIAL_BEAM_WIDTH = 64
_SAMPLES_PER_CELL = 64
_MAX_CELLS_IN_FILTER = 4096
_MAX_LEAVES_PER_GROUP = 16


@dataclass(frozen=True)
class VectorIndex:
    """An index that returns up to ``max_hits`` hits per query, with the ``recall`` measured for its ``beam`` width.

    ``centres`` has ``level``, ``parent``, ``cell`` and ``embedding``. ``members`` has every document's ``doc_id``,
    ``direction``, leaf ``cell`` and packed ``embedding``. Vectors with the same direction tie for every query, so only
    the ``max_hits`` smallest ids per direction can be hits; the rest are stored with a null ``embedding``.
    """

    centres: DataFrame
    members: DataFrame
    depth: int
    leaves: int
    max_hits: int
    beam: int = 1
    recall: float = 0.0

    @property
    def searched(self) -> DataFrame:
        """The members that can appear in search results."""
        return self.members.where(col("embedding").isNotNull()).drop("direction")


def build_index(
    vectors: DataFrame,
    max_hits: int = search.DEFAULT_TOP_K,
    target_recall: float = 0.98,
    max_leaf_size: int = MAX_LEAF_SIZE,
    fan_out: int = MAX_CELLS_PER_SPLIT,
    n_iterations: int = 1,
    n_trial_queries: int = 256,
) -> VectorIndex:
    """Build an index tuned for ``target_recall``. Expects one valid ``embedding`` per ``doc_id``.

    Each level's centroids are initialized from a sample, then refined by ``n_iterations`` k-means passes over all
    vectors. About ``n_trial_queries`` members are used as exact-search queries to tune the beam width.
    """
    keyed_vectors = materialize(_with_direction_keys(vectors))
    # Cap the duplicates per direction so that a large group cannot form an oversized, unsplittable leaf.
    members = materialize(
        get_top_n_per_key(
            keyed_vectors, ["direction"], [col("doc_id")], max_hits, "copy_no"
        )
    )
    n_members = members.count()
    # A leaf size near sqrt(n) balances the cost of selecting leaves against the cost of scoring their members.
    leaf_size = min(max(2 * math.sqrt(n_members), 8 * max_hits), max_leaf_size)
    n_leaves = max(n_members / leaf_size, 1)
    depth = max(1, math.ceil(math.log(n_leaves, fan_out)))

    centroids_by_level = []
    for level in range(depth):
        if level == 0:
            parents = members.withColumns(
                {"parent": lit(0), "parent_size": lit(n_members)}
            )
        else:
            parent_sizes = materialize(
                members.groupBy("cell").agg(F.count("*").alias("parent_size"))
            )
            parents = members.join(parent_sizes, "cell").withColumnRenamed(
                "cell", "parent"
            )
        cell_size = leaf_size * n_leaves ** ((depth - 1 - level) / depth)
        parents = parents.withColumn(
            "wanted_cells", ceil(col("parent_size") / cell_size)
        )
        centroids = init_centroids(parents, _SAMPLES_PER_CELL, min_members=max_hits)
        for _ in range(n_iterations):
            centroids = _refine_centroids(
                members, materialize(centroids) if level else centroids, level
            )
        centroids, members = _prune_small_cells(
            members,
            materialize(centroids.withColumn("level", lit(level))),
            level,
            max_hits,
        )
        centroids_by_level.append(centroids)

    direction_cells = members.where("copy_no = 1").select("direction", "cell")
    duplicates = (
        keyed_vectors.select("doc_id", "direction")
        .join(members, "doc_id", "left_anti")
        .join(direction_cells, "direction")
    )
    index = VectorIndex(
        union_all(centroids_by_level),
        union_all([members.drop("copy_no"), duplicates]),
        depth,
        centroids_by_level[-1].count(),
        max_hits,
    )
    return _tune_beam_width(
        index,
        members.where(is_sampled("doc_id", n_trial_queries, n_members, seed=2)),
        target_recall,
    )


def search_index(
    index: VectorIndex, queries: DataFrame, count: int = search.DEFAULT_TOP_K
) -> DataFrame:
    """Return each query's top ``count`` documents from its nearest leaves, with exact scores and ``hit_rank``.

    Leaves are probed in groups (the ``shelf`` column) to avoid replicating a query for every leaf. The group size
    grows with the fraction of all leaves that the beam covers.
    """
    if count > index.max_hits:
        raise ValueError(
            f"This index was built for at most {index.max_hits} hits per query."
        )
    group_size = max(
        1,
        _MAX_LEAVES_PER_GROUP
        * index.beam
        // max(index.leaves, _INITIAL_TRIAL_BEAM_WIDTH),
    )
    routes = materialize(
        _route_queries(index, queries.select("query_id", "embedding"), index.beam)
    )
    leaf_groups = array_distinct(
        expr(f"transform(cells, cell -> cell DIV {group_size})")
    )
    probes = routes.select("query_id", "embedding", explode(leaf_groups).alias("shelf"))
    documents = _get_probed_members(index, _explode_probes(routes)).selectExpr(
        "doc_id", "embedding", f"cell DIV {group_size} AS shelf"
    )

    compare = partial(search.best_in_block, count=count)
    schema = search.build_hit_schema(documents.drop("shelf"), probes.drop("shelf"))
    return search.rank_hits(
        compare_by_key(documents, probes, ["shelf"], compare, schema), count
    )


def find_nearest_neighbours(
    vectors: DataFrame, count: int = search.DEFAULT_TOP_K, target_recall: float = 0.93
) -> DataFrame:
    """Return each document's nearest neighbours, excluding itself, as ``neighbour_id``, ``score`` and ``hit_rank``."""
    vectors = materialize(pack_embeddings(vectors.select("doc_id", "embedding")))
    index = build_index(vectors, count + 1, target_recall)
    hits = search_index(
        index, vectors.withColumnRenamed("doc_id", "query_id"), count + 1
    )
    neighbours = search.rank_hits(hits.where(col("doc_id") != col("query_id")), count)
    return neighbours.select(
        col("query_id").alias("doc_id"),
        "hit_rank",
        col("doc_id").alias("neighbour_id"),
        "score",
    )


def _with_direction_keys(vectors: DataFrame) -> DataFrame:
    def encode_block(block: pa.Table) -> dict:
        matrix = to_matrix(block)
        return {
            "doc_id": block["doc_id"],
            "embedding": to_packed_bytes(matrix),
            "direction": compute_direction_keys(normalize_rows(matrix)),
        }

    schema = StructType.fromDDL("doc_id string, embedding binary, direction binary")
    return map_blocks(vectors.select("doc_id", "embedding"), encode_block, schema)


def _assign_to_cells(members: DataFrame, centroids: DataFrame, level: int) -> DataFrame:
    """Assign each member to the nearest child of its current ``cell``."""
    columns = members.drop("cell").columns
    return _find_nearest_children(members, centroids, level, 1, keep=columns).select(
        *columns, col("cells")[0].alias("cell")
    )


def _refine_centroids(
    members: DataFrame, centroids: DataFrame, level: int
) -> DataFrame:
    """Run one k-means iteration over all members."""
    sums = sum_unit_vectors(
        _assign_to_cells(members, centroids, level),
        lambda block, _: block["cell"].to_numpy(),
        "bigint",
    )
    return sums.selectExpr(
        f"label DIV {MAX_CELLS_PER_SPLIT} AS parent", "label AS cell", "embedding"
    )


def _prune_small_cells(
    members: DataFrame, centroids: DataFrame, level: int, min_members: int
) -> tuple[DataFrame, DataFrame]:
    """Drop cells too small to supply a full set of hits, and return the remaining centroids and reassigned members."""
    assigned = materialize(_assign_to_cells(members, centroids, level))
    max_sibling_size = F.max("count").over(Window.partitionBy("parent"))
    cell_sizes = (
        centroids.select("parent", "cell")
        .join(assigned.groupBy("cell").count(), "cell", "left")
        .fillna(0)
    )
    small_cells = cell_sizes.withColumn(
        "enough", least(max_sibling_size, lit(min_members))
    ).where("count < enough")
    if small_cells.isEmpty():
        return centroids, assigned
    centroids = materialize(
        centroids.join(small_cells.select("cell"), "cell", "left_anti")
    )
    return centroids, materialize(_assign_to_cells(members, centroids, level))


def _explode_probes(routes: DataFrame) -> DataFrame:
    return routes.select("query_id", "embedding", explode("cells").alias("cell"))


def _get_probed_members(index: VectorIndex, probes: DataFrame) -> DataFrame:
    """Return the members of the probed leaves. A small set of leaves uses an IN filter to enable data skipping."""
    cells = probes.select("cell").distinct()
    cell_ids = cells.limit(_MAX_CELLS_IN_FILTER + 1).toArrow()["cell"].to_pylist()
    if len(cell_ids) > _MAX_CELLS_IN_FILTER:
        return index.searched.join(materialize(cells), "cell", "left_semi")
    return index.searched.where(f"cell IN ({', '.join(map(str, cell_ids)) or 'NULL'})")


def _route_queries(
    index: VectorIndex, queries: DataFrame, beam_width: int
) -> DataFrame:
    """Add each query's nearest leaves as ``cells``, closest first, keeping ``beam_width`` cells at every level."""
    centroids = [
        index.centres.where(col("level") == level) for level in range(index.depth)
    ]
    routes = _find_nearest_children(
        queries, centroids[0], 0, beam_width, keep=["query_id", "embedding"]
    ).drop("distances")
    for level in range(1, index.depth):
        children = _find_nearest_children(
            _explode_probes(materialize(routes)),
            centroids[level],
            level,
            beam_width,
            keep=["query_id"],
        )
        # Collects at most beam_width ** 2 candidates per query.
        candidates = sort_array(flatten(collect_list(arrays_zip("distances", "cells"))))
        nearest_cells = children.groupBy("query_id").agg(
            F.slice(candidates["cells"], 1, beam_width).alias("cells")
        )
        routes = queries.join(nearest_cells, "query_id")
    return routes


def _find_nearest_children(
    df: DataFrame, centroids: DataFrame, level: int, count: int, keep: list[str]
) -> DataFrame:
    """Return the ``count`` nearest children of each row's ``cell`` as ``cells``, with their cosine ``distances``."""
    result_fields = StructType.fromDDL("cells array<bigint>, distances array<double>")
    schema = StructType([*(df.schema[name] for name in keep), *result_fields])

    def find_nearest(block: pa.Table, children: pa.Table) -> dict:
        children = children.sort_by("cell")
        cells, distances = [], []
        for _, cosines in iter_dot_products(
            normalize_rows(to_matrix(block)), normalize_rows(to_matrix(children))
        ):
            top_indices = (
                cosines.argmax(axis=1)[:, None]
                if count == 1
                else np.argsort(-cosines, axis=1)[:, :count]
            )
            cells.append(children["cell"].to_numpy()[top_indices])
            distances.append(1 - np.take_along_axis(cosines, top_indices, axis=1))
        result = {
            "cells": to_list_array(np.concatenate(cells)),
            "distances": to_list_array(np.concatenate(distances)),
        }
        return {name: block[name] for name in keep} | result

    if level == 0:
        # The root has at most MAX_CELLS_PER_SPLIT children, so they are safe to broadcast.
        return compare_broadcast(df, centroids.toArrow(), find_nearest, schema)
    return compare_by_key(
        df.withColumnRenamed("cell", "parent"),
        centroids,
        ["parent"],
        find_nearest,
        schema,
    )


def _tune_beam_width(
    index: VectorIndex, sample: DataFrame, target_recall: float
) -> VectorIndex:
    """Return the index with the narrowest beam that reaches ``target_recall`` on the sample, plus a one-leaf margin."""
    queries = sample.select(col("doc_id").alias("query_id"), "embedding")
    beam_width = _INITIAL_TRIAL_BEAM_WIDTH
    while True:
        ground_truth = search.find_top_matches(
            index.searched,
            _route_queries(index, queries, beam_width),
            index.max_hits + 1,
        )
        positions = (
            ground_truth.where("doc_id != query_id")
            .selectExpr("array_position(cells, cell)")
            .toArrow()[0]
            .to_numpy()
        )
        leaf_ranks = (
            np.where(positions > 0, positions, beam_width + 1)
            if len(positions)
            else np.ones(1)
        )
        required_width = int(np.quantile(leaf_ranks, target_recall, method="higher"))
        if required_width <= beam_width:
            # Probe one extra leaf, since real queries may fall near cell boundaries more often than members do.
            return replace(
                index,
                beam=required_width + 1,
                recall=float(np.mean(leaf_ranks <= required_width)),
            )
        beam_width *= 4
