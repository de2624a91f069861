"""Near-duplicate vector detection using a nearest-neighbour graph refined by NN-descent.

A link is an edge whose cosine similarity is at or above the threshold.

1. Deduplicate identical vectors into one node, with their count as its ``weight``.
2. Initialise each node's neighbours with random-hyperplane LSH. A large leaf (hash bucket) is first compared in
   chunks, which detects its dense components in linear time, and then in full during the first iteration.
3. Each iteration runs a local join: a node's forward and reverse neighbours are compared with each other, in
   tiles. Nodes that are already linked share one neighbourhood, so a cluster is compared once rather than once
   per member.
4. When a neighbour list is saturated (every entry is a link), double its capacity until it no longer is. A
   component with a list saturated at maximum capacity is dense, and is flagged ``crowded``. An iteration only
   skips pairs within the same dense component.
5. When an iteration finds no new links, audit samples of nodes from dense and sparse components against all nodes.
   If recall is too low or a link crosses components, add neighbours from new hyperplanes and continue.
6. Count each node's links. Links in dense components are counted exactly, in tiles, without being materialized.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    first,
    flatten,
    forall,
    get,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickframe.llm.arrays import sizes_to_bounds, to_lists
from tickframe.llm.batches import map_batches, map_groups
from tickframe.llm.components import connected_components, local_connected_components
from tickframe.llm.corpus import prepare_for_skew_join
from tickframe.llm.tiles import assign_tiles, pairs_to_compare
from tickframe.session import materialize

_NEIGHBOUR_LISTS_SCHEMA = "node long, hub long, roots array<long>, neighbours array<struct<cosine: double, node: long, weight: long>>"


@dataclass(frozen=True)
class NNDescentSettings:
    """Neighbour list capacity starts at ``neighbours`` and grows up to ``max_neighbours``. The hyperplanes produce
    leaves of about ``leaf_size`` nodes and separate a pair at the threshold with probability ``seed_miss_rate``.
    """

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 64
    leaf_size: int = 256
    seed_miss_rate: float = 0.002
    audited_nodes: int = 1024
    target_recall: float = 0.995
    max_steps: int = 12
    chunk_size: int = 512


@dataclass(frozen=True)
class _Graph:
    """``lists`` holds each node's ``neighbours``. ``places`` holds its ``hub``, ``listed_links``, ``component``,
    ``crowded`` (whether the component is dense) and ``side`` (the component id if dense, otherwise the node id).
    """

    lists: DataFrame
    places: DataFrame


def near_duplicates(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the graph's ``audited_recall`` for each vector.

    Two vectors are linked if they have the same ``label`` and dimension and the cosine similarity of their
    ``embedding``, in double precision, meets the threshold. Vectors that are unlabelled, null, empty or all zero,
    or that contain a null or non-finite value, never match. ``component_id`` is the smallest id in the connected
    component, and that vector is marked ``kept``. Null ids are dropped, and repeated ids are deduplicated by
    keeping the maximum (``label``, ``embedding``).

    ``audited_recall`` is the fraction of a sample's true links that were found. Links within a dense component are
    counted exactly, and are excluded from recall so that they cannot mask missed links.
    """
    vectors = materialize(_with_fingerprints(embeddings))
    grouped = vectors.where(col("block").isNotNull()).groupBy("fingerprint", "block")
    distinct = materialize(
        grouped.agg(
            F.min("vec_id").alias("node"),
            count("*").alias("weight"),
            first("embedding").alias("embedding"),
        )
    )
    nodes = distinct.drop("fingerprint")

    graph, recall = _run_nn_descent(nodes, settings)
    link_counts = distinct.select("fingerprint", "node", "weight").join(
        _with_link_counts(graph, nodes, settings), "node"
    )

    component = coalesce("component", "vec_id")
    return vectors.join(link_counts, "fingerprint", "left").select(
        "vec_id",
        coalesce(col("linked_weight") + col("weight") - 1, lit(0)).alias("n_links"),
        component.alias("component_id"),
        (col("vec_id") == component).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _with_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a ``fingerprint`` and the blocking key ``block``, which is null for invalid vectors."""
    by_id = embeddings.dropna(subset="vec_id").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    deduplicated = by_id.agg(F.max(struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    hash_cols = ("label", "embedding", when(is_valid, None).otherwise(col("vec_id")))
    return deduplicated.select(
        "vec_id",
        "embedding",
        when(is_valid, xxhash64("label", F.size("embedding"))).alias("block"),
        struct(
            xxhash64(*hash_cols).alias("high"), F.hash(*hash_cols).alias("low")
        ).alias("fingerprint"),
    )


def _run_nn_descent(
    nodes: DataFrame, settings: NNDescentSettings
) -> tuple[_Graph, float]:
    """Run NN-descent and return the refined graph and its audited recall."""
    graph, leaves = _init_graph(nodes, settings)
    stats = _convergence_stats(graph)
    for step in range(1, settings.max_steps + 1):
        groups = _build_neighbourhoods(graph)
        graph = _refine_graph(
            graph, groups if leaves is None else groups.union(leaves), nodes, settings
        )
        previous_stats = stats
        stats = _convergence_stats(graph)
        leaves = None
        if stats == previous_stats:
            recall, n_cross_links = _audit_recall(graph, nodes, settings)
            if recall >= settings.target_recall and not n_cross_links:
                break
            leaves = _assign_leaves(nodes, settings, seed=step)
    else:
        recall, _ = _audit_recall(graph, nodes, settings)
    return graph, recall


def _convergence_stats(graph: _Graph) -> tuple:
    """Return totals that change with any new link outside a dense component, even one that fits in no list."""
    sparse_links = F.sum(when(~col("crowded"), col("listed_links")))
    return tuple(
        graph.places.agg(
            sparse_links, count_if("crowded"), count_if(expr("node = component"))
        ).first()
    )


def _units(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalise one block's vectors, dividing by the max absolute value first to avoid overflow when squaring."""
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _split_by_block(batch: pa.RecordBatch) -> dict[int, pa.RecordBatch]:
    blocks = batch["block"].to_numpy()
    return {int(block): batch.filter(blocks == block) for block in np.unique(blocks)}


def _assign_leaves(
    nodes: DataFrame, settings: NNDescentSettings, seed: int
) -> DataFrame:
    """Assign each ``node`` to LSH buckets (``group``). Larger blocks get more hyperplanes and more hash tables."""
    collision_prob = 1 - math.acos(settings.threshold) / math.pi

    def hash_to_leaves(batch: pa.RecordBatch) -> list[np.ndarray]:
        assignments = []
        for block, members in _split_by_block(batch).items():
            vectors = _units(members)
            n_planes = max(
                0,
                math.ceil(math.log2(members["count"][0].as_py() / settings.leaf_size)),
            )
            miss_prob = 1 - collision_prob**n_planes
            n_tables = (
                max(1, math.ceil(math.log(settings.seed_miss_rate, miss_prob)))
                if miss_prob
                else 1
            )
            normals = np.random.default_rng(seed).standard_normal(
                (vectors.shape[1], n_tables * n_planes)
            )
            buckets = (vectors @ normals > 0).reshape(
                len(vectors), n_tables, n_planes
            ) @ (1 << np.arange(n_planes))
            leaves = block ^ (buckets * n_tables + np.arange(n_tables))
            assignments.append(
                [leaves.ravel(), members["node"].to_numpy().repeat(n_tables)]
            )
        return list(np.hstack(assignments))

    with_block_sizes = nodes.join(
        prepare_for_skew_join(nodes.groupBy("block").count()), "block"
    )
    return map_batches(with_block_sizes, hash_to_leaves, "group long, node long")


def _build_neighbourhoods(graph: _Graph) -> DataFrame:
    """Group each node with its forward and reverse neighbours, keyed by component if dense and by hub otherwise."""
    edges = graph.lists.select("node", explode("neighbours.node").alias("member"))
    neighbourhoods = edges.union(edges.select("member", "node")).union(
        graph.lists.select("node", "node")
    )
    hubs = graph.places.select(
        "node", expr("if(crowded, component, hub)").alias("group")
    )
    return (
        neighbourhoods.join(hubs, "node")
        .select("group", col("member").alias("node"))
        .distinct()
    )


def _init_graph(
    nodes: DataFrame, settings: NNDescentSettings
) -> tuple[_Graph, DataFrame]:
    """Return the initial graph and the large leaves that were split into chunks and still need a full comparison."""
    leaves = materialize(_assign_leaves(nodes, settings, seed=0))
    chunk_counts = leaves.groupBy("group").agg(
        ceil(count("*") / settings.chunk_size).alias("chunks")
    )
    large_leaves = prepare_for_skew_join(chunk_counts.where("chunks > 1"))
    chunk = pmod(xxhash64("group", "node"), coalesce("chunks", lit(1)))
    tiles = leaves.join(large_leaves, "group", "left").select(
        xxhash64("group", chunk).alias("tile"), "node"
    )
    defaults = {
        "component": col("node"),
        "side": col("node"),
        "on_left": lit(True),
        "on_right": lit(True),
    }
    graph = _merge_neighbour_lists(
        _compare_tiles(tiles.withColumns(defaults), nodes, settings), settings
    )
    return graph, leaves.join(large_leaves, "group", "left_semi")


def _refine_graph(
    graph: _Graph, groups: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> _Graph:
    """Compare all pairs in each group, except within a dense component, and merge the results into the graph."""
    members = materialize(
        groups.join(graph.places.select("node", "component", "side"), "node")
    )
    candidates = _compare_tiles(
        assign_tiles(members, "node", lit(1), settings.chunk_size).drop("group"),
        nodes,
        settings,
    )
    assignments = graph.places.select("node", "hub", array("component").alias("roots"))
    for existing in (assignments, graph.lists.select("node", "neighbours")):
        candidates = candidates.unionByName(existing, allowMissingColumns=True)
    return _merge_neighbour_lists(candidates, settings)


def _compare_tiles(
    tiles: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    return map_groups(
        tiles.join(nodes, "node"),
        "tile",
        partial(_local_join, settings),
        _NEIGHBOUR_LISTS_SCHEMA,
    )


def _merge_neighbour_lists(
    candidates: DataFrame, settings: NNDescentSettings
) -> _Graph:
    """Build a graph by merging each node's candidate lists and keeping its nearest neighbours."""
    merged = candidates.groupBy("node").agg(
        F.min("hub").alias("hub"),
        array_distinct(flatten(collect_list("roots"))).alias("roots"),
        sort_array(
            array_distinct(flatten(collect_list("neighbours"))), asc=False
        ).alias("neighbours"),
    )
    capacities = lit(
        [
            int(size)
            for size in _list_capacity(np.arange(settings.max_neighbours + 1), settings)
        ]
    )
    with_counts = merged.withColumn(
        "listed_links",
        least(F.size(_filter_links(settings)), lit(settings.max_neighbours)),
    )
    lists = materialize(
        with_counts.withColumn(
            "neighbours", F.slice("neighbours", 1, get(capacities, "listed_links"))
        )
    )
    return _Graph(lists, materialize(_assign_components(lists, settings)))


def _assign_components(lists: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Assign each node its root's component. A node connects all its ``roots``, so only roots need to be merged."""
    with_root = lists.withColumn("root", array_max("roots"))
    root_components = connected_components(
        with_root.select("root", explode("roots"))
    ).toDF("root", "component")
    assignments = with_root.join(
        prepare_for_skew_join(root_components), "root", "left"
    ).select(
        "node", "hub", "listed_links", coalesce("component", "root").alias("component")
    )
    saturated = assignments.where(col("listed_links") == settings.max_neighbours)
    dense_components = prepare_for_skew_join(
        saturated.select("component", lit(True).alias("crowded")).distinct()
    )
    flagged = assignments.join(dense_components, "component", "left").fillna(
        False, "crowded"
    )
    return flagged.withColumn("side", expr("if(crowded, component, node)"))


def _filter_links(settings: NNDescentSettings) -> Column:
    return F.filter("neighbours", lambda entry: entry.cosine >= settings.threshold)


def _list_capacity(n_links: np.ndarray, settings: NNDescentSettings) -> np.ndarray:
    """Return the neighbour list capacity, doubled until it exceeds ``n_links`` and capped at ``max_neighbours``."""
    doublings = np.ceil(np.log2((n_links + 1) / settings.neighbours)).clip(0)
    return np.minimum(
        settings.neighbours * 2**doublings, settings.max_neighbours
    ).astype(np.int64)


def _local_join(settings: NNDescentSettings, tile: pa.RecordBatch) -> tuple:
    """For each node, return the smallest node id and component id it is connected to within the tile, and its
    nearest neighbours in that tile."""
    ids = tile["node"].to_numpy()
    vectors = _units(tile)
    pairs = pairs_to_compare(tile)
    pair_mask = pairs | pairs.T
    cosines = np.where(pair_mask, vectors @ vectors.T, -np.inf)
    adjacency = cosines >= settings.threshold
    sizes = np.minimum(
        _list_capacity(adjacency.sum(axis=1), settings), pair_mask.sum(axis=1)
    )
    rows, ranks = (np.arange(sizes.max()) < sizes[:, None]).nonzero()
    nearest = np.argsort(-cosines, axis=1)[rows, ranks]
    # Matrix product rounding depends on shape. This sum is identical in every group, so repeated entries deduplicate.
    entries = [
        (vectors[rows] * vectors[nearest]).sum(axis=1),
        ids[nearest],
        tile["weight"].to_numpy()[nearest],
    ]
    edges = adjacency.nonzero()
    return (
        ids,
        local_connected_components(ids, *edges),
        to_lists(
            local_connected_components(tile["component"].to_numpy(), *edges),
            np.arange(len(ids) + 1),
        ),
        to_lists(
            pa.StructArray.from_arrays(entries, ["cosine", "node", "weight"]),
            sizes_to_bounds(sizes),
        ),
    )


def _audit_recall(
    graph: _Graph, nodes: DataFrame, settings: NNDescentSettings
) -> tuple[float, int]:
    """Return a sample's recall and its number of cross-component links, ignoring links within a dense component."""
    all_nodes = nodes.join(graph.places, "node")
    strata = (
        graph.places.where(col("crowded") == is_dense) for is_dense in (False, True)
    )
    sampled_nodes = DataFrame.union(
        *(
            rows.orderBy(xxhash64("node")).limit(settings.audited_nodes)
            for rows in strata
        )
    )
    sample = nodes.join(broadcast(sampled_nodes), "node").toArrow().combine_chunks()
    sample_by_block = {
        block: (_units(rows), rows["side"].to_numpy(), rows["component"].to_numpy())
        for batch in sample.to_batches()
        for block, rows in _split_by_block(batch).items()
    }

    def count_true_links(batch: pa.RecordBatch) -> tuple:
        n_links = n_cross_links = 0
        for block, members in _split_by_block(batch).items():
            if block in sample_by_block:
                vectors = _units(members)
                sides = members["side"].to_numpy()
                components = members["component"].to_numpy()
                for query, side, component in zip(*sample_by_block[block], strict=True):
                    is_linked = (vectors @ query >= settings.threshold) & (
                        sides != side
                    )
                    n_links += np.count_nonzero(is_linked)
                    n_cross_links += np.count_nonzero(
                        components[is_linked] != component
                    )
        return [n_links], [n_cross_links]

    n_links, n_cross_links = (
        map_batches(all_nodes, count_true_links, "links long, crossing long")
        .groupBy()
        .sum()
        .first()
    )
    # Lists in sparse components are never saturated, and any link that leaves a dense component was missed.
    n_found = int(sample.filter(~pc.field("crowded"))["listed_links"].to_numpy().sum())
    return (n_found / n_links, n_cross_links) if n_links else (1.0, 0)


def _with_link_counts(
    graph: _Graph, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return ``node``, ``component`` and ``linked_weight``, the total vector count of the other nodes it links to."""
    weight_sum = aggregate(
        _filter_links(settings),
        lit(0).cast("long"),
        lambda acc, entry: acc + entry.weight,
    )
    sparse = graph.places.where("NOT crowded").join(
        graph.lists.select("node", weight_sum.alias("linked_weight")), "node"
    )
    dense = (
        graph.places.where("crowded").select("node", "component").join(nodes, "node")
    )
    return sparse.select("node", "component", "linked_weight").union(
        _count_links_in_tiles(dense, nodes, settings)
    )


def _count_links_in_tiles(
    dense_nodes: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Count all links within each dense component.

    Nodes within half the threshold angle of their component's lowest-id node are all linked to each other. They
    share a ``side`` and are never compared pairwise, so a tight cluster of any size takes linear time.
    """
    core_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-9

    def assign_sides(batch: pa.RecordBatch) -> list[np.ndarray]:
        sides = []
        for members in _split_by_block(batch).values():
            centres = _units(pa.record_batch({"embedding": members["centre"]}))
            in_core = np.einsum("ij,ij->i", _units(members), centres) >= core_cosine
            sides.append(
                [
                    members["node"],
                    np.where(in_core, members["component"], members["node"]),
                ]
            )
        return list(np.hstack(sides))

    def count_links(tile: pa.RecordBatch) -> tuple:
        vectors = _units(tile)
        adjacency = pairs_to_compare(tile) & (vectors @ vectors.T >= settings.threshold)
        return (
            tile["node"],
            tile["group"],
            (adjacency | adjacency.T) @ tile["weight"].to_numpy(),
        )

    centres = nodes.select(
        col("node").alias("component"), col("embedding").alias("centre")
    )
    sides = map_batches(
        dense_nodes.join(centres, "component"), assign_sides, "node long, side long"
    )
    members = materialize(
        dense_nodes.join(sides, "node").withColumnRenamed("component", "group")
    )

    tiles = assign_tiles(members, "node", lit(1), settings.chunk_size)
    across_sides = map_groups(
        tiles, "tile", count_links, "node long, group long, weight long"
    )
    side_weights = prepare_for_skew_join(
        members.groupBy("side").agg(F.sum("weight").alias("side_weight"))
    )
    within_side = members.join(side_weights, "side").select(
        "node", "group", col("side_weight") - col("weight")
    )
    return across_sides.union(within_side).groupBy("node", "group").agg(F.sum("weight"))
