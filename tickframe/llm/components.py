"""Connected components for distributed graphs and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tickframe.llm.corpus import prepare_for_skew_join
from tickframe.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable id), omitting nodes that are their own component id.

    ``input_edges`` has two id columns. The algorithm uses hooking and pointer jumping: in each iteration, a node takes
    its smallest neighbour as its parent, reattaches its other smaller neighbours to that parent, and then points to
    its grandparent. Paths shrink geometrically, the edge count never grows, and adjacency lists are never collected.
    """
    pairs = input_edges.toDF("one", "other").where("one != other")
    edges = materialize(
        pairs.select(
            greatest(*pairs.columns).alias("node"),
            least(*pairs.columns).alias("component"),
        )
    )
    while not _is_star_forest(edges):
        parents = prepare_for_skew_join(
            edges.groupBy("node").agg(F.min("component").alias("hook"))
        )
        reparented = edges.join(parents, "node").select(
            when(col("component") == col("hook"), col("node"))
            .otherwise(col("component"))
            .alias("node"),
            "hook",
        )
        with_grandparents = reparented.join(
            parents.toDF("hook", "next_hook"), "hook", "left"
        )
        edges = materialize(
            with_grandparents.select(
                "node", coalesce("next_hook", "hook").alias("component")
            ).distinct()
        )
    return edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    pointers = edges.unionByName(
        edges.select(col("component").alias("node"), "component")
    )
    return (
        pointers.groupBy("node")
        .agg((F.min("component") < F.max("component")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def local_connected_components(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable id. ``src`` and ``dst`` give undirected edges as indices into ``ids``."""
    labels = ids.copy()
    while not np.array_equal(labels[src], labels[dst]):
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels
