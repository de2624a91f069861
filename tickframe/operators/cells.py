"""Cluster vectors into cells using spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickframe.operators.blocks import (
    to_matrix,
    to_list_array,
    compute_direction_keys,
    map_blocks,
    pack_embeddings,
    iter_dot_products,
    normalize_rows,
)
from tickframe.session import materialize, create_small_df

DEFAULT_NUM_CELLS = 16
MAX_CELLS_PER_SPLIT = 1024

_SEEDING_ITERATIONS = 12
_MAX_ITERATIONS = 100
# Unit vectors are quantized to integer multiples of this step, so their sums do not depend on row order.
_SUM_QUANTIZATION_STEP = 2.0**-40


def is_sampled(
    id_column: str, sample_size: Column | int, total_rows: Column | int, seed: int
) -> Column:
    """Return a predicate that deterministically samples about ``sample_size`` of ``total_rows`` rows by id hash."""
    return (
        pmod(xxhash64(id_column, lit(seed)), greatest(lit(total_rows), lit(1)))
        < sample_size
    )


def init_centroids(
    df: DataFrame, samples_per_cell: int, attempts: int = 1, min_members: int = 1
) -> DataFrame:
    """Compute centroids that split each ``parent`` group of ``parent_size`` rows into up to ``wanted_cells`` cells.

    Each task fits on a sample proportional to ``wanted_cells`` and keeps the most balanced of ``attempts`` runs.
    Centroids with fewer than ``min_members`` sampled rows are dropped; if none qualifies, the first is kept.
    Returns ``parent``, a ``cell`` id that is unique across parents, and the centroid as ``embedding``.
    """

    def fit_group(sample: pa.Table) -> pa.Table:
        parent = sample["parent"][0].as_py()
        num_cells = sample["wanted_cells"][0].as_py()
        points = normalize_rows(to_matrix(sample.sort_by("doc_id")))
        candidates = [
            _fit_kmeans(points.astype(np.float32), num_cells, seed)
            for seed in range(attempts)
        ]
        candidates_with_sizes = (
            (
                centroids,
                np.bincount(
                    _find_nearest_centroids(points, centroids), minlength=len(centroids)
                ),
            )
            for centroids in candidates
        )
        centroids, sizes = min(
            candidates_with_sizes, key=lambda candidate: candidate[1].max()
        )
        centroids = (
            centroids[sizes >= min_members]
            if sizes.max() >= min_members
            else centroids[:1]
        )
        cell_ids = parent * MAX_CELLS_PER_SPLIT + np.arange(len(centroids))
        return pa.table(
            {
                "parent": np.full_like(cell_ids, parent),
                "cell": cell_ids,
                "embedding": to_list_array(centroids),
            }
        )

    return (
        df.withColumn("wanted_cells", least("wanted_cells", lit(MAX_CELLS_PER_SPLIT)))
        .where(
            is_sampled(
                "doc_id",
                col("wanted_cells") * samples_per_cell,
                col("parent_size"),
                seed=1,
            )
        )
        .select("parent", "wanted_cells", "doc_id", "embedding")
        .groupBy("parent")
        .applyInArrow(fit_group, "parent bigint, cell bigint, embedding array<float>")
    )


def _fit_kmeans(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Fit up to ``count`` centroids. Initializing from random distinct points puts more of them in dense regions."""
    shuffled = np.random.default_rng(seed).permutation(points)
    distinct_points = dict(zip(compute_direction_keys(shuffled), shuffled, strict=True))
    centroids = np.stack(list(distinct_points.values())[:count])
    for _ in range(_SEEDING_ITERATIONS):
        centroids = normalize_rows(
            _sum_by_label(_find_nearest_centroids(points, centroids), points)[2]
        )
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            similarities.argmax(axis=1)
            for _, similarities in iter_dot_products(points, centroids)
        ]
    )


def _sum_by_label(
    labels: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct labels with the count and sum of the points for each."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts, sizes = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    return (
        unique_labels,
        sizes,
        np.stack([group.sum(axis=0) for group in np.split(points[order], starts[1:])]),
    )


def sum_unit_vectors(
    df: DataFrame,
    label_func: Callable[[pa.Table, np.ndarray], np.ndarray],
    label_type: str,
) -> DataFrame:
    """Return the row count (``size``) and the sum of unit vectors (``embedding``) per ``label``.

    ``label_func`` takes a block and its unit vectors and returns a label per row. Only partial sums are shuffled.
    """

    def compute_partial_sums(block: pa.Table) -> dict:
        points = normalize_rows(to_matrix(block))
        labels, sizes, sums = _sum_by_label(
            label_func(block, points),
            np.rint(points / _SUM_QUANTIZATION_STEP).astype(np.int64),
        )
        return {"label": labels, "size": sizes, "steps": to_list_array(sums)}

    schema = StructType.fromDDL(f"label {label_type}, size bigint, steps array<bigint>")
    component_sum = (
        F.sum(col("step").cast("decimal(28,0)")).cast("double") * _SUM_QUANTIZATION_STEP
    )
    return (
        map_blocks(df, compute_partial_sums, schema)
        .select("label", "size", posexplode("steps").alias("axis", "step"))
        .groupBy("label", "axis")
        .agg(F.sum("size").alias("size"), component_sum.alias("total"))
        .groupBy("label", "size")
        .agg(
            sort_array(collect_list(struct("axis", "total")))["total"].alias(
                "embedding"
            )
        )
    )


@dataclass(frozen=True)
class _Clustering:
    """The centroids used for assignment (``anchors``) and the ``means`` and ``sizes`` of the resulting cells."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def _run_kmeans_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[_Clustering, int]:
    """Assign all vectors to ``centroids`` in one pass and return the clustering and the number reassigned."""

    def encode_assignments(_: pa.Table, points: np.ndarray) -> np.ndarray:
        cell_ids = _find_nearest_centroids(points, centroids)
        return 2 * cell_ids + (
            cell_ids != _find_nearest_centroids(points, previous_centroids)
        )

    groups = (
        sum_unit_vectors(vectors.select("embedding"), encode_assignments, "bigint")
        .toArrow()
        .sort_by("label")
    )
    cell_ids, is_reassigned = np.divmod(groups["label"].to_numpy(), 2)
    group_sizes = groups["size"].to_numpy()
    non_empty_cells, _, sums = _sum_by_label(cell_ids, to_matrix(groups))
    sizes = _sum_by_label(cell_ids, group_sizes)[2]
    return _Clustering(centroids[non_empty_cells], sums / sizes[:, None], sizes), int(
        group_sizes @ is_reassigned
    )


def cluster_vectors(
    vectors: DataFrame, count: int = DEFAULT_NUM_CELLS, tolerance: float = 0.015
) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors into up to ``count`` cells, iterating until at most a ``tolerance`` fraction would be reassigned.

    Returns the centroids (``cell_no``, ``cell_size``, ``centre``) and the assignments (``doc_id``, ``cell_no``,
    ``cell_size``, ``centre_score``). Only initialization uses a sample; every iteration scans all vectors.
    """
    spark = vectors.sparkSession
    centroids_ddl = "cell_no int, cell_size bigint, centre array<double>"
    assignments_ddl = (
        "doc_id string, cell_no int, cell_size bigint, centre_score double"
    )
    vectors = materialize(pack_embeddings(vectors.select("doc_id", "embedding")))
    num_vectors = vectors.count()
    if not num_vectors:
        return create_small_df(spark, [], centroids_ddl), create_small_df(
            spark, [], assignments_ddl
        )

    single_group_df = vectors.withColumns(
        {"parent": lit(0), "parent_size": lit(num_vectors), "wanted_cells": lit(count)}
    )
    initial_centroids = to_matrix(
        init_centroids(single_group_df, samples_per_cell=256, attempts=6)
        .toArrow()
        .sort_by("cell")
    )
    clustering, _ = _run_kmeans_iteration(vectors, initial_centroids, initial_centroids)
    for _ in range(_MAX_ITERATIONS):
        next_clustering, num_reassigned = _run_kmeans_iteration(
            vectors, normalize_rows(clustering.means), clustering.anchors
        )
        if num_reassigned <= tolerance * num_vectors:
            break
        clustering = next_clustering
    else:
        raise RuntimeError(f"The cells did not settle in {_MAX_ITERATIONS} passes.")

    def assign_cells(block: pa.Table) -> dict:
        points = normalize_rows(to_matrix(block))
        cell_ids = _find_nearest_centroids(points, clustering.anchors)
        scores = (points * normalize_rows(clustering.means)[cell_ids]).sum(axis=1)
        return {
            "doc_id": block["doc_id"],
            "cell_no": cell_ids,
            "cell_size": clustering.sizes[cell_ids],
            "centre_score": scores,
        }

    centroid_rows = zip(
        range(len(clustering.sizes)),
        clustering.sizes.tolist(),
        clustering.means.tolist(),
        strict=True,
    )
    assignments = map_blocks(vectors, assign_cells, StructType.fromDDL(assignments_ddl))
    return create_small_df(spark, centroid_rows, centroids_ddl), assignments
