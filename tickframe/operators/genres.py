"""Predict document genres from embeddings with a nearest-centroid classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from tickframe.operators.blocks import (
    MAX_BROADCAST_ROWS,
    to_matrix,
    compare_all_pairs,
    pack_embeddings,
    iter_dot_products,
    normalize_rows,
)
from tickframe.operators.cells import sum_unit_vectors
from tickframe.operators.keys import get_top_n_per_key
from tickframe.session import materialize

# Sentinel below any cosine similarity, used when a genre has no other documents to train on.
_NO_MATCH_SCORE = -2.0


def predict_genres(
    documents: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``known_genre`` and ``predicted_genre`` for rows with an ``embedding`` and a nullable genre.

    Centroids are stored as sums, so subtracting a document's own vector gives exactly the model trained without
    that document. This yields leave-one-out predictions at the cost of two scans.
    """
    documents = materialize(
        pack_embeddings(documents.select("doc_id", "known_genre", "embedding"))
    )
    labelled = documents.where(col("known_genre").isNotNull()).select(
        "known_genre", "embedding"
    )
    if labelled.isEmpty():
        return documents.select(
            "doc_id", "known_genre", col("known_genre").alias("predicted_genre")
        )
    centres = sum_unit_vectors(
        labelled, lambda block, _: block["known_genre"].to_numpy(), "string"
    )
    schema = StructType.fromDDL(
        "doc_id string, known_genre string, predicted_genre string, closeness double"
    )
    candidates = compare_all_pairs(
        documents, centres, _find_nearest_genre, schema, max_broadcast_rows
    )
    predictions = get_top_n_per_key(
        candidates, ["doc_id"], [desc("closeness"), col("predicted_genre")], 1, "place"
    )
    return predictions.select("doc_id", "known_genre", "predicted_genre")


def _find_nearest_genre(documents: pa.Table, centres: pa.Table) -> dict:
    centres = centres.sort_by("label")
    genre_sums = to_matrix(centres)
    genre_indices = (
        pc.index_in(documents["known_genre"], centres["label"]).fill_null(-1).to_numpy()
    )
    best_indices, best_scores = [], []
    for start, dots in iter_dot_products(
        normalize_rows(to_matrix(documents)), genre_sums
    ):
        is_member = genre_indices[start : start + len(dots), None] == np.arange(
            len(genre_sums)
        )
        # For a unit vector v in the sum s: v.(s - v) = v.s - 1, and |s - v|^2 = |s|^2 - 2 v.s + 1.
        squared_norms = (genre_sums * genre_sums).sum(axis=1) + is_member * (
            1 - 2 * dots
        )
        is_nonzero = squared_norms > 1e-9
        cosines = np.where(
            is_nonzero,
            (dots - is_member) / np.sqrt(np.where(is_nonzero, squared_norms, 1)),
            _NO_MATCH_SCORE,
        )
        best_indices.append(cosines.argmax(axis=1))
        best_scores.append(cosines.max(axis=1))
    return {
        "doc_id": documents["doc_id"],
        "known_genre": documents["known_genre"],
        "predicted_genre": centres["label"].take(np.concatenate(best_indices)),
        "closeness": np.concatenate(best_scores),
    }
