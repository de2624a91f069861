"""Exact vector search by cosine similarity.

Documents need a ``doc_id``, queries need a ``query_id``, and both need a valid ``embedding``. All other
columns, such as metadata, are passed through to the hits. ``score`` is ``cosine`` rounded to six decimal places,
so that ranks do not depend on floating-point noise; ties are broken by ascending ``doc_id``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import DoubleType, StructType

from tickframe.operators.blocks import (
    MAX_BROADCAST_ROWS,
    to_matrix,
    compare_all_pairs,
    iter_dot_products,
    normalize_rows,
)
from tickframe.operators.keys import get_top_n_per_key

DEFAULT_TOP_K = 5
_SCORE_SCALE_FACTOR = 1e6


def find_top_matches(
    documents: DataFrame,
    queries: DataFrame,
    count: int = DEFAULT_TOP_K,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each query's top documents with a 1-based ``hit_rank``. Only each block's top hits are shuffled."""
    compare_fn = partial(best_in_block, count=count)
    return rank_hits(
        compare_all_pairs(
            documents,
            queries,
            compare_fn,
            build_hit_schema(documents, queries),
            max_broadcast,
        ),
        count,
    )


def find_matches_above_threshold(
    documents: DataFrame,
    queries: DataFrame,
    min_score: float,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return all query-document pairs that score at least ``min_score``."""
    compare_fn = partial(_find_block_matches_above_threshold, min_score=min_score)
    return compare_all_pairs(
        documents,
        queries,
        compare_fn,
        build_hit_schema(documents, queries),
        max_broadcast,
    )


def rank_hits(hits: DataFrame, count: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank each query's candidate hits and keep the top ``count``."""
    return get_top_n_per_key(
        hits, ["query_id"], [desc("score"), col("doc_id")], count, "hit_rank"
    )


def build_hit_schema(documents: DataFrame, queries: DataFrame) -> StructType:
    """Build the output schema: query and document columns except ``embedding``, then ``cosine`` and ``score``."""
    fields = {
        field.name: field
        for field in (*queries.schema, *documents.schema)
        if field.name != "embedding"
    }
    return (
        StructType(list(fields.values()))
        .add("cosine", DoubleType())
        .add("score", DoubleType())
    )


def best_in_block(documents: pa.Table, queries: pa.Table, count: int) -> dict:
    """Return each query's top ``count`` hits within one block of documents, as a dict of columns."""
    documents = documents.sort_by("doc_id")
    count = min(count, len(documents))
    # The penalty increases with doc_id and stays below one score increment, so it only breaks ties.
    tie_break_penalty = np.arange(len(documents)) / len(documents)
    hit_batches = []
    for offset, cosines in iter_dot_products(
        normalize_rows(to_matrix(queries)), normalize_rows(to_matrix(documents))
    ):
        doc_indices = np.argpartition(
            tie_break_penalty - _quantize_cosines(cosines), count - 1, axis=1
        )[:, :count].ravel()
        query_indices = np.repeat(np.arange(len(cosines)), count)
        hit_batches.append(
            (offset + query_indices, doc_indices, cosines[query_indices, doc_indices])
        )
    return _build_hit_columns(documents, queries, hit_batches)


def _find_block_matches_above_threshold(
    documents: pa.Table, queries: pa.Table, min_score: float
) -> dict:
    hit_batches = []
    for offset, cosines in iter_dot_products(
        normalize_rows(to_matrix(queries)), normalize_rows(to_matrix(documents))
    ):
        query_indices, doc_indices = np.nonzero(
            _quantize_cosines(cosines) / _SCORE_SCALE_FACTOR >= min_score
        )
        hit_batches.append(
            (offset + query_indices, doc_indices, cosines[query_indices, doc_indices])
        )
    return _build_hit_columns(documents, queries, hit_batches)


def _quantize_cosines(cosines: np.ndarray) -> np.ndarray:
    """Scale cosines by one million and round to whole numbers, with halves rounded away from zero."""
    return np.trunc(cosines * _SCORE_SCALE_FACTOR + np.copysign(0.5, cosines))


def _build_hit_columns(
    documents: pa.Table, queries: pa.Table, hit_batches: list[tuple]
) -> dict:
    query_indices, doc_indices, cosines = map(
        np.concatenate, zip(*hit_batches, strict=True)
    )
    columns = {
        "cosine": cosines,
        "score": _quantize_cosines(cosines).astype(np.int64) / _SCORE_SCALE_FACTOR,
    }
    for block, indices in ((queries, query_indices), (documents, doc_indices)):
        columns |= {
            name: block[name].take(indices)
            for name in block.column_names
            if name != "embedding"
        }
    return columns
