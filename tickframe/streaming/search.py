"""Incrementally maintain saved query results over a stream of vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.operators import collection, search
from tickframe.operators.keys import filter_newer_than_stored
from tickframe.plans.search import read_saved_queries
from tickframe.sinks.specs import TableSpec, fields
from tickframe.sinks.warehouse import Table, Warehouse
from tickframe.sources.inputs import read_input_stream
from tickframe.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Re-encoded documents are spread across the collection, so in-place updates would rewrite all of it on every
# batch. Use merge-on-read instead: append new vectors and record the replaced vector IDs as tombstones.
LIVE_VECTORS = TableSpec(
    "live_vectors",
    fields(doc_id="string", vector_id="bigint", unit_vector="array<double>"),
)
REPLACED_VECTORS = TableSpec("replaced_vectors", fields(vector_id="bigint"))
MAX_REPLACED_FRACTION = 0.2

SAVED_QUERY_HITS = TableSpec(
    "standing_hits",
    fields(
        query_id="bigint",
        hit_rank="int",
        doc_id="string",
        vector_id="bigint",
        score="double",
    ),
    key=("query_id", "hit_rank"),
)


def get_current_vectors(vectors: Table, tombstones: Table) -> DataFrame:
    """Return the current unit vector for each document, excluding replaced vectors."""
    return vectors.rows().join(tombstones.rows(), "vector_id", "left_anti")


def _upsert(vectors: Table, tombstones: Table, staged: Table) -> tuple[Table, Table]:
    """Upsert staged vectors, compacting the table once replaced vectors exceed ``MAX_REPLACED_FRACTION`` of its rows."""
    tombstones = tombstones.append(
        vectors.rows().join(staged.rows(), "doc_id", "left_semi")
    )
    vectors = vectors.including(staged)
    if tombstones.rows().count() <= MAX_REPLACED_FRACTION * vectors.rows().count():
        return vectors, tombstones
    return vectors.replace(get_current_vectors(vectors, tombstones)), tombstones.like(
        tombstones
    )


def _find_top_hits(vectors_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    return search.find_top_matches(
        collection.prepare_for_search(vectors_df, "vector_id"), queries_df
    ).drop("cosine")


def stream_standing_searches(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming vectors into a collection and maintain the top five hits for each saved query.

    A batch is normally scored on its own and merged with the stored hits. The whole collection is searched
    only for a query that is new, or that lost a hit because its vector was replaced.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    queries_df = read_saved_queries(spark, input_dir)

    def process_batch(batch_df: DataFrame) -> list[Table]:
        vectors, tombstones, hits = map(
            warehouse.open, (LIVE_VECTORS, REPLACED_VECTORS, SAVED_QUERY_HITS)
        )
        updates_df = filter_newer_than_stored(
            collection.get_latest_valid_vectors(batch_df),
            vectors.rows(),
            ["doc_id"],
            "vector_id",
        )
        staged = vectors.replace(collection.with_unit_vector(updates_df))
        batch_hits_df = _find_top_hits(staged.rows(), queries_df)
        if not vectors.exists:
            return [staged, tombstones, hits.replace(batch_hits_df)]

        vectors, tombstones = _upsert(vectors, tombstones, staged)
        valid_hits_df = hits.rows().join(staged.rows(), "doc_id", "left_anti")
        complete_queries_df = (
            valid_hits_df.groupBy("query_id")
            .count()
            .where(col("count") == search.DEFAULT_TOP_K)
        )
        merged_df = search.rank_hits(valid_hits_df.unionByName(batch_hits_df)).join(
            complete_queries_df, "query_id", "left_semi"
        )
        recomputed_df = _find_top_hits(
            get_current_vectors(vectors, tombstones),
            queries_df.join(complete_queries_df, "query_id", "left_anti"),
        )
        return [vectors, tombstones, hits.replace(merged_df.unionByName(recomputed_df))]

    stream_df = read_input_stream(
        spark, input_dir, "movie_vectors", pace.files_per_batch
    )
    run_stream(stream_df, warehouse, SAVED_QUERY_HITS.name, process_batch, pace)
    return warehouse.open(SAVED_QUERY_HITS).rows()
