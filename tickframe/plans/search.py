"""Movie search pipelines: document preparation, embedding, exact and approximate search, and vector analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickframe import tables
from tickframe.functions.dates import parse_iso_date
from tickframe.functions.text import has_alphanumeric, hit_line, strip
from tickframe.operators import cells, collection, documents, genres, index, search
from tickframe.operators.encoding import Encoder, create_hashing_encoder
from tickframe.operators.keys import filter_newer_than_stored
from tickframe.operators.unions import union_with_source
from tickframe.session import run_concurrently, create_small_df
from tickframe.sinks.loads import patch, overwrite_table, overwrite_tables, stage_batch
from tickframe.sinks.reports import write_report
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Warehouse
from tickframe.sources.inputs import read_for_parsing, read_input

DEFAULT_ENCODER = create_hashing_encoder()
DEFAULT_MIN_RELEASE_DATE = date(2015, 1, 1)
HIT_COLUMNS = ("query_id", "hit_rank", "doc_id", "score")

_INDEX_SETTINGS_SCHEMA = (
    "depth int, leaves bigint, max_hits int, beam int, recall double"
)


def _read_latest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    return collection.get_latest_valid_vectors(
        read_input(spark, input_dir, "movie_vectors")
    )


def read_saved_queries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the saved queries that have a valid embedding."""
    return collection.usable(read_input(spark, input_dir, "search_queries")).select(
        "query_id", "embedding"
    )


def export_documents(warehouse: Warehouse, docs_df: DataFrame) -> DataFrame:
    """Overwrite the CSV export and return the documents read back from it."""
    return documents.from_export(
        overwrite_table(
            warehouse, tables.SEARCH_DOCUMENTS, documents.to_export(docs_df)
        )
    )


def job_search_documents(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build search documents from the catalog, export them as CSV, and report the catalog row count."""
    warehouse = Warehouse(spark, warehouse_dir)
    catalog_df = read_for_parsing(spark, input_dir, "movie_catalog")
    exported_df, row_count = run_concurrently(
        spark,
        lambda: export_documents(warehouse, documents.documents(catalog_df)),
        catalog_df.count,
    )
    write_report(warehouse, "search_documents", catalog_rows=row_count)
    return exported_df


def catalog_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the catalog's genres and keywords into a single tag table for faceting and filtering."""
    return documents.explode_tags(read_for_parsing(spark, input_dir, "movie_catalog"))


def embed_text(
    spark: SparkSession, input_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Embed overviews and saved queries as unit vectors, skipping texts with no alphanumeric characters."""
    text_dfs = {
        "document": read_for_parsing(spark, input_dir, "movie_catalog").select(
            "row_no", "overview"
        ),
        "query": read_input(spark, input_dir, "search_queries").select(
            "query_id", "query_text"
        ),
    }
    combined_df = union_with_source(
        {kind: df.toDF("text_id", "text") for kind, df in text_dfs.items()}, "text_kind"
    )
    text = col("text")
    return combined_df.where(has_alphanumeric(text)).select(
        "text_kind", "text_id", encoder.encode(text).alias("embedding")
    )


def job_semantic_search(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Export the catalog documents, embed them into a new collection, and run the text queries against it.

    The old collection stays live until the new one is complete.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    docs_df = export_documents(
        warehouse,
        documents.build_latest_documents(read_input(spark, input_dir, "movie_catalog")),
    )
    encoded_df = docs_df.withColumn(
        "unit_vector", encoder.encode(col("doc_text"))
    ).drop("doc_text")
    spec = tables.vector_collection(
        "text_collection", encoder.dimension, "float", **tables.MOVIE_METADATA
    )
    stored_df = overwrite_table(warehouse, spec, encoded_df)

    text = col("query_text")
    non_blank_df = read_input(spark, input_dir, "search_queries").where(
        strip(text) != ""
    )
    queries_df = non_blank_df.select(
        "query_id", encoder.encode(text).alias("embedding")
    )
    return search.find_top_matches(
        collection.prepare_for_search(stored_df, "title"), queries_df
    ).select(*HIT_COLUMNS, "title")


def vector_store_build(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the vector store, with one unit vector per document."""
    unit_vectors_df = collection.with_unit_vector(
        _read_latest_vectors(spark, input_dir)
    )
    return overwrite_table(
        Warehouse(spark, warehouse_dir), tables.VECTOR_STORE, unit_vectors_df
    )


def vector_upsert(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated embeddings into the vector store without a rebuild, and return the rows written."""
    warehouse = Warehouse(spark, warehouse_dir)
    store = warehouse.open(tables.VECTOR_STORE)
    updates_df = filter_newer_than_stored(
        _read_latest_vectors(spark, input_dir),
        store.rows(),
        store.spec.key,
        "vector_id",
    )
    staged = stage_batch(
        store, collection.with_unit_vector(updates_df), check_key=False
    )
    if not store.exists:
        warehouse.publish(staged)
    elif not staged.rows().isEmpty():
        warehouse.publish(patch(store, staged.rows()))
    return staged.rows()


def vector_store_sync(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the actions needed to sync the vectors with the catalog: documents to encode and vectors to delete."""
    docs_df = documents.documents(read_input(spark, input_dir, "movie_catalog"))
    return collection.plan_sync_actions(
        docs_df, read_input(spark, input_dir, "movie_vectors")
    )


def job_vector_search(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the collection from precomputed embeddings and return the exact top five matches per query."""
    catalog_df = documents.get_clean_rows_with_id(
        read_input(spark, input_dir, "movie_catalog")
    )
    metadata_df = documents.get_last_row_per_document(
        catalog_df, *documents.METADATA_COLUMNS
    ).drop("row_no")
    enriched_df = (
        _read_latest_vectors(spark, input_dir)
        .join(metadata_df, "doc_id", "left")
        .fillna("", list(documents.METADATA_COLUMNS))
    )
    stored_df = overwrite_table(
        Warehouse(spark, warehouse_dir),
        tables.VECTOR_COLLECTION,
        collection.with_unit_vector(enriched_df),
    )
    hits_df = search.find_top_matches(
        collection.prepare_for_search(stored_df, "title"),
        read_saved_queries(spark, input_dir),
    )
    formatted_hit = hit_line(col("doc_id"), col("cosine"), col("title"))
    return hits_df.select(*HIT_COLUMNS, "title", formatted_hit.alias("hit_line"))


def vector_top_k(
    spark: SparkSession, input_dir: str, count: int = search.DEFAULT_TOP_K
) -> DataFrame:
    """Return the exact top-k documents per saved query directly from the input embeddings. Nothing is stored."""
    return search.find_top_matches(
        _read_latest_vectors(spark, input_dir),
        read_saved_queries(spark, input_dir),
        count,
    ).select(*HIT_COLUMNS)


def similarity_join(
    spark: SparkSession, input_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Return all (saved query, document) pairs with a similarity score of at least ``min_score``.

    Superseded embeddings are also scored and then filtered out, so only IDs are shuffled, never vectors.
    """
    embeddings_df = collection.usable(read_input(spark, input_dir, "movie_vectors"))
    latest_ids_df = embeddings_df.groupBy("doc_id").agg(
        F.max("vector_id").alias("vector_id")
    )
    pairs_df = search.find_matches_above_threshold(
        embeddings_df, read_saved_queries(spark, input_dir), min_score
    )
    return pairs_df.join(latest_ids_df, "vector_id", "left_semi").select(
        "query_id", "doc_id", "score"
    )


def filtered_search(
    spark: SparkSession, input_dir: str, released_from: date = DEFAULT_MIN_RELEASE_DATE
) -> DataFrame:
    """Pre-filter to movies released on or after ``released_from``, then return the top five matches per query."""
    catalog_df = documents.get_clean_rows_with_id(
        read_input(spark, input_dir, "movie_catalog")
    )
    release_dates_df = documents.get_last_row_per_document(
        catalog_df, "release_date"
    ).select("doc_id", parse_iso_date(col("release_date")).alias("release_date"))
    candidates_df = _read_latest_vectors(spark, input_dir).join(
        release_dates_df.where(col("release_date") >= released_from), "doc_id"
    )
    return search.find_top_matches(
        candidates_df, read_saved_queries(spark, input_dir)
    ).select(*HIT_COLUMNS, "release_date")


def store_index(
    warehouse: Warehouse, vector_index: index.VectorIndex, name: str = "vector_index"
) -> None:
    """Publish an index as three tables. Members are sorted by cell, so a search reads only the cells it probes."""
    settings = [
        (
            vector_index.depth,
            vector_index.leaves,
            vector_index.max_hits,
            vector_index.beam,
            vector_index.recall,
        )
    ]
    index_dfs = {
        f"{name}_settings": create_small_df(
            warehouse.spark, settings, _INDEX_SETTINGS_SCHEMA
        ),
        f"{name}_centres": vector_index.centres,
        f"{name}_members": vector_index.members.hint(
            "rebalance", "cell"
        ).sortWithinPartitions("cell"),
    }
    overwrite_tables(warehouse, index_dfs)


def load_index(warehouse: Warehouse, name: str = "vector_index") -> index.VectorIndex:
    """Load an index published by ``store_index``."""
    settings = warehouse.read(f"{name}_settings").first().asDict()
    return index.VectorIndex(
        warehouse.read(f"{name}_centres"), warehouse.read(f"{name}_members"), **settings
    )


def approx_vector_search(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store a vector index, then return the approximate top five matches per saved query."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_index(warehouse, index.build_index(_read_latest_vectors(spark, input_dir)))
    return index.search_index(
        load_index(warehouse), read_saved_queries(spark, input_dir)
    ).select(*HIT_COLUMNS)


def similar_movies(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return each movie's five nearest neighbours, excluding the movie itself."""
    neighbours_df = index.find_nearest_neighbours(
        _read_latest_vectors(spark, input_dir)
    )
    return overwrite_table(
        Warehouse(spark, warehouse_dir), TableSpec("similar_movies"), neighbours_df
    )


def vector_index_cells(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the vectors into 16 stable cells, store the centroids and assignments, and return the assignments."""
    warehouse = Warehouse(spark, warehouse_dir)
    centroids_df, assignments_df = cells.cluster_vectors(
        _read_latest_vectors(spark, input_dir)
    )
    overwrite_tables(
        warehouse, {"cell_centres": centroids_df, "cell_members": assignments_df}
    )
    return warehouse.read("cell_members")


def genre_from_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each movie's primary genre from its embedding, to impute missing labels and check existing ones."""
    labels_df = documents.get_primary_genres(
        read_input(spark, input_dir, "movie_catalog")
    )
    return genres.predict_genres(
        _read_latest_vectors(spark, input_dir).join(labels_df, "doc_id", "left")
    )
