"""Maintain the vector collection, which holds one valid vector per document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickframe.functions.vectors import divide_vector, is_valid_vector, length
from tickframe.operators.keys import get_latest_per_key

EMBEDDING_DIMENSION = 384


def usable(df: DataFrame, dimension: int = EMBEDDING_DIMENSION) -> DataFrame:
    """Return the rows whose ``embedding`` has the expected dimension, only finite values and a non-zero norm."""
    return df.where(is_valid_vector(col("embedding"), dimension))


def get_latest_valid_vectors(
    vectors: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Return each document's valid vector with the highest ``vector_id``, ignoring any newer invalid ones."""
    return get_latest_per_key(usable(vectors, dimension), ["doc_id"], ["vector_id"])


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Replace ``embedding`` with its ``norm`` and ``unit_vector``, in double precision."""
    with_norm_df = df.withColumn("norm", length(col("embedding")))
    return with_norm_df.withColumn(
        "unit_vector", divide_vector(col("embedding"), col("norm"))
    ).drop("embedding")


def prepare_for_search(stored_df: DataFrame, *metadata_columns: str) -> DataFrame:
    """Project a stored collection to the search input schema, with the metadata columns to include in results."""
    return stored_df.select(
        "doc_id", col("unit_vector").alias("embedding"), *metadata_columns
    )


def plan_sync_actions(
    documents: DataFrame, vectors: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Mark documents without a valid vector for encoding, and orphaned valid vectors for deletion."""
    ids = documents.select("doc_id", "row_no").unionByName(
        usable(vectors, dimension).select("doc_id", "vector_id"),
        allowMissingColumns=True,
    )
    row_no = col("row_no")
    vector_id = col("vector_id")
    action = when(vector_id.isNull(), "encode").otherwise("delete").alias("sync_action")
    return (
        ids.groupBy("doc_id")
        .agg(F.max(row_no).alias("row_no"), F.max(vector_id).alias("vector_id"))
        .where(row_no.isNull() | vector_id.isNull())
        .select("doc_id", action, row_no, vector_id)
    )
