"""Individual steps that turn catalog rows into search documents and unit vectors, each run on its full input.

Use them to debug why a movie is missing from the collection or to inspect the text that was embedded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.functions.json_text import object_names
from tickframe.operators import collection, documents
from tickframe.sources.inputs import read_input


def _read_cleaned_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    return documents.clean_catalog(read_input(spark, input_dir, "movie_catalog"))


def pad_missing_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing catalog columns and null values with empty strings."""
    return documents.padded(read_input(spark, input_dir, "movie_catalog"))


def normalize_document_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the document ID for each catalog row that has a movie ID."""
    return documents.get_clean_rows_with_id(
        read_input(spark, input_dir, "movie_catalog")
    ).select("row_no", "doc_id")


def coalesce_and_strip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cleaned title, overview and release date for each row."""
    return _read_cleaned_catalog(spark, input_dir).select(
        "row_no", "title", "overview", "release_date"
    )


def drop_empty_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop rows that have neither a title nor an overview."""
    return coalesce_and_strip(spark, input_dir).where(documents.has_content())


def extract_json_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each row's genres and keywords into arrays of names."""
    name_columns = (
        object_names(col(column)).alias(column) for column in ("genres", "keywords")
    )
    return read_input(spark, input_dir, "movie_catalog").select("row_no", *name_columns)


def join_first_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the comma-separated genres and keywords included in each row's document text."""
    text_parts = documents.build_text_parts()
    name_columns = text_parts["Genres"].alias("genres"), text_parts["Keywords"].alias(
        "keywords"
    )
    return _read_cleaned_catalog(spark, input_dir).select("row_no", *name_columns)


def compose_labelled_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the labelled text for every row, including rows that do not become documents."""
    return _read_cleaned_catalog(spark, input_dir).select(
        "row_no", documents.build_document_text().alias("doc_text")
    )


def build_search_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the documents to embed from the latest row with content for each ID."""
    return documents.build_latest_documents(
        read_input(spark, input_dir, "movie_catalog")
    )


def normalize_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the L2 norm and unit vector of every valid embedding, including superseded ones."""
    return collection.with_unit_vector(
        collection.usable(read_input(spark, input_dir, "movie_vectors"))
    )
