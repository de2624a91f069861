"""Build search documents and tags from the movie catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    to_json,
)

from tickframe.functions.json_text import object_names
from tickframe.functions.text import (
    join_first_n,
    join_labelled_parts,
    null_to_empty,
    empty_to_null,
    plain_id,
    strip,
)
from tickframe.operators.keys import get_latest_per_key

CATALOG_COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "overview",
    "genres",
    "keywords",
    "release_date",
)
METADATA_COLUMNS = ("title", "release_date", "movie_id")
ID_PREFIX = "movie-"
MAX_GENRES_IN_TEXT = 6
MAX_KEYWORDS_IN_TEXT = 10


def padded(catalog: DataFrame) -> DataFrame:
    """Cast the seven catalog columns to strings, filling missing columns and nulls with empty strings."""
    string_exprs = (
        null_to_empty(col(name).cast("string")) if name in catalog.columns else lit("")
        for name in CATALOG_COLUMNS
    )
    other_columns = (name for name in catalog.columns if name not in CATALOG_COLUMNS)
    return catalog.select(
        *other_columns,
        *(
            expr.alias(name)
            for expr, name in zip(string_exprs, CATALOG_COLUMNS, strict=True)
        ),
    )


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Fill missing values, add ``doc_id``, normalize ``movie_id`` and trim the title and overview.

    An empty title falls back to the original title before trimming, so a whitespace-only title does not.
    """
    movie_id = plain_id(col("movie_id"))
    return padded(catalog).withColumns(
        {
            "doc_id": concat(lit(ID_PREFIX), movie_id),
            "movie_id": movie_id,
            "title": strip(coalesce(empty_to_null(col("title")), "original_title")),
            "overview": strip(col("overview")),
        }
    )


def get_clean_rows_with_id(catalog: DataFrame) -> DataFrame:
    """Clean and return the catalog rows that have a non-empty ``movie_id``."""
    return clean_catalog(padded(catalog).where(col("movie_id") != ""))


def has_content() -> Column:
    """Return whether a cleaned row has a title or an overview."""
    return (col("title") != "") | (col("overview") != "")


def build_text_parts() -> dict[str, Column]:
    """Return the parts of a cleaned row's document text, keyed by label."""
    return {
        "Title": col("title"),
        "Overview": col("overview"),
        "Genres": join_first_n(object_names(col("genres")), MAX_GENRES_IN_TEXT),
        "Keywords": join_first_n(object_names(col("keywords")), MAX_KEYWORDS_IN_TEXT),
    }


def build_document_text() -> Column:
    """Build the text to embed for a cleaned row."""
    return join_labelled_parts(build_text_parts())


def documents(catalog: DataFrame) -> DataFrame:
    """Return the cleaned rows that have an id and content, adding ``doc_text``. Does not deduplicate ids."""
    return (
        get_clean_rows_with_id(catalog)
        .where(has_content())
        .withColumn("doc_text", build_document_text())
    )


def get_last_row_per_document(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id``, ``row_no`` and the given columns from each document's last row in file order."""
    return get_latest_per_key(
        df.select("doc_id", "row_no", *columns), ["doc_id"], ["row_no"]
    )


def build_latest_documents(catalog: DataFrame) -> DataFrame:
    """Build one document per id from its last row with content. JSON lists are parsed only for those rows."""
    latest_df = get_last_row_per_document(
        documents(catalog), "overview", "genres", "keywords", *METADATA_COLUMNS
    )
    return latest_df.select(
        "doc_id", "row_no", build_document_text().alias("doc_text"), *METADATA_COLUMNS
    )


def to_export(docs: DataFrame) -> DataFrame:
    """Convert documents to the export schema: ``id``, ``text`` and JSON-encoded ``metadata``."""
    metadata = to_json(struct(*METADATA_COLUMNS)).alias("metadata")
    return docs.select(
        col("doc_id").alias("id"), col("doc_text").alias("text"), metadata
    )


def from_export(exported_df: DataFrame) -> DataFrame:
    """Parse exported rows back into documents; the inverse of ``to_export``."""
    metadata = from_json(
        "metadata", ", ".join(f"{name} string" for name in METADATA_COLUMNS)
    )
    parsed_df = exported_df.select(
        col("id").alias("doc_id"),
        col("text").alias("doc_text"),
        metadata.alias("metadata"),
    )
    return parsed_df.select("doc_id", "doc_text", "metadata.*")


def explode_tags(catalog: DataFrame) -> DataFrame:
    """Explode each catalog row's genres and keywords into one row per tag, numbered from 1 within each list."""
    tag_columns = [col("genres").alias("genre"), col("keywords").alias("keyword")]
    unpivoted_df = catalog.unpivot("row_no", tag_columns, "tag_kind", "cell")
    tags = unpivoted_df.select(
        "row_no",
        "tag_kind",
        posexplode(object_names(col("cell"))).alias("place", "tag"),
    )
    return tags.select("row_no", "tag_kind", (col("place") + 1).alias("tag_no"), "tag")


def get_primary_genres(catalog: DataFrame) -> DataFrame:
    """Return the first genre in each document's last row as ``known_genre``, or null if there is none."""
    latest_df = get_last_row_per_document(get_clean_rows_with_id(catalog), "genres")
    return latest_df.select(
        "doc_id", get(object_names(col("genres")), 0).alias("known_genre")
    )
