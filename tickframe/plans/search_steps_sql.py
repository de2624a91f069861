"""DuckDB SQL equivalents of the ``search_steps`` plans."""

from tickframe.plans.search_sql import CATALOG, VECTOR_STORE_CTES

NULL_FILLED_CATALOG = (
    "SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no)), '') FROM movie_catalog"
)

DOCUMENT_IDS = (
    f"WITH {CATALOG} SELECT row_no, doc_id FROM catalog_rows WHERE plain_id <> ''"
)

CLEANED_TEXTS = (
    f"WITH {CATALOG} SELECT row_no, title, overview, release_date FROM catalog_rows"
)

ROWS_WITH_CONTENT = f"{CLEANED_TEXTS} WHERE title || overview <> ''"

NAME_LISTS = f"WITH {CATALOG} SELECT row_no, genre_names AS genres, keyword_names AS keywords FROM catalog_rows"

JOINED_NAMES = f"""WITH {CATALOG}
SELECT row_no, coalesce(array_to_string(genre_names[:6], ', '), '') AS genres,
    coalesce(array_to_string(keyword_names[:10], ', '), '') AS keywords
FROM catalog_rows"""

LABELLED_TEXTS = f"WITH {CATALOG} SELECT row_no, doc_text FROM texts"

LATEST_DOCUMENTS = f"""WITH {CATALOG}
SELECT doc_id, row_no, doc_text, title, release_date, plain_id AS movie_id FROM documents
QUALIFY row_no = max(row_no) OVER (PARTITION BY doc_id)"""

UNIT_VECTORS = (
    f"WITH {VECTOR_STORE_CTES} SELECT vector_id, doc_id, norm, unit_vector FROM units"
)
