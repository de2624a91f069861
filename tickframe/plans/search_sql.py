"""DuckDB SQL equivalents of the ``search`` plans."""

from tickframe.plans.shared_sql import try_parse_date, strip_whitespace


def _parse_names_sql(column: str) -> str:
    """Build SQL to extract names from a JSON array. Single-quoted lists parse only if they contain no other quotes."""
    json_expr = f"""coalesce(try_cast({column} AS JSON), try_cast(replace({column}, '''', '"') AS JSON))"""
    return f"""coalesce([(name ->> '$') FOR name IN json_extract({json_expr}, '$[*].name')
        IF json_type(name) = 'VARCHAR' AND (name ->> '$') <> ''], [])"""


CATALOG = rf"""catalog_rows AS (
    SELECT row_no, coalesce(regexp_replace(c.movie_id, '^0*(\d+)(\.0)?$', '\1'), '') AS plain_id,
        'movie-' || plain_id AS doc_id,
        {strip_whitespace("coalesce(nullif(c.title, ''), original_title, '')")} AS title,
        {strip_whitespace("coalesce(c.overview, '')")} AS overview, coalesce(c.release_date, '') AS release_date,
        {_parse_names_sql("genres")} AS genre_names, {_parse_names_sql("keywords")} AS keyword_names
    FROM movie_catalog AS c),
texts AS (
    SELECT *, concat_ws(' | ', 'Title: ' || nullif(title, ''), 'Overview: ' || nullif(overview, ''),
        'Genres: ' || nullif(array_to_string(genre_names[:6], ', '), ''),
        'Keywords: ' || nullif(array_to_string(keyword_names[:10], ', '), '')) AS doc_text
    FROM catalog_rows),
documents AS (FROM texts WHERE plain_id <> '' AND title || overview <> ''),
last_rows AS (FROM catalog_rows WHERE plain_id <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY doc_id))"""

_IS_VALID_EMBEDDING = """len(embedding) = 384 AND len([x FOR x IN embedding IF isfinite(x)]) = 384
    AND len([x FOR x IN embedding IF x <> 0]) > 0"""

VECTOR_STORE_CTES = f"""usable AS MATERIALIZED (
    SELECT doc_id, vector_id, embedding::DOUBLE[] AS vector FROM movie_vectors WHERE {_IS_VALID_EMBEDDING}),
units AS (
    SELECT doc_id, vector_id, norm, [x / norm FOR x IN vector] AS unit_vector
    FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM usable)),
store AS (FROM units QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY vector_id DESC) = 1),
queries AS MATERIALIZED (FROM search_queries WHERE {_IS_VALID_EMBEDDING}),
scores AS (
    SELECT query_id, doc_id, vector_id, list_cosine_similarity(embedding::DOUBLE[], unit_vector) AS cosine,
        round(cosine, 6) AS score
    FROM queries, store)"""

HIT_RANK = "(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS hit_rank"

SEARCH_DOCUMENTS = f"""WITH {CATALOG}
SELECT doc_id, doc_text, title, release_date, plain_id AS movie_id FROM documents"""

CATALOG_TAGS = f"""WITH {CATALOG}, cells AS (
    SELECT row_no, 'genre' AS tag_kind, genre_names AS names FROM catalog_rows
    UNION ALL SELECT row_no, 'keyword', keyword_names FROM catalog_rows)
SELECT row_no, tag_kind, generate_subscripts(names, 1)::INT AS tag_no, unnest(names) AS tag FROM cells"""

VECTOR_STORE = f"WITH {VECTOR_STORE_CTES} SELECT * REPLACE (unit_vector::FLOAT[] AS unit_vector) FROM store"

SYNC_ACTIONS = f"""WITH {CATALOG}, {VECTOR_STORE_CTES}
SELECT doc_id, if(vector_id IS NULL, 'encode', 'delete') AS sync_action, max(row_no) AS row_no, vector_id
FROM documents FULL JOIN store USING (doc_id) WHERE row_no IS NULL OR vector_id IS NULL GROUP BY ALL"""

FORMATTED_HITS = f"""WITH {CATALOG}, {VECTOR_STORE_CTES}, hits AS (
    SELECT query_id, {HIT_RANK}, doc_id, score, cosine FROM scores QUALIFY hit_rank <= 5)
SELECT query_id, hit_rank, doc_id, score, coalesce(title, '') AS title,
    printf('ID: %s, Score: %.4f, Title: %s...', doc_id, cosine, left(coalesce(title, ''), 70)) AS hit_line
FROM hits LEFT JOIN last_rows USING (doc_id)"""

TOP_HITS = f"WITH {VECTOR_STORE_CTES} SELECT query_id, {HIT_RANK}, doc_id, score FROM scores QUALIFY hit_rank <= 5"

SIMILAR_PAIRS = f"WITH {VECTOR_STORE_CTES} SELECT query_id, doc_id, score FROM scores WHERE score >= 0.5"

RECENT_MOVIE_HITS = f"""WITH {CATALOG}, {VECTOR_STORE_CTES},
dated AS (SELECT doc_id, {try_parse_date("release_date")} AS release_date FROM last_rows)
SELECT query_id, {HIT_RANK}, doc_id, score, release_date
FROM scores JOIN dated USING (doc_id) WHERE release_date >= '2015-01-01' QUALIFY hit_rank <= 5"""
