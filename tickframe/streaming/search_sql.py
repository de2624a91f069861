"""DuckDB SQL equivalent of the vector stream's final output."""

from tickframe.plans.search_sql import HIT_RANK, VECTOR_STORE_CTES

SAVED_QUERY_HITS = f"""WITH {VECTOR_STORE_CTES}
SELECT query_id, {HIT_RANK}, doc_id, vector_id, score FROM scores QUALIFY hit_rank <= 5"""
