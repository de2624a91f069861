"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and packing.

Nothing else in the library imports this package. Its operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as empty, and input is never truncated.
- Operators that transform or score a single text are column functions and produce one result per row.
- Cross-document operators return one row per id. They drop rows with a null id and resolve duplicate ids by
  keeping the lexicographically greatest text.
- All other columns are ignored, regardless of name. Empty input produces an empty result.
- Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
