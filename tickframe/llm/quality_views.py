"""The two feature views used by the quality classifiers: document text and page metadata.

A view is an array with one index per feature, computed by hashing the feature together with its bucketed value.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    floor,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    size,
    split,
    struct,
    try_parse_url,
    xxhash64,
)

from tickframe.llm.arrays import changes, parent_indices, mix_hashes, to_lists
from tickframe.llm.batches import make_text_udf
from tickframe.llm.words import Words, distinct

NUM_FEATURES = 1 << 16

# Language-independent word patterns whose match ratios distinguish prose from menus, tables, spam and all-caps text.
_WORD_PATTERNS = (
    r"^\PL*$",
    r"[^\pL\pN.,!?'-]",
    r"\pN",
    r"^\p{Lu}",
    r"\p{Lu}\p{Lu}",
    r"[.!?]$",
    r"^.{1,3}$",
    r"^.{13}",
)
_LEVELS = 12


def text_view(text: Column | str) -> Column:
    """Compute hashed features over the full text: word pattern ratios, duplicate word and line ratios, and lengths."""
    return make_text_udf(_text_features, "array<int>")(text)


def metadata_view(metadata: Column, field_names: list[str]) -> Column:
    """Hash the given struct fields as categorical features. Null is treated as a separate category."""
    hashes = [xxhash64(lit(name), metadata[name]) for name in field_names]
    return array(
        lit(0),
        *(pmod(field_hash, lit(NUM_FEATURES)).cast("int") for field_hash in hashes),
    )


def page_metadata(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each document's source, language and size, plus URL, title and markup features of its first page, if any.

    ``pages`` contains ``doc_id``, ``page_id``, ``url`` and ``html``. The body text is not used.
    """

    def log_bucket(count: Column) -> Column:
        return floor(2 * log2(greatest(count, lit(0)) + 1))

    title = regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1)
    features = {
        "host": lower(try_parse_url("url", lit("HOST"))),
        "scheme": try_parse_url("url", lit("PROTOCOL")),
        "has_query": col("url").contains("?"),
        "path_depth": regexp_count(try_parse_url("url", lit("PATH")), lit("/[^/]")),
        "title_words": log_bucket(regexp_count(title, lit(r"\S+"))),
        "title_distinct_words": log_bucket(size(array_distinct(split(title, r"\s+")))),
        "title_signs": log_bucket(regexp_count(title, lit(r"[^\p{L}\p{N}\s.,]"))),
        "page_bytes": log_bucket(octet_length("html")),
        "links": log_bucket(regexp_count("html", lit("<a "))),
        "paragraphs": log_bucket(regexp_count("html", lit("<p>"))),
    }
    page = struct(
        "page_id", *(feature.alias(name) for name, feature in features.items())
    )
    first_pages = (
        pages.select("doc_id", page.alias("page"))
        .groupBy("doc_id")
        .agg(F.min("page").alias("page"))
    )
    doc_metadata = docs.select(
        "doc_id", "source", "lang", log_bucket(col("n_chars")).alias("size")
    )
    return doc_metadata.join(first_pages, "doc_id", "left").select(
        *doc_metadata.columns, *(f"page.{name}" for name in features)
    )


def _text_features(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    doc_indices = parent_indices(words.bounds)
    n_words = np.diff(words.bounds)
    lines = pc.split_pattern(texts, "\n")
    line_bounds = lines.offsets.to_numpy()

    def mean(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, word_values, len(texts)) / np.maximum(
            n_words, 1
        )

    def duplicate_ratio(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 - np.diff(distinct(codes, bounds)[1]) / np.maximum(np.diff(bounds), 1)

    def match_words(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[words.codes]

    ratios = [
        *(mean(match_words(pattern)) for pattern in _WORD_PATTERNS),
        mean(~changes(words.codes, doc_indices)),
        duplicate_ratio(words.codes, words.bounds),
        duplicate_ratio(
            lines.flatten().dictionary_encode().indices.to_numpy(), line_bounds
        ),
    ]
    lengths = [
        n_words,
        n_words / np.diff(line_bounds),
        mean(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]) ** 2,
    ]
    buckets = np.vstack(
        [_LEVELS * np.sqrt(ratios), np.log2(np.add(lengths, 1))]
    ).T.astype(np.uint64)
    features = (
        mix_hashes(
            buckets * buckets.shape[1] + np.arange(buckets.shape[1], dtype=np.uint64)
        )
        % NUM_FEATURES
    )
    return to_lists(
        features.ravel().astype(np.int32), np.arange(len(texts) + 1) * buckets.shape[1]
    )
