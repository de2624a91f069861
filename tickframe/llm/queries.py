"""Queries that run each operator on its full input table, given a Spark session and an input directory.

Results are compact summaries, one row per document or piece, that can be compared across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    struct,
    try_parse_url,
)

from tickframe.functions.once import with_pushdown_barrier
from tickframe.llm import (
    decontamination,
    language_model,
    minhash,
    nn_descent,
    packing,
    pseudonyms,
    quality,
    quality_views,
    repeats,
    token_store,
    toxicity,
)
from tickframe.llm.corpus import fold, deduplicate_texts, read_table
from tickframe.session import new_scratch_path

PSEUDONYM_SECRET_CONFIG_KEY = "spark.tickframe.pseudonym.secret"


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's ``spark.tickframe.pseudonym.secret``. The default is public, so use it only for testing."""
    return spark.conf.get(PSEUDONYM_SECRET_CONFIG_KEY, "a public key for trials")


def minhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a Jaccard similarity of at least 0.85."""
    return minhash.near_duplicates(
        read_table(spark, input_dir, "documents"), minhash.MinHashSettings(percent=85)
    )


def embedding_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at a cosine similarity of at least 0.93."""
    return nn_descent.near_duplicates(
        read_table(spark, input_dir, "embeddings"),
        nn_descent.NNDescentSettings(threshold=0.93),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, holding out the labels of one of five folds."""
    docs = read_table(spark, input_dir, "documents")
    held_out = fold(5) == 0
    lexicon = toxicity.learn_lexicon(
        docs, read_table(spark, input_dir, "labels").where(~held_out)
    )
    return _with_predictions(
        docs.select("doc_id", toxicity.toxicity("text", lexicon).alias("score")),
        held_out,
    )


def token_shards(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip all documents through a token store with EOS id 2, and return their offsets and checksums."""
    store_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, input_dir, "documents")
    token_store.write_tokens(
        docs, store_dir, tokenizer_path or default_tokenizer_path(), end_id=2
    )
    tokens = token_store.read_tokens(spark, store_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def suffix_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result per document."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, input_dir, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    docs = read_table(spark, input_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, input_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"),
        F.max(struct("similarity", "item_id")).alias("closest"),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("closest").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("closest.similarity", lit(0.0)).alias("similarity"),
            col("closest.item_id").alias("closest_item"),
        )
    )


def pii_pseudonyms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    pseudonymized = with_pushdown_barrier(
        pseudonyms.pseudonymize_text("text", get_pseudonym_key(spark))
    )
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", pseudonymized.alias("rewritten")
    )
    return docs.select(
        "doc_id",
        "rewritten.text",
        size("rewritten.kinds").cast("long").alias("n_replaced"),
    )


def sequence_packing(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences with EOS id 1, and return the position of each piece."""
    return pack_documents(read_table(spark, input_dir, "documents"), tokenizer_path)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096
) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum."""
    pieces = packing.split_into_pieces(
        docs, tokenizer_path or default_tokenizer_path(), capacity, end_id=1
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with co-training, holding out the labels of one of five folds.

    Pages are joined to documents on the id at the end of the URL path.
    """
    docs = read_table(spark, input_dir, "documents")
    held_out = fold(5) == 0
    url_doc_id = regexp_extract(
        try_parse_url("url", lit("PATH")), r"/(\d+)(?:\.\w+|/)?$", 1
    ).try_cast("long")
    metadata = quality_views.page_metadata(
        docs, read_table(spark, input_dir, "pages").withColumn("doc_id", url_doc_id)
    )
    scores = quality.score_quality(
        docs, metadata, read_table(spark, input_dir, "labels").where(~held_out)
    )
    return _with_predictions(scores, held_out).withColumn("kept", col("predicted") == 1)


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with one of seven folds held out."""
    docs = deduplicate_texts(read_table(spark, input_dir, "documents"))
    held_out = fold(7) == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _with_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        *scores.drop("doc_id", "score").columns
    )
