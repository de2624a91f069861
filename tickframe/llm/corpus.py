"""Helpers for reading corpus tables and normalizing documents for the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tickframe.sources.inputs import input_path

_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(input_path(input_dir, name))


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text``, keeping the lexicographically greatest text for each id.

    The check for duplicates shuffles only the ids.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def fold(n_folds: int) -> Column:
    """Return a document's fold as the CRC-32 of its id string modulo ``n_folds``, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return a uniform sample of at most ``limit`` rows with ``doc_id`` and a boolean ``label``.

    Null labels are ignored, and a document with conflicting labels is treated as positive.
    """
    labelled = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("boolean").alias("label")
    ).dropna()
    return (
        labelled.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents listed in ``ids``. Up to two million ids are broadcast; larger sets shuffle the texts."""
    target_ids = ids.select(col("doc_id").alias("wanted_id"))
    hinted_ids = (
        broadcast(target_ids) if target_ids.count() <= _BROADCAST_IDS else target_ids
    )
    return docs.join(hinted_ids, docs["doc_id"] == target_ids["wanted_id"], "left_semi")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Hide an aggregate's partitioning so that Spark can split skewed keys when joining against it.

    Skew join optimization applies only if both sides come directly from a shuffle, but an aggregate is already
    partitioned by its key. This coalesce merges no partitions; it only makes Spark discard the known partitioning.
    """
    return aggregated.coalesce(2**30)
