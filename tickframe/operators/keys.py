"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, plus any ``extra_aggs`` over all the key's rows.

    Partial aggregation runs before the shuffle, so each task emits one row per key even for skewed keys.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("winner"), *extra_aggs
    )
    return latest.select("*", "winner.*").drop("winner")


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Keep rows whose key is new or whose ``order_col`` exceeds every stored value for that key."""
    # For a small batch the semi join is broadcast, so the stored table is scanned without being shuffled.
    matched = stored.join(incoming.select(*key), list(key), "left_semi")
    latest_stored = matched.groupBy(*key).agg(F.max(order_col).alias("newest_stored"))
    is_newer = col("newest_stored").isNull() | (col(order_col) > col("newest_stored"))
    return (
        incoming.join(latest_stored, list(key), "left")
        .where(is_newer)
        .drop("newest_stored")
    )


def get_top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key according to ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the per-key limit in each task before the shuffle, so large groups are never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= count)
