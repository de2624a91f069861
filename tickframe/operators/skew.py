"""Detect hot keys that are too large for one task, and salt skewed joins without losing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from tickframe.operators.unions import union_all

# Hot keys are broadcast, so only this many of the most frequent are salted. Any other key accounts for less
# than 1 / MAX_HOT_KEYS of the rows and is still processed correctly without salting.
MAX_HOT_KEYS = 50_000
# Limits each join tile (a pair of left and right salt buckets) to 25 million output rows.
JOIN_ROWS_PER_TILE = 5_000
TILE_COLUMNS = ("left_piece", "right_piece")

_SAMPLES_PER_SALT_BUCKET = 64
# Far above any cluster's task count, but small enough for the array of bucket IDs to fit in one row.
_MAX_SALT_BUCKETS = 2**22


def find_hot_keys(
    tables: Sequence[DataFrame], key: Sequence[str], rows_per_bucket: int
) -> DataFrame | None:
    """Return the keys with more than roughly ``rows_per_bucket`` rows in any table, or None if there are none.

    ``pieces`` holds the key's number of salt buckets for each table. The counts are estimated from a
    sample of the key columns; they affect only partitioning, never the result.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_bucket)
    samples = (
        table.select(*key, lit(table_index).alias("table_no")).sample(
            sample_fraction, seed=table_index
        )
        for table_index, table in enumerate(tables)
    )
    bucket_counts = (
        greatest(
            ceil(
                count_if(col("table_no") == table_index)
                / (sample_fraction * rows_per_bucket)
            ),
            lit(1),
        )
        for table_index in range(len(tables))
    )
    hot_keys = (
        union_all(samples)
        .dropna(subset=list(key))
        .groupBy(*key)
        .agg(array(*bucket_counts).alias("pieces"))
        .where(array_max("pieces") > 1)
        .orderBy(array_max("pieces").desc())
        .limit(MAX_HOT_KEYS)
    )
    collected_keys = hot_keys.toArrow()
    return (
        broadcast(
            hot_keys.sparkSession.createDataFrame(collected_keys, hot_keys.schema)
        )
        if len(collected_keys)
        else None
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_tile: int,
    right_is_even: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both tables so that each key joins in tiles of bounded size, and return them with the join columns.

    Each side of a hot key is split into salt buckets, and every pair of left and right buckets forms exactly one
    tile. Other keys use a single tile and are not replicated. Set ``right_is_even`` to skip hot key detection
    on a right side that is known to have few rows per key.
    """
    hot_keys = find_hot_keys(
        [left] if right_is_even else [left, right], key, rows_per_tile
    )
    if hot_keys is None:
        return left, right, list(key)

    def get_bucket_count(side: int) -> Column:
        return least(coalesce(get("pieces", side), lit(1)), lit(_MAX_SALT_BUCKETS))

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        annotated_df = df.join(hot_keys, list(key), "left")
        if side == 1 and right_is_even:
            salted_df = annotated_df.withColumn("piece", lit(0))
        else:
            needs_salting = get_bucket_count(side) > 1
            salted_df = (
                annotated_df.where(~needs_salting)
                .withColumn("piece", lit(0))
                .unionByName(
                    _assign_salt_buckets(
                        annotated_df.where(needs_salting), get_bucket_count(side)
                    )
                )
            )
        other_side_bucket = explode(sequence(lit(0), get_bucket_count(1 - side) - 1))
        replicated_df = salted_df.withColumns(
            {
                TILE_COLUMNS[side]: col("piece").cast("bigint"),
                TILE_COLUMNS[1 - side]: other_side_bucket,
            }
        )
        return replicated_df.select(*df.columns, *TILE_COLUMNS)

    return (
        salt_and_replicate(left, 0),
        salt_and_replicate(right, 1),
        [*key, *TILE_COLUMNS],
    )


def _assign_salt_buckets(df: DataFrame, bucket_count: Column) -> DataFrame:
    """Add each row's salt bucket as ``piece``, based only on its content so that task retries are deterministic.

    Exact duplicates are collapsed to a count, which is divided among the buckets and expanded after repartitioning.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    shares_df = row_counts.withColumn(
        "share", explode(sequence(lit(0), least(col("copies"), bucket_count) - 1))
    )
    salted_df = shares_df.withColumn(
        "piece", pmod(F.hash(*df.columns) + col("share"), bucket_count)
    )
    # Each share is one small row, so without an explicit partition count Spark would explode them all in one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies_in_bucket = ceil((col("copies") - col("share")) / bucket_count).cast("int")
    return salted_df.repartition(num_partitions, *df.columns, "piece").select(
        *df.columns, explode(array_repeat("piece", copies_in_bucket)).alias("piece")
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_tile: int = JOIN_ROWS_PER_TILE,
    right_is_even: bool = False,
) -> DataFrame:
    """Perform an inner equi-join, salting each hot key to distribute it across many tasks.

    Adaptive query execution splits a partition only when its input is large. This function targets
    many-to-many joins, where a modest input partition can still produce most of the output.
    """
    left, right, join_columns = salt_hot_keys(
        left, right, key, rows_per_tile, right_is_even
    )
    return left.join(right, join_columns).drop(*TILE_COLUMNS)
