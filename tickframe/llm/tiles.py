"""Split pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickframe.llm.corpus import prepare_for_skew_join


def assign_tiles(
    members: DataFrame, id_column: str, load: Column, chunk_load: int
) -> DataFrame:
    """Replicate rows into tiles so that each pair in a ``group`` with different ``side`` values is compared once.

    Each group is salted into chunks whose ``load`` sums to about ``chunk_load``, and a tile holds one or two
    chunks. Chunks of a group's heaviest side are never paired with each other, so the cost is linear for a
    large group that is heavily skewed to one side. Groups with a single side are skipped.

    Adds the ``tile``, ``on_left`` and ``on_right`` columns for use with ``pairs_to_compare``.
    """
    side_loads = members.groupBy("group", "side").agg(F.sum(load).alias("load"))
    group_stats = side_loads.groupBy("group").agg(
        count("*").alias("sides"),
        F.sum("load").alias("total_load"),
        F.max(struct("load", "side")).alias("heaviest"),
    )
    needs_split = col("total_load") > chunk_load
    heavy_load = when(needs_split, col("heaviest.load")).otherwise(0)
    light_chunks = ceil((col("total_load") - heavy_load) / chunk_load)
    heavy_chunks = ceil(heavy_load / chunk_load)
    is_heavy = needs_split & (col("side") == col("heaviest.side"))
    salt = xxhash64(id_column)
    chunk = when(is_heavy, light_chunks + pmod(salt, heavy_chunks)).otherwise(
        pmod(salt, light_chunks)
    )
    n_partners = when(is_heavy, light_chunks).otherwise(light_chunks + heavy_chunks)

    replicated = members.join(
        prepare_for_skew_join(group_stats.where("sides > 1")), "group"
    ).select(
        *members.columns,
        chunk.alias("chunk"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    return replicated.select(
        *members.columns,
        xxhash64(
            "group", least("chunk", "partner"), greatest("chunk", "partner")
        ).alias("tile"),
        (col("chunk") <= col("partner")).alias("on_left"),
        (col("chunk") >= col("partner")).alias("on_right"),
    )


def pairs_to_compare(tile: pa.RecordBatch) -> np.ndarray:
    """Return a square boolean mask that selects each row pair assigned to this tile exactly once."""
    left, right, side = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("on_left", "on_right", "side")
    )
    mask = left[:, None] & right & (side[:, None] != side)
    return np.triu(mask) if (left & right).any() else mask
