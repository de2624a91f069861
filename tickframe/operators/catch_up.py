"""Find unloaded records and merge several daily loads in one pass, with row counts per load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    bitwise_not,
    col,
    lit,
    posexplode,
    when,
)

from tickframe.functions.id_bits import IDS_PER_WORD, bit_mask, word_index
from tickframe.operators import cleaning
from tickframe.operators.keys import get_latest_per_key
from tickframe.schemas import BAR_KEY, MEASURE_COLUMNS

MAX_LOADS = 63


def find_unloaded_ids(records: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return a bitmap (``word_no``, ``seen``) of the record ids missing from the ``loaded_ids`` bitmap. Reads only ids."""
    landed_ids = records.select(
        word_index(col("record_id")).alias("word_no"),
        bit_mask(col("record_id")).alias("landed"),
    )
    by_word = (
        landed_ids.unionByName(loaded_ids, allowMissingColumns=True)
        .fillna(0)
        .groupBy("word_no")
    )
    return by_word.agg(
        bit_or("landed").bitwiseAND(bitwise_not(bit_or("seen"))).alias("seen")
    ).where("seen != 0")


def filter_by_ids(records: DataFrame, id_bitmap: DataFrame) -> DataFrame:
    """Filter records by a ``find_unloaded_ids`` bitmap. Ids follow landing order, so the scan skips older files."""
    record_id = col("record_id")
    min_word_index = id_bitmap.agg(F.min("word_no")).first()[0]
    is_in_bitmap = (word_index(record_id) == col("word_no")) & (
        bit_mask(record_id).bitwiseAND(col("seen")) != 0
    )
    return records.where(
        record_id >= lit(min_word_index).cast("bigint") * IDS_PER_WORD
    ).join(id_bitmap, is_in_bitmap, "left_semi")


def merge_loads(records: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Return each bar's latest valid fetch on the ascending ``load_dates``. Bit n of ``loads`` is set if load n had the bar."""
    if len(load_dates) > MAX_LOADS:
        raise ValueError(f"At most {MAX_LOADS} loads can be merged at once.")
    load_date = col("fetched_at").cast("date")
    # The range filter enables file skipping; the IN filter excludes dates in the range that are already loaded.
    valid_df = cleaning.clean(
        records.where(
            load_date.between(load_dates[0], load_dates[-1])
            & load_date.isin(*load_dates)
        )
    )
    loads_mask = bit_or(
        bit_mask(array_position(lit(list(load_dates)), load_date) - 1)
    ).alias("loads")
    fetches = valid_df.select(*BAR_KEY, *MEASURE_COLUMNS, *cleaning.FETCH_ORDER)
    return get_latest_per_key(
        fetches, BAR_KEY, cleaning.FETCH_ORDER, loads_mask
    ).withColumnRenamed("fetched_at", "load_ts")


def count_rows_per_load(
    merged_df: DataFrame, stored_df: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Count ``staged_rows`` and ``inserted_rows`` (keys not already stored or in an earlier load) per ``load_date``."""
    stored_keys = stored_df.select(*BAR_KEY, lit(True).alias("is_stored"))
    mask_counts = (
        merged_df.join(stored_keys, list(BAR_KEY), "left")
        .groupBy("loads", "is_stored")
        .count()
    )
    loads_mask = col("loads")
    load_bit = bit_mask(col("load_no"))
    is_insert = col("is_stored").isNull() & (loads_mask.bitwiseAND(load_bit - 1) == 0)
    return (
        mask_counts.select(
            "*", posexplode(lit(list(load_dates))).alias("load_no", "load_date")
        )
        .where(loads_mask.bitwiseAND(load_bit) != 0)
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("staged_rows"),
            F.sum(when(is_insert, col("count")).otherwise(0)).alias("inserted_rows"),
        )
    )
