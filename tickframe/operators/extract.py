"""Resolve the requests made by extract runs and report on the feed's responses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    hll_union_agg,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tickframe.functions.id_bits import bit_mask, word_index
from tickframe.functions.labels import all_matching_labels, first_matching_label
from tickframe.functions.sketches import distinct_sketch, estimate_distinct_count
from tickframe.functions.text import list_items
from tickframe.operators.cleaning import FEED_COLUMNS, lacks_column
from tickframe.operators.skew import skew_join

DEFAULT_LOOKBACK_DAYS = 180

_FIRST_UNIX_DATE = (date.min - date(1970, 1, 1)).days


def _as_of_date() -> Column:
    return col("run_ts").cast("date")


def _lookback_days() -> Column:
    return coalesce("lookback_days", lit(DEFAULT_LOOKBACK_DAYS))


def requests(runs: DataFrame) -> DataFrame:
    """Return one row per run and requested symbol, with the run's ``as_of`` date and ``lookback_days``."""
    return runs.select(
        "run_id",
        explode(list_items(col("symbol_list"))).alias("symbol"),
        _as_of_date().alias("as_of"),
        _lookback_days().alias("lookback_days"),
    )


def is_within_lookback(as_of: Column, lookback_days: Column) -> Column:
    """Return whether ``bar_date`` falls within the ``lookback_days`` calendar days up to and including ``as_of``."""
    age_days = datediff(as_of, "bar_date")
    return (age_days >= 0) & (age_days < lookback_days)


def _filter_to_max_lookback(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Filter out bars older than every lookback window so the scan can skip most of a long history."""
    min_unix_date = F.min(unix_date(_as_of_date()).cast("bigint") - _lookback_days())
    cutoff_date = date_from_unix_date(
        greatest(min_unix_date, lit(_FIRST_UNIX_DATE)).try_cast("int")
    )
    return bars.where(col("bar_date") >= runs.agg(cutoff_date).scalar())


def _disable_broadcast(requests_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since the optimizer assumes one symbol per run and underestimates the input size."""
    return requests_df.hint("merge")


def get_requested_bars_per_run(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bars for each run's symbols and lookback window. ``bars`` must have one row per symbol and date.

    Nearly every run requests the same index fund, so a skew join spreads the requests for a hot symbol across tasks.
    """
    joined_df = skew_join(
        _disable_broadcast(requests(runs)),
        _filter_to_max_lookback(runs, bars),
        ["symbol"],
        right_is_even=True,
    )
    return joined_df.where(
        is_within_lookback(col("as_of"), col("lookback_days"))
    ).select("run_id", *bars.columns)


def get_distinct_requested_bars(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bars requested by any run. Requests are first reduced to the longest lookback per symbol and date."""
    max_lookbacks = (
        requests(runs)
        .groupBy(col("symbol").alias("asked"), "as_of")
        .agg(F.max("lookback_days").alias("days"))
    )
    is_requested = (col("symbol") == col("asked")) & is_within_lookback(
        col("as_of"), col("days")
    )
    return _filter_to_max_lookback(runs, bars).join(
        _disable_broadcast(max_lookbacks), is_requested, "left_semi"
    )


def coverage(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Report the distinct landed record count, missing columns and ``status`` per run and requested symbol."""
    record_id = col("record_id")
    id_bitmaps = records.groupBy(
        "run_id", "symbol", "header_line", word_index(record_id)
    ).agg(bit_or(bit_mask(record_id)).alias("seen"))
    response_stats = id_bitmaps.groupBy("run_id", "symbol").agg(
        F.sum(bit_count("seen")).alias("record_count"),
        all_matching_labels(
            {name: bool_or(lacks_column(name)) for name in FEED_COLUMNS}
        ).alias("missing_columns"),
    )
    status = first_matching_label(
        {"no_data": col("record_count") == 0, "skipped": col("missing_columns") != ""},
        otherwise="ok",
    )
    return (
        requests(runs)
        .select("run_id", "symbol")
        .join(response_stats, ["run_id", "symbol"], "left")
        .fillna({"record_count": 0, "missing_columns": ""})
        .withColumn("status", status)
    )


def profile_feed(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct symbols and bars per fetch date, plus a grand total row with a null date."""
    bar_date_str = col("bar_time").substr(1, 10)
    daily_stats = records.groupBy(
        col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        count("*").alias("record_count"),
        distinct_sketch(xxhash64("symbol")).alias("symbols"),
        distinct_sketch(
            when(bar_date_str.isNotNull(), xxhash64("symbol", bar_date_str))
        ).alias("bar_keys"),
    )
    overall_stats = daily_stats.agg(
        coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
        hll_union_agg("symbols").alias("symbols"),
        hll_union_agg("bar_keys").alias("bar_keys"),
    )
    profile = daily_stats.unionByName(overall_stats, allowMissingColumns=True)
    return profile.withColumns(
        {name: estimate_distinct_count(col(name)) for name in ("symbols", "bar_keys")}
    )
