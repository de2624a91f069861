"""Detect stock splits from restated bars and adjust each series to its latest share basis."""

from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    element_at,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from tickframe.functions.dates import timestamp_ntz_literal
from tickframe.functions.numbers import safe_divide
from tickframe.operators import bars, cleaning
from tickframe.operators.history import with_adjacent_versions
from tickframe.operators.keys import get_latest_per_key
from tickframe.operators.skew import find_hot_keys
from tickframe.operators.timeline import ROWS_PER_WINDOW
from tickframe.schemas import BAR_KEY, PRICE_COLUMNS, TRACKED_COLUMNS
from tickframe.session import materialize

_FETCH_KEY = ("symbol", "fetched_at")


def splits(
    versions: DataFrame,
    min_factor: float = 1.15,
    tolerance: float = 0.02,
    min_bars: int = 2,
) -> DataFrame:
    """Detect stock splits: restatements that scale price and volume by reciprocal factors in several of a symbol's bars.

    ``shares_per_share`` is the median factor: 1.25 for a five-for-four split and 0.1 for a one-for-ten reverse
    split. A longer lookback may restate older bars days later; these count as the same split. A fetch indicates
    a new split if it restates a value that was reported since the previous split was first seen.
    """
    factor = safe_divide(col("before.close_price"), col("close_price"))
    volume_matches_factor = (
        F.abs(safe_divide(safe_divide(col("volume"), col("before.volume")), factor) - 1)
        <= tolerance
    )
    restated_df = materialize(
        with_adjacent_versions(
            versions, BAR_KEY, struct("close_price", "volume", "valid_from")
        )
        .where(
            (greatest(factor, safe_divide(lit(1), factor)) >= min_factor)
            & volume_matches_factor
        )
        .select(
            *BAR_KEY,
            "valid_from",
            col("before.valid_from").alias("reported"),
            factor.alias("factor"),
        )
    )

    def is_within_tolerance(value: Column, reference: Column) -> Column:
        return F.abs(value / reference - 1) <= tolerance

    def drop_near_duplicates(sorted_factors: Column) -> Column:
        return F.filter(
            sorted_factors,
            lambda x, i: (i == 0) | ~is_within_tolerance(x, get(sorted_factors, i - 1)),
        )

    def append_if_new_split(acc: Column, fetch: Column) -> Column:
        is_new_split = fetch["reported"] >= element_at(acc, -1)["valid_from"]
        return when(is_new_split, array_append(acc, fetch)).otherwise(acc)

    fetches = restated_df.groupBy("symbol", "valid_from").agg(
        F.max("reported").alias("reported"),
        drop_near_duplicates(sort_array(collect_set("factor"))).alias("factors"),
    )
    sorted_fetches = sort_array(
        collect_list(struct("valid_from", "reported", "factors"))
    )
    split_events = fetches.groupBy("symbol").agg(
        aggregate(
            sorted_fetches, F.slice(sorted_fetches, 1, 1), append_if_new_split
        ).alias("events")
    )

    matched_event = element_at(
        F.filter("events", lambda fetch: fetch["valid_from"] <= col("valid_from")), -1
    )
    matched_factor = get(
        F.filter(
            matched_event["factors"], lambda x: is_within_tolerance(col("factor"), x)
        ),
        0,
    )
    return (
        restated_df.join(split_events, "symbol")
        .groupBy(
            "symbol",
            matched_event["valid_from"].alias("first_seen"),
            matched_factor.alias("level"),
        )
        .agg(
            F.round(F.median("factor"), 4).alias("shares_per_share"),
            F.min("bar_date").alias("restated_from"),
            F.max("bar_date").alias("restated_to"),
            count_distinct("bar_date").alias("restated_bars"),
        )
        .where(col("level").isNotNull() & (col("restated_bars") >= min_bars))
        .select(
            "symbol",
            "shares_per_share",
            "first_seen",
            "restated_from",
            "restated_to",
            "restated_bars",
        )
    )


def adjust_for_splits(
    records: DataFrame, stored_bars: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Return each bar from its latest fetch, with prices divided and volume multiplied by its ``split_factor``.

    ``stored_bars`` is treated as each symbol's oldest fetch. The latest fetch has factor 1. Each earlier fetch inherits
    the next fetch's factor, unless the median ratio of its closes to the adjusted closes differs from that factor by
    more than ``tolerance``, in which case it uses the median. This scan is the only sequential step. It reads one row
    per fetch and keeps one adjusted close per date, so its state is bounded by the date range.
    """
    baseline_bars = bars.get_current_bars(stored_bars).select(
        *BAR_KEY,
        timestamp_ntz_literal(datetime.min).alias("fetched_at"),
        *(col(name).cast("double") for name in TRACKED_COLUMNS),
    )
    fetched = (
        cleaning.clean(records)
        .select(*baseline_bars.columns, "record_id")
        .dropna(subset=_FETCH_KEY)
    )
    latest = materialize(
        get_latest_per_key(fetched, BAR_KEY, cleaning.FETCH_ORDER).select(
            baseline_bars.columns
        )
    )
    flagged_baseline = materialize(_with_refetched_flag(baseline_bars, latest))
    merged_bars = latest.unionByName(
        flagged_baseline.where(col("refetched").isNull()).drop("refetched")
    )

    # A stored bar that was never refetched has nothing to be compared with, so null its close to reduce shuffle size.
    comparison_bars = flagged_baseline.dropna(subset=BAR_KEY).withColumn(
        "close_price", when(col("refetched"), col("close_price"))
    )
    has_hot_fetch = find_hot_keys([records], _FETCH_KEY, ROWS_PER_WINDOW) is not None
    fetches = _collect_closes_by_fetch(
        fetched.unionByName(comparison_bars, allowMissingColumns=True), has_hot_fetch
    )
    sorted_fetches = fetches.repartition("symbol").sortWithinPartitions(
        "symbol", desc("fetched_at")
    )
    factors = sorted_fetches.mapInArrow(
        lambda batches: _accumulate_split_factors(batches, tolerance),
        "symbol string, fetched_at timestamp_ntz, split_factor double",
    )

    factor = col("split_factor")
    adjusted_prices = ((col(name) / factor).alias(name) for name in PRICE_COLUMNS)
    adjusted_volume = (col("volume") * factor).alias("volume")
    return merged_bars.join(factors, list(_FETCH_KEY)).select(
        *BAR_KEY, *adjusted_prices, adjusted_volume, factor
    )


def _repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key with an explicit partition count.

    Narrow rows compress so well that Spark would otherwise coalesce them into oversized partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def _with_refetched_flag(baseline_bars: DataFrame, latest: DataFrame) -> DataFrame:
    """Add ``refetched``: true for stored bars that also appear in a fetch, and null otherwise."""
    # Keys are unique, so partitions are balanced, and hashing their keys uses less memory than sorting their bars.
    fetched_keys = _repartition_by_key(
        latest.select(*BAR_KEY, lit(True).alias("refetched")), *BAR_KEY
    )
    return baseline_bars.join(fetched_keys.hint("shuffle_hash"), list(BAR_KEY), "left")


def _collect_closes_by_fetch(fetched: DataFrame, has_hot_fetch: bool) -> DataFrame:
    """Collect each fetch's ``closes``, keeping the highest ``record_id`` per date.

    ``supplies`` is true if the fetch has a null close, which marks a bar that it contributes to the output.

    Both aggregations share one shuffle by fetch, which also distributes a symbol fetched in every run across all tasks.
    If a single fetch has too many records for that, each aggregation shuffles separately so duplicates are removed first.
    """
    df = fetched.select(
        *_FETCH_KEY, "bar_date", col("close_price").alias("close"), "record_id"
    ).fillna(0, "record_id")
    if not has_hot_fetch:
        df = _repartition_by_key(df, *_FETCH_KEY)
    closes = get_latest_per_key(df, (*_FETCH_KEY, "bar_date"), ["record_id"])
    has_close = col("close").isNotNull()
    return closes.groupBy(*_FETCH_KEY).agg(
        bool_or(~has_close).alias("supplies"),
        collect_list(when(has_close, struct("bar_date", "close"))).alias("closes"),
    )


def _accumulate_split_factors(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Yield the split factor of each fetch that contributes a bar. Input must be grouped by symbol, latest fetch first."""
    current_symbol = None
    for batch in batches:
        flattened_closes = batch["closes"].values
        days = flattened_closes.field("bar_date").cast(pa.int32()).to_pylist()
        closes = flattened_closes.field("close").to_pylist()
        fetches = zip(
            batch["symbol"].to_pylist(),
            batch["supplies"].to_pylist(),
            pairwise(batch["closes"].offsets.to_pylist()),
            strict=True,
        )
        batch_factors = []
        for symbol, contributes_bar, (start, end) in fetches:
            if symbol != current_symbol:
                current_symbol, factor, adjusted_closes = symbol, 1.0, {}
            fetch_closes = list(zip(days[start:end], closes[start:end], strict=True))
            ratios = [
                close / adjusted_closes[day]
                for day, close in fetch_closes
                if close > 0 and adjusted_closes.get(day, 0) > 0
            ]
            if (
                ratios
                and abs((median_ratio := median(ratios)) / factor - 1) > tolerance
            ):
                factor = median_ratio
            new_closes = {
                day: close / factor
                for day, close in fetch_closes
                if day not in adjusted_closes
            }
            adjusted_closes |= new_closes
            batch_factors.append(factor if contributes_bar or new_closes else None)
        factors = pa.array(batch_factors, pa.float64())
        yield batch.select(_FETCH_KEY).append_column("split_factor", factors).filter(
            factors.is_valid()
        )
