"""Views of the stored price table, whose key is declared but not enforced, and roll-ups of its bars.

Everything per symbol starts from ``latest_loads``. It leaves a symbol at most one row per calendar day, so
the windows that follow are bounded by the calendar however many stored rows a symbol has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    date_sub,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tickframe.functions.dates import month_start, week_start
from tickframe.functions.labels import changed_fields
from tickframe.functions.numbers import relative_change
from tickframe.operators.indicators import symbol_date_window
from tickframe.operators.keys import get_top_n_per_key
from tickframe.schemas import BAR_KEY, MEASURE_COLUMNS, TRACKED_COLUMNS
from tickframe.session import materialize


def staged(stored: DataFrame) -> DataFrame:
    """The staging model: key, prices and volume of the rows that have a close. Repeats stay."""
    return stored.select(*BAR_KEY, *TRACKED_COLUMNS).where(
        col("close_price").isNotNull()
    )


def get_latest_loads(
    stored: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Per symbol and date, the given columns of the row that was loaded last.

    Rows of one key and load are copies, so each column can be picked on its own, which keeps the
    aggregate hash-based and lets unused columns be pruned.
    """
    return stored.groupBy(*BAR_KEY).agg(
        *(max_by(name, "load_ts").alias(name) for name in columns)
    )


def get_current_bars(stored: DataFrame) -> DataFrame:
    """One bar per symbol and date, leaving out those whose last load has no close."""
    return staged(get_latest_loads(stored, TRACKED_COLUMNS))


def get_closes_with_warmup(
    stored: DataFrame, starts: DataFrame, count: int
) -> DataFrame:
    """Each symbol's latest closes from its ``start_date`` on, after at least ``count`` earlier bars if it has so many.

    Those nearly always lie within twice as many days, and the scan skips everything older. Only the symbols that
    come up short there, such as halted ones, are looked up further back.
    """
    horizons = materialize(
        starts.withColumn("horizon", date_sub("start_date", 2 * count))
    )
    recent = stored.where(
        col("bar_date") >= horizons.agg(F.min("horizon")).first()[0]
    ).join(horizons, "symbol")
    near = materialize(
        get_latest_loads(
            recent.where("bar_date >= horizon"), ["close_price", "start_date"]
        )
    )

    served = (
        near.where("bar_date < start_date")
        .groupBy("symbol")
        .agg(F.count("close_price").alias("bars"))
    )
    short = materialize(
        horizons.join(served.where(col("bars") >= count), "symbol", "left_anti")
    )
    older = get_latest_loads(
        stored.join(short, "symbol").where("bar_date < horizon"), ["close_price"]
    ).dropna()
    far = get_top_n_per_key(
        older, ["symbol"], [desc("bar_date")], count, "recency"
    ).drop("recency")
    return near.drop("start_date").unionByName(far)


def get_positive_close_bars(stored: DataFrame) -> DataFrame:
    """The current bars with a positive close, which is what returns need."""
    return get_current_bars(stored).where(col("close_price") > 0)


def drop_stale_bars(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The bars of a batch for which no later fetch is stored. A stored row without a ``record_id`` yields to any."""
    loaded = stored.where(col("record_id").isNotNull())
    fetch = struct("load_ts", "record_id")
    compared = batch.join(
        loaded.select(*BAR_KEY, fetch.alias("stored_fetch")), list(BAR_KEY), "left"
    )
    return compared.where(
        col("stored_fetch").isNull() | (fetch > col("stored_fetch"))
    ).drop("stored_fetch")


def preview_merge(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Add to each bar of a batch the ``merge_action`` that an upsert takes, and the ``changed_columns``."""
    olds = get_latest_loads(stored).select(
        *BAR_KEY, struct(*MEASURE_COLUMNS).alias("old")
    )
    matched = col("old").isNotNull()
    return batch.join(olds, list(BAR_KEY), "left").select(
        *batch.columns,
        when(matched, "update").otherwise("insert").alias("merge_action"),
        when(
            matched,
            changed_fields(struct(*MEASURE_COLUMNS), col("old"), MEASURE_COLUMNS),
        ).alias("changed_columns"),
    )


def volume_by_month(bars: DataFrame) -> DataFrame:
    """Each symbol's trading days and total volume per calendar month."""
    return bars.groupBy(
        "symbol", month_start(col("bar_date")).alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("trading_days"),
        F.sum("volume").alias("total_volume"),
    )


def get_month_end_values(series: DataFrame, *columns: str) -> DataFrame:
    """The given columns at each symbol's last bar of every month."""
    months = series.groupBy("symbol", month_start(col("bar_date")).alias("month_start"))
    return months.agg(*(max_by(name, "bar_date").alias(name) for name in columns))


def resample_weekly(bars: DataFrame) -> DataFrame:
    """Weekly bars, Monday to Sunday, with the change from the previous week that has one."""
    # One shuffle by symbol serves both the roll-up and the window after it.
    weeks = (
        bars.repartition("symbol")
        .groupBy("symbol", week_start(col("bar_date")).alias("week_start"))
        .agg(
            min_by(
                "open_price", when(col("open_price").isNotNull(), col("bar_date"))
            ).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "bar_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").cast("int").alias("trading_days"),
        )
    )
    week_before = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("week_start")
    )
    return weeks.withColumn(
        "pct_change", relative_change(col("close_price"), week_before)
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """The pairs of a symbol's neighbouring bars between which other symbols traded."""
    # The market calendar has one entry per date, so it is small at any number of symbols.
    days = bars.agg(sort_array(collect_set("bar_date")).alias("days"))
    following = F.slice("days", lit(2), size("days")).alias("following")
    calendar = days.select(
        posexplode(arrays_zip("days", following)).alias("day_no", "day")
    )
    starts = calendar.select(
        col("day.days").alias("last_before"),
        col("day.following").alias("first_missing"),
        col("day_no").alias("start_no"),
    )
    ends = calendar.select(
        col("day.days").alias("first_after"), col("day_no").alias("end_no")
    )
    neighbours = bars.select(
        "symbol",
        lag("bar_date").over(symbol_date_window()).alias("last_before"),
        col("bar_date").alias("first_after"),
    )
    missing_days = (col("end_no") - col("start_no") - 1).alias("missing_days")
    return (
        neighbours.join(broadcast(starts), "last_before")
        .where(col("first_missing") < col("first_after"))
        .join(broadcast(ends), "first_after")
        .select("symbol", "last_before", "first_after", "first_missing", missing_days)
    )
