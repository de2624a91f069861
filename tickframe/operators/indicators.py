"""Moving averages, daily return and the relative strength index (RSI).

The input has one row per ``symbol`` and ``bar_date``, with a non-null decimal ``close_price``. Window frames count
rows, not days, end at the current row and are shorter at the start of a series. All windows share the same
partitioning and ordering, so any combination of indicators costs one shuffle and one sort.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    rint,
    when,
)

from tickframe.functions.labels import first_matching_label
from tickframe.functions.numbers import relative_change
from tickframe.operators.keys import get_top_n_per_key
from tickframe.schemas import AVERAGE_TYPE, BAR_KEY

SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30
RSI_WINDOW_ROWS = 14
OVERSOLD_THRESHOLD = 30
OVERBOUGHT_THRESHOLD = 70

METRIC_COLUMNS = (
    *BAR_KEY,
    "close_price",
    "moving_avg_7d",
    "moving_avg_30d",
    "pct_change",
    "rsi_14",
)

# Prices have six decimal places. Scaling them to integers lets them be summed exactly as doubles.
_PRICE_SCALE_FACTOR = 1e6


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("bar_date")


def trailing_window(window_size: int) -> WindowSpec:
    """Return a per-symbol window of up to ``window_size`` rows, ending with the current row."""
    return symbol_date_window().rowsBetween(1 - window_size, Window.currentRow)


def cumulative_window() -> WindowSpec:
    """Return a window from a symbol's first row through the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window() -> WindowSpec:
    """Return a window over all of a symbol's rows, ordered by date."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def moving_average(
    running_total: Column, row_number: Column, window_size: int
) -> Column:
    """Compute the mean of up to ``window_size`` trailing values, rounded half away from zero to two decimal places.

    Spark recomputes a sliding window sum for every row. Subtracting two exact running totals gives
    the same sum at a cost independent of the window size.
    """
    window_sum = running_total - lag(running_total, window_size, 0).over(
        symbol_date_window()
    )
    # Digits after the third decimal place cannot affect the rounding, so fast integer division is exact.
    thousandths = call_function(
        "div", (window_sum * 1000).cast("bigint"), least(row_number, lit(window_size))
    )
    return (thousandths.cast("decimal(15,0)") * Decimal("0.001")).cast(AVERAGE_TYPE)


def strength(gains: Column, losses: Column) -> Column:
    """Compute the RSI from summed or averaged gains and losses. Returns 100 if there are no losses."""
    return when(losses == 0, 100.0).otherwise(100 * gains / (gains + losses))


def band(rsi: Column) -> Column:
    """Classify an RSI as oversold (below 30), overbought (above 70) or neutral (30 to 70 inclusive)."""
    return first_matching_label(
        {
            "oversold": rsi < OVERSOLD_THRESHOLD,
            "overbought": rsi > OVERBOUGHT_THRESHOLD,
        },
        "neutral",
    )


def with_price_changes(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, ``previous_close``, ``close_total``, ``price_change``, ``gain``, ``loss`` and ``pct_change``."""
    close = col("close_price")
    previous_close = col("previous_close")
    return bars.withColumns(
        {
            "bar_no": F.row_number().over(symbol_date_window()),
            "previous_close": lag(close).over(symbol_date_window()),
            "close_total": F.sum(close).over(cumulative_window()),
        }
    ).withColumns(
        {
            "price_change": close - previous_close,
            "gain": greatest(close - previous_close, lit(0)),
            "loss": greatest(previous_close - close, lit(0)),
            "pct_change": relative_change(close, previous_close),
        }
    )


def with_indicators(
    bars: DataFrame,
    average_rows: tuple[int, ...] = (SHORT_WINDOW_ROWS, LONG_WINDOW_ROWS),
    rsi_rows: int = RSI_WINDOW_ROWS,
) -> DataFrame:
    """Apply ``with_price_changes`` and add ``moving_avg_<n>d``, ``avg_gain_<n>``, ``avg_loss_<n>`` and ``rsi_<n>``.

    Select only the columns you need; Spark prunes the rest without computing them.
    """
    bar_no = col("bar_no")
    windowed = with_price_changes(bars).withColumns(
        {
            f"moving_avg_{period}d": moving_average(col("close_total"), bar_no, period)
            for period in average_rows
        }
        | {
            f"{name}_units": F.sum(rint(col(name) * _PRICE_SCALE_FACTOR)).over(
                trailing_window(rsi_rows)
            )
            for name in ("gain", "loss")
        }
    )
    gains = col("gain_units")
    losses = col("loss_units")
    divisor = least(bar_no, lit(rsi_rows)) * _PRICE_SCALE_FACTOR
    return windowed.withColumns(
        {
            f"avg_gain_{rsi_rows}": gains / divisor,
            f"avg_loss_{rsi_rows}": losses / divisor,
            f"rsi_{rsi_rows}": strength(gains, losses),
        }
    ).drop("gain_units", "loss_units", "close_total")


def metrics(bars: DataFrame) -> DataFrame:
    """Return the close, both moving averages, daily return and RSI for every bar."""
    return with_indicators(bars).select(*METRIC_COLUMNS)


def get_latest_bars(bars: DataFrame, count: int = LONG_WINDOW_ROWS) -> DataFrame:
    """Return each symbol's latest bars, ranked from 1 in ``recency``. The default covers every indicator's lookback."""
    return get_top_n_per_key(bars, ["symbol"], [desc("bar_date")], count, "recency")


def compute_latest_metrics(bars: DataFrame) -> DataFrame:
    """Compute the indicators for each symbol's latest bar, along with the symbol's ``bar_count``."""
    with_counts = bars.withColumn(
        "bar_count", F.count("*").over(full_series_window()).cast("int")
    )
    with_age = with_counts.withColumn(
        "age", col("bar_count") - F.row_number().over(symbol_date_window())
    )
    lookback_bars = with_age.where(col("age") < LONG_WINDOW_ROWS)
    return (
        with_indicators(lookback_bars)
        .where(col("age") == 0)
        .select(*METRIC_COLUMNS, "bar_count")
    )


def compute_affected_metrics(bars: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute indicators for bars whose windows may include a changed key: the first 30 on or after its date.

    ``close_price`` may be null here, because removing a close also changes the windows that follow it.
    """
    bars_before = F.count("close_price").over(
        symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    last_change_position = F.max(when(is_changed, col("bars_before"))).over(
        cumulative_window()
    )
    flagged = (
        bars.withColumn("bars_before", bars_before)
        .withColumn(
            "within_reach", col("bars_before") - last_change_position < LONG_WINDOW_ROWS
        )
        .where(col("close_price").isNotNull())
    )
    return with_indicators(flagged).where("within_reach").select(*METRIC_COLUMNS)


def unpivot_metrics(wide_metrics: DataFrame) -> DataFrame:
    """Unpivot the close, daily return and both moving averages to one row per bar and ``metric``, dropping nulls."""
    value_cols = [col("close_price").cast("double").alias("close")]
    value_cols += [
        col(name).cast("double")
        for name in ("pct_change", "moving_avg_7d", "moving_avg_30d")
    ]
    long_metrics = wide_metrics.select(*BAR_KEY, *value_cols).unpivot(
        list(BAR_KEY), None, "metric", "metric_value"
    )
    return long_metrics.where(col("metric_value").isNotNull())


def compute_wilder_rsi(bars: DataFrame, period: int = RSI_WINDOW_ROWS) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, starting at bar ``period + 1``.

    The recurrence ``mean = ((period - 1) * mean + change) / period`` is unrolled into a weighted running sum
    so that it can be expressed with window functions.
    """
    changes = {
        "avg_gain": col("gain").cast("double"),
        "avg_loss": col("loss").cast("double"),
    }
    # All changes up to the first result belong to step 0, which seeds the smoothing with their simple average.
    steps = with_price_changes(bars).select(
        *BAR_KEY,
        "bar_no",
        greatest(col("bar_no") - (period + 1), lit(0)).alias("step"),
        *((change / period).alias(name) for name, change in changes.items()),
    )
    smoothed = _compute_decayed_sums(
        steps, list(changes), decay=(period - 1) / period
    ).where(col("bar_no") > period)
    return smoothed.select(
        *BAR_KEY,
        *changes,
        strength(col("avg_gain"), col("avg_loss")).alias("smoothed_rsi"),
    )


def _compute_decayed_sums(
    steps: DataFrame, value_cols: list[str], decay: float
) -> DataFrame:
    """Replace each of ``value_cols`` with its exponentially weighted running sum, applying ``decay`` per ``step``.

    The weights would overflow in a long series, so they reset in blocks over which a value decays by a factor of
    1e-200. Carrying block totals forward twice covers weights down to 1e-400, beyond the range of a double.
    """
    block_size = int(-200 / math.log10(decay))
    offset = col("step") % block_size
    weight = F.pow(lit(decay), offset)
    block_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("bar_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)

    sums = (
        steps.withColumn("block", floor(col("step") / block_size))
        .withColumns(
            {
                f"own_{name}": F.sum(col(name) / weight).over(block_window) * weight
                for name in value_cols
            }
        )
        .withColumns({name: col(f"own_{name}") for name in value_cols})
    )

    def add_carryover(name: str) -> Column:
        previous_total = last(
            when(offset == block_size - 1, col(name)), ignorenulls=True
        ).over(preceding_window)
        return col(f"own_{name}") + coalesce(previous_total, lit(0.0)) * weight * decay

    for _ in range(2):
        sums = sums.withColumns({name: add_carryover(name) for name in value_cols})
    return sums.select(*steps.columns)
