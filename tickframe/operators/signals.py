"""Derive per-symbol signals and summaries from the indicators, with no shuffle beyond the one by symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    product,
    stddev_samp,
    when,
)

from tickframe.functions.labels import first_matching_label
from tickframe.functions.numbers import (
    normal_critical_value,
    safe_divide,
    relative_change,
)
from tickframe.operators.indicators import (
    LONG_WINDOW_ROWS,
    band,
    symbol_date_window,
    cumulative_window,
    with_price_changes,
    with_indicators,
)
from tickframe.schemas import BAR_KEY


def find_rsi_episodes(bars: DataFrame, horizon_bars: int = 5) -> DataFrame:
    """Return each run of consecutive oversold or overbought bars, with the return over the next ``horizon_bars``."""
    close, rsi = col("close_price"), col("rsi_14")
    banded_df = with_indicators(bars).withColumn("band", band(rsi))
    flagged_df = banded_df.withColumns(
        {
            "starts": ~col("band").eqNullSafe(lag("band").over(symbol_date_window())),
            "later_return": relative_change(
                lead(close, horizon_bars).over(symbol_date_window()), close
            ),
        }
    )
    return (
        flagged_df.where(col("band") != "neutral")
        .withColumn(
            "start_date",
            F.max(when(col("starts"), col("bar_date"))).over(cumulative_window()),
        )
        .groupBy("symbol", "start_date", "band")
        .agg(
            F.max("bar_date").alias("end_date"),
            count("*").cast("int").alias("bar_count"),
            when(col("band") == "oversold", F.min(rsi))
            .otherwise(F.max(rsi))
            .alias("extreme_rsi"),
            max_by("later_return", "bar_date").alias("return_after"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "band",
            "bar_count",
            "extreme_rsi",
            "return_after",
        )
    )


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Return the bars where the short moving average crosses the long one. Equality alone is not a crossover."""
    short_avg = col("moving_avg_7d")
    long_avg = col("moving_avg_30d")
    return (
        with_indicators(bars)
        .where(short_avg != long_avg)
        .withColumn(
            "direction",
            first_matching_label({"above": short_avg > long_avg}, otherwise="below"),
        )
        .withColumn("side_before", lag("direction").over(symbol_date_window()))
        .where(col("direction") != col("side_before"))
        .select(*BAR_KEY, "direction", "close_price", short_avg, long_avg)
    )


def run_crossover_backtest(bars: DataFrame) -> DataFrame:
    """Compute per-symbol growth from holding only when the previous bar's short moving average exceeded the long one."""
    signal = col("moving_avg_7d") > col("moving_avg_30d")
    close = col("close_price")
    in_position = col("held")
    positions = with_indicators(bars).withColumns(
        {
            "held": lag(signal, 1, False).over(symbol_date_window()),
            "held_before": lag(signal, 2, False).over(symbol_date_window()),
        }
    )
    return positions.groupBy("symbol").agg(
        count_if(in_position).cast("int").alias("bars_held"),
        count_if(in_position & ~col("held_before")).cast("int").alias("entries"),
        product(
            when(in_position, safe_divide(close, col("previous_close"))).otherwise(1.0)
        ).alias("strategy_growth"),
        safe_divide(max_by(close, "bar_date"), min_by(close, "bar_date")).alias(
            "hold_growth"
        ),
    )


def summarize_risk(bars: DataFrame) -> DataFrame:
    """Compute each symbol's mean and worst daily return, volatility and maximum drawdown."""
    returns_df = with_price_changes(
        bars.withColumn("peak", F.max("close_price").over(cumulative_window()))
    )
    return returns_df.groupBy("symbol").agg(
        count("pct_change").cast("int").alias("return_count"),
        avg("pct_change").alias("mean_return"),
        F.min("pct_change").alias("worst_return"),
        stddev_samp("pct_change").alias("volatility"),
        F.max(1 - safe_divide(col("close_price"), col("peak"))).alias("max_drawdown"),
    )


def find_interval_breaches(
    bars: DataFrame, lookback: int = LONG_WINDOW_ROWS, confidence_level: float = 0.95
) -> DataFrame:
    """Return closes outside the one-step prediction interval estimated from the previous ``lookback`` price changes."""
    lookback_window = symbol_date_window().rowsBetween(-lookback, -1)
    change = col("change")
    previous_close = col("previous_close")
    mean_change = (
        previous_close - lag(previous_close, lookback).over(symbol_date_window())
    ).cast("double") / lookback
    fitted_df = (
        with_price_changes(bars)
        .withColumn("change", col("price_change").cast("double"))
        .withColumns(
            {"mean": mean_change, "spread": stddev_samp(change).over(lookback_window)}
        )
        .where(col("bar_no") > lookback + 1)
    )
    scored_df = fitted_df.select(
        *BAR_KEY,
        "close_price",
        (previous_close + col("mean")).alias("expected"),
        safe_divide(change - col("mean"), col("spread")).alias("z_score"),
    )
    return scored_df.where(F.abs("z_score") > normal_critical_value(confidence_level))
