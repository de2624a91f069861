"""Daily and monthly summaries across all symbols. Each day's rows are reduced map-side before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, percentile_approx, when

from tickframe.functions.dates import month_start
from tickframe.operators.indicators import (
    OVERBOUGHT_THRESHOLD,
    OVERSOLD_THRESHOLD,
    with_price_changes,
    with_indicators,
)
from tickframe.operators.keys import get_top_n_per_key

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def find_top_movers(bars: DataFrame, count: int = 5) -> DataFrame:
    """Find each day's top gainers and losers, comparing returns to nine decimal places and breaking ties by symbol."""
    change = col("price_change")
    movers = (
        with_price_changes(bars)
        .where(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
    )
    order_by = [F.abs(F.round("pct_change", 9)).desc(), col("symbol")]
    ranked = get_top_n_per_key(
        movers, ["bar_date", "side"], order_by, count, "mover_rank"
    )
    return ranked.select(
        "bar_date", "side", "mover_rank", "symbol", "close_price", "pct_change"
    )


def compute_breadth(bars: DataFrame) -> DataFrame:
    """Count symbols per day that rose, fell, closed above their long moving average or were oversold or overbought."""
    return (
        with_indicators(bars)
        .groupBy("bar_date")
        .agg(
            F.count("*").alias("symbols"),
            count_if(col("price_change") > 0).alias("advancers"),
            count_if(col("price_change") < 0).alias("decliners"),
            count_if(col("close_price") > col("moving_avg_30d")).alias("above_avg"),
            count_if(col("rsi_14") < OVERSOLD_THRESHOLD).alias("oversold"),
            count_if(col("rsi_14") > OVERBOUGHT_THRESHOLD).alias("overbought"),
        )
    )


def estimate_return_quantiles(bars: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate monthly quantiles of daily returns across all symbols using a mergeable sketch."""
    returns = with_price_changes(bars).where(col("pct_change").isNotNull())
    monthly_stats = returns.groupBy(
        month_start(col("bar_date")).alias("month_start")
    ).agg(
        F.count("*").alias("return_count"),
        percentile_approx(
            "pct_change", list(QUANTILES.values()), round(1 / rank_error)
        ).alias("estimates"),
    )
    quantile_cols = (
        col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return monthly_stats.select("month_start", "return_count", *quantile_cols)
