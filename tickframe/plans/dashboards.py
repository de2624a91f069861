"""Chart data, screeners and market summaries over the stored bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.operators import bars, correlation, indicators, market, signals
from tickframe.schemas import BAR_KEY


def _read_current_bars(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse
) -> DataFrame:
    return Catalog(spark, input_dir, warehouse_dir).read("staged_bars")


def _read_positive_close_bars(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse
) -> DataFrame:
    return _read_current_bars(spark, input_dir, warehouse_dir).where(
        col("close_price") > 0
    )


def gain_loss_averages(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the RSI components: daily price change, gain, loss, and the 14-row average gain and loss."""
    indicators_df = indicators.with_indicators(
        _read_current_bars(spark, input_dir, warehouse_dir)
    )
    return indicators_df.select(
        *BAR_KEY, "price_change", "gain", "loss", "avg_gain_14", "avg_loss_14"
    )


def monthly_volume(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Aggregate trading volume by symbol and month."""
    return bars.volume_by_month(_read_current_bars(spark, input_dir, warehouse_dir))


def chart_series(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Unpivot close price, daily return and both moving averages to long format for charting tools."""
    return indicators.unpivot_metrics(
        indicators.metrics(_read_current_bars(spark, input_dir, warehouse_dir))
    )


def rsi_bands(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return daily RSI, labelled as oversold, neutral or overbought."""
    return (
        Catalog(spark, input_dir, warehouse_dir)
        .read("chart_rsi")
        .select(*BAR_KEY, "rsi_14", "band")
    )


def weekly_bars(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Resample daily bars to weekly bars for long-term trend analysis."""
    return bars.resample_weekly(_read_current_bars(spark, input_dir, warehouse_dir))


def latest_indicators(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return a screener of each symbol's latest indicators and their lag in days behind the latest bar overall."""
    current_bars = _read_current_bars(spark, input_dir, warehouse_dir)
    max_bar_date = current_bars.agg(F.max("bar_date")).scalar()
    return indicators.compute_latest_metrics(current_bars).withColumn(
        "days_behind", datediff(max_bar_date, "bar_date")
    )


def smoothed_rsi(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute RSI with Wilder's smoothing over each symbol's full history, matching charting tools."""
    return indicators.compute_wilder_rsi(
        _read_current_bars(spark, input_dir, warehouse_dir)
    )


def rsi_episodes(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find each symbol's oversold and overbought periods and their five-bar forward returns."""
    return signals.find_rsi_episodes(
        _read_current_bars(spark, input_dir, warehouse_dir)
    )


def moving_average_crossovers(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find the days when a symbol's 7-row moving average crosses its 30-row moving average."""
    return signals.find_crossovers(_read_current_bars(spark, input_dir, warehouse_dir))


def moving_average_backtest(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Backtest the moving average crossover strategy against buy-and-hold for each symbol."""
    return signals.run_crossover_backtest(
        _read_positive_close_bars(spark, input_dir, warehouse_dir)
    )


def return_risk_summary(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute each symbol's mean return, volatility, worst daily return and maximum drawdown."""
    return signals.summarize_risk(
        _read_positive_close_bars(spark, input_dir, warehouse_dir)
    )


def price_interval_breaches(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find close prices outside the 95% prediction interval based on the symbol's previous 30 price changes."""
    return signals.find_interval_breaches(
        _read_current_bars(spark, input_dir, warehouse_dir)
    )


def daily_top_movers(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the top five gainers and losers for each day."""
    return market.find_top_movers(
        _read_positive_close_bars(spark, input_dir, warehouse_dir)
    )


def market_breadth(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Count each day's advancers, decliners, and symbols above their moving average or at an RSI extreme."""
    return market.compute_breadth(_read_current_bars(spark, input_dir, warehouse_dir))


def approx_return_quantiles(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Estimate market-wide quantiles of daily returns for each month, including the tails."""
    return market.estimate_return_quantiles(
        _read_positive_close_bars(spark, input_dir, warehouse_dir)
    )


def correlated_symbol_pairs(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find symbol pairs whose daily returns have a cosine similarity of at least 0.9."""
    return correlation.find_correlated_pairs(
        _read_positive_close_bars(spark, input_dir, warehouse_dir)
    )
