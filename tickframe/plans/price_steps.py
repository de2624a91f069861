"""Individual steps of the price, quote and forecast pipelines, each applied to its full input.

Use them to inspect a transformation in isolation when debugging an unexpected dashboard value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.functions.text import remove_quotes
from tickframe.operators import (
    bars,
    cleaning,
    extract,
    forecast,
    frames,
    indicators,
    quotes,
)
from tickframe.plans import bar_history, forecasts
from tickframe.schemas import BAR_KEY, MEASURE_COLUMNS, TRACKED_COLUMNS
from tickframe.sinks.loads import create_temp_view
from tickframe.sources.inputs import read_for_parsing, read_input


def parse_symbol_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the symbols requested by each extract run, with the run's date and lookback."""
    return extract.requests(read_input(spark, input_dir, "extract_runs"))


def source_daily_bars(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the distinct bars requested across all runs, which a single combined extract would need to fetch."""
    stored_df = bars.get_latest_loads(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
    )
    return extract.get_distinct_requested_bars(
        read_input(spark, input_dir, "extract_runs"), stored_df
    )


def to_trading_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct ``bar_time`` string in the feed, with its trading date and record count."""
    bar_times_df = (
        read_input(spark, input_dir, "raw_bars")
        .groupBy("bar_time")
        .agg(count("*").alias("record_count"))
    )
    return cleaning.with_bar_date(bar_times_df)


def nan_to_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the measures of all raw records, replacing NaN and infinite values with null."""
    return cleaning.with_finite_measures(
        read_input(spark, input_dir, "raw_bars")
    ).select("record_id", *MEASURE_COLUMNS)


def require_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw records whose response had all seven required columns."""
    return cleaning.filter_valid_records(
        read_input(spark, input_dir, "raw_bars"), "missing_columns"
    )


def drop_missing_close(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw records that have a close price."""
    return cleaning.filter_valid_records(
        read_input(spark, input_dir, "raw_bars"), "no_close"
    )


def filter_valid_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw records with low <= high and a non-negative volume."""
    return cleaning.filter_valid_records(
        read_input(spark, input_dir, "raw_bars"), "bad_range", "bad_volume"
    )


def staged_bars(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Build the staging model over the stored price table."""
    return bars.staged(Catalog(spark, input_dir, warehouse_dir).read("daily_bars"))


def symbol_date_key(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the current bars with the surrogate key used by the history table."""
    return bar_history.with_symbol_date_key(
        bars.get_current_bars(
            Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
        )
    )


def _select_indicators(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse, *columns: str
) -> DataFrame:
    indicators_df = indicators.with_indicators(
        bars.get_current_bars(
            Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
        )
    )
    return indicators_df.select(*BAR_KEY, "close_price", *columns)


def price_change(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute the change from the previous close price."""
    return _select_indicators(spark, input_dir, warehouse_dir, "price_change")


def gain_loss_split(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Split each daily price change into non-negative gain and loss columns."""
    return _select_indicators(spark, input_dir, warehouse_dir, "gain", "loss")


def moving_avg_7d(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute the moving average of the last 7 close prices."""
    return _select_indicators(spark, input_dir, warehouse_dir, "moving_avg_7d")


def moving_avg_30d(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute the moving average of the last 30 close prices."""
    return _select_indicators(spark, input_dir, warehouse_dir, "moving_avg_30d")


def pct_change(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute the daily return as a fraction."""
    return _select_indicators(spark, input_dir, warehouse_dir, "pct_change")


def rsi_14(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute the relative strength index over the last 14 bars."""
    return _select_indicators(spark, input_dir, warehouse_dir, "rsi_14")


def source_quote_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each quote response into one row per entry, keeping the fields as raw strings."""
    return quotes.explode_raw_entries(
        read_for_parsing(spark, input_dir, "quote_payloads")
    )


def latest_90_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the typed entries for the latest 90 dates in each quote response."""
    entries_df = quotes.entries(read_for_parsing(spark, input_dir, "quote_payloads"))
    return entries_df.where(col("recency") <= quotes.MAX_RECENT_DATES)


def source_price_history(
    spark: SparkSession, input_dir: str, days: int = extract.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return each symbol's bars within the ``days``-day lookback window ending at its latest fetch."""
    df = frames.explode_bars(
        frames.get_latest_frames(read_input(spark, input_dir, "price_frames"))
    )
    return df.where(
        extract.is_within_lookback(col("fetched_at").cast("date"), lit(days))
    ).select(*BAR_KEY, *TRACKED_COLUMNS)


def flatten_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode all fetched price frames into daily rows, including superseded frames."""
    return frames.explode_bars(read_input(spark, input_dir, "price_frames")).select(
        "frame_id", *BAR_KEY, *TRACKED_COLUMNS
    )


def strip_series_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each frame's raw symbol and the unquoted ``label`` used for its forecasts."""
    label = remove_quotes(col("symbol")).alias("label")
    return read_input(spark, input_dir, "price_frames").select(
        "frame_id", "symbol", label
    )


def training_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the forecast training data as the ``forecast_training`` view and return it."""
    return create_temp_view(
        forecast.select_training_columns(forecasts.read_frame_closes(spark, input_dir)),
        forecasts.TRAINING_VIEW,
    )


def forecast_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the drift model's error metrics and interval coverage on each symbol's last seven close prices."""
    return forecast.compute_error_metrics(
        forecast.holdout_predictions(forecasts.read_frame_closes(spark, input_dir))
    )
