"""Forecasting jobs: price history refresh, model training, prediction and evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe import tables
from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.operators import bars, forecast, frames, pooled_model, smoothing
from tickframe.session import run_concurrently
from tickframe.sinks.loads import create_temp_view, overwrite_table
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Table, Warehouse
from tickframe.sources.inputs import read_input

TRAINING_VIEW = "forecast_training"
DEFAULT_TRAINING_END = date(2024, 9, 1)


def read_frame_closes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the daily close prices from each symbol's latest frame."""
    return frames.get_daily_history(
        read_input(spark, input_dir, "price_frames"), ["close_price"]
    )


def job_history_refresh(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Overwrite the history table with the daily rows from each symbol's latest frame, and return it."""
    daily_history = frames.get_daily_history(
        read_input(spark, input_dir, "price_frames")
    )
    return overwrite_table(
        Warehouse(spark, warehouse_dir),
        tables.PRICE_HISTORY,
        daily_history,
        allow_empty,
    )


def job_forecast(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    model_name: str = "forecast_model",
) -> DataFrame:
    """Refresh the history, train on it, forecast seven days, and return the union of actuals and forecasts.

    The model, holdout error metrics, forecasts and combined table are published atomically, so
    readers always see forecasts together with the model that produced them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = job_history_refresh(spark, input_dir, warehouse.root)
    # Each symbol's rows come from a single frame, so they can be repartitioned by symbol without pre-aggregation.
    training_df = create_temp_view(
        forecast.select_training_columns(history), TRAINING_VIEW
    ).repartition("symbol")

    def train_and_predict() -> list[Table]:
        model = warehouse.open(TableSpec(model_name)).replace(
            forecast.fit(forecast.get_trainable_points(training_df))
        )
        forecasts = warehouse.open(TableSpec("forecasts")).replace(
            forecast.predict(model.rows())
        )
        combined = forecast.union_with_actuals(history, forecasts.rows())
        return [
            model,
            forecasts,
            warehouse.open(TableSpec("actuals_and_forecasts")).replace(combined),
        ]

    error_metrics = forecast.compute_error_metrics(
        forecast.holdout_predictions(training_df)
    )
    drafts, metrics_table = run_concurrently(
        spark,
        train_and_predict,
        lambda: warehouse.open(TableSpec(f"{model_name}_metrics")).replace(
            error_metrics
        ),
    )
    warehouse.publish(*drafts, metrics_table)
    return drafts[-1].rows()


def forecast_series_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which symbols are eligible for training and why the others are skipped."""
    return forecast.get_series_status(
        frames.get_latest_frames(
            read_input(spark, input_dir, "price_frames"), ["close_price"]
        )
    )


def forecast_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the drift model and return its parameters, one row per symbol."""
    return forecast.fit(
        forecast.get_trainable_points(read_frame_closes(spark, input_dir))
    )


def forecast_predict(
    spark: SparkSession,
    input_dir: str,
    horizon: int = forecast.DEFAULT_HORIZON,
    level: float = forecast.DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return drift forecasts for the given horizon in days and confidence level, without writing any tables."""
    return forecast.predict(forecast_fit(spark, input_dir), horizon, level)


def forecast_drift_baseline(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the drift model and return its seven-day forecasts with 95% prediction intervals."""
    model = overwrite_table(
        Warehouse(spark, warehouse_dir),
        TableSpec("drift_model"),
        forecast_fit(spark, input_dir),
    )
    return forecast.predict(model)


def forecast_evaluation(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate on a holdout of each symbol's last seven closes, saving the predictions and per-symbol error metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    holdout_predictions = forecast.holdout_predictions(
        read_frame_closes(spark, input_dir)
    )
    predictions_table = warehouse.open(TableSpec("holdout_predictions")).replace(
        holdout_predictions
    )
    saved_predictions = predictions_table.rows()
    warehouse.publish(
        predictions_table,
        warehouse.open(TableSpec("holdout_metrics")).replace(
            forecast.compute_error_metrics(saved_predictions)
        ),
    )
    return saved_predictions


def forecast_rolling_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the drift forecast from every eligible origin against a naive last-close baseline."""
    return forecast.run_rolling_backtest(read_frame_closes(spark, input_dir))


def forecast_smoothing_fit(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tune and save an exponential smoothing model for each symbol."""
    model = smoothing.fit_smoothing(
        forecast.get_trainable_points(read_frame_closes(spark, input_dir))
    )
    return overwrite_table(
        Warehouse(spark, warehouse_dir), TableSpec("smoothing_model"), model
    )


def forecast_pooled_model(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    model_name: str = "pooled_model",
    train_before: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train and save a single next-day return model for all symbols, then score the out-of-sample bars."""
    positive_close_bars = bars.get_positive_close_bars(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
    )
    is_training = col("bar_date") < train_before
    fitted_model = pooled_model.train(
        pooled_model.build_examples(positive_close_bars.where(is_training))
    )
    saved_model = overwrite_table(
        Warehouse(spark, warehouse_dir), TableSpec(model_name), fitted_model
    )
    return pooled_model.score(
        pooled_model.build_examples(positive_close_bars).where(~is_training),
        saved_model,
    )


def forecast_vs_actuals(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Join each symbol's seven drift forecasts to the actual close prices loaded later."""
    actual_closes = bars.get_latest_loads(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars"), ["close_price"]
    )
    return forecast.join_stored_closes(
        forecast_predict(spark, input_dir), actual_closes
    )
