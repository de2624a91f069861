"""Forecast multiple time series using a random walk with drift.

The method is from Hyndman and Athanasopoulos, "Forecasting: Principles and Practice". Time is measured in
calendar days so that weekends and trading halts widen the prediction interval. A model is a DataFrame with one
row per symbol. The input is a price history with ``symbol``, ``bar_date`` and a double ``close_price``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    first,
    inline,
    inline_outer,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
    trim,
    when,
)

from tickframe.functions.dates import trading_date
from tickframe.functions.labels import first_matching_label
from tickframe.functions.numbers import is_finite, normal_critical_value, safe_divide
from tickframe.functions.text import remove_quotes
from tickframe.operators.indicators import symbol_date_window, full_series_window
from tickframe.schemas import BAR_KEY

DEFAULT_HORIZON = 7
DEFAULT_CONFIDENCE_LEVEL = 0.95
MIN_POINTS = 3
MIN_POINTS_TO_EVALUATE = 30


def select_training_columns(
    df: DataFrame,
    time_col: str = "bar_date",
    target_col: str = "close_price",
    series_col: str = "symbol",
) -> DataFrame:
    """Map the time, target and series columns to the forecaster's input schema."""
    return df.select(
        col(time_col).cast("date").alias("bar_date"),
        col(target_col).cast("double").alias("close_price"),
        col(series_col).alias("symbol"),
    )


def get_trainable_points(history: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Return the finite closes, skipping symbols with duplicate dates or fewer than ``min_points`` points.

    Adds ``point_no`` and ``point_count``. Rows are aggregated by date first, so each window has one row per day.
    """
    daily_closes = (
        history.where(is_finite(col("close_price")))
        .groupBy(*BAR_KEY)
        .agg(F.max("close_price").alias("close_price"), count("*").alias("repeats"))
    )
    numbered = daily_closes.withColumns(
        {
            "point_no": row_number().over(symbol_date_window()),
            "point_count": count("*").over(full_series_window()).cast("int"),
            "repeats": F.max("repeats").over(full_series_window()),
        }
    )
    return numbered.where(
        (col("repeats") == 1) & (col("point_count") >= min_points)
    ).drop("repeats")


def get_series_status(latest_frames: DataFrame) -> DataFrame:
    """Summarize the usable points in each symbol's frame and report whether the series is trainable."""
    point_date = when(is_finite(col("close_price")), trading_date(col("bar_time")))
    bar_count = coalesce(array_size("bars"), lit(0)).alias("bar_count")
    series_stats = (
        latest_frames.select("symbol", "frame_id", bar_count, inline_outer("bars"))
        .withColumn("point_date", point_date)
        .groupBy("symbol", "frame_id", "bar_count")
        .agg(
            count("point_date").cast("int").alias("point_count"),
            count_distinct("point_date").alias("date_count"),
            F.min("point_date").alias("first_date"),
            F.max("point_date").alias("last_date"),
        )
    )
    n_points = col("point_count")
    status = first_matching_label(
        {
            "no_data": n_points == 0,
            "repeated_date": col("date_count") < n_points,
            "too_short": n_points < MIN_POINTS,
        },
        otherwise="ready",
    )
    n_dropped = (col("bar_count") - n_points).alias("dropped_bars")
    return series_stats.select(
        "symbol",
        "frame_id",
        n_points,
        n_dropped,
        "first_date",
        "last_date",
        status.alias("status"),
    )


def fit(points: DataFrame) -> DataFrame:
    """Fit one model per symbol: its last point, ``span`` in days, and daily ``drift`` and ``variance``."""
    close = col("close_price")
    date = col("bar_date")
    series_window = full_series_window()
    span = datediff(last(date).over(series_window), first(date).over(series_window))
    increments = points.withColumns(
        {
            "rise": close - lag(close).over(symbol_date_window()),
            "days": datediff(date, lag(date).over(symbol_date_window())),
            "drift": safe_divide(
                last(close).over(series_window) - first(close).over(series_window), span
            ),
        }
    )
    residual = col("rise") - col("drift") * col("days")
    return increments.groupBy("symbol").agg(
        count("*").cast("int").alias("point_count"),
        F.max(date).alias("last_date"),
        max_by(close, date).alias("last_close"),
        F.sum("days").cast("int").alias("span"),
        F.max("drift").alias("drift"),
        safe_divide(F.sum(residual * residual / col("days")), count("*") - 2).alias(
            "variance"
        ),
    )


def _build_prediction_columns(days_ahead: Column, level: float) -> list[Column]:
    forecast = col("last_close") + days_ahead * col("drift")
    margin = normal_critical_value(level) * sqrt(
        col("variance") * days_ahead * (1 + days_ahead / col("span"))
    )
    columns = {
        "forecast": forecast,
        "lower_bound": forecast - margin,
        "upper_bound": forecast + margin,
    }
    return [value.alias(name) for name, value in columns.items()]


def predict(
    model: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast the ``horizon`` days after each symbol's last point, with prediction intervals."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}.")
    days_ahead = col("horizon")
    return model.withColumn("horizon", explode(sequence(lit(1), lit(horizon)))).select(
        "symbol",
        days_ahead,
        date_add("last_date", days_ahead).alias("forecast_date"),
        *_build_prediction_columns(days_ahead, level),
    )


def union_with_actuals(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union actuals and forecasts for charting, stripping quotes from the symbols of forecast rows."""
    actuals = history.select(*BAR_KEY, col("close_price").alias("actual"))
    predictions = forecasts.select(
        remove_quotes(col("symbol")).alias("symbol"),
        col("forecast_date").alias("bar_date"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )
    return actuals.unionByName(predictions, allowMissingColumns=True)


def holdout_predictions(
    history: DataFrame,
    holdout_size: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Hold out each symbol's last points, fit on the rest, and return actuals, forecasts and a ``naive`` baseline."""
    points = get_trainable_points(
        history, max(MIN_POINTS_TO_EVALUATE, holdout_size + MIN_POINTS)
    )
    is_holdout = col("point_no") > col("point_count") - holdout_size
    return (
        points.where(is_holdout)
        .join(fit(points.where(~is_holdout)), "symbol")
        .select(
            *BAR_KEY,
            col("close_price").alias("actual"),
            col("last_close").alias("naive"),
            *_build_prediction_columns(datediff("bar_date", "last_date"), level),
        )
    )


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, MAPE (as a fraction) and prediction interval coverage per symbol."""
    actual = col("actual")
    error = col("forecast") - actual
    return predictions.groupBy("symbol").agg(
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(safe_divide(error, actual))).alias("mape"),
        avg(
            actual.between(col("lower_bound"), col("upper_bound")).cast("double")
        ).alias("coverage"),
    )


def run_rolling_backtest(
    history: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    first_origin: int = MIN_POINTS_TO_EVALUATE,
) -> DataFrame:
    """Compute rolling-origin forecast errors per symbol and horizon (in points), starting at ``first_origin``."""
    close = col("close_price")
    date = col("bar_date")
    targets = (
        struct(
            lit(steps_ahead).alias("horizon"),
            lead(close, steps_ahead).over(symbol_date_window()).alias("target"),
            datediff(lead(date, steps_ahead).over(symbol_date_window()), date).alias(
                "days"
            ),
        )
        for steps_ahead in range(1, horizon + 1)
    )
    drift = safe_divide(
        close - first(close).over(full_series_window()),
        datediff(date, first(date).over(full_series_window())),
    )
    origins = (
        get_trainable_points(history, first_origin)
        .withColumns({"drift": drift, "targets": array(*targets)})
        .where(col("point_no") >= first_origin)
    )
    error = close + col("drift") * col("days") - col("target")
    return (
        origins.select("symbol", close, "drift", inline("targets"))
        .where(col("target").isNotNull())
        .groupBy("symbol", "horizon")
        .agg(
            count("*").cast("int").alias("origins"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(close - col("target"))).alias("naive_mae"),
        )
    )


def join_stored_closes(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Left join forecasts to the stored closes for their dates. ``closes`` must have one row per symbol and date."""
    actuals = closes.select(
        col("symbol").alias("stored_symbol"),
        col("bar_date").alias("forecast_date"),
        col("close_price").cast("double").alias("actual"),
    )
    forecast_ratio = safe_divide(col("forecast"), col("actual")).alias("forecast_ratio")
    return (
        forecasts.withColumn("stored_symbol", trim(remove_quotes(col("symbol"))))
        .join(actuals, ["stored_symbol", "forecast_date"], "left")
        .select(
            "symbol", "horizon", "forecast_date", "forecast", "actual", forecast_ratio
        )
    )
