"""DuckDB reference queries for ``forecasts``."""

from tickframe.plans.shared_sql import HISTORY, LATEST_LOADS

_POINTS = f"""{HISTORY}, finite AS (FROM history WHERE isfinite(close_price)),
points AS (
    SELECT symbol, bar_date, close_price, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS point_no,
        count(*) OVER (PARTITION BY symbol) AS total
    FROM finite QUALIFY total = count(DISTINCT bar_date) OVER (PARTITION BY symbol))"""


def _build_model_sql(training_filter: str) -> str:
    return f"""{_POINTS}, training AS (FROM points WHERE {training_filter}),
lines AS (
    SELECT symbol, count(*)::INT AS point_count, max(bar_date) AS last_date,
        arg_max(close_price, bar_date) AS last_close, (last_date - min(bar_date))::INT AS span,
        (last_close - arg_min(close_price, bar_date)) / span AS drift
    FROM training GROUP BY symbol),
steps AS (
    SELECT symbol, close_price - lag(close_price) OVER w AS dy, bar_date - lag(bar_date) OVER w AS dt
    FROM training WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
model AS (
    SELECT lines.*, sum((dy - drift * dt) ^ 2 / dt / (point_count - 2)) AS variance
    FROM lines JOIN steps USING (symbol) GROUP BY ALL)"""


def _build_prediction_sql(horizon_expr: str) -> str:
    margin = f"1.959964 * sqrt(variance * {horizon_expr} * (1 + {horizon_expr} / span))"
    return f"""last_close + {horizon_expr} * drift AS forecast,
        forecast - {margin} AS lower_bound, forecast + {margin} AS upper_bound"""


_FORECASTS = f"""{_build_model_sql("total >= 3")}, forecasts AS (
    SELECT symbol, h::INT AS horizon, last_date + horizon AS forecast_date, {_build_prediction_sql("h")}
    FROM model, range(1, 8) AS horizons(h))"""

PRICE_HISTORY = f"WITH {HISTORY} FROM history"

DRIFT_MODEL = f"WITH {_build_model_sql('total >= 3')} FROM model"

DRIFT_FORECASTS = f"WITH {_FORECASTS} FROM forecasts"

ACTUALS_AND_FORECASTS = f"""WITH {_FORECASTS}
SELECT symbol, bar_date, close_price AS actual FROM history
UNION ALL BY NAME
SELECT replace(symbol, '"', '') AS symbol, forecast_date AS bar_date, forecast, lower_bound, upper_bound
FROM forecasts"""

SERIES_STATUS = f"""WITH {_POINTS}
SELECT symbol, frame_id, count(bar_date)::INT AS point_count,
    (coalesce(max(len(bars)), 0) - point_count)::INT AS dropped_bars,
    min(bar_date) AS first_date, max(bar_date) AS last_date,
    CASE WHEN point_count = 0 THEN 'no_data' WHEN count(DISTINCT bar_date) < point_count THEN 'repeated_date'
        WHEN point_count < 3 THEN 'too_short' ELSE 'ready' END AS status
FROM last_frames LEFT JOIN finite USING (symbol) GROUP BY symbol, frame_id"""

HOLDOUT_PREDICTIONS = f"""WITH {_build_model_sql("total >= 30 AND point_no <= total - 7")}
SELECT symbol, bar_date, close_price AS actual, last_close AS naive, {_build_prediction_sql("(bar_date - last_date)")}
FROM points JOIN model USING (symbol) WHERE bar_date > last_date"""

ROLLING_BACKTEST = f"""WITH {_POINTS}, errors AS (
    SELECT symbol, (target.point_no - origin.point_no)::INT AS horizon,
        origin.close_price - target.close_price AS naive_error,
        naive_error + (origin.close_price - start.close_price) / (origin.bar_date - start.bar_date)
            * (target.bar_date - origin.bar_date) AS drift_error
    FROM points AS origin JOIN points AS start USING (symbol) JOIN points AS target USING (symbol)
    WHERE start.point_no = 1 AND origin.point_no >= 30 AND horizon BETWEEN 1 AND 7)
SELECT symbol, horizon, count(*)::INT AS origins, avg(abs(drift_error)) AS mae,
    sqrt(avg(drift_error ^ 2)) AS rmse, avg(abs(naive_error)) AS naive_mae
FROM errors GROUP BY ALL"""

FORECASTS_WITH_STORED_CLOSES = f"""WITH {_FORECASTS}, {LATEST_LOADS}
SELECT forecasts.symbol, horizon, forecast_date, forecast, close_price::DOUBLE AS actual,
    forecast / nullif(actual, 0) AS forecast_ratio
FROM forecasts LEFT JOIN last_loads
    ON last_loads.symbol = trim(replace(forecasts.symbol, '"', ''), ' ') AND bar_date = forecast_date"""
