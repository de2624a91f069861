"""DuckDB SQL equivalents of the ``price_steps`` plans."""

from tickframe.plans.forecasts_sql import HOLDOUT_PREDICTIONS
from tickframe.plans.price_load_sql import REQUESTED_BARS
from tickframe.plans.shared_sql import (
    BARS,
    FEED_HEADER,
    HISTORY,
    INDICATORS,
    QUOTES,
    RECORDS,
    REQUESTS,
    TRACKED_COLUMNS,
    try_parse_date,
)


def _build_indicator_sql(columns: str) -> str:
    return f"WITH {BARS}, {INDICATORS} SELECT symbol, bar_date, close_price, {columns} FROM indicators"


REQUESTED_SYMBOLS = f"WITH {REQUESTS} FROM requests"

DISTINCT_REQUESTED_BARS = f"SELECT DISTINCT symbol, bar_date, {TRACKED_COLUMNS}, adj_close FROM ({REQUESTED_BARS})"

TRADING_DATES = f"""SELECT bar_time, count(*) AS record_count, {try_parse_date("left(bar_time, 10)")} AS bar_date
FROM raw_bars GROUP BY bar_time"""

FINITE_MEASURES = (
    f"WITH {RECORDS} SELECT record_id, {TRACKED_COLUMNS}, adj_close FROM numbers"
)

RECORDS_WITH_REQUIRED_COLUMNS = (
    f"FROM raw_bars WHERE list_has_all(string_split(header_line, ','), {FEED_HEADER})"
)

RECORDS_WITH_CLOSE = "FROM raw_bars WHERE isfinite(close_price)"

PLAUSIBLE_RECORDS = """FROM raw_bars
WHERE isfinite(low_price) AND isfinite(high_price) AND isfinite(volume)
    AND low_price <= high_price AND volume >= 0"""

STAGED_BARS = f"SELECT symbol, bar_date, {TRACKED_COLUMNS} FROM daily_bars WHERE close_price IS NOT NULL"

KEYED_BARS = f"""WITH {BARS}
SELECT symbol, bar_date, {TRACKED_COLUMNS}, symbol || '-' || strftime(bar_date, '%Y-%m-%d') AS symbol_date_key
FROM bars"""

PRICE_CHANGES = _build_indicator_sql("price_change")
GAINS_AND_LOSSES = _build_indicator_sql("gain, loss")
SHORT_MOVING_AVERAGES = _build_indicator_sql("moving_avg_7d")
LONG_MOVING_AVERAGES = _build_indicator_sql("moving_avg_30d")
DAILY_RETURNS = _build_indicator_sql("pct_change")
RELATIVE_STRENGTH_INDEX = _build_indicator_sql("rsi_14")

RAW_QUOTE_ENTRIES = f"""WITH {QUOTES}
SELECT response_id, date_key, symbol, recency, entry ->> '$."1. open"' AS open_price,
    entry ->> '$."2. high"' AS high_price, entry ->> '$."3. low"' AS low_price,
    entry ->> '$."4. close"' AS close_price, entry ->> '$."5. volume"' AS volume
FROM raw_entries JOIN entries USING (response_id, date_key, symbol)"""

LATEST_QUOTE_ENTRIES = f"WITH {QUOTES} FROM entries WHERE recency <= 90"

RECENT_HISTORY = f"""WITH {HISTORY} SELECT symbol, bar_date, {TRACKED_COLUMNS} FROM frame_bars
WHERE fetched_at::DATE - bar_date BETWEEN 0 AND 179"""

ALL_FRAME_ROWS = f"""SELECT frame_id, symbol, {try_parse_date("left(bar_time, 10)")} AS bar_date, {TRACKED_COLUMNS}
FROM (SELECT frame_id, symbol, unnest(bars, recursive := true) FROM price_frames) WHERE bar_date IS NOT NULL"""

SERIES_LABELS = (
    """SELECT frame_id, symbol, replace(symbol, '"', '') AS label FROM price_frames"""
)

TRAINING_ROWS = f"WITH {HISTORY} SELECT bar_date, close_price, symbol FROM history"

HOLDOUT_ERRORS = f"""SELECT symbol, avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ^ 2)) AS rmse, avg(abs((forecast - actual) / nullif(actual, 0))) AS mape,
    avg((actual BETWEEN lower_bound AND upper_bound)::INT) AS coverage
FROM ({HOLDOUT_PREDICTIONS}) GROUP BY symbol"""
