"""DuckDB SQL equivalents of the price streams' output tables."""

from tickframe.plans.shared_sql import (
    INDICATORS,
    METRIC_COLUMNS,
    RECORDS,
    TRACKED_COLUMNS,
)

LIVE_BARS = f"""WITH {RECORDS}
SELECT symbol, bar_date, {TRACKED_COLUMNS}, adj_close, record_id, fetched_at AS load_ts FROM batch"""

PRICE_BOARD = f"""WITH {RECORDS}, bars AS (FROM batch), {INDICATORS}
SELECT {METRIC_COLUMNS} FROM indicators QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)"""

CLOSE_CORRECTIONS = f"""WITH {RECORDS}
SELECT symbol, bar_date, count(DISTINCT record_id) AS record_count,
    count(DISTINCT close_price) AS distinct_closes,
    first(close_price ORDER BY fetched_at, record_id) AS first_close,
    last(close_price ORDER BY fetched_at, record_id) AS latest_close
FROM rounded GROUP BY ALL HAVING distinct_closes > 1"""

FEED_HEALTH = f"""WITH {RECORDS}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(DISTINCT record_id) AS record_count,
    count(DISTINCT record_id) FILTER (reason IS NULL) AS valid_count,
    record_count - valid_count AS rejected_count, max(bar_date) FILTER (reason IS NULL) AS newest_bar_date
FROM records GROUP BY hour_start"""
