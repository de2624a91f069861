"""DuckDB SQL equivalents of the ``quality`` plans."""

from tickframe.plans.shared_sql import (
    BARS,
    HISTORY,
    LATEST_LOADS,
    QUOTES,
    parse_quote_number,
    try_parse_date,
    cast_to_price,
)

DUPLICATE_BAR_KEYS = """SELECT symbol, bar_date, count(*) AS cnt, count(DISTINCT close_price) AS distinct_closes
FROM daily_bars WHERE close_price IS NOT NULL GROUP BY ALL HAVING cnt > 1"""

_NULLS_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, null_count
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""
    for table in ("daily_bars", "session_channels", "session_times")
)

NULL_COUNTS = f"""SELECT *, column_name IN ('symbol', 'bar_date', 'user_id', 'session_id') AS is_required,
    NOT (is_required AND null_count > 0) AS passed
FROM ({_NULLS_PER_COLUMN})"""

ROWS_WITH_NULLS = """SELECT *,
    concat_ws(',', if(user_id IS NULL, 'user_id', NULL), if(session_id IS NULL, 'session_id', NULL)) AS null_columns
FROM session_channels WHERE null_columns <> ''"""

MISSING_TRADING_DAYS = f"""WITH {BARS}, neighbours AS (
    SELECT symbol, lag(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS last_before,
        bar_date AS first_after
    FROM bars)
SELECT symbol, last_before, first_after, min(day) AS first_missing, count(*)::INT AS missing_days
FROM neighbours JOIN (SELECT DISTINCT bar_date AS day FROM bars) ON day > last_before AND day < first_after
GROUP BY ALL"""

CLOSE_PRICE_MISMATCHES = f"""WITH {LATEST_LOADS}, {HISTORY}, {QUOTES},
framed AS (
    SELECT symbol, bar_date, {cast_to_price("max(close_price)")} AS frame_close
    FROM history WHERE isfinite(close_price) GROUP BY symbol, bar_date),
quoted AS (
    SELECT symbol, {try_parse_date("date_key")} AS bar_date,
        {parse_quote_number("4. close", "DECIMAL(18, 6)")} AS quote_close
    FROM raw_entries WHERE response_id IN (SELECT max(response_id) FROM quote_payloads GROUP BY symbol))
SELECT symbol, bar_date, close_price AS stored_close, frame_close, quote_close,
    (greatest(stored_close, frame_close, quote_close)::DECIMAL(19, 6)
        - least(stored_close, frame_close, quote_close))::DECIMAL(19, 6) AS spread
FROM last_loads FULL JOIN framed USING (symbol, bar_date) FULL JOIN quoted USING (symbol, bar_date)
WHERE spread >= 0.005"""
