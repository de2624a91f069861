"""DuckDB SQL equivalents of the ``quotes`` plans."""

from tickframe.plans.shared_sql import QUOTES, TRACKED_COLUMNS

QUOTE_ENTRIES = f"WITH {QUOTES} FROM entries"

RECENT_QUOTES = f"""WITH {QUOTES}, recent AS (FROM entries WHERE recency <= 90),
faulty AS (
    FROM recent WHERE bar_date IS NULL OR open_price + high_price + low_price + close_price + volume IS NULL)
SELECT symbol, bar_date, {TRACKED_COLUMNS} FROM recent
WHERE response_id IN (SELECT max(response_id) FROM answers ANTI JOIN faulty USING (response_id) GROUP BY symbol)"""
