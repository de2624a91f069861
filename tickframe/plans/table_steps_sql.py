"""DuckDB SQL equivalents of the ``table_steps`` plans."""

from tickframe.plans.shared_sql import BARS, LATEST_LOADS, RECORDS, TRACKED_COLUMNS
from tickframe.schemas import INPUT_SCHEMAS

STORED_BARS = "FROM daily_bars"

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in INPUT_SCHEMAS
)

FIRST_BARS = "FROM daily_bars ORDER BY symbol, bar_date, load_ts LIMIT 5"

BARS_WITH_DEFAULT_SOURCE = (
    f"WITH {LATEST_LOADS} SELECT * REPLACE ('feed' AS source_name) FROM last_loads"
)

STAGED_BATCH = f"""WITH {RECORDS}
SELECT symbol, bar_date, {TRACKED_COLUMNS}, adj_close, 'feed' AS source_name, fetched_at AS load_ts FROM batch"""

CURRENT_BARS = f"WITH {BARS} SELECT symbol, bar_date, {TRACKED_COLUMNS} FROM bars"

MOST_DUPLICATED_KEY = """SELECT symbol, bar_date, count(*) AS top_count FROM daily_bars
GROUP BY ALL ORDER BY top_count DESC, symbol, bar_date LIMIT 1"""

DUPLICATE_KEY_COUNT = """SELECT coalesce(sum(cnt), 0)::BIGINT AS row_count,
    count(*) FILTER (cnt > 1) AS repeated_keys
FROM (SELECT count(*) AS cnt FROM daily_bars GROUP BY symbol, bar_date)"""
