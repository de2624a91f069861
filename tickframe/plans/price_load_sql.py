"""DuckDB SQL equivalents of the ``price_load`` plans."""

from tickframe.plans.shared_sql import (
    FEED_HEADER,
    LATEST_LOADS,
    LOADED_BARS,
    RECORDS,
    REQUESTS,
    TRACKED_COLUMNS,
    list_changed_columns,
)

REQUESTED_BARS = f"""WITH {REQUESTS}, {LATEST_LOADS}
SELECT run_id, symbol, bar_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM requests JOIN last_loads USING (symbol)
WHERE bar_date <= as_of AND as_of - bar_date < lookback_days"""

EXTRACT_COVERAGE = f"""WITH {REQUESTS}, answered AS (
    SELECT run_id, symbol, count(DISTINCT record_id) AS record_count, list(DISTINCT header_line) AS headers
    FROM requests LEFT JOIN raw_bars USING (run_id, symbol) GROUP BY ALL)
SELECT run_id, symbol, record_count,
    coalesce(array_to_string([name FOR name IN {FEED_HEADER}
        IF len([h FOR h IN headers IF NOT list_contains(string_split(h, ','), name)]) > 0], ','), '')
        AS missing_columns,
    CASE WHEN record_count = 0 THEN 'no_data'
        WHEN len([h FOR h IN headers IF NOT list_has_all(string_split(h, ','), {FEED_HEADER})]) > 0
        THEN 'skipped' ELSE 'ok' END AS status
FROM answered"""

CLEAN_BARS = f"""WITH {RECORDS}
SELECT record_id, symbol, bar_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM valid"""

REJECTED_BARS = f"""WITH {RECORDS}
SELECT DISTINCT record_id, run_id, symbol, bar_time, reason FROM records WHERE reason IS NOT NULL"""

MERGE_ACTIONS = f"""WITH {RECORDS}, {LATEST_LOADS}
SELECT symbol, bar_date, record_id, if(load_ts IS NULL, 'insert', 'update') AS merge_action,
    if(load_ts IS NULL, NULL, {list_changed_columns("batch", "last_loads", f"{TRACKED_COLUMNS}, adj_close")}) AS changed_columns
FROM batch LEFT JOIN last_loads USING (symbol, bar_date)"""

LOADED_PRICES = f"WITH {LOADED_BARS} FROM loaded"

LOAD_LEDGER = f"""WITH {RECORDS},
staged AS (SELECT DISTINCT fetched_at::DATE AS day, symbol, bar_date FROM valid),
inserted AS (
    SELECT min(day) AS day FROM staged ANTI JOIN daily_bars USING (symbol, bar_date) GROUP BY symbol, bar_date),
counted AS (
    SELECT load_date, (SELECT count(*) FROM staged WHERE day = load_date) AS staged_rows,
        (SELECT count(*) FROM inserted WHERE day = load_date) AS inserted_rows
    FROM (SELECT DISTINCT fetched_at::DATE AS load_date FROM raw_bars))
SELECT *, staged_rows - inserted_rows AS updated_rows,
    ((SELECT count(DISTINCT (symbol, bar_date)) FROM daily_bars)
        + sum(inserted_rows) OVER (ORDER BY load_date))::BIGINT AS table_rows
FROM counted"""

RUN_LEDGER = f"""WITH {RECORDS}, {REQUESTS}, staged AS (
    FROM valid JOIN requests USING (run_id, symbol) WHERE as_of - bar_date BETWEEN 0 AND lookback_days::BIGINT - 1
    QUALIFY row_number() OVER (PARTITION BY run_id, symbol, bar_date ORDER BY fetched_at DESC, record_id DESC) = 1),
applied AS (
    SELECT run_id, max(fetched_at) OVER earlier AS applied_fetch,
        CASE WHEN applied_fetch IS NULL AND is_stored IS NULL THEN 'inserted'
            WHEN applied_fetch > fetched_at THEN 'stale' ELSE 'updated' END AS taken
    FROM staged LEFT JOIN (SELECT DISTINCT symbol, bar_date, true AS is_stored FROM daily_bars) USING (symbol, bar_date)
    WINDOW earlier AS (
        PARTITION BY symbol, bar_date ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_id, (SELECT count(DISTINCT record_id) FROM raw_bars WHERE run_id = extract_runs.run_id) AS record_count,
    count(taken) AS staged_rows, count(*) FILTER (taken = 'inserted') AS inserted_rows,
    count(*) FILTER (taken = 'updated') AS updated_rows, count(*) FILTER (taken = 'stale') AS stale_rows
FROM extract_runs LEFT JOIN applied USING (run_id) GROUP BY run_id"""
