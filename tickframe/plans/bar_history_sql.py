"""DuckDB reference queries for ``bar_history``."""

from tickframe.plans.shared_sql import (
    BARS,
    RECORDS,
    TRACKED_COLUMNS,
    list_changed_columns,
    last_rows,
    rounded_moving_avg,
)

CURRENT_VERSIONS = """current_versions AS (
    FROM bar_versions WHERE valid_to IS NULL
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY symbol, bar_date))"""

HISTORY_AFTER_SNAPSHOT = f"""WITH {BARS}, {CURRENT_VERSIONS}, opened AS (
    SELECT bars.*, TIMESTAMP '2024-12-01 03:00:00' AS taken_at
    FROM bars LEFT JOIN current_versions USING (symbol, bar_date)
    WHERE valid_from IS NULL OR {list_changed_columns("bars", "current_versions")} <> '')
SELECT symbol || '-' || bar_date AS symbol_date_key, * FROM (
    SELECT bar_versions.* REPLACE (coalesce(valid_to, taken_at) AS valid_to)
    FROM bar_versions LEFT JOIN opened USING (symbol, bar_date)
    UNION ALL SELECT symbol, bar_date, {TRACKED_COLUMNS}, taken_at, NULL FROM opened)"""

SNAPSHOT_CHANGES = f"""WITH {BARS}, {CURRENT_VERSIONS}
SELECT symbol, bar_date,
    CASE WHEN valid_from IS NULL THEN 'new' WHEN load_ts IS NULL THEN 'gone'
        WHEN {list_changed_columns("bars", "current_versions")} <> '' THEN 'changed' ELSE 'unchanged' END AS status,
    current_versions.close_price AS old_close, bars.close_price AS new_close, valid_from
FROM bars FULL JOIN current_versions USING (symbol, bar_date)"""

BACKFILLED_HISTORY = f"""WITH {RECORDS},
moments AS (
    FROM rounded
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date, fetched_at ORDER BY record_id DESC) = 1),
starts AS (
    FROM moments
    QUALIFY ({TRACKED_COLUMNS}) IS DISTINCT FROM
        lag(({TRACKED_COLUMNS})) OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at))
SELECT symbol, bar_date, {TRACKED_COLUMNS}, fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at) AS valid_to
FROM starts"""

_BAR_WINDOW = "WINDOW bar AS (PARTITION BY symbol, bar_date ORDER BY valid_from)"

REVERTED_VERSIONS = f"""WITH closes AS (
    FROM ({BACKFILLED_HISTORY}) {_BAR_WINDOW} QUALIFY close_price IS DISTINCT FROM lag(close_price) OVER bar)
SELECT symbol, bar_date, valid_from, lead(valid_from) OVER bar AS valid_to, close_price AS glitch_close,
    lag(close_price) OVER bar AS usual_close
FROM closes {_BAR_WINDOW} QUALIFY usual_close = lead(close_price) OVER bar"""

BARS_AS_OF = f"""SELECT symbol, bar_date, {TRACKED_COLUMNS}, valid_from FROM bar_versions
WHERE valid_from <= '2024-07-02 03:00:00' AND (valid_to IS NULL OR valid_to > '2024-07-02 03:00:00')
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY symbol, bar_date)"""

RESTATEMENTS = f"""WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol, bar_date ORDER BY valid_from))::INT AS version_no
    FROM bar_versions)
SELECT symbol, bar_date, later.valid_from, later.version_no,
    {list_changed_columns("later", "earlier")} AS changed_columns,
    (later.close_price::DECIMAL(19, 6) - earlier.close_price)::DECIMAL(19, 6) AS close_change,
    (later.valid_from::DATE - bar_date)::INT AS days_late
FROM numbered AS later JOIN numbered AS earlier USING (symbol, bar_date)
WHERE later.version_no = earlier.version_no + 1 AND changed_columns <> ''"""

VERSION_DISCONTINUITIES = """SELECT symbol, bar_date, valid_from, valid_to,
    lead(valid_from) OVER (PARTITION BY symbol, bar_date ORDER BY valid_from) AS next_from,
    CASE WHEN valid_to <= valid_from THEN 'empty_interval'
        WHEN valid_to IS NULL AND next_from IS NOT NULL THEN 'left_open'
        WHEN valid_to > next_from THEN 'overlap' WHEN valid_to < next_from THEN 'gap'
        WHEN valid_to IS NOT NULL AND next_from IS NULL THEN 'last_closed' END AS problem
FROM bar_versions QUALIFY problem IS NOT NULL"""

MONTH_END_CLOSES = """WITH cutoffs AS (
    SELECT DISTINCT last_day(valid_from) + 1 AS cutoff_date FROM bar_versions),
versions AS (
    SELECT *, arg_max(close_price, valid_from) OVER (PARTITION BY symbol, bar_date) AS final_close
    FROM bar_versions)
SELECT cutoff_date, symbol, bar_date, close_price AS known_close, final_close
FROM cutoffs JOIN versions ON valid_from <= cutoff_date AND (valid_to IS NULL OR valid_to > cutoff_date)
QUALIFY row_number() OVER (PARTITION BY cutoff_date, symbol ORDER BY bar_date DESC, valid_from DESC) = 1"""

RESTATEMENT_IMPACT = f"""WITH closes AS (
    SELECT symbol, bar_date, arg_min(close_price, valid_from) AS first_close,
        arg_max(close_price, valid_from) AS final_close
    FROM bar_versions GROUP BY ALL)
SELECT *, {rounded_moving_avg("first_close", 30)} AS first_avg_30d,
    {rounded_moving_avg("final_close", 30)} AS final_avg_30d,
    (sum((first_close <> final_close)::INT) OVER {last_rows(30)})::INT AS restated_bars
FROM closes QUALIFY first_avg_30d <> final_avg_30d"""
