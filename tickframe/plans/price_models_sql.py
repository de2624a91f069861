"""DuckDB SQL equivalents of the ``price_models`` plans."""

from tickframe.plans.bar_history_sql import CURRENT_VERSIONS
from tickframe.plans.shared_sql import (
    BARS,
    INDICATORS,
    LOADED_BARS,
    METRIC_COLUMNS,
    list_changed_columns,
)

PRICE_METRICS = f"WITH {BARS}, {INDICATORS} SELECT {METRIC_COLUMNS} FROM indicators"

SORTED_METRICS = f"{PRICE_METRICS} ORDER BY symbol, bar_date"

METRICS_AFTER_LOAD = f"""WITH {LOADED_BARS}, bars AS (FROM loaded WHERE close_price IS NOT NULL), {INDICATORS}
SELECT {METRIC_COLUMNS} FROM indicators"""

CHECK_RESULTS = """WITH relations AS (SELECT unnest(['source', 'staged', 'metrics']) AS relation_name),
keys AS (
    SELECT relation_name, symbol, bar_date, count(*) AS cnt FROM relations, daily_bars
    WHERE relation_name = 'source' OR close_price IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT relation_name, coalesce(sum(cnt), 0)::BIGINT AS row_count,
        coalesce(sum(cnt) FILTER (symbol IS NULL), 0)::BIGINT AS symbol_not_null,
        coalesce(sum(cnt) FILTER (bar_date IS NULL), 0)::BIGINT AS date_not_null,
        if(relation_name = 'source', NULL, count(*) FILTER (cnt > 1)) AS unique_symbol_date
    FROM relations LEFT JOIN keys USING (relation_name) GROUP BY relation_name)
SELECT relation_name, check_name, row_count, failures
FROM counted UNPIVOT (failures FOR check_name IN (symbol_not_null, date_not_null, unique_symbol_date))"""

MODEL_RUN_REPORT = f"""WITH results AS ({CHECK_RESULTS}), {CURRENT_VERSIONS}, sizes AS (
    SELECT (SELECT count(*) FROM bar_versions) AS before_run, count(*) AS added
    FROM daily_bars LEFT JOIN current_versions USING (symbol, bar_date)
    WHERE daily_bars.close_price IS NOT NULL AND {list_changed_columns("daily_bars", "current_versions")} <> '')
SELECT results.*, max(failures) OVER () = 0 AS snapshot_taken,
    before_run + if(snapshot_taken, added, 0) AS history_rows
FROM results, sizes"""

REFRESHED_METRICS = f"""WITH {BARS}, {INDICATORS}, touched AS (
    SELECT DISTINCT symbol, bar_date AS touched_date FROM daily_bars
    WHERE load_ts::DATE = (SELECT max(load_ts)::DATE FROM daily_bars))
SELECT DISTINCT {METRIC_COLUMNS} FROM touched JOIN indicators USING (symbol) WHERE bar_date >= touched_date
QUALIFY row_number() OVER (PARTITION BY symbol, touched_date ORDER BY bar_date) <= 30"""

MONTHLY_OVERVIEW = f"""WITH {LOADED_BARS}, bars AS (FROM loaded WHERE close_price IS NOT NULL), {INDICATORS}
SELECT symbol, date_trunc('month', bar_date)::DATE AS month_start, count(*)::INT AS trading_days,
    sum(volume) AS total_volume, arg_max(close_price, bar_date) AS close_price,
    arg_max(moving_avg_30d, bar_date) AS moving_avg_30d, arg_max(rsi_14, bar_date) AS rsi_14
FROM indicators GROUP BY ALL"""
