"""DuckDB reference queries for ``dashboards``."""

from tickframe.plans.shared_sql import (
    BARS,
    INDICATORS,
    METRIC_COLUMNS,
    POSITIVE_CLOSE_BARS,
    last_rows,
)

GAIN_LOSS_AVERAGES = f"""WITH {BARS}, {INDICATORS}
SELECT symbol, bar_date, price_change, gain, loss,
    avg(gain) OVER {last_rows(14)} AS avg_gain_14, avg(loss) OVER {last_rows(14)} AS avg_loss_14
FROM changes"""

MONTHLY_VOLUME = f"""WITH {BARS}
SELECT symbol, date_trunc('month', bar_date)::DATE AS month_start, count(*)::INT AS trading_days,
    sum(volume) AS total_volume
FROM bars GROUP BY ALL"""

CHART_SERIES = f"""WITH {BARS}, {INDICATORS}, wide AS (
    SELECT symbol, bar_date, close_price::DOUBLE AS "close", pct_change,
        moving_avg_7d::DOUBLE AS moving_avg_7d, moving_avg_30d::DOUBLE AS moving_avg_30d
    FROM indicators)
FROM wide UNPIVOT (metric_value FOR metric IN ("close", pct_change, moving_avg_7d, moving_avg_30d))"""

RSI_BANDS = (
    f"WITH {BARS}, {INDICATORS} SELECT symbol, bar_date, rsi_14, band FROM indicators"
)

WEEKLY_BARS = f"""WITH {BARS}, weeks AS (
    SELECT symbol, date_trunc('week', bar_date)::DATE AS week_start,
        arg_min(open_price, bar_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, bar_date) AS close_price, sum(volume) AS volume, count(*)::INT AS trading_days
    FROM bars GROUP BY ALL)
SELECT *, close_price::DOUBLE
    / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY week_start), 0)::DOUBLE - 1 AS pct_change
FROM weeks"""

LATEST_INDICATORS = f"""WITH {BARS}, {INDICATORS}
SELECT {METRIC_COLUMNS}, bar_no::INT AS bar_count, (max(bar_date) OVER () - bar_date)::INT AS days_behind
FROM indicators QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)"""

SMOOTHED_RSI = f"""WITH RECURSIVE {BARS}, {INDICATORS}, smoothed AS (
    SELECT symbol, bar_date, bar_no, gains::DOUBLE / 14 AS avg_gain, losses::DOUBLE / 14 AS avg_loss
    FROM indicators WHERE bar_no = 15
    UNION ALL
    SELECT c.symbol, c.bar_date, c.bar_no, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed JOIN changes AS c ON c.symbol = smoothed.symbol AND c.bar_no = smoothed.bar_no + 1)
SELECT symbol, bar_date, avg_gain, avg_loss,
    if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS smoothed_rsi
FROM smoothed"""

RSI_EPISODES = f"""WITH {BARS}, {INDICATORS}, runs AS (
    SELECT symbol, min(bar_date) AS start_date, max(bar_date) AS end_date, band, count(*)::INT AS bar_count,
        if(band = 'oversold', min(rsi_14), max(rsi_14)) AS extreme_rsi,
        max(bar_no) + 5 AS bar_no, arg_max(close_price, bar_date) AS last_close
    FROM (SELECT *, bar_no - row_number() OVER (PARTITION BY symbol, band ORDER BY bar_date) AS run
        FROM indicators WHERE band <> 'neutral')
    GROUP BY symbol, band, run)
SELECT symbol, start_date, end_date, band, bar_count, extreme_rsi,
    close_price::DOUBLE / nullif(last_close, 0)::DOUBLE - 1 AS return_after
FROM runs LEFT JOIN changes USING (symbol, bar_no)"""

CROSSOVERS = f"""WITH {BARS}, {INDICATORS}
SELECT symbol, bar_date, if(moving_avg_7d > moving_avg_30d, 'above', 'below') AS direction,
    close_price, moving_avg_7d, moving_avg_30d
FROM indicators WHERE moving_avg_7d <> moving_avg_30d
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY bar_date)"""

CROSSOVER_BACKTEST = f"""WITH {POSITIVE_CLOSE_BARS}, {INDICATORS},
holding AS (
    SELECT *, lag(moving_avg_7d > moving_avg_30d) OVER (PARTITION BY symbol ORDER BY bar_date) IS TRUE AS held
    FROM indicators),
entering AS (
    SELECT *, held AND NOT lag(held) OVER (PARTITION BY symbol ORDER BY bar_date) AS entered FROM holding)
SELECT symbol, count(*) FILTER (held)::INT AS bars_held, count(*) FILTER (entered)::INT AS entries,
    coalesce(product(close_price::DOUBLE / previous::DOUBLE) FILTER (held), 1) AS strategy_growth,
    arg_max(close_price, bar_date)::DOUBLE / arg_min(close_price, bar_date)::DOUBLE AS hold_growth
FROM entering GROUP BY symbol"""

RISK_SUMMARY = f"""WITH {POSITIVE_CLOSE_BARS}, {INDICATORS}
SELECT symbol, count(pct_change)::INT AS return_count, avg(pct_change) AS mean_return,
    min(pct_change) AS worst_return, stddev_samp(pct_change) AS volatility,
    max(1 - close_price::DOUBLE / peak::DOUBLE) AS max_drawdown
FROM (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY bar_date) AS peak FROM changes)
GROUP BY symbol"""

INTERVAL_BREACHES = f"""WITH {BARS}, {INDICATORS}
SELECT symbol, bar_date, close_price, previous + avg(price_change) OVER past AS expected,
    (price_change - avg(price_change) OVER past) / stddev_samp(price_change) OVER past AS z_score
FROM changes WINDOW past AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(price_change) OVER past = 30 AND min(price_change) OVER past < max(price_change) OVER past
    AND abs(z_score) > 1.959964"""

TOP_MOVERS = f"""WITH {POSITIVE_CLOSE_BARS}, {INDICATORS}
SELECT bar_date, if(price_change > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY bar_date, side ORDER BY abs(round(pct_change, 9)) DESC, symbol))::INT
        AS mover_rank,
    symbol, close_price, pct_change
FROM changes WHERE price_change <> 0 QUALIFY mover_rank <= 5"""

MARKET_BREADTH = f"""WITH {BARS}, {INDICATORS}
SELECT bar_date, count(*) AS symbols, count(*) FILTER (close_price > previous) AS advancers,
    count(*) FILTER (close_price < previous) AS decliners,
    count(*) FILTER (close_price > moving_avg_30d) AS above_avg,
    count(*) FILTER (band = 'oversold') AS oversold, count(*) FILTER (band = 'overbought') AS overbought
FROM indicators GROUP BY bar_date"""
