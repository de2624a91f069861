"""Test that approximate reports match the exact results within their error bounds."""

import math

import numpy as np
from pytest import approx

from tests.compare import run_sql
from tests.inputs import make_stored_bar
from tickframe.plans import dashboards, price_load, sessions, sessions_sql
from tickframe.plans.shared_sql import INDICATORS, POSITIVE_CLOSE_BARS

RETURNS_SQL = f"WITH {POSITIVE_CLOSE_BARS}, {INDICATORS} SELECT symbol, bar_date, pct_change FROM changes WHERE bar_no > 1"


def index_by_first_column(table):
    return {key: values for key, *values in (row.values() for row in table.to_pylist())}


def assert_counts_close(estimates, exact):
    estimates = index_by_first_column(estimates.toArrow())
    exact = index_by_first_column(exact)
    assert estimates.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimates[key] == [
            row_count,
            *(approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]


def test_feed_profile(spark, either_dir):
    exact_sql = """SELECT fetched_at::DATE AS day, count(*), count(DISTINCT symbol),
        count(DISTINCT (symbol, left(bar_time, 10))) FILTER (bar_time IS NOT NULL)
        FROM raw_bars GROUP BY ROLLUP (day)"""
    assert_counts_close(
        price_load.approx_feed_profile(spark, either_dir),
        run_sql(either_dir, exact_sql),
    )


def test_rolling_active_users(spark, either_dir):
    exact_sql = f"""WITH visits AS (SELECT user_id, ts::DATE AS visit FROM ({sessions_sql.DEDUPLICATED_SUMMARY}))
        SELECT day, count(*) FILTER (visit = day), count(DISTINCT user_id) FILTER (visit = day),
            count(DISTINCT user_id) FILTER (visit > day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits ON visit BETWEEN day - 29 AND day GROUP BY day"""
    assert_counts_close(
        sessions.approx_rolling_active_users(spark, either_dir),
        run_sql(either_dir, exact_sql),
    )


def test_return_quantiles(spark, either_dir):
    monthly_returns_sql = f"SELECT date_trunc('month', bar_date)::DATE, list(pct_change ORDER BY pct_change) FROM ({RETURNS_SQL})"
    exact = index_by_first_column(
        run_sql(either_dir, f"{monthly_returns_sql} GROUP BY ALL")
    )
    estimates = index_by_first_column(
        dashboards.approx_return_quantiles(spark, either_dir).toArrow()
    )
    assert estimates.keys() == exact.keys()
    for month, (count, *quantiles) in estimates.items():
        (returns,) = exact[month]
        assert count == len(returns)
        for probability, value in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert (
                returns[max(min_rank, 1) - 1] - 1e-12
                <= value
                <= returns[min(max_rank, count - 1)] + 1e-12
            )


def assert_finds_all_correlated_pairs(spark, input_dir):
    returns = (
        run_sql(input_dir, RETURNS_SQL)
        .to_pandas()
        .pivot(index="symbol", columns="bar_date", values="pct_change")
    )
    returns = (
        returns[(returns.count(axis=1) >= 60) & returns.any(axis=1)]
        .fillna(0)
        .sort_index()
    )
    unit_vectors = returns.to_numpy() / np.linalg.norm(returns, axis=1, keepdims=True)
    similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected_pairs = {
        (returns.index[a], returns.index[b]): similarities[a, b]
        for a, b in np.argwhere(similarities >= 0.9)
    }
    actual_pairs = dashboards.correlated_symbol_pairs(spark, input_dir).collect()
    assert len(actual_pairs) == len(expected_pairs)
    assert {row[:2]: row.similarity for row in actual_pairs} == approx(expected_pairs)
    return expected_pairs


def test_correlated_pairs(spark, either_dir):
    assert_finds_all_correlated_pairs(spark, either_dir)


def test_correlated_pairs_near_threshold_with_missing_days(spark, inputs):
    rng = np.random.default_rng(3)
    bars = []
    for group in range(40):
        shared_returns = rng.normal(0, 0.02, 100)
        for member in range(3):
            closes = 100 * np.cumprod(1 + shared_returns + rng.normal(0, 0.006, 100))
            bars += [
                make_stored_bar(f"F{group}-{member}", n, round(closes[n], 4))
                for n in range(member, 100)
            ]
    expected_pairs = assert_finds_all_correlated_pairs(
        spark, inputs.land(daily_bars=bars)
    )
    assert 20 < len(expected_pairs) < 110
