"""Report tests on small inputs with hand-calculated expected results. Day 1 is a Monday."""

import json
from datetime import date
from decimal import Decimal
from math import sqrt

import pytest
from pytest import approx

from tests.inputs import (
    day,
    frame,
    make_timestamp,
    make_raw_bar,
    make_stored_bar,
    version,
)
from tickframe.plans import (
    bar_history,
    dashboards,
    forecasts,
    price_load,
    quality,
    sessions,
)


@pytest.fixture
def rows_of(spark, inputs):
    def run_job(job, **tables):
        return sorted(
            map(tuple, job(spark, inputs.land(**tables)).collect()),
            key=lambda row: list(map(str, row)),
        )

    return run_job


def make_price_series(symbol, closes):
    return [
        make_stored_bar(symbol, day_no, close) for day_no, close in enumerate(closes, 1)
    ]


def make_session_tables(*session_rows):
    return {
        "session_channels": [
            (user_id, f"s{n}", channel)
            for n, (user_id, channel, _) in enumerate(session_rows)
        ],
        "session_times": [
            (f"s{n}", make_timestamp(day_no))
            for n, (*_, day_no) in enumerate(session_rows)
        ],
    }


def test_weekly_bars(rows_of):
    bars = [
        make_stored_bar("A", 1, 10, open_price=None),
        make_stored_bar("A", 3, 14),
        make_stored_bar("A", 7, 8),
        make_stored_bar("A", 15, 12),
    ]
    assert rows_of(dashboards.weekly_bars, daily_bars=bars) == [
        ("A", day(1), 14, 14, 8, 8, 300, 3, None),
        ("A", day(15), 12, 12, 12, 12, 100, 1, 0.5),
    ]


def test_rsi_episodes(rows_of):
    # The RSI is 100, 100, 20, 10, then 50 for the remaining bars.
    assert rows_of(
        dashboards.rsi_episodes,
        daily_bars=make_price_series("A", [19, 20, 16, 11, 19, 19, 19]),
    ) == [
        ("A", day(1), day(2), "overbought", 2, 100, approx(19 / 20 - 1)),
        ("A", day(3), day(4), "oversold", 2, 10, None),
    ]


# The moving averages are equal for seven bars. The short one then moves above, below and back above the long one.
ZIGZAG_BARS = make_price_series("A", [10] * 7 + [17, 1, 30, 15])


def test_moving_average_crossovers(rows_of):
    assert rows_of(dashboards.moving_average_crossovers, daily_bars=ZIGZAG_BARS) == [
        ("A", day(9), "below", 1, Decimal("9.71"), Decimal("9.78")),
        ("A", day(10), "above", 30, Decimal("12.57"), Decimal("11.80")),
    ]


def test_moving_average_backtest(rows_of):
    assert rows_of(dashboards.moving_average_backtest, daily_bars=ZIGZAG_BARS) == [
        ("A", 2, 2, approx(1 / 17 * 15 / 30), 1.5)
    ]


def test_price_interval_breaches(rows_of):
    # Thirty alternating +1/-1 changes have mean 0 and sample variance 30 / 29.
    closes = [10, 11] * 15 + [10]
    bars = (
        make_price_series("JUMP", [*closes, 12])
        + make_price_series("CALM", [*closes, 11.9])
        + make_price_series("FLAT", [10] * 31 + [99])
    )
    assert rows_of(dashboards.price_interval_breaches, daily_bars=bars) == [
        ("JUMP", day(32), 12, approx(10), approx(2 / sqrt(30 / 29)))
    ]


def test_return_risk_summary(rows_of):
    assert rows_of(
        dashboards.return_risk_summary,
        daily_bars=make_price_series("A", [10, 20, 0, 5]) + make_price_series("B", [3]),
    ) == [
        ("A", 2, 0.125, -0.75, approx(1.75 / sqrt(2)), 0.75),
        ("B", 0, None, None, None, 0),
    ]


def test_daily_top_movers(rows_of):
    closes = {"A": 11, "B": 11, "C": 12, "D": 13, "E": 14, "F": 15, "G": 10, "H": 5}
    actual = rows_of(
        dashboards.daily_top_movers,
        daily_bars=[
            bar
            for symbol in closes
            for bar in make_price_series(symbol, [10, closes[symbol]])
        ],
    )
    ranked = [
        *(("gainer", rank, symbol) for rank, symbol in enumerate("FEDCA", 1)),
        ("loser", 1, "H"),
    ]
    assert actual == [
        (day(2), *mover, closes[mover[2]], approx(closes[mover[2]] / 10 - 1))
        for mover in ranked
    ]


def test_market_breadth(rows_of):
    bars = (
        make_price_series("UP", [10, 12])
        + make_price_series("DOWN", [10, 8])
        + make_price_series("FLAT", [10, 10])
    )
    assert rows_of(dashboards.market_breadth, daily_bars=bars) == [
        (day(1), 3, 0, 0, 0, 0, 3),
        (day(2), 3, 1, 1, 1, 1, 2),
    ]


def test_missing_trading_days(rows_of):
    bars = make_price_series("FULL", [1, None, 1, 1, 1, 1]) + make_price_series(
        "HOLE", [1, None, None, None, 1]
    )
    assert rows_of(quality.missing_trading_days, daily_bars=bars) == [
        ("HOLE", day(1), day(5), day(3), 2)
    ]


CORRECTED_VERSIONS = [
    version("A", 30, 10, make_timestamp(31), make_timestamp(40)),
    version("A", 30, 16, make_timestamp(40)),
    version("A", 45, 20, make_timestamp(46)),
]


def test_point_in_time_closes(rows_of):
    assert rows_of(
        bar_history.point_in_time_closes, bar_versions=CORRECTED_VERSIONS
    ) == [
        (date(2024, 2, 1), "A", day(30), 10, 16),
        (date(2024, 3, 1), "A", day(45), 20, 20),
    ]


def test_restatement_impact(rows_of):
    assert rows_of(bar_history.restatement_impact, bar_versions=CORRECTED_VERSIONS) == [
        ("A", day(30), 10, 16, 10, 16, 1),
        ("A", day(45), 20, 20, 15, 18, 1),
    ]


def test_merge_actions(rows_of):
    stored_bars = [
        make_stored_bar("A", day_no, 1, high_price=Decimal(2), adj_close=Decimal(1))
        for day_no in (1, 2, 9)
    ]
    raw_bars = [
        make_raw_bar(1, "A", 1, 1.0000004),
        make_raw_bar(2, "A", 2, 1.5, adj_close=None),
        make_raw_bar(3, "A", 3, 1.0),
        make_raw_bar(4, "A", 3, 2.0, 400),
    ]
    assert rows_of(
        price_load.merge_actions, daily_bars=stored_bars, raw_bars=raw_bars
    ) == [
        ("A", day(1), 1, "update", ""),
        ("A", day(2), 2, "update", "close_price,adj_close"),
        ("A", day(3), 3, "insert", None),
    ]


def test_price_source_reconciliation(rows_of):
    payload = json.dumps(
        {
            "Time Series (Daily)": {
                str(day(2)): {"4. close": "9.5"},
                str(day(4)): {"4. close": "1"},
            }
        }
    )
    assert rows_of(
        quality.price_source_reconciliation,
        daily_bars=make_price_series("A", [10, 10, 10]),
        price_frames=[
            frame(1, "A", [(1, 99.0)]),
            frame(2, "A", [(1, 10.004), (2, 10.25), (3, 10.005)]),
        ],
        quote_payloads=[(1, "A", make_timestamp(9), payload)],
    ) == [
        ("A", day(2), 10, 10.25, 9.5, 0.75),
        ("A", day(3), 10, Decimal("10.005"), None, Decimal("0.005")),
    ]


def test_forecast_rolling_backtest(rows_of):
    # Forecasting from day 30, the drift is 1 and the errors are 30 and 0. From day 31 it is 2 and the error is 31.
    points = [
        *((day_no, float(day_no)) for day_no in range(1, 31)),
        (31, 61.0),
        (32, 32.0),
    ]
    assert rows_of(
        forecasts.forecast_rolling_backtest, price_frames=[frame(1, "A", points)]
    ) == [
        ("A", 1, 2, approx(30.5), approx(sqrt((30**2 + 31**2) / 2)), approx(30)),
        ("A", 2, 1, approx(0), approx(0), approx(2)),
    ]


def test_weekly_active_users(rows_of):
    tables = make_session_tables(
        (1, "a", 1), (1, "a", 7), (2, "a", 7), (1, "a", 8), (3, "a", 14), (2, "a", 15)
    )
    assert rows_of(sessions.weekly_active_users, **tables) == [
        (day(1), 3, 2, 2, 0),
        (day(8), 2, 2, 1, 1),
        (day(15), 1, 1, 0, 0),
    ]


def test_cohort_retention(rows_of):
    tables = make_session_tables(
        (1, "ad", 1), (2, "ad", 31), (1, "mail", 61), (3, None, 32)
    )
    assert rows_of(sessions.cohort_retention, **tables) == [
        (day(1), "ad", 0, 2, 2, 1),
        (day(1), "ad", 2, 2, 1, 0.5),
        (day(32), None, 0, 1, 1, 1),
    ]


def test_session_key_audit(rows_of):
    channels = [(1, session_id, "ad") for session_id in ("a", "a", None, None, "b")]
    times = [
        (session_id, make_timestamp(1)) for session_id in ("a", "a", "a", "b", None)
    ]
    assert rows_of(
        sessions.session_key_audit, session_channels=channels, session_times=times
    ) == [
        ("joined", 7, "a", 6, 1, False),
        ("session_channels", 5, None, 2, 2, False),
        ("session_times", 5, "a", 3, 1, False),
    ]
