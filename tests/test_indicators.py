import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.inputs import day
from tickframe.operators import indicators
from tickframe.session import create_small_df


def make_price_series(spark, closes):
    rows = [("AAA", day(i), Decimal(str(close))) for i, close in enumerate(closes)]
    return create_small_df(
        spark, rows, "symbol string, bar_date date, close_price decimal(18,6)"
    )


def collect_metrics(spark, closes):
    return sorted(indicators.metrics(make_price_series(spark, closes)).collect())


def test_metrics_match_known_values(spark):
    rows = collect_metrics(spark, [10, 11, 10.5, 10.5, 12])
    assert [str(row.moving_avg_7d) for row in rows] == [
        "10.00",
        "10.50",
        "10.50",
        "10.50",
        "10.80",
    ]
    assert [row.pct_change for row in rows] == approx([None, 0.1, -1 / 22, 0, 1 / 7])
    assert [row.rsi_14 for row in rows] == approx([100, 100, 200 / 3, 200 / 3, 250 / 3])


def test_window_frame_boundaries(spark):
    last_row = collect_metrics(spark, range(1, 32))[-1]
    assert (last_row.moving_avg_7d, last_row.moving_avg_30d) == (28, 16.5)
    rows = collect_metrics(spark, [20, *range(19, 34)])
    assert (rows[14].rsi_14, rows[15].rsi_14) == approx((1300 / 14, 100))


def test_window_sizes_are_configurable(spark):
    last_row = max(
        indicators.with_indicators(
            make_price_series(spark, [9, 1, 4, 3]), average_rows=(2,), rsi_rows=2
        ).collect()
    )
    assert (last_row.moving_avg_2d, last_row.rsi_2, last_row.avg_gain_2) == (
        3.5,
        75,
        1.5,
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    closes=st.lists(st.decimals(-(10**11), 10**11, places=6), min_size=1, max_size=40)
)
def test_metrics_match_reference_formulas(spark, closes):
    changes = [Decimal(0)] + [curr - prev for prev, curr in pairwise(closes)]
    for end, row in enumerate(collect_metrics(spark, closes), start=1):
        for average, window in (
            (row.moving_avg_7d, closes[:end][-7:]),
            (row.moving_avg_30d, closes[:end][-30:]),
        ):
            assert average == (sum(window) / len(window)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        rsi_window = changes[:end][-14:]
        gains = sum(max(change, 0) for change in rsi_window)
        total = sum(map(abs, rsi_window))
        assert row.rsi_14 == approx(float(100 * gains / total) if total else 100)


def test_wilder_rsi_matches_recursive_formula_on_long_series(spark):
    rng = random.Random(1)
    random_closes = [rng.randint(1, 10**6) for _ in range(11_000)]
    closes = random_closes[:6_000] + [5] * 7_500 + random_closes[6_000:]
    gains = [max(curr - prev, 0) for prev, curr in pairwise(closes)]
    expected = [sum(gains[:14]) / 14]
    for gain in gains[14:]:
        expected.append((13 * expected[-1] + gain) / 14)
    rows = sorted(
        indicators.compute_wilder_rsi(make_price_series(spark, closes)).collect()
    )
    assert [row.avg_gain for row in rows] == approx(expected, rel=1e-10, abs=0)
