from collections import defaultdict
from datetime import datetime
from statistics import median

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.inputs import InputFolder, day, make_timestamp, make_raw_bar, make_stored_bar
from tickframe.operators import splits
from tickframe.plans import bar_history
from tickframe.plans.shared_sql import BARS, RECORDS

# Fetches per symbol, as (fetch day, bar days covered, cumulative split factor at fetch time).
FETCHES = {
    "FIVE_FOUR": [
        (401, range(2, 8), 1),
        (402, range(5, 9), 5 / 4),
        (403, range(3, 9), 5 / 4),
    ],
    "FOUR_THREE": [(401, range(2, 8), 1), (402, range(5, 9), 4 / 3)],
    "TWICE": [
        (401, range(2, 8), 1),
        (402, range(5, 9), 2),
        (403, range(7, 10), 4),
        (404, range(3, 10), 4),
    ],
}


def price(day_no):
    return 100 + day_no * 0.37


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    bars = [
        (
            symbol,
            day_no,
            round(price(day_no) / split_factor, 2),
            fetch_day,
            1200 * split_factor,
        )
        for symbol in FETCHES
        for fetch_day, bar_days, split_factor in FETCHES[symbol]
        for day_no in bar_days
    ]
    return InputFolder(tmp_path_factory.mktemp("splits")).land(
        raw_bars=[
            make_raw_bar(record_id, *bar, volume=volume)
            for record_id, (*bar, volume) in enumerate(bars)
        ],
        daily_bars=[
            make_stored_bar(symbol, day_no, round(price(day_no), 2))
            for symbol in FETCHES
            for day_no in (1, 2)
        ],
    )


def test_detects_each_split_once_with_correct_ratio(spark, folder):
    assert sorted(
        map(tuple, bar_history.stock_splits(spark, folder).collect()),
        key=lambda row: (row[0], row[2]),
    ) == [
        (
            "FIVE_FOUR",
            pytest.approx(5 / 4, abs=3e-4),
            make_timestamp(402),
            day(3),
            day(7),
            5,
        ),
        (
            "FOUR_THREE",
            pytest.approx(4 / 3, abs=3e-4),
            make_timestamp(402),
            day(5),
            day(7),
            3,
        ),
        ("TWICE", pytest.approx(2, abs=3e-4), make_timestamp(402), day(5), day(7), 3),
        ("TWICE", pytest.approx(2, abs=3e-4), make_timestamp(403), day(5), day(8), 4),
    ]


def test_adjusted_closes_are_continuous_across_splits(spark, folder):
    returns = [
        row.pct_change
        for row in bar_history.split_adjusted_metrics(spark, folder).dropna().collect()
    ]
    assert returns == pytest.approx([0.0036] * 22, abs=5e-4)


def test_adjusted_bars_match_reference_implementation(spark, either_dir):
    query = f"""WITH {RECORDS}, {BARS} FROM (
        SELECT symbol, fetched_at, bar_date, close_price, volume, record_id FROM valid
        UNION ALL SELECT symbol, NULL, bar_date, close_price::VARCHAR::DOUBLE, volume, 0 FROM bars)
        ORDER BY record_id"""
    fetches = defaultdict(dict)
    for row in run_sql(either_dir, query).to_pylist():
        fetches[row["symbol"], row["fetched_at"] or datetime.min][
            row["symbol"], row["bar_date"]
        ] = (row["close_price"], row["volume"])

    expected, factors = {}, defaultdict(lambda: 1.0)
    for (symbol, _), bars in sorted(fetches.items(), reverse=True):
        ratios = [
            close / expected[key][0]
            for key, (close, _) in bars.items()
            if key in expected and min(close, expected[key][0]) > 0
        ]
        if ratios and abs(median(ratios) / factors[symbol] - 1) > 0.1:
            factors[symbol] = median(ratios)
        for key, (close, volume) in bars.items():
            expected.setdefault(
                key,
                (
                    close / factors[symbol],
                    volume and volume * factors[symbol],
                    factors[symbol],
                ),
            )

    actual = bar_history.split_adjusted_bars(spark, either_dir).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[-3:] for row in actual} == expected
    )


def test_factor_chain_input_plan_has_two_shuffles_and_no_join(spark, folder, capsys):
    bar_history.split_adjusted_bars(spark, folder).explain()
    upstream_plan = capsys.readouterr().out.partition("MapInArrow")[2]
    assert (
        upstream_plan.count("Exchange hashpartitioning") == 2
        and "Join" not in upstream_plan
    )


def test_skewed_fetch_is_preaggregated_before_shuffle(
    spark, folder, capsys, monkeypatch
):
    baseline_df = bar_history.split_adjusted_bars(spark, folder)
    monkeypatch.setattr(splits, "ROWS_PER_WINDOW", 5)
    preaggregated_df = bar_history.split_adjusted_bars(spark, folder)
    preaggregated_df.explain()
    assert (
        "partial_max_by"
        in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )
    assert_same_rows(preaggregated_df, baseline_df)


def test_edge_case_rows_do_not_change_factors_or_add_bars(spark, inputs):
    # Synthetic edge cases: exact duplicates, a repeated bar date, null keys and a sentinel timestamp.
    input_dir = inputs.land(
        raw_bars=[
            *[make_raw_bar(1, "A", 2, 5.0, 403)] * 2,
            make_raw_bar(2, "A", 3, 0.0, 403),
            make_raw_bar(3, "A", 2, 99.0, 402),
            *[make_raw_bar(4, "A", 2, 10.0, 402)] * 2,
            make_raw_bar(5, "A", 3, 7.0, 402),
            make_raw_bar(6, "A", 4, -8.0, 402),
            make_raw_bar(7, None, 2, 1.0),
            *(
                make_raw_bar(7 + day_no, "A", day_no, 1.0, fetched_at=None)
                for day_no in (1, 9)
            ),
            make_raw_bar(20, "REPLACED", 1, 1.0),
            make_raw_bar(21, "TIMELESS", 1, 2.0),
            make_raw_bar(22, "TIMELESS", 2, 12.0, fetched_at=datetime.min),
        ],
        daily_bars=[
            *[make_stored_bar("A", 1, 12)] * 2,
            make_stored_bar("A", 4, 3),
            make_stored_bar("A", 5, 3, loaded=399),
            make_stored_bar("A", 5, None),
            make_stored_bar(None, 1, 3),
            *(make_stored_bar(symbol, 1, 3) for symbol in ("REPLACED", "UNFETCHED")),
            *(
                make_stored_bar(symbol, 1, 4, bar_date=None)
                for symbol in ("REPLACED", "UNFETCHED", "UNDATED")
            ),
            *(make_stored_bar("TIMELESS", day_no, 8) for day_no in (1, 3)),
        ],
    )
    actual_df = bar_history.split_adjusted_bars(spark, input_dir).select(
        "symbol", "bar_date", "close_price", "split_factor"
    )
    assert actual_df.orderBy("symbol", "bar_date").collect() == [
        ("A", day(1), 6, 2),
        ("A", day(2), 5, 1),
        ("A", day(3), 0, 1),
        ("A", day(4), -4, 2),
        ("REPLACED", day(1), 1, 1),
        ("TIMELESS", day(1), 2, 1),
        ("TIMELESS", day(2), 3, 4),
        ("TIMELESS", day(3), 2, 4),
        ("UNFETCHED", None, 4, 1),
        ("UNFETCHED", day(1), 3, 1),
    ]


def test_empty_tables_have_no_adjusted_bars(spark, empty_dir):
    assert bar_history.split_adjusted_bars(spark, empty_dir).collect() == []
