"""Test that loads into an existing warehouse process only new data and that downstream jobs reflect it."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, assert_same_rows
from tests.inputs import day, make_timestamp, make_raw_bar, make_stored_bar
from tickframe import tables
from tickframe.catalog import MODELS, Catalog
from tickframe.operators import watchlists
from tickframe.plans import (
    bar_history,
    dashboards,
    price_load,
    price_load_sql,
    price_models,
    sessions,
    table_steps,
)
from tickframe.sinks.reports import read_latest_report
from tickframe.sources.inputs import read_input

FOUR_MONTHS = [
    make_stored_bar("A", day_no, 10 + day_no % 7) for day_no in range(1, 120)
]


def closes(warehouse):
    return dict(warehouse.read("bars").select("bar_date", "close_price").collect())


def test_incremental_load_rewrites_only_affected_months_and_is_noop_without_new_data(
    spark, inputs, warehouse
):
    input_dir = inputs.land(
        daily_bars=FOUR_MONTHS,
        bar_versions=[],
        raw_bars=[make_raw_bar(1, "A", 40, 5.0, fetched=403)],
    )
    price_models.job_price_indicators(
        spark, input_dir, warehouse.root, at=make_timestamp(420)
    )

    late_stale_bar = make_raw_bar(200, "A", 40, 6.0, fetched=402)
    corrected_bar = make_raw_bar(201, "A", 100, 7.0, fetched=404)
    inputs.land(
        raw_bars=[
            make_raw_bar(1, "A", 40, 5.0, fetched=403),
            late_stale_bar,
            corrected_bar,
        ]
    )
    price_models.job_price_indicators(
        spark, input_dir, warehouse.root, at=make_timestamp(421)
    )
    assert read_latest_report(warehouse, "price_load") == {
        "staged_rows": 1,
        "rewritten_months": ["2024-04-01"],
    }
    assert (closes(warehouse)[day(40)], closes(warehouse)[day(100)]) == (5, 7)
    assert_matches_sql(
        warehouse.read("bars").drop("record_id"),
        input_dir,
        price_load_sql.LOADED_PRICES,
    )

    folders_before = [
        warehouse.open(spec).folders for spec in (tables.BARS, tables.BAR_HISTORY)
    ]
    price_models.job_price_indicators(
        spark, input_dir, warehouse.root, at=make_timestamp(422)
    )
    assert read_latest_report(warehouse, "price_load") == {
        "staged_rows": 0,
        "rewritten_months": [],
    }
    table_steps.create_table_defaults(spark, input_dir, warehouse.root)
    with pytest.raises(ValueError, match="needs a later time"):
        bar_history.bar_snapshot(
            spark, input_dir, warehouse.root, at=make_timestamp(420)
        )
    assert [
        warehouse.open(spec).folders for spec in (tables.BARS, tables.BAR_HISTORY)
    ] == folders_before

    is_corrected_date = col("bar_date") == day(100)
    chart_df = (
        dashboards.chart_series(spark, input_dir, warehouse.root)
        .where(is_corrected_date)
        .where("metric = 'close'")
    )
    as_of_dfs = [
        bar_history.bars_as_of(
            spark, input_dir, warehouse.root, make_timestamp(n)
        ).where(is_corrected_date)
        for n in (420, 421)
    ]
    assert chart_df.first().metric_value == 7 and [
        df.first().close_price for df in as_of_dfs
    ] == [12, 7]


def test_incremental_metrics_refresh_includes_late_arriving_bars(
    spark, inputs, warehouse
):
    halted_bars = [make_stored_bar("HALTED", day_no, day_no) for day_no in range(1, 41)]
    input_dir = inputs.land(daily_bars=FOUR_MONTHS + halted_bars, raw_bars=[])
    price_models.metrics_incremental_refresh(spark, input_dir, warehouse.root)

    inputs.land(
        raw_bars=[
            make_raw_bar(1, "HALTED", 300, 9.0, fetched=405),
            make_raw_bar(2, "A", 80, 1.0, fetched=390),
        ]
    )
    price_load.job_price_load(spark, input_dir, warehouse.root)

    assert (
        price_models.metrics_incremental_refresh(
            spark, input_dir, warehouse.root
        ).count()
        == 1 + 30
    )
    assert_same_rows(
        warehouse.read("stored_metrics"),
        price_models.price_metrics(spark, input_dir, warehouse.root),
    )


def test_all_chart_datasets_reflect_subsequent_load(spark, inputs, warehouse):
    input_dir = inputs.land(
        daily_bars=[make_stored_bar("A", 30, 10)],
        raw_bars=[make_raw_bar(1, "A", 31, 14.0), make_raw_bar(2, "A", 32, 13.0)],
    )
    assert sorted(
        price_models.job_price_dashboard(spark, input_dir, warehouse.root).collect()
    ) == [
        ("A", day(1), 2, 200, 14, 12, 100.0),
        ("A", day(32), 1, 100, 13, Decimal("12.33"), 80.0),
    ]
    inputs.land(raw_bars=[make_raw_bar(3, "NEW", 33, 1.0)])
    price_load.job_price_load(spark, input_dir, warehouse.root)
    for name in MODELS:
        assert (
            Catalog(spark, input_dir, warehouse.root)
            .sql(f"SELECT * FROM {name} WHERE symbol = 'NEW'")
            .count()
            == 1
        )


def test_watchlist_load_is_idempotent_and_ignores_unrequested_and_stale_bars(
    spark, inputs, warehouse
):
    def make_bar_for_run(run_id, *args, **kwargs):
        return make_raw_bar(*args, run_id=run_id, **kwargs)

    input_dir = inputs.land(
        daily_bars=[make_stored_bar("A", 9, 1, loaded=500)],
        extract_runs=[
            (1, make_timestamp(10), " A ,B", 2),
            (2, make_timestamp(10), "A", None),
            (3, make_timestamp(10), None, 5),
        ],
        raw_bars=[
            *(
                make_bar_for_run(1, day_no, "A", day_no, 2.0, fetched=12)
                for day_no in (8, 9, 10, 10)
            ),
            make_bar_for_run(1, 11, "UNASKED", 10, 2.0),
            make_bar_for_run(2, 12, "A", 10, 3.0, fetched=11),
            make_bar_for_run(2, 13, "A", 8, 3.0, fetched=11),
        ],
    )
    expected_ledger = [(1, 4, 2, 1, 1, 0), (2, 2, 2, 1, 0, 1), (3, 0, 0, 0, 0, 0)]
    assert (
        sorted(price_load.job_watchlist_load(spark, input_dir).collect())
        == expected_ledger
    )
    assert (
        price_load.job_watchlist_load(
            spark, input_dir, warehouse.root, run_id=1
        ).collect()
        == expected_ledger[:1]
    )
    for _ in range(2):
        assert (
            sorted(
                price_load.job_watchlist_load(
                    spark, input_dir, warehouse.root
                ).collect()
            )
            == expected_ledger
        )

    inputs.land(
        extract_runs=[(4, make_timestamp(10), "A", 5)],
        raw_bars=[make_bar_for_run(4, 14, "A", 10, 1e15)],
    )
    with pytest.raises(PySparkException, match="does not fit"):
        price_load.job_watchlist_load(spark, input_dir, warehouse.root)
    assert (
        closes(warehouse) == {day(8): 3, day(9): 2, day(10): 2}
        and warehouse.read("run_ledger").count() == 3
    )


def test_merge_actions_are_independent_of_slice_size(spark, sample_dir, warehouse):
    staged_df = watchlists.stage_bars_by_run(
        *(read_input(spark, sample_dir, name) for name in ("extract_runs", "raw_bars"))
    )
    stored_df = price_load.open_price_table(warehouse, sample_dir).rows()
    assert_same_rows(
        watchlists.classify_merge_actions(staged_df, stored_df, ids_per_slice=500),
        watchlists.classify_merge_actions(staged_df, stored_df),
    )


def test_session_reports_include_new_deliveries(spark, inputs, warehouse):
    lines_by_kind = {
        "channels": ["1,again,mail", '2,new,say "hi" now'],
        "times": [
            f"{session_id},2024-01-09 08:00:00" for session_id in ("again", "new")
        ],
    }
    input_dir = inputs.land(
        session_channels=[(1, "old", "mail")],
        session_times=[("old", make_timestamp(2))],
        session_lines=[
            *(
                (1, kind, line_no, line)
                for kind in lines_by_kind
                for line_no, line in enumerate(lines_by_kind[kind], 2)
            ),
            (2, "times", 2, "bad,line,here"),
        ],
    )
    for _ in range(2):
        assert sorted(
            sessions.job_session_reports(spark, input_dir, warehouse.root).collect()
        ) == [
            (day(1), "mail", 1, 1, 1),
            (day(8), "mail", 1, 1, 0),
            (day(8), 'say "hi" now', 1, 1, 1),
        ]
    assert read_latest_report(warehouse, "session_load") == {
        "accepted": 0,
        "rejected": 1,
    }
    assert sessions.job_session_summary(spark, input_dir, warehouse.root).count() == 3
    assert max(
        sessions.weekly_active_users(spark, input_dir, warehouse.root).collect()
    ) == (day(8), 2, 2, 1, 1)

    users_sql = "SELECT {} user_id FROM session_summary"
    assert table_steps.audited_swap(
        spark, input_dir, warehouse.root, "users", users_sql.format(""), "user_id"
    ).isEmpty()
    assert (
        table_steps.audited_swap(
            spark,
            input_dir,
            warehouse.root,
            "users",
            users_sql.format("DISTINCT"),
            "user_id",
        ).count()
        == 2
    )
