"""Check the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from tickframe.operators import bars, indicators
from tickframe.plans import (
    bar_history,
    dashboards,
    forecasts,
    price_load,
    price_models,
    quality,
    quotes,
    search,
    sessions,
)
from tickframe.sources.inputs import read_input


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_indicators_share_one_shuffle_and_one_sort(spark, odd_dir, plan_of):
    operators = extract_operators(
        plan_of(
            indicators.metrics(bars.staged(read_input(spark, odd_dir, "daily_bars")))
        )
    )
    assert (
        operators.count("Exchange"),
        operators.count("Sort"),
        operators.count("Window"),
    ) == (1, 1, 2)


def test_indicator_scan_uses_column_pruning_and_predicate_pushdown(
    spark, odd_dir, plan_of
):
    plan = plan_of(price_models.price_metrics(spark, odd_dir).where("symbol = 'WALK'"))
    assert "EqualTo(symbol,WALK)" in plan
    assert (
        "struct<symbol:string,bar_date:date,close_price:decimal(18,6),load_ts:timestamp_ntz>"
        in plan
    )


def test_forecasts_prune_nested_schema_and_shuffle_once(spark, odd_dir, plan_of):
    plan = plan_of(forecasts.forecast_fit(spark, odd_dir))
    assert "bars:array<struct<bar_time:string,close_price:double>>" in plan
    assert extract_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize(
    "job", [price_load.clean_bars, quotes.quote_entries, search.catalog_tags]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, odd_dir, plan_of, job
):
    assert not re.search(
        "Exchange|Python|Arrow",
        " ".join(extract_operators(plan_of(job(spark, odd_dir)))),
    )


@pytest.mark.parametrize("job", [dashboards.daily_top_movers, search.filtered_search])
def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, job):
    assert "5, Partial" in plan_of(job(spark, odd_dir))


def test_reject_reason_filter_splits_each_line_once(spark, odd_dir, plan_of):
    assert (
        plan_of(sessions.session_line_rejects(spark, odd_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        price_load.merge_actions,
        sessions.session_line_rejects,
        price_models.price_metrics,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, plan_of, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = plan_of(job(spark, odd_dir), "codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize(
    "job",
    [
        price_load.lookback_extract,
        dashboards.latest_indicators,
        quality.missing_trading_days,
        bar_history.point_in_time_closes,
        sessions.approx_rolling_active_users,
        search.similarity_join,
    ],
)
def test_range_and_similarity_joins_avoid_cross_joins(spark, odd_dir, plan_of, job):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan_of(job(spark, odd_dir)))
    )
