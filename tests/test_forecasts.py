import numpy as np
import pytest
from pytest import approx

from tests import odd_rows
from tests.compare import assert_same_rows, run_sql
from tests.inputs import day, frame, make_stored_bar
from tickframe.plans import forecasts, forecasts_sql


def test_drift_baseline_matches_worked_example(spark, inputs):
    input_dir = inputs.land(
        price_frames=[frame(1, "A", [(1, 10.0), (2, 12.0), (3, 13.0), (4, 16.0)])]
    )
    rows = sorted(forecasts.forecast_drift_baseline(spark, input_dir).collect())
    assert [row.forecast_date for row in rows] == [
        day(day_no) for day_no in range(5, 12)
    ]
    assert rows[0][3:] == approx((18, 15.7368, 20.2632), abs=1e-4)
    assert rows[6][3:] == approx((30, 20.5325, 39.4675), abs=1e-4)


def test_forecast_job_overwrites_all_output_tables(spark, odd_dir, inputs, warehouse):
    forecasts.job_forecast(spark, odd_dir, warehouse.root)
    input_dir = inputs.land(
        price_frames=[frame(1, "ONLY", [(day_no, 5.0) for day_no in range(40)])]
    )
    result_df = forecasts.job_forecast(spark, input_dir, warehouse.root)
    assert len(warehouse.table_names()) == 5
    for name in warehouse.table_names():
        assert {row.symbol for row in warehouse.read(name).collect()} == {"ONLY"}
    assert {row[3:] for row in result_df.where("actual IS NULL").collect()} == {
        (5, 5, 5)
    }
    assert spark.table("forecast_training").columns == [
        "bar_date",
        "close_price",
        "symbol",
    ]


def test_held_out_accuracy_and_coverage(spark, sample_dir):
    eval_pdf = (
        forecasts.forecast_evaluation(spark, sample_dir)
        .where("actual != 0")
        .toArrow()
        .to_pandas()
    )
    naive_mape = (eval_pdf.naive / eval_pdf.actual - 1).abs().mean()
    assert len(eval_pdf) >= 200
    assert (eval_pdf.forecast / eval_pdf.actual - 1).abs().mean() <= 1.25 * naive_mape
    assert (
        eval_pdf.actual.between(eval_pdf.lower_bound, eval_pdf.upper_bound).mean()
        >= 0.85
    )
    assert (
        (eval_pdf.upper_bound - eval_pdf.lower_bound) / eval_pdf.actual.abs()
    ).mean() <= 15 * naive_mape


def test_held_out_closes_do_not_affect_forecast(spark, inputs):
    training_closes = [(day_no, 50.0 + day_no % 7) for day_no in range(30)]
    frames = [
        frame(
            n,
            f"S{n}",
            training_closes + [(30 + step, 1.0 + 99 * n) for step in range(7)],
        )
        for n in (0, 1)
    ]
    eval_df = forecasts.forecast_evaluation(spark, inputs.land(price_frames=frames))
    assert (eval_df.count(), eval_df.drop("symbol", "actual").distinct().count()) == (
        14,
        7,
    )


def exponential_smoothing(closes, alpha):
    level, sse = closes[0], 0.0
    for close in closes[1:]:
        sse += (close - level) ** 2
        level += alpha * (close - level)
    return sse, level


def test_smoothing_fit_selects_alpha_with_lowest_sse(spark, either_dir):
    closes_sql = f"SELECT symbol, list(close_price ORDER BY bar_date) AS closes FROM ({forecasts_sql.PRICE_HISTORY})"
    ready_symbols_sql = (
        f"SELECT symbol FROM ({forecasts_sql.SERIES_STATUS}) WHERE status = 'ready'"
    )
    expected = run_sql(
        either_dir,
        f"{closes_sql} WHERE isfinite(close_price) AND symbol IN ({ready_symbols_sql}) GROUP BY symbol",
    )
    fits = {
        row.symbol: row
        for row in forecasts.forecast_smoothing_fit(spark, either_dir).collect()
    }
    assert len(fits) == len(expected) > 0
    for series in expected.to_pylist():
        fit, closes = fits[series["symbol"]], series["closes"]
        assert (fit.point_count, fit.sse, fit.forecast) == approx(
            (len(closes), *exponential_smoothing(closes, fit.alpha))
        )
        assert fit.sse == approx(
            min(
                exponential_smoothing(closes, alpha_pct / 100)[0]
                for alpha_pct in range(1, 101)
            )
        )


def test_pooled_model_beats_zero_baseline_and_is_deterministic(spark, sample_dir):
    predictions_df = forecasts.forecast_pooled_model(spark, sample_dir)
    eval_pdf = predictions_df.toArrow().to_pandas()
    assert (
        len(eval_pdf) >= 2000
        and eval_pdf.bar_date.min() >= forecasts.DEFAULT_TRAINING_END
    )
    assert np.corrcoef(eval_pdf.predicted_return, eval_pdf.actual_return)[0, 1] >= 0.05
    assert ((eval_pdf.predicted_return - eval_pdf.actual_return) ** 2).mean() < (
        eval_pdf.actual_return**2
    ).mean()
    assert_same_rows(forecasts.forecast_pooled_model(spark, sample_dir), predictions_df)


def test_pooled_model_has_no_lookahead_bias(spark, inputs):
    def predict_through_day_80(input_dir):
        predictions_df = forecasts.forecast_pooled_model(
            spark, input_dir, train_before=day(60)
        )
        return sorted(
            predictions_df.where(predictions_df.bar_date <= day(80))
            .drop("actual_return")
            .collect()
        )

    before = predict_through_day_80(
        inputs.land(daily_bars=odd_rows.TABLES["daily_bars"])
    )
    after = predict_through_day_80(
        inputs.land(daily_bars=[make_stored_bar("WALK", 80, 999, loaded=500)])
    )
    assert before == after != []


def test_rejects_horizon_below_one(spark, odd_dir):
    with pytest.raises(ValueError, match="horizon"):
        forecasts.forecast_predict(spark, odd_dir, horizon=0)
