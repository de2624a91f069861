from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.inputs import day
from tickframe import cli
from tickframe.plans import forecasts_sql, price_load_sql, quotes_sql
from tickframe.plans.scheduled import job_scheduled_run


def test_scheduled_run_populates_shared_warehouse(spark, odd_dir, warehouse):
    report = job_scheduled_run(spark, odd_dir, warehouse.root, retries=0).collect()
    assert len(report) == 6 and all(
        row.status == "done" and row.result_rows > 0 for row in report
    )
    assert_matches_sql(
        warehouse.read("bars").drop("record_id"), odd_dir, price_load_sql.LOADED_PRICES
    )
    assert_matches_sql(
        warehouse.read("recent_quotes"), odd_dir, quotes_sql.RECENT_QUOTES
    )
    assert_matches_sql(
        warehouse.read("actuals_and_forecasts"),
        odd_dir,
        forecasts_sql.ACTUALS_AND_FORECASTS,
    )
    assert {"a", "copied"} <= {
        row.session_id for row in warehouse.read("session_summary").collect()
    }


def test_scheduled_run_retries_jobs_and_resumes_after_failure(spark, warehouse):
    calls = Counter()

    def make_flaky_job(name, num_failures):
        def job(spark, *_):
            calls[name] += 1
            if calls[name] <= num_failures:
                raise OSError(f"{name} is down")
            return spark.range(1)

        return {name: job}

    flows = {
        "one": make_flaky_job("first", 0)
        | make_flaky_job("second", 3)
        | make_flaky_job("third", 0),
        "two": make_flaky_job("other", 1),
    }

    def run_schedule(run_date):
        return job_scheduled_run(
            spark, "", warehouse.root, run_date, retries=1, retry_seconds=0, flows=flows
        ).collect()

    with pytest.raises(OSError, match="second is down"):
        run_schedule(day(1))
    assert calls == {"first": 1, "second": 2, "other": 2}
    assert [row.status for row in run_schedule(day(1))] == [
        "done_earlier",
        "done",
        "done",
        "done_earlier",
    ]
    assert calls == {"first": 1, "second": 4, "third": 1, "other": 2}
    assert {row.status for row in run_schedule(day(2))} == {"done"}


def test_cli_passes_typed_options(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "bars_as_of",
            "--input-dir",
            odd_dir,
            "--at",
            "2024-01-02T00:00",
            "--output-dir",
            output_dir,
        ]
    )
    assert sorted(row.symbol for row in spark.read.parquet(output_dir).collect()) == [
        "FLAT",
        "GONE",
        "WALK",
    ]
    assert "job_scheduled_run" in cli.build_parser().format_help()


def test_cli_requires_warehouse_dir_for_jobs_that_write_tables(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job_price_load", "--input-dir", "landed"])
    assert "required: --warehouse-dir" in capsys.readouterr().err
