"""Entry point for the daily run. Scheduling is left to cron or another external scheduler."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import forecasts, price_models, quotes, search, sessions
from tickframe.session import run_concurrently, create_small_df
from tickframe.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, str, str], DataFrame]

# Each pipeline's jobs are listed in dependency order. Pipelines share no tables and run concurrently.
DAILY_PIPELINES: Mapping[str, Mapping[str, Job]] = {
    "prices": {"price_indicators": price_models.job_price_indicators},
    "forecast": {"forecast": forecasts.job_forecast},
    "quotes": {"recent_quotes": quotes.job_recent_quotes},
    "sessions": {
        "session_load": sessions.job_session_load,
        "session_summary": sessions.session_summary_repair,
    },
    "search": {"semantic_search": search.job_semantic_search},
}


def job_scheduled_run(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
    retries: int = 2,
    retry_seconds: float = 30,
    flows: Mapping[str, Mapping[str, Job]] = DAILY_PIPELINES,
) -> DataFrame:
    """Run the daily price, forecast, quote, session and search jobs, and return a status row for each.

    Each completed job writes a success marker, so rerunning the same ``day`` skips it. A job that exhausts
    its retries stops its own pipeline; the other pipelines finish before the error is raised.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    marker_dir = f"{warehouse.root}/_runs/{day or datetime.now(UTC).date()}"

    def run_with_retries(name: str, job: Job, attempt: int = 1) -> dict:
        try:
            return {
                "attempts": attempt,
                "result_rows": job(spark, input_dir, warehouse.root).count(),
            }
        except Exception:
            log.exception("Attempt %d of %s failed.", attempt, name)
            if attempt > retries:
                raise
        time.sleep(retry_seconds)
        return run_with_retries(name, job, attempt + 1)

    def run_pipeline(pipeline: str) -> list[tuple]:
        report = []
        for step_no, (name, job) in enumerate(flows[pipeline].items(), start=1):
            already_completed = warehouse.files.exists(f"{marker_dir}/{name}.json")
            if not already_completed:
                warehouse.files.create_text(
                    marker_dir, f"{name}.json", json.dumps(run_with_retries(name, job))
                )
            result = json.loads(warehouse.files.read_text(f"{marker_dir}/{name}.json"))
            status = "done_earlier" if already_completed else "done"
            report.append(
                (
                    pipeline,
                    step_no,
                    name,
                    status,
                    result["attempts"],
                    result["result_rows"],
                )
            )
        return report

    reports = run_concurrently(
        spark, *(partial(run_pipeline, pipeline) for pipeline in flows)
    )
    ddl = "flow string, step_no int, job_name string, status string, attempts int, result_rows bigint"
    return create_small_df(spark, (row for report in reports for row in report), ddl)
