"""Job run reports, such as row counts. Reports are logged, and persisted to the warehouse regardless of log level."""

import json
import logging

from tickframe.functions.dates import utc_now
from tickframe.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_report(warehouse: Warehouse, job: str, **metrics: object) -> None:
    """Log run metrics and write them to ``_reports/<job>/<time>.json``."""
    report_json = json.dumps(metrics, default=str)
    log.info("%s: %s", job, report_json)
    warehouse.files.create_text(
        _report_dir(warehouse, job), f"{utc_now():%Y%m%d-%H%M%S-%f}.json", report_json
    )


def read_latest_report(warehouse: Warehouse, job: str) -> dict:
    """Return the report from the job's latest run."""
    report_dir = _report_dir(warehouse, job)
    return json.loads(
        warehouse.files.read_text(
            f"{report_dir}/{max(warehouse.files.names(report_dir))}"
        )
    )


def _report_dir(warehouse: Warehouse, job: str) -> str:
    return f"{warehouse.root}/_reports/{job}"
