"""Load recent daily quotes from the quote service's JSON responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe import tables
from tickframe.operators import checks, quotes
from tickframe.schemas import BAR_KEY
from tickframe.session import materialize, run_concurrently
from tickframe.sinks.reports import write_report
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Warehouse
from tickframe.sources.inputs import read_for_parsing


def quote_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every response entry into a typed row. Malformed values become null instead of raising an error."""
    return quotes.entries(read_for_parsing(spark, input_dir, "quote_payloads"))


def job_recent_quotes(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the quote table with the 90 most recent dates of each symbol's latest valid response, and return it.

    Invalid responses are quarantined in the ``unloadable_quotes`` table with their rejection reason. The
    ``recent_quotes`` report contains the rejected response count, the stored row count and the first five stored rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    responses_df = materialize(
        quotes.validate_responses(read_for_parsing(spark, input_dir, "quote_payloads"))
    )
    rejected_df = responses_df.where(col("problem").isNotNull()).drop("bars")
    quotes_table, rejected_table = run_concurrently(
        spark,
        lambda: warehouse.open(tables.RECENT_QUOTES).replace(
            quotes.get_latest_valid_bars(responses_df)
        ),
        lambda: warehouse.open(TableSpec("unloadable_quotes")).replace(rejected_df),
    )
    warehouse.publish(quotes_table, rejected_table)
    stored_df = quotes_table.rows()
    row_count, rejected_count, first_rows = run_concurrently(
        spark,
        stored_df.count,
        rejected_table.rows().count,
        checks.preview(stored_df, BAR_KEY).collect,
    )
    write_report(
        warehouse,
        "recent_quotes",
        row_count=row_count,
        unloadable_answers=rejected_count,
        first_rows=first_rows,
    )
    return stored_df
