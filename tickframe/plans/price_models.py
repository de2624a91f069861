"""Build the price model views, run data quality checks, and take a snapshot if the checks pass."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickframe import tables
from tickframe.catalog import MODELS, Catalog, ReadOnlyWarehouse
from tickframe.functions.dates import timestamp_ntz_literal, utc_now
from tickframe.operators import bars, indicators
from tickframe.operators.checks import DataQualityError, NotNull, Unique, run_checks
from tickframe.operators.unions import union_with_source
from tickframe.plans.bar_history import open_history_table, snapshot_bars
from tickframe.plans.price_load import (
    job_price_load,
    read_landed_records,
    load_prices,
    open_price_table,
)
from tickframe.schemas import BAR_KEY
from tickframe.session import materialize, create_small_df
from tickframe.sinks.loads import create_temp_view, stage_batch, upsert
from tickframe.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED_VIEW = "staged_bars"
METRICS_VIEW = "price_metrics"

KEY_NOT_NULL_CHECKS = (
    NotNull("symbol_not_null", "symbol"),
    NotNull("date_not_null", "bar_date"),
)
KEY_UNIQUE_CHECK = Unique("unique_symbol_date", BAR_KEY)


def publish_models(source_df: DataFrame) -> DataFrame:
    """Register the ``staged_bars`` and ``price_metrics`` views over a price table, and return the metrics."""
    staged_df = create_temp_view(bars.staged(source_df), STAGED_VIEW)
    return create_temp_view(indicators.metrics(staged_df), METRICS_VIEW)


def check_models(source_df: DataFrame) -> DataFrame:
    """Run the eight checks on a price table and its models, returning ``row_count`` and ``failures`` for each."""
    staged_df = bars.staged(source_df)
    reports = {
        "source": run_checks(source_df, KEY_NOT_NULL_CHECKS),
        "staged": run_checks(staged_df, KEY_NOT_NULL_CHECKS, KEY_UNIQUE_CHECK),
        "metrics": run_checks(
            indicators.metrics(staged_df), KEY_NOT_NULL_CHECKS, KEY_UNIQUE_CHECK
        ),
    }
    return union_with_source(reports, "relation_name")


def _format_failures(results: list[Row]) -> list[str]:
    return [
        f"{row.check_name} on {row.relation_name} ({row.failures} times)"
        for row in results
        if row.failures
    ]


def price_metrics(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute moving averages, daily return and RSI for every stored bar, and register the model views."""
    return publish_models(Catalog(spark, input_dir, warehouse_dir).read("bars"))


def sorted_metrics(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the indicators sorted by symbol and date. The global sort requires a shuffle, so use it only for display."""
    return price_metrics(spark, input_dir, warehouse_dir).orderBy(*BAR_KEY)


def job_price_models(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Build and validate the models over the stored price table, and snapshot the bars if all checks pass.

    Returns the check results, whether the snapshot was taken, and the resulting history row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = Catalog(spark, input_dir, warehouse_dir).publish("daily_bars")
    publish_models(source_df)
    results = check_models(source_df).collect()
    history = open_history_table(warehouse, input_dir)
    if failures := _format_failures(results):
        log.warning("No snapshot was taken, because checks failed: %s", failures)
    else:
        history = snapshot_bars(history, bars.staged(source_df), at or utc_now())
        warehouse.publish(history)
    history_rows = history.rows().count()
    return create_small_df(
        spark,
        [(*result, not failures, history_rows) for result in results],
        "relation_name string, check_name string, row_count bigint, failures bigint, "
        "snapshot_taken boolean, history_rows bigint",
    )


def run_price_flow(
    warehouse: Warehouse, input_dir: str, raw_df: DataFrame, at: datetime
) -> DataFrame:
    """Load new records, build and validate the models, and take a snapshot as of ``at``. Return the indicators.

    Only affected month partitions are rewritten, and only those written since the last snapshot are validated and
    compared, so the cost of a daily run does not grow with the history. An interrupted run is safe to rerun.
    """
    load_prices(open_price_table(warehouse, input_dir), raw_df)
    prices = warehouse.open(tables.BARS)
    checkpoint = warehouse.open(tables.CHECKED_BARS)
    metrics_df = publish_models(prices.rows())

    changed_months = prices.changed_since(checkpoint)
    if changed_months or not checkpoint.exists:
        changed_df = prices.rows(changed_months)
        if failures := _format_failures(check_models(changed_df).collect()):
            raise DataQualityError(
                f"No snapshot was taken, because checks failed: {failures}"
            )
        history = snapshot_bars(
            open_history_table(warehouse, input_dir),
            bars.staged(changed_df),
            at,
            changed_months,
        )
        warehouse.publish(history, checkpoint.holding(prices))
    return metrics_df


def job_price_indicators(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    at: datetime | None = None,
    fetched_from: datetime | None = None,
) -> DataFrame:
    """Run the full price pipeline: load new bars, build and validate the models, and snapshot the changes.

    Returns the indicators. ``at`` is the snapshot timestamp and defaults to the current time.
    """
    raw_df = read_landed_records(spark, input_dir, fetched_from)
    return run_price_flow(
        Warehouse(spark, warehouse_dir), input_dir, raw_df, at or utc_now()
    )


def job_price_dashboard(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the bars, publish the models and dashboard chart datasets, and return a monthly summary."""
    root = Warehouse(spark, warehouse_dir).root
    job_price_load(spark, input_dir, root)
    catalog = Catalog(spark, input_dir, root)
    models = {name: catalog.publish(name) for name in MODELS}

    join_keys = ["symbol", "month_start"]
    averages_df = bars.get_month_end_values(
        models["chart_moving_averages"], "close_price", "moving_avg_30d"
    )
    rsi_df = bars.get_month_end_values(models["chart_rsi"], "rsi_14")
    return (
        models["chart_monthly_volume"]
        .join(averages_df, join_keys)
        .join(rsi_df, join_keys)
    )


def metrics_incremental_refresh(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the indicator table with the latest day's loads, and return the rewritten rows.

    Each symbol is read from 29 bars before its earliest changed date, and only affected month partitions are written.
    Loads since the last refresh are included, as are late-arriving fetches. If the table does not exist yet, it is
    seeded from the earlier loads.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    stored_df = Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
    load_ts = col("load_ts")
    max_load_ts = stored_df.agg(F.max(load_ts)).first()[0] or datetime.min
    is_new = load_ts >= timestamp_ntz_literal(datetime.combine(max_load_ts, time.min))
    table = warehouse.open(
        tables.STORED_METRICS,
        starts_as=indicators.metrics(bars.get_current_bars(stored_df.where(~is_new))),
    )
    if table.as_of:
        is_new |= load_ts > timestamp_ntz_literal(table.as_of)

    prices = warehouse.open(tables.BARS)
    checkpoint = warehouse.open(tables.REFRESHED_BARS)
    months = prices.changed_since(checkpoint) if table.exists else ()
    new_bars_df = (
        prices.rows(months)
        .dropna(subset="record_id")
        .join(checkpoint.rows(months), "record_id", "left_anti")
    )
    changed_keys_df = materialize(
        stored_df.where(is_new)
        .select(*BAR_KEY)
        .union(new_bars_df.select(*BAR_KEY))
        .distinct()
    )

    start_dates_df = changed_keys_df.groupBy("symbol").agg(
        F.min("bar_date").alias("start_date")
    )
    closes_df = bars.get_closes_with_warmup(
        stored_df, start_dates_df, indicators.LONG_WINDOW_ROWS - 1
    )
    series_df = closes_df.join(
        changed_keys_df.withColumn("touched", lit(True)), list(BAR_KEY), "left"
    )
    staged = stage_batch(
        table,
        indicators.compute_affected_metrics(series_df, col("touched")),
        check_key=False,
    )
    updated = upsert(
        table, staged, removed=series_df.where("touched AND close_price IS NULL")
    )
    warehouse.publish(replace(updated, as_of=max_load_ts), checkpoint.holding(prices))
    return staged.rows()
