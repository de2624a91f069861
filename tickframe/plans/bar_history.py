"""SCD Type 2 history of price bars: snapshots, backfills and point-in-time queries."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from tickframe import tables
from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.functions.text import bar_key_text
from tickframe.operators import (
    bars,
    cleaning,
    history,
    indicators,
    restatements,
    splits,
)
from tickframe.schemas import BAR_KEY, TRACKED_COLUMNS
from tickframe.session import materialize
from tickframe.sinks.loads import overwrite_table, merge_scd2
from tickframe.sinks.warehouse import Table, Warehouse
from tickframe.sources.inputs import read_input

# Fixed defaults keep runs reproducible. The daily price flow snapshots at the current time instead.
DEFAULT_SNAPSHOT_TIME = datetime(2024, 12, 1, 3)
DEFAULT_AS_OF_TIME = datetime(2024, 7, 2, 3)


def with_symbol_date_key(df: DataFrame) -> DataFrame:
    """Add ``symbol_date_key``, the history table's single-column business key."""
    return df.withColumn(
        "symbol_date_key", bar_key_text(col("symbol"), col("bar_date"))
    )


def open_history_table(warehouse: Warehouse, input_dir: str) -> Table:
    """Open the history table, seeded from ``bar_versions`` if no snapshot has been taken yet."""
    seed_versions = read_input(warehouse.spark, input_dir, "bar_versions")
    return warehouse.open(
        tables.BAR_HISTORY, starts_as=with_symbol_date_key(seed_versions)
    )


def snapshot_bars(
    table: Table,
    current_bars: DataFrame,
    at: datetime,
    months: Collection[str] | None = None,
) -> Table:
    """Merge new and changed rows from ``current_bars`` into the history and return the unpublished draft."""
    return merge_scd2(
        table, with_symbol_date_key(current_bars), BAR_KEY, TRACKED_COLUMNS, at, months
    )


def bar_snapshot(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    at: datetime = DEFAULT_SNAPSHOT_TIME,
) -> DataFrame:
    """Snapshot the stored bars at timestamp ``at``. Rerunning on unchanged bars adds no versions.

    Raises without modifying the history if ``at`` is earlier than the latest snapshot.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    current_bars = bars.get_current_bars(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
    )
    updated_history = snapshot_bars(
        open_history_table(warehouse, input_dir), current_bars, at
    )
    warehouse.publish(updated_history)
    return updated_history.rows()


def snapshot_changes(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Dry-run the snapshot, classifying each bar as ``new``, ``changed``, ``unchanged`` or ``gone``."""
    current_bars = bars.get_current_bars(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
    )
    diff = history.compare_with_current_versions(
        current_bars,
        Catalog(spark, input_dir, warehouse_dir).read("bar_versions"),
        BAR_KEY,
        TRACKED_COLUMNS,
    )
    close_cols = (
        col(f"{side}.close_price").alias(f"{side}_close") for side in ("old", "new")
    )
    return diff.select(*BAR_KEY, "status", *close_cols, "old.valid_from")


def _build_versions_from_fetches(
    spark: SparkSession, input_dir: str, tracked_cols: Sequence[str]
) -> DataFrame:
    fetches = cleaning.clean(read_input(spark, input_dir, "raw_bars"))
    return history.versions_from_observations(
        fetches,
        BAR_KEY,
        tracked_cols,
        *cleaning.FETCH_ORDER,
        as_stored=cleaning.with_stored_types,
    )


def bar_history_backfill(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill a separate history table as if a snapshot had been taken after every ingested fetch."""
    return overwrite_table(
        Warehouse(spark, warehouse_dir),
        tables.FETCH_HISTORY,
        _build_versions_from_fetches(spark, input_dir, TRACKED_COLUMNS),
    )


def feed_glitches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return close prices that the feed later reverted, and when a load would have stored them."""
    return restatements.find_reverted_versions(
        materialize(_build_versions_from_fetches(spark, input_dir, ["close_price"]))
    )


def stock_splits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect stock splits from restated fetches and report how far back the feed has restated each symbol.

    A load replaces only the bars within its lookback window, so indicators are discontinuous at ``restated_from``
    until the symbol's older bars are refetched. ``split_adjusted_bars`` has no such discontinuity.
    """
    return splits.splits(
        materialize(
            _build_versions_from_fetches(spark, input_dir, ["close_price", "volume"])
        )
    )


def split_adjusted_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each symbol's full series adjusted to its latest share basis. The stored price table stays unadjusted."""
    return splits.adjust_for_splits(
        read_input(spark, input_dir, "raw_bars"),
        read_input(spark, input_dir, "daily_bars"),
    )


def split_adjusted_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute indicators on split-adjusted bars so that splits do not distort averages, returns or RSI."""
    return indicators.metrics(
        cleaning.with_stored_types(split_adjusted_bars(spark, input_dir))
    )


def bars_as_of(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: ReadOnlyWarehouse = None,
    at: datetime = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Return the price table as of timestamp ``at``."""
    return history.as_of(
        Catalog(spark, input_dir, warehouse_dir).read("bar_versions"), BAR_KEY, at
    )


def bar_restatements(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return each correction with its changed columns, close price change and days since the trading date."""
    return history.corrections(
        Catalog(spark, input_dir, warehouse_dir).read("bar_versions"),
        BAR_KEY,
        TRACKED_COLUMNS,
    ).select(
        *BAR_KEY,
        "valid_from",
        "version_no",
        "changed_columns",
        (col("close_price") - col("before.close_price")).alias("close_change"),
        datediff(col("valid_from").cast("date"), "bar_date").alias("days_late"),
    )


def history_integrity_audit(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find gaps, overlaps, empty intervals and incorrectly open or closed versions in the history."""
    return history.broken_links(
        Catalog(spark, input_dir, warehouse_dir).read("bar_versions"), BAR_KEY
    )


def point_in_time_closes(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return each symbol's latest close as known at each month end, for backtests without look-ahead bias."""
    return restatements.get_month_end_closes(
        Catalog(spark, input_dir, warehouse_dir).read("bar_versions")
    )


def restatement_impact(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the days whose 30-row moving average was changed by close price corrections."""
    return restatements.compute_moving_average_impact(
        Catalog(spark, input_dir, warehouse_dir).read("bar_versions")
    )
