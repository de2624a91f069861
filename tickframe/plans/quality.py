"""Data-quality reports on the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.operators import bars, checks, reconciliation
from tickframe.operators.unions import union_with_source
from tickframe.schemas import BAR_KEY

REQUIRED_COLUMNS = {
    "daily_bars": BAR_KEY,
    "session_channels": ("user_id", "session_id"),
    "session_times": ("session_id",),
}


def check_unique_symbol_date(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the duplicate keys in the staged bars, with the number of distinct close prices for each."""
    staged_df = bars.staged(Catalog(spark, input_dir, warehouse_dir).read("daily_bars"))
    return checks.repeated_keys(
        staged_df, BAR_KEY, count_distinct("close_price").alias("distinct_closes")
    )


def check_null_counts(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Count the nulls in every column of the stored tables and check that required columns have none."""
    reports = {
        name: checks.count_nulls(
            Catalog(spark, input_dir, warehouse_dir).read(name), required_columns
        )
        for name, required_columns in REQUIRED_COLUMNS.items()
    }
    return union_with_source(reports, "table_name")


def check_not_null(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: ReadOnlyWarehouse = None,
    name: str = "session_channels",
) -> DataFrame:
    """Return the rows of a stored table that have a null in a required column."""
    return checks.find_rows_with_nulls(
        Catalog(spark, input_dir, warehouse_dir).read(name), REQUIRED_COLUMNS[name]
    )


def missing_trading_days(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find gaps in each symbol's time series. Gaps silently widen the date range of row-based window frames."""
    return bars.find_trading_gaps(
        bars.get_current_bars(
            Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
        )
    )


def price_source_reconciliation(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find the dates with close price mismatches between the stored bars, history frames and quote service."""
    sources = (
        Catalog(spark, input_dir, warehouse_dir).read(name)
        for name in ("daily_bars", "price_frames", "quote_payloads")
    )
    return reconciliation.find_close_mismatches(*sources)
