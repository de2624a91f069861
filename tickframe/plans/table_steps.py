"""Individual table operations, each run on its full input: querying by name, creating, staging and swapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tickframe import tables
from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.operators import bars, checks, cleaning
from tickframe.operators.unions import union_with_source
from tickframe.plans import price_load, price_models
from tickframe.schemas import BAR_KEY, INPUT_SCHEMAS, MEASURE_COLUMNS
from tickframe.sinks import loads
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Warehouse
from tickframe.sources.inputs import read_input

LOADS_BY_SOURCE = """SELECT source_name, CAST(load_ts AS DATE) AS load_date, count(*) AS row_count,
    min(bar_date) AS first_date, max(bar_date) AS last_date
FROM daily_bars GROUP BY ALL"""


def scan_named_table(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: ReadOnlyWarehouse = None,
    name: str = "daily_bars",
) -> DataFrame:
    """Register and read an input table, stored table or model by name."""
    return Catalog(spark, input_dir, warehouse_dir).publish(name)


def table_row_count(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the row count of each input table, using only file metadata."""
    count_dfs = {
        name: Catalog(spark, input_dir, warehouse_dir)
        .read(name)
        .agg(count("*").alias("row_count"))
        for name in INPUT_SCHEMAS
    }
    return union_with_source(count_dfs, "table_name")


def table_preview(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the first five rows of the price table."""
    return checks.preview(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars"),
        (*BAR_KEY, "load_ts"),
    )


def create_table_defaults(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the typed price table if it does not exist, seeding it with historical bars and the default source."""
    seed_df = bars.get_latest_loads(
        read_input(spark, input_dir, "daily_bars"), (*MEASURE_COLUMNS, "load_ts")
    )
    return (
        loads.create_if_not_exists(
            Warehouse(spark, warehouse_dir), tables.BARS, seed_df
        )
        .rows()
        .drop("record_id")
    )


def stage_batch(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the raw bars in the price table's schema, as the price load does, and return them without publishing."""
    latest_fetches_df = cleaning.get_latest_fetches(
        read_input(spark, input_dir, "raw_bars")
    )
    return (
        price_load.stage_prices(
            Warehouse(spark, warehouse_dir).open(tables.BARS), latest_fetches_df
        )
        .rows()
        .drop("record_id")
    )


def ctas_replace(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    name: str = "loads_by_source",
    query: str = LOADS_BY_SOURCE,
) -> DataFrame:
    """Create or replace the table ``name`` with the result of a Spark SQL query over named tables and models."""
    result_df = Catalog(spark, input_dir, warehouse_dir).sql(query)
    return loads.overwrite_table(
        Warehouse(spark, warehouse_dir), TableSpec(name), result_df
    )


def audited_swap(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    name: str = "current_bars",
    query: str = "TABLE staged_bars",
    key: str = "symbol,bar_date",
) -> DataFrame:
    """Stage a Spark SQL query result, publish it as ``name`` if its key is unique, and return the live table.

    ``key`` is a comma-separated list of columns; an empty string skips the audit. The previous version is retained.
    """
    result_df = Catalog(spark, input_dir, warehouse_dir).sql(query)
    return loads.audit_and_swap(
        Warehouse(spark, warehouse_dir), name, result_df, key.replace(",", " ").split()
    ).live


def _audit_bar_keys(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse
) -> DataFrame:
    return checks.build_key_report(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars"), BAR_KEY
    )


def check_most_repeated_key(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the (symbol, date) key with the most rows in the price table."""
    return (
        _audit_bar_keys(spark, input_dir, warehouse_dir)
        .where(col("top_count") > 0)
        .select("top_key.*", "top_count")
    )


def check_duplicate_key_count(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Count the keys that occur more than once in the price table."""
    return _audit_bar_keys(spark, input_dir, warehouse_dir).select(
        "row_count", "repeated_keys"
    )


def check_suite(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Run the eight data quality checks from the model run, without the subsequent snapshot step."""
    return price_models.check_models(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
    )
