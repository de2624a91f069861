"""Extract daily bars from the feed, clean them and load them into the price table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickframe import tables
from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.functions.dates import timestamp_ntz_literal
from tickframe.operators import bars, catch_up, cleaning, extract, watchlists
from tickframe.operators.keys import get_latest_per_key
from tickframe.schemas import BAR_KEY, PRICE_COLUMNS
from tickframe.session import materialize, run_concurrently, create_small_df
from tickframe.sinks.loads import overwrite_table, stage_batch, upsert
from tickframe.sinks.reports import write_report
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Table, Warehouse
from tickframe.sources.inputs import read_input


def lookback_extract(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the stored bars that match each extract run's symbol list and lookback window."""
    stored_df = bars.get_latest_loads(
        Catalog(spark, input_dir, warehouse_dir).read("daily_bars"),
        (*PRICE_COLUMNS, "adj_close", "volume"),
    )
    return extract.get_requested_bars_per_run(
        read_input(spark, input_dir, "extract_runs"), stored_df
    )


def extract_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether the feed's response for each requested symbol was complete, incomplete or missing."""
    return extract.coverage(
        read_input(spark, input_dir, "extract_runs"),
        read_input(spark, input_dir, "raw_bars"),
    )


def approx_feed_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the raw feed cheaply: record count and approximate symbol and bar counts per fetch date."""
    return extract.profile_feed(read_input(spark, input_dir, "raw_bars"))


def clean_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all valid raw bars, with their local trading date and no NaN values."""
    valid_df = cleaning.clean(read_input(spark, input_dir, "raw_bars"))
    return valid_df.select("record_id", *BAR_KEY, *PRICE_COLUMNS, "adj_close", "volume")


def rejected_bars(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the raw bars that fail validation, so that none is dropped silently."""
    rejected_df = cleaning.rejected(read_input(spark, input_dir, "raw_bars"))
    stored_df = overwrite_table(
        Warehouse(spark, warehouse_dir), TableSpec("rejected_bars"), rejected_df
    )
    return stored_df.select("record_id", "run_id", "symbol", "bar_time", "reason")


def merge_actions(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Dry-run the price load, returning the bars it would insert or update and the columns that would change."""
    batch_df = cleaning.get_latest_fetches(read_input(spark, input_dir, "raw_bars"))
    preview_df = bars.preview_merge(
        batch_df, Catalog(spark, input_dir, warehouse_dir).read("daily_bars")
    )
    return preview_df.select(*BAR_KEY, "record_id", "merge_action", "changed_columns")


def open_price_table(warehouse: Warehouse, input_dir: str) -> Table:
    """Open the price table. Before its first load, it is seeded with the latest row per key in ``daily_bars``."""
    existing_df = read_input(warehouse.spark, input_dir, "daily_bars")
    seed_df = get_latest_per_key(existing_df, BAR_KEY, ["load_ts"]).withColumn(
        "record_id", lit(None).cast("bigint")
    )
    return warehouse.open(tables.BARS, starts_as=seed_df)


def stage_prices(prices: Table, fetches_df: DataFrame) -> Table:
    """Stage one fetch per bar, using its fetch time as the load time. Skip bars with a newer stored version."""
    batch_df = fetches_df.withColumnRenamed("fetched_at", "load_ts")
    if prices.exists:
        batch_df = materialize(batch_df)
        batch_df = bars.drop_stale_bars(
            batch_df, prices.rows(prices.partitions_of(batch_df))
        )
    return stage_batch(prices, batch_df, check_key=False)


def load_prices(prices: Table, raw_df: DataFrame) -> int:
    """Clean and atomically upsert the records that have not been loaded yet. Return the staged row count.

    The loaded record IDs are published together with the table. The staged row count and the rewritten month
    partitions are recorded in the ``price_load`` report.
    """
    warehouse = prices.warehouse
    loaded_ids = prices.warehouse.open(tables.LOADED_RECORDS)

    def stage_new_ids() -> Table:
        return loaded_ids.replace(catch_up.find_unloaded_ids(raw_df, loaded_ids.rows()))

    def upsert_records(new_df: DataFrame) -> tuple[Table, int]:
        staged = stage_prices(prices, cleaning.get_latest_fetches(new_df))
        return tuple(
            run_concurrently(
                warehouse.spark,
                lambda: upsert(prices, staged),
                lambda: staged.rows().count(),
            )
        )

    if loaded_ids.exists:
        new_ids = stage_new_ids()
        has_new_ids = not new_ids.rows().isEmpty()
        merged, staged_rows = (
            upsert_records(catch_up.filter_by_ids(raw_df, new_ids.rows()))
            if has_new_ids
            else (prices, 0)
        )
    else:
        new_ids, (merged, staged_rows) = run_concurrently(
            warehouse.spark, stage_new_ids, lambda: upsert_records(raw_df)
        )
    warehouse.publish(
        loaded_ids.including(new_ids),
        *([merged] if staged_rows or not prices.exists else []),
    )
    write_report(
        warehouse,
        "price_load",
        staged_rows=staged_rows,
        rewritten_months=sorted(merged.changed_since(prices)),
    )
    return staged_rows


def read_landed_records(
    spark: SparkSession, input_dir: str, fetched_from: datetime | None = None
) -> DataFrame:
    """Read the raw feed. If ``fetched_from`` is set, records fetched earlier are filtered out in the scan."""
    raw_df = read_input(spark, input_dir, "raw_bars")
    return (
        raw_df.where(col("fetched_at") >= timestamp_ntz_literal(fetched_from))
        if fetched_from
        else raw_df
    )


def job_price_load(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    fetched_from: datetime | None = None,
) -> DataFrame:
    """Run the daily incremental price load and return the price table. The job is idempotent."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_prices(
        open_price_table(warehouse, input_dir),
        read_landed_records(spark, input_dir, fetched_from),
    )
    return Catalog(spark, input_dir, warehouse.root).read("daily_bars")


def job_watchlist_load(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    run_id: int | None = None,
    symbol_list: str | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Load each extract run's bars, filtered to its symbols and lookback window, and return the full run ledger.

    Loads the runs missing from the ledger, limited to ``run_id`` if given. ``symbol_list`` and ``lookback_days`` override
    each run's settings. The table and ledger are published atomically, and an older fetch never overwrites a newer one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    prices = open_price_table(warehouse, input_dir)
    ledger = warehouse.open(tables.RUN_LEDGER)
    overrides = {"symbol_list": symbol_list, "lookback_days": lookback_days}
    runs_df = materialize(
        read_input(spark, input_dir, "extract_runs")
        .where(lit(run_id is None) | (col("run_id") == run_id))
        .withColumns(
            {name: lit(value) for name, value in overrides.items() if value is not None}
        )
        .join(ledger.rows(), "run_id", "left_anti")
    )
    min_run_id, max_run_id = runs_df.agg(F.min("run_id"), F.max("run_id")).first()
    if min_run_id is None:
        return ledger.rows()

    raw_df = read_input(spark, input_dir, "raw_bars").where(
        col("run_id").between(min_run_id, max_run_id)
    )
    fetches_df = materialize(watchlists.stage_bars_by_run(runs_df, raw_df))

    def upsert_prices() -> Table:
        return upsert(
            prices,
            stage_prices(
                prices, get_latest_per_key(fetches_df, BAR_KEY, cleaning.FETCH_ORDER)
            ),
        )

    def append_to_ledger() -> Table:
        actions_df = watchlists.classify_merge_actions(
            fetches_df, prices.rows(prices.partitions_of(fetches_df))
        )
        return ledger.append(watchlists.build_run_ledger(runs_df, raw_df, actions_df))

    updated_prices, updated_ledger = run_concurrently(
        spark, upsert_prices, append_to_ledger
    )
    warehouse.publish(updated_prices, updated_ledger)
    return updated_ledger.rows()


def price_load_catch_up(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    before: date = date.max,
    loads_per_step: int = 31,
) -> DataFrame:
    """Backfill the daily loads missing from the ledger, in date order, and return the ledger.

    A date in the ledger is never reloaded, so pass today as ``before`` while records are still arriving.

    Loads are applied in batches, which gives the same table and ledger as applying them one at a time but
    rewrites the table once per batch. A batch that would write an invalid value is bisected to isolate the
    failing load, so all earlier loads are committed and a restart resumes from it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = read_input(spark, input_dir, "raw_bars").withColumn(
        "load_date", col("fetched_at").cast("date")
    )
    loaded_dates = _collect_load_dates(warehouse.open(tables.LOAD_LEDGER).rows())
    pending_dates = sorted(
        load_date
        for load_date in _collect_load_dates(raw_df) - loaded_dates
        if load_date < before
    )

    def apply_batch(batch_dates: Sequence[date]) -> None:
        try:
            _apply_loads(open_price_table(warehouse, input_dir), raw_df, batch_dates)
        except PySparkException:
            if len(batch_dates) == 1:
                raise
            apply_batch(batch_dates[: len(batch_dates) // 2])
            apply_batch(batch_dates[len(batch_dates) // 2 :])

    for start in range(0, len(pending_dates), loads_per_step):
        apply_batch(pending_dates[start : start + loads_per_step])
    return warehouse.open(tables.LOAD_LEDGER).rows()


def _collect_load_dates(df: DataFrame) -> set[date]:
    return {row.load_date for row in df.select("load_date").distinct().collect()}


def _apply_loads(prices: Table, raw_df: DataFrame, dates: Sequence[date]) -> None:
    """Upsert the loads for the given dates and publish the table together with their ledger rows.

    Late-arriving loads do not overwrite bars from newer loads that were already applied.
    """
    warehouse = prices.warehouse
    backlog_df = materialize(catch_up.merge_loads(raw_df, dates))
    staged = stage_prices(prices, backlog_df)
    stored_df = prices.rows(prices.partitions_of(backlog_df))
    merged, counts = run_concurrently(
        warehouse.spark,
        lambda: upsert(prices, staged),
        catch_up.count_rows_per_load(backlog_df, stored_df, dates).collect,
    )
    ledger = warehouse.open(tables.LOAD_LEDGER)
    entries_df = create_small_df(
        warehouse.spark,
        _iter_ledger_rows(dates, counts, merged.rows().count()),
        ledger.spec.ddl,
    )
    warehouse.publish(merged, ledger.append(entries_df))


def _iter_ledger_rows(
    dates: Sequence[date], counts: list[Row], final_row_count: int
) -> Iterator[tuple]:
    counts_by_date = {
        row.load_date: (row.staged_rows, row.inserted_rows) for row in counts
    }
    table_rows = final_row_count - sum(row.inserted_rows for row in counts)
    for load_date in dates:
        staged_rows, inserted_rows = counts_by_date.get(load_date, (0, 0))
        table_rows += inserted_rows
        yield load_date, staged_rows, inserted_rows, staged_rows - inserted_rows, table_rows
