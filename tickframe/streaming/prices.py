"""Streaming jobs over the raw price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickframe.functions.dates import hour_start, trading_date
from tickframe.functions.id_bits import bit_mask, word_index
from tickframe.operators import cleaning, indicators
from tickframe.operators.cleaning import FETCH_ORDER
from tickframe.operators.keys import get_latest_per_key
from tickframe.schemas import BAR_KEY, MEASURE_TYPES, MEASURE_COLUMNS
from tickframe.sinks.loads import patch
from tickframe.sinks.specs import TableSpec, fields
from tickframe.sinks.warehouse import Table, Warehouse
from tickframe.sources.inputs import read_input_stream
from tickframe.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    merge_batch,
    read_derived_table,
    maintain_derived_table,
    run_stream,
)
from tickframe.tables import BY_BAR_MONTH

_BAR_KEY_FIELDS = fields(symbol="string", bar_date="date")
_FETCH_ORDER_TYPE = "struct<fetched_at:timestamp_ntz,record_id:bigint>"

LIVE_BARS = TableSpec(
    "live_bars",
    _BAR_KEY_FIELDS
    + fields(**MEASURE_TYPES, record_id="bigint", load_ts="timestamp_ntz"),
    key=BAR_KEY,
    partition_by=BY_BAR_MONTH,
)
RECENT_CLOSES = TableSpec(
    "recent_closes",
    _BAR_KEY_FIELDS
    + fields(close_price="double", fetched_at="timestamp_ntz", record_id="bigint"),
    key=BAR_KEY,
)
REPORTED_CLOSES = TableSpec(
    "reported_closes",
    _BAR_KEY_FIELDS
    + fields(
        close_price="double",
        records="bigint",
        first=_FETCH_ORDER_TYPE,
        latest=_FETCH_ORDER_TYPE,
    ),
    key=(*BAR_KEY, "close_price"),
    partition_by=BY_BAR_MONTH,
)

# Record IDs are tracked in a bitmap so that duplicates are counted once. IDs follow ingestion order, so these
# tables are a small fraction of the feed's size.
_BITMAP_KEY = ("hour_start", "word_no")
_BITMAP_FIELDS = fields(hour_start="timestamp_ntz", word_no="bigint", seen="bigint")
_BY_FETCH_WEEK = "trunc(date(hour_start), 'week')"
COUNTED_RECORDS = TableSpec(
    "counted_records", _BITMAP_FIELDS, key=_BITMAP_KEY, partition_by=_BY_FETCH_WEEK
)
VALIDATED_RECORDS = TableSpec(
    "judged_records",
    _BITMAP_FIELDS + fields(valid="bigint", bar_date="date"),
    key=_BITMAP_KEY,
    partition_by=_BY_FETCH_WEEK,
)

PRICE_BOARD = TableSpec("price_board", key=("symbol",))
CLOSE_CORRECTIONS = TableSpec(
    "close_corrections", key=BAR_KEY, partition_by=BY_BAR_MONTH
)
FEED_HEALTH = TableSpec("feed_health", key=("hour_start",))


def _stream_raw_bars(spark: SparkSession, input_dir: str, pace: Pace) -> DataFrame:
    return read_input_stream(spark, input_dir, "raw_bars", pace.files_per_batch)


def _stream_cleaned_closes(
    spark: SparkSession, input_dir: str, pace: Pace
) -> DataFrame:
    return cleaning.clean(_stream_raw_bars(spark, input_dir, pace)).select(
        *BAR_KEY, "close_price", *FETCH_ORDER
    )


def _add_bitmap_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "hour_start": hour_start(col("fetched_at")),
            "word_no": word_index(col("record_id")),
            "seen": bit_mask(col("record_id")),
        }
    )


def stream_bar_upsert(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert overlapping extracts into a price table, keeping each bar's latest fetch regardless of arrival order."""
    warehouse = Warehouse(spark, warehouse_dir)
    valid_df = cleaning.clean(_stream_raw_bars(spark, input_dir, pace))
    bars_df = valid_df.select(
        *BAR_KEY, *MEASURE_COLUMNS, "record_id", col("fetched_at").alias("load_ts")
    )

    def deduplicate_bars(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, BAR_KEY, ["load_ts", "record_id"])

    def process_batch(batch_df: DataFrame) -> list[Table]:
        merged, _ = merge_batch(warehouse.open(LIVE_BARS), batch_df, deduplicate_bars)
        return [merged]

    run_stream(bars_df, warehouse, LIVE_BARS.name, process_batch, pace)
    return warehouse.open(LIVE_BARS).rows()


def stream_price_metrics(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the latest indicators for each symbol.

    Bars can be corrected but never deleted, so those older than a symbol's latest 30 can be safely evicted.
    State therefore stays at about 30 rows per symbol, however long the stream runs.
    """

    def get_recent_closes(df: DataFrame) -> DataFrame:
        return indicators.get_latest_bars(
            get_latest_per_key(df, BAR_KEY, FETCH_ORDER)
        ).drop("recency")

    def compute_metrics(closes_df: DataFrame) -> DataFrame:
        return indicators.compute_latest_metrics(
            cleaning.with_stored_types(closes_df)
        ).drop("bar_count")

    stream_df = _stream_cleaned_closes(spark, input_dir, pace)
    return maintain_derived_table(
        stream_df,
        Warehouse(spark, warehouse_dir),
        RECENT_CLOSES,
        get_recent_closes,
        PRICE_BOARD,
        compute_metrics,
        pace,
    )


def _merge_reported_closes(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*REPORTED_CLOSES.key).agg(
        F.sum("records").alias("records"),
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
    )


def _find_close_corrections(reports: DataFrame) -> DataFrame:
    return (
        cleaning.with_stored_types(reports)
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("records").alias("record_count"),
            count_distinct("close_price").alias("distinct_closes"),
            min_by("close_price", "first").alias("first_close"),
            max_by("close_price", "latest").alias("latest_close"),
        )
        .where(col("distinct_closes") > 1)
    )


def stream_close_corrections(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of bars whose close price differs between fetches.

    State has one row per bar and distinct close, however often the bar is fetched. Counts are committed
    atomically with the bitmap of processed record IDs, so replayed records are not double-counted.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def merge_bitmaps(bitmap_df: DataFrame) -> DataFrame:
        return bitmap_df.groupBy(*_BITMAP_KEY).agg(bit_or("seen").alias("seen"))

    def process_batch(batch_df: DataFrame) -> list[Table]:
        previous_bitmap = warehouse.open(COUNTED_RECORDS)
        merged_bitmap, bitmap_df = merge_batch(
            previous_bitmap, _add_bitmap_columns(batch_df), merge_bitmaps
        )
        processed_df = previous_bitmap.rows(
            merged_bitmap.partitions_of(bitmap_df)
        ).withColumnRenamed("seen", "known")
        is_new = col("known").isNull() | (col("known").bitwiseAND(col("seen")) == 0)
        new_df = (
            _add_bitmap_columns(batch_df.distinct())
            .join(processed_df, list(_BITMAP_KEY), "left")
            .where(is_new)
        )
        fetch_order = struct(*FETCH_ORDER)
        reports = new_df.withColumns(
            {"records": lit(1), "first": fetch_order, "latest": fetch_order}
        )
        merged_closes, affected_df = merge_batch(
            warehouse.open(REPORTED_CLOSES), reports, _merge_reported_closes, BAR_KEY
        )
        return [
            merged_bitmap,
            merged_closes,
            patch(
                warehouse.open(CLOSE_CORRECTIONS), _find_close_corrections(affected_df)
            ),
        ]

    run_stream(
        _stream_cleaned_closes(spark, input_dir, pace),
        warehouse,
        CLOSE_CORRECTIONS.name,
        process_batch,
        pace,
    )
    return read_derived_table(
        warehouse, REPORTED_CLOSES, CLOSE_CORRECTIONS, _find_close_corrections
    )


def stream_feed_health(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain valid and rejected record counts and the latest trading date for each fetch hour."""

    def merge_bitmaps(bitmap_df: DataFrame) -> DataFrame:
        return bitmap_df.groupBy(*_BITMAP_KEY).agg(
            bit_or("seen").alias("seen"),
            bit_or("valid").alias("valid"),
            F.max("bar_date").alias("bar_date"),
        )

    def compute_health(bitmap_df: DataFrame) -> DataFrame:
        record_count = F.sum(bit_count("seen"))
        valid_count = F.sum(bit_count("valid"))
        return bitmap_df.groupBy("hour_start").agg(
            record_count.alias("record_count"),
            valid_count.alias("valid_count"),
            (record_count - valid_count).alias("rejected_count"),
            F.max("bar_date").alias("newest_bar_date"),
        )

    stream_df = (
        _add_bitmap_columns(_stream_raw_bars(spark, input_dir, pace))
        .withColumn(
            "bar_date", when(cleaning.is_valid(), trading_date(col("bar_time")))
        )
        .withColumn(
            "valid", when(col("bar_date").isNotNull(), col("seen")).otherwise(0)
        )
        .select(*_BITMAP_KEY, "seen", "valid", "bar_date")
    )
    return maintain_derived_table(
        stream_df,
        Warehouse(spark, warehouse_dir),
        VALIDATED_RECORDS,
        merge_bitmaps,
        FEED_HEALTH,
        compute_health,
        pace,
    )
