"""Streaming jobs for session files and tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickframe.functions.dates import hour_start
from tickframe.operators import session_files, sessions
from tickframe.operators.session_files import LINE_KEY
from tickframe.session import materialize, run_concurrently
from tickframe.sinks.specs import TableSpec, fields
from tickframe.sinks.warehouse import Table, Warehouse
from tickframe.sources.inputs import read_input_stream
from tickframe.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    maintain_derived_table,
    run_stream,
)
from tickframe.tables import SESSION_TABLES

_LINEAGE_FIELDS = fields(delivery_id="bigint", file_kind="string", line_no="bigint")
LOADED_LINES = {
    kind: TableSpec(f"live_{spec.name}", _LINEAGE_FIELDS + spec.fields, key=LINE_KEY)
    for kind, spec in SESSION_TABLES.items()
}
BAD_LINES = TableSpec(
    "bad_session_lines",
    _LINEAGE_FIELDS + fields(line_text="string", reason="string"),
    key=LINE_KEY,
)

LIVE_SUMMARY = TableSpec(
    "live_session_summary",
    fields(user_id="bigint", session_id="string", channel="string", ts="timestamp_ntz"),
)
SEEN_SESSION_ROWS = TableSpec(
    "seen_session_rows", fields(found_in="string") + LIVE_SUMMARY.fields
)

SESSION_HOURS = TableSpec(
    "session_hours",
    fields(
        hour_start="timestamp_ntz",
        session_id="string",
        first_ts="timestamp_ntz",
        last_ts="timestamp_ntz",
    ),
    key=("hour_start", "session_id"),
    partition_by="trunc(date(hour_start), 'month')",
)
HOURLY_SESSIONS = TableSpec("hourly_sessions", key=("hour_start",))


def stream_session_load(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each valid line once to the table for its file kind, quarantine invalid lines, and return the valid rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    is_valid = col("reason").isNull()

    def process_batch(batch_df: DataFrame) -> list[Table]:
        parsed_df = materialize(session_files.parse_lines(batch_df.distinct()))
        # Duplicates can only fall within this batch's delivery ID range; file statistics let Spark skip the rest.
        min_delivery_id, max_delivery_id = parsed_df.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()

        def append_new_rows(spec: TableSpec, df: DataFrame) -> Table:
            table = warehouse.open(spec)
            existing_df = table.rows().where(
                col("delivery_id").between(min_delivery_id, max_delivery_id)
            )
            return table.append(df.join(existing_df, list(LINE_KEY), "left_anti"))

        valid_line_tasks = (
            partial(
                append_new_rows,
                spec,
                parsed_df.where(is_valid & (col("file_kind") == kind)),
            )
            for kind, spec in LOADED_LINES.items()
        )
        return run_concurrently(
            spark,
            *valid_line_tasks,
            partial(append_new_rows, BAD_LINES, parsed_df.where(~is_valid)),
        )

    lines_df = session_files.drop_header_lines(
        read_input_stream(spark, input_dir, "session_lines", pace.files_per_batch)
    )
    run_stream(lines_df, warehouse, "session_lines", process_batch, pace)
    channels_df, times_df = (
        warehouse.open(spec).rows() for spec in LOADED_LINES.values()
    )
    return channels_df.unionByName(times_df, allowMissingColumns=True)


def stream_session_summary(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join the channel and time streams, appending each distinct pair once, however late either row arrives.

    Unlike a stream-stream join, this deduplicates before the shuffle and can split a skewed join key. However,
    every batch scans all previously seen rows, so it suits large batches at long trigger intervals.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch_df: DataFrame) -> list[Table]:
        state = warehouse.open(SEEN_SESSION_ROWS)
        summary = warehouse.open(LIVE_SUMMARY)
        staged = state.replace(batch_df.distinct())
        if not state.exists:
            return [
                staged,
                summary.append(
                    sessions.build_summary(
                        *sessions.split_session_tables(staged.rows())
                    )
                ),
            ]
        session_ids_df = materialize(staged.rows().select("session_id").distinct())
        existing_df = materialize(
            state.rows()
            .join(session_ids_df, "session_id", "left_semi")
            .select(*state.schema.names)
        )
        inserts = state.replace(staged.rows().subtract(existing_df))
        return [
            state.including(inserts),
            summary.append(sessions.compute_summary_delta(existing_df, inserts.rows())),
        ]

    input_streams = (
        read_input_stream(spark, input_dir, spec.name, pace.files_per_batch)
        for spec in SESSION_TABLES.values()
    )
    stream_df = sessions.union_session_tables(*input_streams).where(
        col("session_id").isNotNull()
    )
    run_stream(stream_df, warehouse, LIVE_SUMMARY.name, process_batch, pace)
    return warehouse.open(LIVE_SUMMARY).rows()


def stream_hourly_sessions(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the exact count of distinct sessions starting in each hour, with the earliest and latest start times."""
    min_max_aggs = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
        "last_ts"
    )

    def aggregate_by_session_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*SESSION_HOURS.key).agg(*min_max_aggs)

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            count("*").alias("session_count"), *min_max_aggs
        )

    ts = col("ts")
    times_df = read_input_stream(
        spark, input_dir, "session_times", pace.files_per_batch
    ).dropna()
    starts_df = times_df.select(
        hour_start(ts).alias("hour_start"),
        "session_id",
        ts.alias("first_ts"),
        ts.alias("last_ts"),
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return maintain_derived_table(
        starts_df,
        warehouse,
        SESSION_HOURS,
        aggregate_by_session_hour,
        HOURLY_SESSIONS,
        aggregate_by_hour,
        pace,
    )
