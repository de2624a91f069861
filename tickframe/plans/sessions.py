"""Web session pipelines: CSV ingestion, publishing the audited session summary, and audience reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_distinct, lit

from tickframe import tables
from tickframe.catalog import Catalog, ReadOnlyWarehouse
from tickframe.operators import audience, checks, session_files, sessions
from tickframe.operators.session_files import FILE_KEY
from tickframe.operators.unions import union_with_source
from tickframe.plans import table_steps
from tickframe.session import materialize, run_concurrently
from tickframe.sinks.loads import audit_and_swap, overwrite_table
from tickframe.sinks.reports import write_report
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Table, Warehouse
from tickframe.sources.inputs import read_input

SUMMARY_TABLE = "session_summary"
SUMMARY_KEY = ("session_id",)

# Sessions with exactly one distinct row in each table and a non-null start time.
TIMED_SESSIONS = """
WITH channels AS (
    SELECT session_id, min(struct(user_id, channel)) AS visit FROM session_channels
    GROUP BY session_id HAVING visit = max(struct(user_id, channel))
), times AS (
    SELECT session_id, min(ts) AS start FROM session_times
    GROUP BY session_id HAVING start = max(ts) AND count(ts) = count(*)
)
SELECT visit.user_id, session_id, visit.channel, start AS ts FROM channels JOIN times USING (session_id)
"""


def _read_session_tables(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse
) -> tuple[DataFrame, DataFrame]:
    catalog = Catalog(spark, input_dir, warehouse_dir)
    return catalog.read("session_channels"), catalog.read("session_times")


def load_deliveries(
    warehouse: Warehouse, lines_df: DataFrame, targets: Mapping[str, Table]
) -> dict[str, DataFrame]:
    """Append files not yet loaded to the target table for their kind, and return each table's rows.

    Both tables and the ``session_files`` load log are published atomically, so a delivery is never loaded
    partially or twice. A rejected delivery stays in the log with its first validation error and is retried
    on the next run. The ``session_load`` report counts accepted and rejected deliveries.
    """
    load_log = warehouse.open(tables.SESSION_FILES)
    loaded_df = load_log.rows().where("accepted")
    staged_log = load_log.replace(
        session_files.validate_files(
            lines_df.join(loaded_df, list(FILE_KEY), "left_anti")
        )
    )
    validation_df = staged_log.rows()

    def stage_append(kind: str) -> Table:
        return targets[kind].append(
            session_files.extract_file_rows(
                lines_df, validation_df.where("accepted"), kind
            )
        )

    delivery_counts_df = validation_df.groupBy("accepted").agg(
        count_distinct("delivery_id")
    )
    *staged_tables, counts = run_concurrently(
        warehouse.spark,
        *(partial(stage_append, kind) for kind in targets),
        delivery_counts_df.collect,
    )
    warehouse.publish(
        *staged_tables, staged_log.append(loaded_df) if load_log.exists else staged_log
    )
    write_report(
        warehouse,
        "session_load",
        accepted=dict(counts).get(True, 0),
        rejected=dict(counts).get(False, 0),
    )
    return {
        kind: table.rows() for kind, table in zip(targets, staged_tables, strict=True)
    }


def job_session_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the landed deliveries to the stored session tables and return the union of both tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    targets = {
        kind: warehouse.open(spec, starts_as=read_input(spark, input_dir, spec.name))
        for kind, spec in tables.SESSION_TABLES.items()
    }
    session_dfs = load_deliveries(
        warehouse, read_input(spark, input_dir, "session_lines"), targets
    )
    return union_with_source(session_dfs, "file_kind")


def job_sessions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load deliveries into initially empty tables, audit and publish their join, and return the live summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    targets = {
        kind: warehouse.open(spec) for kind, spec in tables.SESSION_TABLES.items()
    }
    session_dfs = load_deliveries(
        warehouse, read_input(spark, input_dir, "session_lines"), targets
    )
    return audit_and_swap(
        warehouse, SUMMARY_TABLE, sessions.build_summary(**session_dfs), SUMMARY_KEY
    ).live


def job_session_reports(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new deliveries, rebuild the audited summary, and return weekly traffic per channel."""
    warehouse = Warehouse(spark, warehouse_dir)
    job_session_load(spark, input_dir, warehouse.root)
    table_steps.audited_swap(
        spark,
        input_dir,
        warehouse.root,
        SUMMARY_TABLE,
        TIMED_SESSIONS,
        ",".join(SUMMARY_KEY),
    )
    return audience.compute_weekly_channel_traffic(warehouse.read(SUMMARY_TABLE))


def session_summary(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Join the two session tables, without deduplication, to get each session's user, channel and start time."""
    return sessions.build_summary(
        *_read_session_tables(spark, input_dir, warehouse_dir)
    )


def job_session_summary(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the summary of the stored sessions and publish it if its key is unique.

    Returns the candidate rows with the row count per session ID and a ``published`` flag.
    """
    swap_result = audit_and_swap(
        Warehouse(spark, warehouse_dir),
        SUMMARY_TABLE,
        session_summary(spark, input_dir, warehouse_dir),
        SUMMARY_KEY,
    )
    summary_df = swap_result.candidate.withColumn("key_rows", lit(1).cast("bigint"))
    if not swap_result.published:
        # Materialize so Spark can use a broadcast or skew join, which it cannot do against the aggregate.
        duplicate_keys_df = materialize(
            checks.repeated_keys(swap_result.candidate, SUMMARY_KEY)
        )
        summary_df = summary_df.join(
            duplicate_keys_df, list(SUMMARY_KEY), "left"
        ).withColumn("key_rows", coalesce("cnt", "key_rows"))
    return summary_df.select(
        *sessions.SUMMARY_COLUMNS,
        "key_rows",
        lit(swap_result.published).alias("published"),
    )


def publish_deduplicated_summary(
    warehouse: Warehouse, channels_df: DataFrame, times_df: DataFrame
) -> DataFrame:
    """Publish the summary without duplicates or conflicts, and write conflicting rows to ``session_quarantine``."""

    def quarantine_conflicts() -> DataFrame:
        conflicting_ids_df = materialize(
            sessions.find_conflicting_ids(channels_df, times_df)
        )
        return overwrite_table(
            warehouse,
            TableSpec("session_quarantine"),
            sessions.get_quarantined_rows(channels_df, times_df, conflicting_ids_df),
        )

    def publish_summary() -> DataFrame:
        return audit_and_swap(
            warehouse,
            SUMMARY_TABLE,
            sessions.undisputed(channels_df, times_df),
            SUMMARY_KEY,
        ).live

    return run_concurrently(warehouse.spark, quarantine_conflicts, publish_summary)[1]


def session_summary_repair(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate a summary that failed its audit, quarantine conflicts, then publish and return the result."""
    return publish_deduplicated_summary(
        Warehouse(spark, warehouse_dir),
        *_read_session_tables(spark, input_dir, warehouse_dir),
    )


def session_line_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the landed files without loading them, and return each invalid line with its rejection reason."""
    return session_files.find_invalid_lines(
        read_input(spark, input_dir, "session_lines")
    )


def session_key_audit(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the most frequent session ID and the number of duplicated IDs for each table and for their join."""
    return sessions.audit_join_key(
        *_read_session_tables(spark, input_dir, warehouse_dir)
    )


def unmatched_sessions(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return the sessions dropped by the summary's inner join because they appear in only one table."""
    return sessions.find_unmatched_ids(
        *_read_session_tables(spark, input_dir, warehouse_dir)
    )


def weekly_active_users(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Count sessions and active, new and retained users per week."""
    return audience.compute_weekly_user_metrics(
        sessions.get_valid_sessions(
            *_read_session_tables(spark, input_dir, warehouse_dir)
        )
    )


def channel_monthly_traffic(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute session count, user count and traffic share per month and channel."""
    return audience.compute_monthly_channel_traffic(
        sessions.get_valid_sessions(
            *_read_session_tables(spark, input_dir, warehouse_dir)
        )
    )


def first_last_channel(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Return each user's first-touch and last-touch channels."""
    return audience.compute_channel_attribution(
        sessions.get_valid_sessions(
            *_read_session_tables(spark, input_dir, warehouse_dir)
        )
    )


def cohort_retention(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month and channel of each user's first session."""
    return audience.retention(
        sessions.get_valid_sessions(
            *_read_session_tables(spark, input_dir, warehouse_dir)
        )
    )


def approx_rolling_active_users(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Estimate active users per day and over trailing 7-day and 30-day windows."""
    return audience.estimate_rolling_active_users(
        sessions.get_valid_sessions(
            *_read_session_tables(spark, input_dir, warehouse_dir)
        )
    )


def approx_heavy_users(
    spark: SparkSession, input_dir: str, warehouse_dir: ReadOnlyWarehouse = None
) -> DataFrame:
    """Find accounts with at least 0.5% of all session rows, such as shared logins and bots."""
    return audience.find_heavy_hitters(
        Catalog(spark, input_dir, warehouse_dir).read("session_channels")
    )
