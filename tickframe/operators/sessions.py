"""Join the channel and time tables, whose session IDs are declared unique but contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tickframe.operators.checks import summarize_key_counts
from tickframe.operators.skew import skew_join
from tickframe.operators.unions import union_with_source

SUMMARY_COLUMNS = ("user_id", "session_id", "channel", "ts")


def _drop_null_session_ids(df: DataFrame) -> DataFrame:
    return df.where(col("session_id").isNotNull())


def build_summary(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Inner join the tables on session ID, keeping duplicates so that audits can detect them."""
    return skew_join(
        _drop_null_session_ids(channels), _drop_null_session_ids(times), ["session_id"]
    ).select(*SUMMARY_COLUMNS)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per ID, with ``agree`` true if all its rows are identical. Uses min/max to avoid collecting rows."""
    values = struct(*(name for name in df.columns if name != "session_id"))
    min_max_df = (
        _drop_null_session_ids(df)
        .groupBy("session_id")
        .agg(F.min(values).alias("low"), F.max(values).alias("high"))
    )
    return min_max_df.select(
        "session_id", "low.*", (col("low") == col("high")).alias("agree")
    )


def undisputed(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Return one row per session that has exactly one distinct row in each table."""
    deduplicated_dfs = [
        _deduplicate_by_id(df).where("agree").drop("agree") for df in (channels, times)
    ]
    return (
        deduplicated_dfs[0]
        .join(deduplicated_dfs[1], "session_id")
        .select(*SUMMARY_COLUMNS)
    )


def get_valid_sessions(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Return the conflict-free sessions that have a start time. All audience reports are built on these."""
    return undisputed(channels, times).where(col("ts").isNotNull())


def find_conflicting_ids(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Return the IDs that have more than one distinct row in either table."""
    conflict_dfs = [
        _deduplicate_by_id(df).where(~col("agree")).select("session_id")
        for df in (channels, times)
    ]
    return conflict_dfs[0].union(conflict_dfs[1]).distinct()


def union_session_tables(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Union both tables, recording each row's source table in ``found_in``."""
    return union_with_source(
        {"session_channels": channels, "session_times": times}, "found_in"
    )


def split_session_tables(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_session_tables`` back into the channel and time tables."""
    is_channel = col("found_in") == "session_channels"
    channels = df.where(is_channel).select("user_id", "session_id", "channel")
    return channels, df.where(~is_channel).select("session_id", "ts")


def compute_summary_delta(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows that ``new_df`` adds to the summary of ``existing_df``. Both are unioned session tables."""
    (old_channels, old_times), (new_channels, new_times) = split_session_tables(
        existing_df
    ), split_session_tables(new_df)
    return build_summary(new_channels, old_times.union(new_times)).union(
        build_summary(old_channels, new_times)
    )


def get_quarantined_rows(
    channels: DataFrame, times: DataFrame, conflicting_ids: DataFrame
) -> DataFrame:
    """Return the distinct rows with a null or conflicting ID, each with its number of ``copies`` and a ``reason``."""
    unioned_df = union_session_tables(channels, times)
    null_id_df = unioned_df.where(col("session_id").isNull()).withColumn(
        "reason", lit("null_id")
    )
    conflict_df = unioned_df.join(
        conflicting_ids, "session_id", "left_semi"
    ).withColumn("reason", lit("conflict"))
    return (
        null_id_df.unionByName(conflict_df)
        .groupBy(*null_id_df.columns)
        .agg(F.count("*").alias("copies"))
    )


def _count_rows_per_id(channels: DataFrame, times: DataFrame) -> DataFrame:
    return (
        union_session_tables(channels, times)
        .groupBy("session_id")
        .agg(
            count_if(col("found_in") == "session_channels").alias("channel_rows"),
            count_if(col("found_in") == "session_times").alias("time_rows"),
            F.min("user_id").alias("user_id"),
            F.min("ts").alias("ts"),
        )
    )


def find_unmatched_ids(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Return the IDs found in only one table, with their row count, minimum user ID and earliest timestamp."""
    channel_row_count = col("channel_rows")
    time_row_count = col("time_rows")
    return (
        _drop_null_session_ids(_count_rows_per_id(channels, times))
        .where((channel_row_count == 0) | (time_row_count == 0))
        .select(
            "session_id",
            when(time_row_count == 0, "session_channels")
            .otherwise("session_times")
            .alias("found_in"),
            (channel_row_count + time_row_count).alias("row_count"),
            "user_id",
            "ts",
        )
    )


def audit_join_key(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Audit the session ID in both tables and their join. Join cardinality is derived from counts, without joining."""
    session_id = col("session_id")
    row_counts = {
        "session_channels": col("channel_rows"),
        "session_times": col("time_rows"),
        "joined": when(session_id.isNotNull(), col("channel_rows") * col("time_rows")),
    }
    audits = (
        struct(
            lit(name).alias("relation_name"),
            summarize_key_counts(session_id, count).alias("audit"),
        )
        for name, count in row_counts.items()
    )
    return (
        _count_rows_per_id(channels, times)
        .agg(array(*audits).alias("audits"))
        .select(inline("audits"))
        .select(
            "relation_name",
            "audit.*",
            (col("audit.repeated_keys") == 0).alias("passed"),
        )
    )
