"""Audience reports over sessions with ``user_id``, ``session_id``, ``channel`` and ``ts`` columns.

A shared account can heavily skew sessions toward one user. Sessions are therefore always aggregated first,
leaving at most one value per user per week or month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    hll_union_agg,
    lag,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from tickframe.functions.dates import month_start, week_start
from tickframe.functions.sketches import distinct_sketch, estimate_distinct_count


def _session_sort_key() -> Column:
    return struct("ts", "session_id", "channel")


def compute_weekly_user_metrics(sessions: DataFrame) -> DataFrame:
    """Count weekly sessions, active users, new users and users retained from the previous week."""
    user_weeks = sessions.groupBy(
        "user_id", week_start(col("ts")).alias("week_start")
    ).count()
    prev_active_week = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    return (
        user_weeks.withColumn("days_away", datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("session_count"),
            count("*").alias("active_users"),
            count_if(col("days_away").isNull()).alias("new_users"),
            count_if(col("days_away") == 7).alias("retained_users"),
        )
    )


def compute_weekly_channel_traffic(sessions: DataFrame) -> DataFrame:
    """Count sessions, active users and new users (in their first week on any channel) per week and channel."""
    visits = sessions.groupBy(
        week_start(col("ts")).alias("week_start"), "channel", "user_id"
    ).count()
    first_weeks = visits.groupBy("user_id").agg(F.min("week_start").alias("first_week"))
    return (
        visits.join(first_weeks, "user_id")
        .groupBy("week_start", "channel")
        .agg(
            F.sum("count").alias("session_count"),
            count("*").alias("active_users"),
            count_if(col("week_start") == col("first_week")).alias("new_users"),
        )
    )


def compute_monthly_channel_traffic(sessions: DataFrame) -> DataFrame:
    """Compute each channel's monthly session count, user count and share of the month's sessions."""
    visits = sessions.groupBy(
        month_start(col("ts")).alias("month_start"), "channel", "user_id"
    ).count()
    traffic = visits.groupBy("month_start", "channel").agg(
        F.sum("count").alias("session_count"), count("*").alias("user_count")
    )
    # Broadcast the totals: they have one row per month, whereas channel is free text with unbounded cardinality.
    monthly_totals = broadcast(
        visits.groupBy("month_start").agg(F.sum("count").alias("month_total"))
    )
    share = (col("session_count") / col("month_total")).alias("session_share")
    return traffic.join(monthly_totals, "month_start").select(*traffic.columns, share)


def compute_channel_attribution(sessions: DataFrame) -> DataFrame:
    """Return each user's first-touch and last-touch channel and timestamp, with session and channel counts."""
    first_session = F.min(_session_sort_key())
    last_session = F.max(_session_sort_key())
    return sessions.groupBy("user_id").agg(
        first_session["channel"].alias("first_channel"),
        first_session["ts"].alias("first_ts"),
        last_session["channel"].alias("last_channel"),
        last_session["ts"].alias("last_ts"),
        count("*").alias("session_count"),
        count_distinct("channel").alias("channel_count"),
    )


def retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month and channel of each user's first session."""
    cohort_keys = ["cohort_month", "first_channel"]
    users = sessions.groupBy("user_id").agg(
        month_start(F.min("ts")).alias("cohort_month"),
        F.min(_session_sort_key())["channel"].alias("first_channel"),
        collect_set(month_start(col("ts"))).alias("months"),
    )
    activity = (
        users.select(*cohort_keys, explode("months").alias("month"))
        .groupBy(
            *cohort_keys,
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_users"))
    )
    # Every user is active in their cohort's first month, so the maximum active count is the cohort size.
    with_cohort_size = activity.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy(*cohort_keys))
    )
    retention_rate = (col("active_users") / col("cohort_size")).alias("retention")
    return with_cohort_size.select(
        *cohort_keys, "months_since", "cohort_size", "active_users", retention_rate
    )


def estimate_rolling_active_users(
    sessions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over each trailing window in ``window_days`` for every day with sessions.

    Sessions are aggregated into one HLL sketch per day, so only the sketches are replicated across windows.
    """
    daily_sketches = sessions.groupBy(col("ts").cast("date").alias("day")).agg(
        count("*").alias("sessions"), distinct_sketch(col("user_id")).alias("users")
    )
    age = col("age")
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("activity_date"))
        .agg(
            F.sum(when(age == 0, col("sessions"))).alias("session_count"),
            *(
                estimate_distinct_count(
                    hll_union_agg(when(age < days, col("users")))
                ).alias(f"users_{days}d")
                for days in window_days
            ),
        )
        .where(col("session_count").isNotNull())
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the users that account for at least ``min_share`` of the rows, with their row counts.

    A fixed-size frequent-items summary identifies every user who could reach that share. Only those candidates
    are counted, so the long tail of users is never shuffled.
    """
    candidates = df.freqItems(["user_id"], min_share / 2).select(
        explode("user_id_freqItems").alias("user_id")
    )
    total_rows = df.agg(count("*")).scalar()
    return (
        df.join(broadcast(candidates), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") / total_rows >= min_share)
    )
