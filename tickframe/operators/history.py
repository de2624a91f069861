"""Slowly changing dimension (SCD Type 2) history for any keyed table.

Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while the version is open).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, struct, when

from tickframe.functions.dates import timestamp_ntz_literal
from tickframe.functions.labels import changed_fields, first_matching_label
from tickframe.operators.keys import get_latest_per_key
from tickframe.operators.timeline import ROWS_PER_WINDOW, Timeline, apply_over_timelines


def current_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the open version of each key, taking the latest if overlapping snapshots left several."""
    return get_latest_per_key(
        versions.where(col("valid_to").isNull()), key, ["valid_from"]
    )


def is_valid_at(timestamp: Column) -> Column:
    """Check whether a version's validity interval contains ``timestamp``."""
    return (col("valid_from") <= timestamp) & (
        col("valid_to").isNull() | (col("valid_to") > timestamp)
    )


def as_of(versions: DataFrame, key: Sequence[str], timestamp: datetime) -> DataFrame:
    """Return a point-in-time view of the table as of ``timestamp``."""
    valid_versions = versions.where(is_valid_at(timestamp_ntz_literal(timestamp))).drop(
        "valid_to"
    )
    return get_latest_per_key(valid_versions, key, ["valid_from"])


def compare_with_current_versions(
    snapshot: DataFrame, versions: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Compare a snapshot with the current versions. The snapshot's keys must be unique.

    Returns the key, the structs ``new`` (the snapshot's non-key columns) and ``old`` (the version's tracked
    columns and ``valid_from``), and a ``status`` of new, gone, changed or unchanged.
    """
    current = current_versions(
        versions.select(*key, *tracked, "valid_from", "valid_to"), key
    )
    old_rows = current.select(*key, struct(*tracked, "valid_from").alias("old"))
    new_rows = snapshot.select(
        *key,
        struct(*(name for name in snapshot.columns if name not in key)).alias("new"),
    )
    new, old = col("new"), col("old")
    status = first_matching_label(
        {
            "new": old.isNull(),
            "gone": new.isNull(),
            "changed": changed_fields(new, old, tracked) != "",
        },
        otherwise="unchanged",
    )
    return new_rows.join(old_rows, list(key), "full").withColumn("status", status)


def build_new_versions(
    snapshot: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Build an open version starting at ``snapshot_time`` for each new or changed row.

    Raises if a changed row's current version also starts at that time, as both would share a ``valid_from``.
    """
    valid_from = timestamp_ntz_literal(snapshot_time)
    conflict_error = raise_error(
        f"Rows changed since the snapshot at {snapshot_time}; the next one needs a later time."
    )
    return (
        compare_with_current_versions(snapshot, versions, key, tracked)
        .where(col("new").isNotNull() & (col("status") != "unchanged"))
        .select(
            *key,
            "new.*",
            when(col("old.valid_from") == valid_from, conflict_error)
            .otherwise(valid_from)
            .alias("valid_from"),
            lit(None).cast("timestamp_ntz").alias("valid_to"),
        )
    )


def close_versions(
    versions: DataFrame, new_versions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Close all open versions superseded by ``new_versions``, ending them at the successor's ``valid_from``."""
    successors = new_versions.select(*key, col("valid_from").alias("succeeded_at"))
    return (
        versions.join(successors, list(key), "left")
        .withColumn("valid_to", coalesce("valid_to", "succeeded_at"))
        .drop("succeeded_at")
    )


def versions_from_observations(
    observations: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    seen_at: str,
    tie_break: str,
    as_stored: Callable[[DataFrame], DataFrame] | None = None,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Rebuild the version history as if a snapshot had been taken after every observation.

    Observations with the same key and timestamp are deduplicated, keeping the greatest ``tie_break``. ``as_stored``
    rounds the tracked values before comparison. Consecutive duplicates, the bulk of a feed, skip this step.
    """
    tracked_values = struct(*tracked)

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = timeline.one_per_moment(df, tie_break)
        if as_stored:
            deduplicated = as_stored(timeline.thinned(deduplicated, tracked_values))
        versions = timeline.link(
            timeline.changes(deduplicated, tracked_values), col(seen_at)
        )
        return versions.select(
            *key,
            *tracked,
            col(seen_at).alias("valid_from"),
            col("after").alias("valid_to"),
        )

    projected = observations.select(*key, *tracked, seen_at, tie_break)
    return apply_over_timelines(
        projected, key, seen_at, build_versions, rows_per_window
    )


def with_adjacent_versions(
    versions: DataFrame,
    key: Sequence[str],
    value: Column,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add each version's ``position`` within its key, and the lag (``before``) and lead (``after``) of ``value``."""

    def link_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.link(df, value)

    return apply_over_timelines(
        versions, key, "valid_from", link_versions, rows_per_window
    )


def corrections(
    versions: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Return versions that differ from their predecessor, with ``version_no``, ``changed_columns`` and ``before``."""
    tracked_values = struct(*tracked)
    previous_values = col("before")
    linked = with_adjacent_versions(versions, key, tracked_values, rows_per_window)
    return linked.where(
        previous_values.isNotNull() & ~tracked_values.eqNullSafe(previous_values)
    ).select(
        *versions.columns,
        col("position").alias("version_no"),
        changed_fields(tracked_values, previous_values, tracked).alias(
            "changed_columns"
        ),
        "before",
    )


def broken_links(
    versions: DataFrame, key: Sequence[str], rows_per_window: int = ROWS_PER_WINDOW
) -> DataFrame:
    """Return versions that violate continuity: a key's intervals must be contiguous and end in one open version."""
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("after")
    violation = first_matching_label(
        {
            "empty_interval": end <= start,
            "left_open": end.isNull() & next_start.isNotNull(),
            "overlap": end > next_start,
            "gap": end < next_start,
            "last_closed": end.isNotNull() & next_start.isNull(),
        }
    )
    linked = with_adjacent_versions(versions, key, start, rows_per_window)
    checked = linked.select(
        *key, start, end, next_start.alias("next_from"), violation.alias("problem")
    )
    return checked.where(col("problem").isNotNull())
