"""Skew-tolerant lag and lead operations, for tables where one key may account for many of the rows.

A standard window sorts all rows of a key in one task. That works for almost every key, but a bar fetched in
every run has as many rows as there are runs. These hot keys are range-partitioned into slices that are processed
independently, and only the boundary rows of the slices are shuffled to the same task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tickframe.operators.keys import get_latest_per_key
from tickframe.operators.skew import find_hot_keys

ROWS_PER_WINDOW = 200_000


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``key`` and sorted by the ``order`` column, which is unique within a key."""

    key: Sequence[str]
    order: str

    def one_per_moment(self, df: DataFrame, tie_breaker: str) -> DataFrame:
        """Deduplicate on ``key`` and ``order``, keeping the highest ``tie_breaker``. Shares its shuffle with ``link``."""
        return get_latest_per_key(
            df.repartition(*self.key), [*self.key, self.order], [tie_breaker]
        )

    def changes(self, df: DataFrame, value: Column) -> DataFrame:
        """Return the rows whose ``value`` differs from the previous row's. ``value`` must not be null."""
        return (
            self.link(df, value)
            .where(~value.eqNullSafe(col("before")))
            .drop("position", "before", "after")
        )

    def thinned(self, df: DataFrame, value: Column) -> DataFrame:
        """Drop consecutive duplicates of ``value`` where this requires no extra shuffle."""
        return self.changes(df, value)

    def link(self, df: DataFrame, value: Column) -> DataFrame:
        """Add a 1-based ``position``, and the lag and lead of ``value`` as ``before`` and ``after``."""
        window = Window.partitionBy(*self.key).orderBy(self.order)
        return df.withColumns(
            {
                "position": row_number().over(window),
                "before": lag(value).over(window),
                "after": lead(value).over(window),
            }
        )


class SlicedTimeline(Timeline):
    """A ``Timeline`` that gives the same results but uses extra shuffles to avoid processing a whole key in one task.

    ``link`` leaves a ``slice`` column in its output and reuses it on subsequent calls.
    """

    def one_per_moment(self, df: DataFrame, tie_breaker: str) -> DataFrame:
        return get_latest_per_key(df, [*self.key, self.order], [tie_breaker])

    def thinned(self, df: DataFrame, value: Column) -> DataFrame:
        return df

    def link(self, df: DataFrame, value: Column) -> DataFrame:
        if "slice" not in df.columns:
            df = df.repartitionByRange(*self.key, self.order).withColumn(
                "slice", spark_partition_id()
            )
        slice_window = Window.partitionBy(*self.key, "slice").orderBy(self.order)
        linked_df = Timeline([*self.key, "slice"], self.order).link(df, value)
        linked_df = linked_df.withColumn(
            "ends_slice", lead(self.order).over(slice_window).isNull()
        )

        # The first and last rows of a key's slices share one window partition; all other rows stay partitioned by slice.
        is_slice_start = col("position") == 1
        is_slice_end = col("ends_slice")
        boundary_window = Window.partitionBy(
            *self.key, when(~is_slice_start & ~is_slice_end, col("slice"))
        ).orderBy(self.order)
        preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
        merged_df = linked_df.withColumns(
            {
                "before": when(
                    is_slice_start, lag(value).over(boundary_window)
                ).otherwise(col("before")),
                "after": when(
                    is_slice_end, lead(value).over(boundary_window)
                ).otherwise(col("after")),
                "rows_before": F.sum(when(is_slice_end, col("position"))).over(
                    preceding_window
                ),
            }
        )
        offset = coalesce(first("rows_before").over(slice_window), lit(0))
        numbered_df = merged_df.withColumn(
            "position", (offset + col("position")).cast("int")
        )
        return numbered_df.drop("ends_slice", "rows_before")


def apply_over_timelines(
    df: DataFrame,
    key: Sequence[str],
    order_column: str,
    transform_fn: Callable[[DataFrame, Timeline], DataFrame],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Apply ``transform_fn`` using a ``Timeline`` for regular keys and a ``SlicedTimeline`` for hot keys."""
    hot_keys = find_hot_keys([df], key, rows_per_window)
    if hot_keys is None:
        return transform_fn(df, Timeline(key, order_column))
    regular_df = transform_fn(
        df.join(hot_keys, list(key), "left_anti"), Timeline(key, order_column)
    )
    skewed_df = transform_fn(
        df.join(hot_keys, list(key), "left_semi"), SlicedTimeline(key, order_column)
    )
    return regular_df.unionByName(skewed_df.drop("slice"))
