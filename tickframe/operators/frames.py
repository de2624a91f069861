"""Flatten per-symbol history frames (arrays of bars) into daily rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from tickframe.operators.cleaning import with_bar_date
from tickframe.operators.keys import get_latest_per_key
from tickframe.schemas import BAR_KEY, TRACKED_COLUMNS


def get_latest_frames(
    frames: DataFrame, measure_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the latest frame for each symbol, reading only ``bar_time`` and ``measure_cols`` from its bars."""
    bars = arrays_zip(
        *(col("bars")[name].alias(name) for name in ("bar_time", *measure_cols))
    )
    return get_latest_per_key(frames.withColumn("bars", bars), ["symbol"], ["frame_id"])


def explode_bars(frames: DataFrame) -> DataFrame:
    """Return one row per bar with a parseable date, keeping the frame's columns. Nothing else is validated."""
    bars = frames.select("*", inline("bars")).drop("bars")
    return with_bar_date(bars).where(col("bar_date").isNotNull())


def get_daily_history(
    frames: DataFrame, measure_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the daily rows of each symbol's latest frame, preserving nulls, NaNs and duplicate dates."""
    return explode_bars(get_latest_frames(frames, measure_cols)).select(
        *BAR_KEY, *measure_cols
    )
