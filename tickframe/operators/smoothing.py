"""Simple exponential smoothing, with the weight tuned for each symbol."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, count, sort_array, struct

ALPHA_GRID = np.arange(1, 101) / 100

# Few enough series at a time for their levels under all weights to stay in the processor's cache.
_SERIES_PER_BATCH = 256


def fit_smoothing(points: DataFrame) -> DataFrame:
    """Per symbol, the weight ``alpha`` with the least squared one-step error ``sse``, and the final level.

    ``points`` has one row per symbol and date, so a series is bounded by the calendar. The recursion has
    no built-in form and runs in NumPy, for many series and all weights at once.
    """
    series = points.groupBy("symbol").agg(
        count("*").cast("int").alias("point_count"),
        sort_array(collect_list(struct("bar_date", "close_price")))[
            "close_price"
        ].alias("closes"),
    )

    @arrow_udf("alpha double, sse double, forecast double")
    def tuned(closes: pa.Array) -> pa.Array:
        groups = (
            closes.slice(start, _SERIES_PER_BATCH)
            for start in range(0, len(closes), _SERIES_PER_BATCH)
        )
        return pa.StructArray.from_arrays(
            np.hstack([_grid_search_alpha(g) for g in groups]),
            ["alpha", "sse", "forecast"],
        )

    return series.withColumn("fit", tuned("closes")).select(
        "symbol", "point_count", "fit.*"
    )


def _grid_search_alpha(series: pa.ListArray) -> np.ndarray:
    """Three rows with a column per series: the best weight, its error and its final level."""
    closes = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    levels = np.repeat(closes[starts, None], len(ALPHA_GRID), axis=1)
    squared_errors = np.zeros_like(levels)
    for step in range(1, lengths.max()):
        errors = closes[starts + np.minimum(step, lengths - 1), None] - levels
        errors[lengths <= step] = 0
        squared_errors += errors * errors
        levels += ALPHA_GRID * errors
    best = np.arange(len(series)), squared_errors.argmin(axis=1)
    return np.stack([ALPHA_GRID[best[1]], squared_errors[best], levels[best]])
