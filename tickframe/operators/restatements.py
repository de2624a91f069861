"""Analyze the causes of restatements in bar history and their impact on closes and moving averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
)

from tickframe.functions.dates import month_start
from tickframe.operators.history import is_valid_at, with_adjacent_versions
from tickframe.operators.indicators import (
    LONG_WINDOW_ROWS,
    symbol_date_window,
    moving_average,
    cumulative_window,
    trailing_window,
)
from tickframe.schemas import BAR_KEY


def find_reverted_versions(versions: DataFrame) -> DataFrame:
    """Return versions whose close was reverted: the previous and next versions share a different close."""
    close = col("close_price")
    previous_close = col("before")
    reverted_df = with_adjacent_versions(versions, BAR_KEY, close).where(
        (previous_close == col("after")) & (previous_close != close)
    )
    return reverted_df.select(
        *BAR_KEY,
        "valid_from",
        "valid_to",
        close.alias("glitch_close"),
        previous_close.alias("usual_close"),
    )


def get_first_and_final_closes(versions: DataFrame) -> DataFrame:
    """Return the closes from each bar's earliest and latest versions."""
    return versions.groupBy(*BAR_KEY).agg(
        min_by("close_price", "valid_from").alias("first_close"),
        max_by("close_price", "valid_from").alias("final_close"),
    )


def compute_moving_average_impact(versions: DataFrame) -> DataFrame:
    """Return the bars whose long moving average differs between first-reported and final closes."""
    running_totals = get_first_and_final_closes(versions).withColumns(
        {
            "bar_no": row_number().over(symbol_date_window()),
            "first_total": F.sum("first_close").over(cumulative_window()),
            "final_total": F.sum("final_close").over(cumulative_window()),
        }
    )
    restated_count = count_if(col("first_close") != col("final_close")).over(
        trailing_window(LONG_WINDOW_ROWS)
    )
    averages = running_totals.select(
        *BAR_KEY,
        "first_close",
        "final_close",
        moving_average(col("first_total"), col("bar_no"), LONG_WINDOW_ROWS).alias(
            "first_avg_30d"
        ),
        moving_average(col("final_total"), col("bar_no"), LONG_WINDOW_ROWS).alias(
            "final_avg_30d"
        ),
        restated_count.cast("int").alias("restated_bars"),
    )
    return averages.where(col("first_avg_30d") != col("final_avg_30d"))


def get_month_end_closes(versions: DataFrame) -> DataFrame:
    """Return each symbol's latest close as of the end of every month that has a version, and that bar's final close.

    Versions that span the same month ends are candidates for the same output rows, so only the latest per span is
    exploded against the list of month ends. The size of that list is bounded by the number of calendar months.
    """
    cutoffs = versions.agg(
        collect_set(add_months(month_start(col("valid_from")), 1))
    ).scalar()
    latest_per_span = versions.groupBy(
        "symbol",
        _ceil_to_month_start(col("valid_from")).alias("from_cutoff"),
        _ceil_to_month_start(col("valid_to")).alias("to_cutoff"),
    ).agg(F.max(struct("bar_date", "valid_from", "close_price")).alias("best"))
    as_of_closes = (
        latest_per_span.withColumnsRenamed(
            {"from_cutoff": "valid_from", "to_cutoff": "valid_to"}
        )
        .withColumn("cutoffs", cutoffs)
        .withColumn("cutoff_date", explode("cutoffs"))
        .where(is_valid_at(col("cutoff_date")))
        .groupBy("cutoff_date", "symbol")
        .agg(F.max("best").alias("best"))
        .select(
            "cutoff_date",
            "symbol",
            "best.bar_date",
            col("best.close_price").alias("known_close"),
        )
    )
    final_closes = get_first_and_final_closes(versions)
    return as_of_closes.join(final_closes, list(BAR_KEY)).select(
        "cutoff_date", *BAR_KEY, "known_close", "final_close"
    )


def _ceil_to_month_start(timestamp: Column) -> Column:
    """Return the earliest month start at or after ``timestamp``."""
    return add_months(month_start(timestamp - expr("INTERVAL 1 MICROSECOND")), 1)
