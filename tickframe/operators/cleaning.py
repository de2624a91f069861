"""Validate and clean landed feed records to produce daily bars."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, find_in_set, lit

from tickframe.functions.dates import trading_date
from tickframe.functions.labels import first_matching_label
from tickframe.functions.numbers import checked_cast, finite_or_null, is_finite
from tickframe.operators.keys import get_latest_per_key
from tickframe.schemas import BAR_KEY, MEASURE_TYPES, MEASURE_COLUMNS

# Required columns in a feed response, mapped to their landing column names.
FEED_COLUMNS = {
    "Date": "bar_time",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
FETCH_ORDER = ("fetched_at", "record_id")


def lacks_column(name: str) -> Column:
    """Return whether a record's header line has no field that exactly matches ``name``."""
    return find_in_set(lit(name), "header_line") == 0


def has_required_columns() -> Column:
    """Return whether a record's header line contains every required column."""
    # Fast path: nearly all responses use one of two column orders, and matching those avoids seven searches.
    first_column, *other_columns = FEED_COLUMNS
    is_common_header = col("header_line").isin(
        ",".join(FEED_COLUMNS), ",".join([first_column, *sorted(other_columns)])
    )
    return is_common_header | ~reduce(operator.or_, map(lacks_column, FEED_COLUMNS))


def get_validation_rules() -> dict[str, Column]:
    """Return the conditions a landed record must satisfy, keyed by reject reason, in evaluation order.

    A missing open or adjusted close, a negative price and a close outside the day's range are all accepted.
    """
    low = col("low_price")
    high = col("high_price")
    volume = col("volume")
    return {
        "missing_columns": has_required_columns(),
        "bad_date": trading_date(col("bar_time")).isNotNull(),
        "no_close": is_finite(col("close_price")),
        "bad_range": is_finite(low) & is_finite(high) & (low <= high),
        "bad_volume": is_finite(volume) & (volume >= 0),
    }


def is_valid() -> Column:
    """Return a predicate that is true if a record passes every validation rule, and false or null otherwise."""
    return reduce(operator.and_, get_validation_rules().values())


def filter_valid_records(records: DataFrame, *rule_names: str) -> DataFrame:
    """Return the landed records that pass the named validation rules, unchanged."""
    rules = get_validation_rules()
    return records.where(reduce(operator.and_, (rules[name] for name in rule_names)))


def with_bar_date(records: DataFrame) -> DataFrame:
    """Add ``bar_date``, the local trading day, which is null if ``bar_time`` cannot be parsed."""
    return records.withColumn("bar_date", trading_date(col("bar_time")))


def with_finite_measures(records: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null."""
    return records.withColumns(
        {name: finite_or_null(col(name)) for name in MEASURE_COLUMNS}
    )


def clean(records: DataFrame) -> DataFrame:
    """Keep valid records, add ``bar_date`` and replace non-finite measures with null. Does not deduplicate."""
    # The filter has already validated the date format, so a plain cast is enough here.
    valid_df = records.where(is_valid()).withColumn(
        "bar_date", col("bar_time").substr(1, 10).try_cast("date")
    )
    return with_finite_measures(valid_df)


def rejected(records: DataFrame) -> DataFrame:
    """Return the distinct records that ``clean`` drops, with all columns and the first failed rule as ``reason``."""
    reason = first_matching_label(
        {name: ~rule.eqNullSafe(True) for name, rule in get_validation_rules().items()}
    )
    return (
        records.where(~is_valid().eqNullSafe(True))
        .distinct()
        .withColumn("reason", reason)
    )


def with_stored_types(bars: DataFrame) -> DataFrame:
    """Round the measure columns present in ``bars`` to their stored decimal types, raising on overflow."""
    measures = (name for name in MEASURE_COLUMNS if name in bars.columns)
    return bars.withColumns(
        {name: checked_cast(col(name), MEASURE_TYPES[name], name) for name in measures}
    )


def get_latest_fetches(
    records: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return the most recently fetched valid record per symbol and date, cast to the stored types."""
    valid_df = clean(records).select(*BAR_KEY, *measures, *FETCH_ORDER)
    return with_stored_types(get_latest_per_key(valid_df, BAR_KEY, FETCH_ORDER))
