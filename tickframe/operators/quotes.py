"""Parse the quote service's date-keyed JSON responses into typed daily rows.

Each response is a single row, so its entries can be sorted, limited and validated without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    from_json,
    inline,
    isnull,
    posexplode,
    regexp_replace,
    struct,
    transform,
    transform_values,
)

from tickframe.functions.dates import parse_iso_date
from tickframe.functions.json_text import entries_by_key_desc, parse_strict_json
from tickframe.functions.labels import first_matching_label
from tickframe.functions.numbers import parse_decimal, parse_digits
from tickframe.operators.keys import get_latest_per_key
from tickframe.schemas import VOLUME_TYPE

# JSON keys the service uses for the time series and for each entry's fields.
SERIES_KEY = "Time Series (Daily)"
ENTRY_KEYS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}
MAX_RECENT_DATES = 90

_ENTRY_TYPE = (
    "struct<" + ", ".join(f"`{key}`: string" for key in ENTRY_KEYS.values()) + ">"
)
# The JSON parser would normalize an unquoted 1e2 to the string "100.0", so such values are nulled before parsing.
_FIELD_WITH_EXPONENT = r'("\s*+:\s*+)-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d++'


def _parse_payload(series_type: str) -> Column:
    """Parse the payload into a struct, or return null if it is not a well-formed JSON object."""
    return parse_strict_json(
        regexp_replace("payload", _FIELD_WITH_EXPONENT, "$1null"),
        f"struct<`{SERIES_KEY}`: {series_type}>",
    )


def _parse_series_descending() -> Column:
    """Return the payload's series as a (key, value) array in descending key order, or null if it is missing."""
    single_pass_series = _parse_payload(f"map<string, {_ENTRY_TYPE}>")[SERIES_KEY]
    # A non-object entry breaks the single-pass parse, so fall back to parsing each entry separately.
    raw_entries = from_json(_parse_payload("string")[SERIES_KEY], "map<string, string>")
    fallback_series = transform_values(
        raw_entries, lambda _, entry: from_json(entry, _ENTRY_TYPE)
    )
    return entries_by_key_desc(coalesce(single_pass_series, fallback_series))


def _parse_measure(name: str, raw_value: Column, price_type: str = "double") -> Column:
    return (
        parse_digits(raw_value, VOLUME_TYPE)
        if name == "volume"
        else parse_decimal(raw_value, price_type)
    ).alias(name)


def _parse_bar(entry: Column) -> Column:
    measures = (
        _parse_measure(name, entry.value[key]) for name, key in ENTRY_KEYS.items()
    )
    return struct(parse_iso_date(entry.key).alias("bar_date"), *measures)


def explode_raw_entries(responses: DataFrame) -> DataFrame:
    """Return one row per response and ``date_key``, with a 1-based ``recency`` rank and the five fields as strings."""
    return responses.select(
        "*", posexplode(_parse_series_descending()).alias("place", "entry")
    ).select(
        "response_id",
        col("entry.key").alias("date_key"),
        "symbol",
        (col("place") + 1).alias("recency"),
        *(col("entry.value")[key].alias(name) for name, key in ENTRY_KEYS.items()),
    )


def entries(responses: DataFrame, price_type: str = "double") -> DataFrame:
    """Return ``explode_raw_entries`` with ``bar_date`` and typed fields. Invalid dates and values become null."""
    return explode_raw_entries(responses).select(
        "response_id",
        "date_key",
        "symbol",
        parse_iso_date(col("date_key")).alias("bar_date"),
        "recency",
        *(_parse_measure(name, col(name), price_type) for name in ENTRY_KEYS),
    )


def validate_responses(
    responses: DataFrame, max_dates: int = MAX_RECENT_DATES
) -> DataFrame:
    """Return one row per response with its most recent ``bars`` and a ``problem`` code, which is null if it is valid."""

    def any_null(name: str) -> Column:
        return exists(col("bars")[name], isnull)

    validation_error = first_matching_label(
        {
            "bad_json": col("bars").isNull() & _parse_payload("string").isNull(),
            "bad_date": any_null("bar_date"),
            **{f"bad_{name}": any_null(name) for name in ENTRY_KEYS},
        }
    )
    parsed_df = responses.withColumn(
        "bars", transform(F.slice(_parse_series_descending(), 1, max_dates), _parse_bar)
    )
    return parsed_df.select(
        "response_id", "symbol", validation_error.alias("problem"), "bars"
    )


def get_latest_valid_bars(validated_df: DataFrame) -> DataFrame:
    """Return the bars from each symbol's latest valid response."""
    valid_df = validated_df.where(col("problem").isNull()).select(
        "symbol", "response_id", "bars"
    )
    return get_latest_per_key(valid_df, ["symbol"], ["response_id"]).select(
        "symbol", inline("bars")
    )
