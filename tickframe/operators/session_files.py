"""Parse the session CSV files and validate them at the line and delivery level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    size,
    struct,
    when,
)

from tickframe.functions.csv_text import field_value, split_fields
from tickframe.functions.dates import parse_iso_timestamp
from tickframe.functions.labels import first_matching_label
from tickframe.functions.numbers import parse_integer
from tickframe.functions.once import with_pushdown_barrier

# Field names for each file kind, in column order.
FILE_FIELDS = {
    "channels": ("user_id", "session_id", "channel"),
    "times": ("session_id", "ts"),
}
MAX_TEXT_LENGTH = 32

FILE_KEY = ("delivery_id", "file_kind")
LINE_KEY = (*FILE_KEY, "line_no")


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.where(col("line_no") != 1)


def _select_by_file_kind(values_by_kind: dict[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("file_kind") == kind, value)
            for kind, value in values_by_kind.items()
        )
    )


def _get_field_text(name: str) -> Column:
    index_by_kind = {
        kind: lit(fields.index(name))
        for kind, fields in FILE_FIELDS.items()
        if name in fields
    }
    return field_value(get("fields", _select_by_file_kind(index_by_kind)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed columns for both file kinds and a rejection ``reason``, which is null for valid lines."""
    tokenized_df = lines.withColumn(
        "fields", with_pushdown_barrier(split_fields(col("line_text")))
    )
    raw_fields_df = tokenized_df.withColumns(
        {
            name: _get_field_text(name)
            for name in ("user_id", "session_id", "channel", "ts")
        }
    )
    has_expected_field_count = _select_by_file_kind(
        {kind: size("fields") == len(fields) for kind, fields in FILE_FIELDS.items()}
    )
    user_id = parse_integer(col("user_id"))
    ts = parse_iso_timestamp(col("ts"))
    reason = first_matching_label(
        {
            "bad_shape": ~has_expected_field_count.eqNullSafe(True),
            "bad_user_id": (col("file_kind") == "channels") & user_id.isNull(),
            "too_long": greatest(length("session_id"), length("channel"))
            > MAX_TEXT_LENGTH,
            "bad_ts": col("ts").isNotNull() & ts.isNull(),
        }
    )
    return raw_fields_df.withColumns(
        {"user_id": user_id, "ts": ts, "reason": reason}
    ).drop("fields")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct invalid lines with their rejection ``reason``."""
    validated_df = parse_lines(drop_header_lines(lines)).select(
        *lines.columns, with_pushdown_barrier(col("reason")).alias("reason")
    )
    return validated_df.where(col("reason").isNotNull()).distinct()


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per file, marked ``accepted`` only if no file in its delivery has an invalid line.

    ``first_fault`` identifies the delivery's first invalid line. Lines are pre-aggregated per file before the shuffle.
    """
    line_error = when(
        col("reason").isNotNull(), struct("file_kind", "line_no", "reason")
    )
    known_kind = when(col("file_kind").isin(*FILE_FIELDS), col("file_kind"))
    file_results = (
        parse_lines(drop_header_lines(lines))
        .groupBy(*FILE_KEY, "reason")
        .agg(F.min("line_no").alias("line_no"))
    )
    deliveries = file_results.groupBy("delivery_id").agg(
        collect_set(known_kind).alias("kinds"), F.min(line_error).alias("first_fault")
    )
    is_accepted = col("first_fault").isNull().alias("accepted")
    return deliveries.select(
        "delivery_id",
        explode_outer("kinds").alias("file_kind"),
        is_accepted,
        "first_fault",
    )


def extract_file_rows(lines: DataFrame, files: DataFrame, file_kind: str) -> DataFrame:
    """Return typed rows from the given files of ``file_kind``, deduplicating lines received more than once."""
    selected_lines = (
        drop_header_lines(lines)
        .where(col("file_kind") == file_kind)
        .join(files, list(FILE_KEY), "left_semi")
    )
    return parse_lines(selected_lines.distinct()).select(*FILE_FIELDS[file_kind])
