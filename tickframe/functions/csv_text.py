"""Strict parsing of single CSV lines. Rejects the unclosed quotes that Spark's CSV parser accepts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tickframe.functions.text import empty_to_null

# A field may start with a double-quoted section, with inner quotes escaped by doubling. Any later quote is literal.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, or return null if it has an unclosed quote."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, regex_fields
    )


def field_value(field: Column) -> Column:
    """Unquote a raw field from ``split_fields`` without trimming it. Empty values become null."""
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_INSIDE_QUOTES})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))
