"""String expressions for symbol lists, keys, document texts and search hits."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

HIT_LINE_FORMAT = "ID: %s, Score: %.4f, Title: %s..."
HIT_TITLE_LENGTH = 70


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def has_alphanumeric(text: Column) -> Column:
    """Return whether the text contains a Unicode letter or digit."""
    return text.rlike(r"[\p{L}\p{N}]")


def list_items(text: Column) -> Column:
    """Split a comma-separated list into distinct, stripped, non-empty items."""
    return array_distinct(array_remove(transform(split(text, ","), strip), ""))


def remove_quotes(label: Column) -> Column:
    """Remove all double quotes from a series label."""
    return replace(label, lit('"'), lit(""))


def bar_key_text(symbol: Column, bar_date: Column) -> Column:
    """A bar's key as one string, such as ``AAA-2024-01-02``."""
    return concat(symbol, lit("-"), bar_date.cast("string"))


def plain_id(text: Column) -> Column:
    """Normalize integer ids of any length, e.g. ``007`` and ``7.0`` to ``7``. Other text is unchanged."""
    return regexp_replace(text, r"\A0*([1-9]\d*+|0)(\.0)?\z", "$1")


def join_first_n(names: Column, count: int) -> Column:
    """Join the first ``count`` names of an array into a comma-separated string."""
    return array_join(F.slice(names, 1, count), ", ")


def join_labelled_parts(parts: Mapping[str, Column]) -> Column:
    """Join the non-empty parts as ``Label: text | Label: text``."""
    return concat_ws(
        " | ",
        *(
            concat(lit(f"{label}: "), empty_to_null(text))
            for label, text in parts.items()
        ),
    )


def hit_line(doc_id: Column, score: Column, title: Column) -> Column:
    """Format a search hit as a single printable line."""
    return format_string(
        HIT_LINE_FORMAT, doc_id, score, null_to_empty(title).substr(1, HIT_TITLE_LENGTH)
    )
