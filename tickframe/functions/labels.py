"""Build labels from named conditions, such as a reject reason or a list of changed columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def changed_fields(new: Column, old: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    return all_matching_labels(
        {name: ~new[name].eqNullSafe(old[name]) for name in field_names}
    )
