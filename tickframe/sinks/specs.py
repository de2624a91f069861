"""Table specifications. Parquet does not enforce constraints, so they are checked on write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    raise_error,
    when,
)

from tickframe.functions.numbers import checked_cast
from tickframe.sources.csv_files import CSV_OPTIONS


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression used only when the column is missing from a batch."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    dimension: int | None = None
    default: str = "NULL"

    def value_from(self, source_type: str | None) -> Column:
        """Build an expression that casts and validates this field. ``source_type`` is None for a missing column."""
        if source_type is None:
            value = expr(self.default).cast(self.data_type)
        elif source_type == self.data_type:
            value = col(self.name)
        else:
            value = checked_cast(col(self.name), self.data_type, self.name)
        if self.max_length is not None:
            length_error = concat(
                lit(f"{self.name} has more than {self.max_length} characters: "), value
            )
            value = when(
                length(value) > self.max_length, raise_error(length_error)
            ).otherwise(value)
        if self.dimension is not None:
            dimension_error = f"{self.name} must have {self.dimension} values"
            value = when(
                array_size(value) != self.dimension, raise_error(dimension_error)
            ).otherwise(value)
        if self.required:
            value = coalesce(value, raise_error(f"{self.name} must not be null"))
        return value.alias(self.name)


def fields(**data_types: str) -> tuple[Field, ...]:
    """Build fields without constraints or defaults from ``name="type"`` arguments."""
    return tuple(Field(name, data_type) for name, data_type in data_types.items())


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read/write options."""

    name: str
    options: Mapping[str, str]


PARQUET = FileFormat("parquet", {})
CSV = FileFormat("csv", {**CSV_OPTIONS, "multiLine": "true", "lineSep": "\n"})


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and storage layout.

    Without ``fields``, the schema comes from the DataFrame being written. ``partition_by`` is a low-cardinality
    date or numeric SQL expression over the key columns; updates rewrite only the affected partitions.
    """

    name: str
    fields: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    file_format: FileFormat = PARQUET

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Match columns by name, cast them and apply defaults. An invalid cast or constraint violation fails the job."""
        if not self.fields:
            return df
        source_types = dict(df.dtypes)
        return df.select(
            *(field.value_from(source_types.get(field.name)) for field in self.fields)
        )
