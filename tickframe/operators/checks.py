"""Generic data quality checks: key uniqueness, null checks, and suites that combine them."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tickframe.functions.labels import all_matching_labels


class DataQualityError(RuntimeError):
    """Raised when data violates a constraint that a job depends on."""


def count_rows_per_key(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the rows per key as ``cnt``. Null keys are grouped together."""
    return df.groupBy(*key).agg(F.count("*").alias("cnt"), *extra_aggs)


def repeated_keys(df: DataFrame, key: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return duplicate keys with ``cnt`` and any extra aggregates. An empty result means the check passed."""
    return count_rows_per_key(df, key, *extra_aggs).where(col("cnt") > 1)


def summarize_key_counts(key: Column, count: Column) -> Column:
    """Aggregate per-key counts into the row count, the most frequent key and the number of duplicate keys.

    Ties for the most frequent key are broken by ascending key order, nulls first.
    """
    most_frequent = F.min(
        when(count > 0, struct((-count).alias("rank"), key.alias("key")))
    )
    return struct(
        coalesce(F.sum(count), lit(0)).alias("row_count"),
        most_frequent["key"].alias("top_key"),
        coalesce(F.max(count), lit(0)).alias("top_count"),
        count_if(count > 1).alias("repeated_keys"),
    )


@dataclass(frozen=True)
class KeyAudit:
    """The result of ``audit_key``."""

    row_count: int
    top_key: Row | None
    top_count: int
    repeated_keys: int

    @property
    def passed(self) -> bool:
        return self.repeated_keys == 0

    def raise_if_failed(self, dataset_name: str) -> None:
        if not self.passed:
            raise DataQualityError(f"The key of {dataset_name} is not unique: {self}")


def build_key_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``summarize_key_counts`` result for ``df`` as a single-row DataFrame."""
    return (
        count_rows_per_key(df, key)
        .agg(summarize_key_counts(struct(*key), col("cnt")).alias("audit"))
        .select("audit.*")
    )


def audit_key(df: DataFrame, key: Sequence[str]) -> KeyAudit:
    """Check key uniqueness in one pass. An empty table passes."""
    return KeyAudit(**build_key_report(df, key).first().asDict())


def find_rows_with_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with null required columns, listed in ``null_columns``. An empty result means the check passed."""
    is_null = {name: col(name).isNull() for name in required_columns}
    return df.where(reduce(operator.or_, is_null.values())).withColumn(
        "null_columns", all_matching_labels(is_null)
    )


def count_nulls(df: DataFrame, required_columns: Collection[str] = ()) -> DataFrame:
    """Count nulls in a single scan, returning one row per column. Only required columns can fail."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            lit(name in required_columns).alias("is_required"),
        )
        for name in df.columns
    )
    null_counts = df.agg(array(*column_stats).alias("counts")).select(inline("counts"))
    return null_counts.withColumn(
        "passed", ~col("is_required") | (col("null_count") == 0)
    )


@dataclass(frozen=True)
class NotNull:
    """A check that counts one failure per row with a null in ``column``."""

    name: str
    column: str


@dataclass(frozen=True)
class Unique:
    """A check that counts one failure per duplicated value of ``key``."""

    name: str
    key: tuple[str, ...]


def run_checks(
    df: DataFrame,
    not_null_checks: Sequence[NotNull],
    unique_check: Unique | None = None,
) -> DataFrame:
    """Run the checks on ``df`` in a single pass, returning ``check_name``, ``row_count`` and ``failures``."""
    null_counts = [
        count_if(col(check.column).isNull()).alias(check.name)
        for check in not_null_checks
    ]
    key_counts = count_rows_per_key(
        df, unique_check.key if unique_check else (), *null_counts
    )
    failures = {
        check.name: coalesce(F.sum(check.name), lit(0)) for check in not_null_checks
    }
    if unique_check:
        failures[unique_check.name] = count_if(col("cnt") > 1)
    row_count = coalesce(F.sum("cnt"), lit(0)).alias("row_count")
    results = (
        struct(lit(name).alias("check_name"), row_count, count.alias("failures"))
        for name, count in failures.items()
    )
    return key_counts.agg(array(*results).alias("results")).select(inline("results"))


def preview(df: DataFrame, key: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in key order, for inspecting a table after a load."""
    return df.orderBy(*key).limit(count)
