"""Helpers for unioning DataFrames by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Combine DataFrames with ``union_all``, prepending a ``source_col`` column with each source's name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*")
        for name, df in dfs_by_source.items()
    )
