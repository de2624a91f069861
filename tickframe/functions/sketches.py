"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

# 2^14 registers take about 8 KB and give a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into an HLL sketch. Merge sketches with ``hll_union_agg``."""
    return hll_sketch_agg(value, _LOG_REGISTERS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Return the estimated number of distinct values in a sketch."""
    return hll_sketch_estimate(sketch)
