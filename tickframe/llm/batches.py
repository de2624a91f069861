"""Helpers for processing rows in Python as size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.llm.arrays import run_bounds

SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12_000_000

# Takes a batch and returns the output columns in schema order.
BatchTransform = Callable[[pa.RecordBatch], Iterable]


def map_texts(
    docs: DataFrame, func: BatchTransform, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes`` of text each, without splitting documents."""
    _limit_arrow_batch_size(docs.sparkSession)
    return _map_in_arrow(
        docs, lambda batches: iter_text_slices(batches, slice_bytes), func, schema
    )


def map_batches(df: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Apply ``func`` to each Arrow batch that Spark produces, without rebatching."""
    return _map_in_arrow(df, iter, func, schema)


def map_group_batches(
    df: DataFrame, key: str, func: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key``. Group size must be bounded."""
    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key),
        lambda batches: _rebatch_by_group(batches, key),
        func,
        schema,
    )


def map_groups(df: DataFrame, key: str, func: BatchTransform, schema: str) -> DataFrame:
    """Apply ``func`` to each group. Much cheaper than ``applyInArrow`` for millions of small groups."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_per_group(batch: pa.RecordBatch) -> list[pa.Array]:
        groups = (
            batch[start:end]
            for start, end in pairwise(run_bounds(batch[key].to_numpy()))
        )
        return pa.concat_batches(
            [pa.record_batch(list(func(group)), arrow_schema) for group in groups]
        ).columns

    return map_group_batches(df, key, apply_per_group, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of texts, passing nulls as empty strings."""

    def apply_per_slice(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in _slice_ranges(texts, SLICE_BYTES)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_per_slice, return_type)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded model along with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _slice_ranges(batch["text"], slice_bytes)
        )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already configured. Each batch has several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _slice_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        run_bounds(np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes)
    )


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: BatchTransform, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(func(batch)), arrow_schema)
            for batch in rebatch(batches)
        )
        # Python workers are reused across tasks, and their allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Align sorted batches to group boundaries by buffering each batch's last group until it is complete."""
    pending = []
    for batch in batches:
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
