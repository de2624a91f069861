"""Block-wise comparison of two DataFrames using matrix products inside Spark tasks.

Comparing vectors with a join would create a row for every pair. Instead, Spark partitions and shuffles
blocks of bounded size, and only the selected pairs are emitted as rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tickframe.operators.skew import salt_hot_keys

# At 384 floats per vector, a broadcast is at most 6 MB and each side of a tile is about 25 MB.
MAX_BROADCAST_ROWS = 4096
ROWS_PER_TILE = 16_384

_MAX_SCORES_PER_BATCH = 500_000
_PACKED_DTYPE = "<f4"

BlockComparator = Callable[
    [pa.Table, pa.Table], dict[str, pa.ChunkedArray | np.ndarray]
]
"""A function that takes two non-empty blocks and returns result columns keyed by name."""


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row of the matrix, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def to_matrix(block: pa.Table) -> np.ndarray:
    """Convert the equal-length vectors in ``embedding`` (arrays or packed bytes) to a float64 matrix."""
    vectors = block["embedding"].combine_chunks()
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy()
    else:
        values = np.frombuffer(b"".join(vectors.to_pylist()), _PACKED_DTYPE)
    return values.astype(np.float64, copy=False).reshape(len(block), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_packed_bytes(matrix: np.ndarray) -> list[bytes]:
    """Serialize each matrix row as float32 bytes; see ``pack_embeddings``."""
    return [row.tobytes() for row in matrix.astype(_PACKED_DTYPE)]


def compute_direction_keys(unit_vectors: np.ndarray) -> list[bytes]:
    """Hash each unit vector so that vectors equal after rounding to six decimal places share a key."""
    return [
        hashlib.blake2b(row, digest_size=16).digest()
        for row in np.rint(unit_vectors * 1e6).astype(np.int32)
    ]


def iter_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """For each batch of left rows, yield its start index and its dot products with all right rows."""
    batch_size = max(64, _MAX_SCORES_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        yield start, left[start : start + batch_size] @ right.T


def map_blocks(
    df: DataFrame, func: Callable[[pa.Table], dict], schema: StructType
) -> DataFrame:
    """Apply ``func``, which returns result columns keyed by name, to each non-empty block without a shuffle."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from pa.table(func(pa.table(batch)), schema=arrow_schema).to_batches()

    return df.mapInArrow(map_batches, schema)


def pack_embeddings(df: DataFrame) -> DataFrame:
    """Convert ``embedding`` to a binary column of packed float32 values.

    Spark converts an array element by element whenever it is stored or passed to Python, but copies binary
    values in bulk. Packing is worthwhile for vectors that are read several times.
    """
    if df.schema["embedding"].dataType == BinaryType():
        return df

    def pack_block(block: pa.Table) -> dict:
        return {name: block[name] for name in block.column_names} | {
            "embedding": to_packed_bytes(to_matrix(block))
        }

    return map_blocks(
        df, pack_block, df.withColumn("embedding", lit(None).cast("binary")).schema
    )


def compare_broadcast(
    df: DataFrame,
    small_table: pa.Table,
    comparator: BlockComparator,
    schema: StructType,
) -> DataFrame:
    """Broadcast ``small_table`` and compare it with each block of ``df``, avoiding a shuffle."""
    broadcast_table = df.sparkSession.sparkContext.broadcast(small_table)
    return map_blocks(
        df if len(small_table) else df.limit(0),
        lambda block: comparator(block, broadcast_table.value),
        schema,
    )


def compare_by_key(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    comparator: BlockComparator,
    schema: StructType,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Compare left and right rows that share a key. Hot keys are salted into tiles without dropping any pairs."""
    arrow_schema = to_arrow_schema(schema)

    def compare_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not len(left_block) or not len(right_block):
            return arrow_schema.empty_table()
        return pa.table(comparator(left_block, right_block), schema=arrow_schema)

    left_df, right_df, tile_key = salt_hot_keys(left_df, right_df, key, rows_per_tile)
    # Re-alias the columns so the analyzer can distinguish the two sides when they share a source DataFrame.
    return (
        left_df.groupBy(*tile_key)
        .cogroup(right_df.toDF(*right_df.columns).groupBy(*tile_key))
        .applyInArrow(compare_tile, schema)
    )


def compare_all_pairs(
    large_df: DataFrame,
    small_df: DataFrame,
    comparator: BlockComparator,
    schema: StructType,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Compare all pairs of rows, broadcasting ``small_df`` if it is within the row limit and tiling otherwise."""
    head = small_df.limit(max_broadcast_rows + 1).toArrow()
    if len(head) <= max_broadcast_rows:
        return compare_broadcast(large_df, head, comparator, schema)
    left_df, right_df = (
        df.withColumn("everything", lit(0)) for df in (large_df, small_df)
    )
    return compare_by_key(
        left_df,
        right_df,
        ["everything"],
        comparator,
        schema,
        rows_per_tile=4 * max_broadcast_rows,
    )
