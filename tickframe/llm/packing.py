"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Only the length histogram is collected to the driver. ``cutting_stock`` turns it into packing patterns, and each piece
is assigned a slot in a pattern by its rank among pieces of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickframe.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
    to_binary,
)
from tickframe.llm.batches import map_texts
from tickframe.llm.corpus import deduplicate_texts
from tickframe.llm.cutting_stock import Pattern, plan_patterns
from tickframe.llm.tokenizing import SLICE_BYTES, TextEncoder
from tickframe.session import materialize, create_small_df

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` within the document, ``length`` and the token ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Null document ids are
    dropped and repeated ones are deduplicated.
    """
    encoder = TextEncoder.shared(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> tuple:
        ids, bounds = encoder.value.encode(batch["text"], end_id)
        n_pieces = -(-np.diff(bounds) // capacity)
        row = parent_indices(sizes_to_bounds(n_pieces))
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_bounds = np.append(bounds[row] + piece * capacity, len(ids))
        return (
            batch["doc_id"].take(row),
            piece,
            piece * capacity,
            np.diff(piece_bounds),
            to_binary(ids, piece_bounds),
        )

    return map_texts(
        deduplicate_texts(docs),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        SLICE_BYTES,
    )


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 100_000) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a gap-free ``offset`` in that sequence, keeping all other columns.

    ``doc_id`` and ``piece`` identify a piece and break ties, so packing is deterministic. Raises ``ValueError`` if a
    ``length`` is null or not between 1 and ``capacity``. Pieces of the same length are ranked in partitions of about
    ``pieces_per_task`` rows.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop(*_PLACEMENT_COLUMNS))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    slots = create_small_df(
        spark,
        _build_slots(plan_patterns(histogram, capacity)),
        "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long",
    )
    partition_counts = [
        (length, -(-count // pieces_per_task)) for length, count in histogram.items()
    ]
    partitions = create_small_df(spark, partition_counts, "length long, parts long")
    ranked = _rank_within_length(
        materialized.select("length", struct("*").alias("row")).join(
            broadcast(partitions), "length"
        )
    )
    assignments = ranked.join(broadcast(slots), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assignments.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slots(patterns: list[Pattern]) -> list[tuple]:
    """Return one row per pattern and length, with its rank range, copies per sequence, first sequence and offset."""
    rows, next_rank, first_sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * pattern.sequences
            rows.append(
                (length, first_rank, next_rank[length], copies, first_sequence, offset)
            )
            offset += copies * length
        first_sequence += pattern.sequences
    return rows


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each length, salting the key to avoid sending a whole length to one task."""
    salted = pieces.withColumn(
        "part", pmod(xxhash64("row.doc_id", "row.piece"), "parts")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    partition_offsets = (
        salted.groupBy("length", "part").count().withColumn("earlier", preceding_count)
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy("row.doc_id", "row.piece")
    )
    rank = col("earlier") + local_rank - 1
    return salted.join(partition_offsets, ["length", "part"]).select(
        "length", "row", rank.alias("rank")
    )
