"""Helpers for writing streaming micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickframe.session import materialize
from tickframe.sinks.loads import patch
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Table, Warehouse

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming query.

    Set ``every`` (e.g. "1 minute") to keep the query running. Otherwise it processes the available data and stops.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], Sequence[Table]],
    config: Pace,
) -> None:
    """Publish the draft tables that ``process_batch`` returns for each batch. Checkpoint in the warehouse under ``name``."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: warehouse.publish(*process_batch(batch_df))
    )
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start(
        checkpointLocation=f"{warehouse.root}/_streams/{name}"
    ).awaitTermination()


def merge_batch(
    table: Table,
    batch_df: DataFrame,
    combine: Transform,
    group_cols: Sequence[str] = (),
) -> tuple[Table, DataFrame]:
    """Merge a batch into a table. Return the draft table and all of its rows in the affected groups.

    ``combine`` must preserve the columns and reduce each group independently, e.g. by keeping the latest row
    or deduplicating. ``group_cols`` defaults to the table's key.
    """
    if not table.folders:
        initial_table = table.replace(combine(batch_df))
        return initial_table, initial_table.rows()
    group_cols = list(group_cols or table.spec.key)
    incoming_df = materialize(table.spec.conform(combine(batch_df)))
    # For a small batch the semi join is broadcast, and the stored rows are scanned without being shuffled.
    existing_df = table.rows(table.partitions_of(incoming_df)).join(
        incoming_df.select(group_cols), group_cols, "left_semi"
    )
    merged_df = materialize(combine(existing_df.unionByName(incoming_df)))
    return patch(table, merged_df, trim=combine), merged_df


def read_derived_table(
    warehouse: Warehouse,
    state_spec: TableSpec,
    result_spec: TableSpec,
    derive: Transform,
) -> DataFrame:
    """Read a table derived from a state table. Before the first batch, return an empty DataFrame with its schema."""
    table = warehouse.open(result_spec)
    return table.rows() if table.exists else derive(warehouse.open(state_spec).rows())


def maintain_derived_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    state_spec: TableSpec,
    combine: Transform,
    result_spec: TableSpec,
    derive: Transform,
    config: Pace,
) -> DataFrame:
    """Merge a stream into a state table, recompute the affected keys of the result table, and return its rows."""

    def process_batch(batch_df: DataFrame) -> list[Table]:
        state_table, affected_df = merge_batch(
            warehouse.open(state_spec), batch_df, combine, result_spec.key
        )
        return [state_table, patch(warehouse.open(result_spec), derive(affected_df))]

    run_stream(stream_df, warehouse, result_spec.name, process_batch, config)
    return read_derived_table(warehouse, state_spec, result_spec, derive)
