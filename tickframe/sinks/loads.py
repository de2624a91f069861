"""Table load strategies: full refresh, staged upsert, patch, write-audit-publish and SCD Type 2 snapshot."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tickframe.operators import checks, history
from tickframe.session import run_concurrently
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

MAX_PATCHES = 8
MAX_PATCHED_FRACTION = 0.25


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view and return it. No data is written."""
    df.createOrReplaceTempView(name)
    return df


def create_if_not_exists(
    warehouse: Warehouse, spec: TableSpec, first_rows: DataFrame | None = None
) -> Table:
    """Create a typed table if it does not exist, optionally seeded with ``first_rows``, and return the live table."""
    table = warehouse.open(spec)
    if table.exists:
        return table
    warehouse.publish(table if first_rows is None else stage_batch(table, first_rows))
    return warehouse.open(spec)


def overwrite_table(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, allow_empty: bool = True
) -> DataFrame:
    """Overwrite a table, creating it if needed, and return the stored rows."""
    draft = warehouse.open(spec).replace(df)
    stored_df = draft.rows()
    if not allow_empty and stored_df.isEmpty():
        raise ValueError(f"Refusing to replace {spec.name} with an empty batch.")
    warehouse.publish(draft)
    return stored_df


def overwrite_tables(
    warehouse: Warehouse, dfs_by_table: Mapping[str, DataFrame]
) -> None:
    """Overwrite multiple tables, writing them concurrently and publishing them atomically."""
    writes = (
        partial(warehouse.open(TableSpec(name)).replace, df)
        for name, df in dfs_by_table.items()
    )
    warehouse.publish(*run_concurrently(warehouse.spark, *writes))


def compact(warehouse: Warehouse, spec: TableSpec) -> None:
    """Compact the small files left by repeated appends, without changing the table's data."""
    table = warehouse.open(spec)
    warehouse.publish(table.rewrite(table.partitions, lambda df: df.hint("rebalance")))


def stage_batch(table: Table, batch_df: DataFrame, check_key: bool = True) -> Table:
    """Stage a batch for ``upsert`` by writing it with the table's schema and layout.

    Raises on duplicate keys. Pass ``check_key=False`` if the batch is already deduplicated by key.
    """
    staged = table.replace(batch_df)
    if check_key:
        checks.audit_key(staged.rows(), table.spec.key).raise_if_failed(
            f"the batch for {table.spec.name}"
        )
    return staged


def upsert(table: Table, staged: Table, removed: DataFrame | None = None) -> Table:
    """Return a draft with the staged rows upserted and the ``removed`` keys deleted.

    Only the affected partitions are read and rewritten. The staged files are added to the table without
    being copied.
    """
    key = list(table.spec.key)
    affected_keys, affected_partitions = staged.rows().select(*key), staged.partitions
    if removed is not None:
        affected_keys, affected_partitions = affected_keys.union(
            removed.select(*key)
        ), affected_partitions | table.partitions_of(removed)
    if table.starts_as is None and affected_partitions.isdisjoint(table.partitions):
        return table.including(staged)
    return table.rewrite(
        affected_partitions, lambda df: df.join(affected_keys, key, "left_anti")
    ).including(staged)


def patch(
    table: Table,
    updates_df: DataFrame,
    trim: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Table:
    """Return a draft with a merge-on-read upsert, which writes only the updates. Suits sparse changes to large tables.

    Patches are merged into one when there are more than ``MAX_PATCHES``. Once they exceed ``MAX_PATCHED_FRACTION`` of
    the base data they are compacted into it, applying ``trim``, which keeps amortized write amplification bounded.
    """
    if not table.folders:
        return table.replace(updates_df)
    patched = table.patch(updates_df)
    if table.warehouse.bytes_in(
        patched.patches
    ) > MAX_PATCHED_FRACTION * table.warehouse.bytes_in(patched.folders):
        return patched.rewrite((), trim)
    return (
        replace(patched, patches=()).patch(patched.patched_rows())
        if len(patched.patches) > MAX_PATCHES
        else patched
    )


def merge_scd2(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    at: datetime,
    partitions: Collection[str] | None = None,
) -> Table:
    """Return a draft of an SCD Type 2 table with a new version, valid from ``at``, for each new or changed row.

    If all source rows fall into known ``partitions``, pass them to limit the history scan. Raises ``ValueError`` if
    ``at`` precedes the last snapshot, since versions would end before they begin.
    """
    if table.as_of and at < table.as_of:
        raise ValueError(
            f"{table.spec.name} has a snapshot at {table.as_of}; the next one needs a later time than {at}."
        )
    new_versions = table.replace(
        history.build_new_versions(
            source_df, table.rows(partitions), key, tracked_columns, at
        )
    )
    if new_versions.folders:
        table = table.rewrite(
            new_versions.partitions,
            lambda df: history.close_versions(df, new_versions.rows(), key),
        )
    return replace(table.including(new_versions), as_of=at)


@dataclass(frozen=True)
class SwapResult:
    """Result of ``audit_and_swap``: the candidate rows, their audit, the publish status and the live rows."""

    candidate: DataFrame
    audit: checks.KeyAudit | None
    published: bool
    live: DataFrame


def audit_and_swap(
    warehouse: Warehouse, name: str, df: DataFrame, key: Sequence[str] = ()
) -> SwapResult:
    """Write a DataFrame to ``<name>_candidate`` and promote it to the live table only if its key is unique.

    The swap is atomic, and the replaced rows remain available as ``<name>_previous``. A rejected
    candidate is kept for inspection. The audit is skipped if no key is given.
    """
    candidate = warehouse.open(TableSpec(f"{name}_candidate")).replace(df)
    candidate_df = candidate.rows()
    audit = checks.audit_key(candidate_df, key) if key else None
    live = warehouse.open(TableSpec(name))
    if not live.exists:
        live = live.like(candidate)
    if audit and not audit.passed:
        warehouse.publish(candidate)
        log.warning("%s was not published: %s", name, audit)
        return SwapResult(candidate_df, audit, published=False, live=live.rows())
    previous = warehouse.open(TableSpec(f"{name}_previous"))
    warehouse.publish(candidate, live.holding(candidate), previous.holding(live))
    return SwapResult(candidate_df, audit, published=True, live=candidate_df)
