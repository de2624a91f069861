"""Atomic commits for plain Parquet tables, using immutable data folders and a versioned manifest.

Overwriting a Parquet folder in place loses data if the job fails midway. Instead, each change writes a new
folder and returns a draft: an uncommitted snapshot that readers cannot see. ``Warehouse.publish`` commits any
number of drafts atomically by adding a manifest that lists each table's folders. Published folders are never
modified, so concurrent readers are unaffected. Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import bisect
import dataclasses
import json
import threading
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tickframe.files import HadoopFileSystem
from tickframe.operators.keys import get_latest_per_key
from tickframe.operators.unions import union_all
from tickframe.session import new_scratch_path
from tickframe.sinks.specs import FileFormat, TableSpec

_PARTITION_COLUMN = "part"
_publish_lock = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer published the table after this draft was opened."""


@dataclass(frozen=True, eq=False)
class Table:
    """An immutable snapshot of a table. Write methods return a new snapshot.

    ``patches`` are merge-on-read folders, oldest first, whose rows supersede earlier rows with the same key.
    ``as_of`` is an optional high-water mark: the time up to which a job has loaded the table.
    """

    warehouse: Warehouse
    spec: TableSpec
    schema: StructType | None
    folders: tuple[str, ...] = ()
    version: int = 0
    starts_as: DataFrame | None = None
    patches: tuple[str, ...] = ()
    as_of: datetime | None = None

    @property
    def exists(self) -> bool:
        """Whether the table had been published when it was opened."""
        return self.version > 0

    @property
    def partitions(self) -> frozenset[str]:
        """The stored partition values. An unpartitioned table has a single value, the empty string."""
        return frozenset(map(_parse_partition_value, self.folders))

    def changed_since(self, previous: Table) -> frozenset[str]:
        """Return the partitions written since a previous snapshot of this table."""
        return frozenset(
            map(_parse_partition_value, set(self.folders) - set(previous.folders))
        )

    def partitions_of(self, df: DataFrame) -> frozenset[str]:
        """Return the distinct values of this table's partition expression in ``df``."""
        partitions_df = df.select(
            expr(self.spec.partition_by or "''").cast("string")
        ).distinct()
        return frozenset(value for (value,) in partitions_df.collect())

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``partitions``. Rows from other partitions may still be returned."""
        if self.starts_as is not None:
            return self.starts_as
        if self.schema is None:
            raise LookupError(
                f"There is no table {self.spec.name} in {self.warehouse.root}."
            )
        base_df = self._load(
            [
                f
                for f in self.folders
                if partitions is None or _parse_partition_value(f) in partitions
            ]
        )
        if not self.patches:
            return base_df
        unpatched_df = base_df.join(
            self._load(self.patches), list(self.spec.key), "left_anti"
        )
        return unpatched_df.unionByName(self.patched_rows()).select(*self.schema.names)

    def patched_rows(self) -> DataFrame:
        """Return the latest row per key across all patches."""
        patch_dfs = (
            self._load([folder]).withColumn("patch_no", lit(n))
            for n, folder in enumerate(self.patches)
        )
        return get_latest_per_key(
            union_all(patch_dfs), self.spec.key, ["patch_no"]
        ).drop("patch_no")

    def replace(self, df: DataFrame) -> Table:
        """Return a draft with the table's contents replaced by ``df``."""
        return self.like(self)._write(self.spec.conform(df), keep=())

    def patch(self, df: DataFrame) -> Table:
        """Return a draft with ``df`` upserted as a patch. Only ``df`` is written, and its keys must be unique."""
        unpartitioned = dataclasses.replace(
            self, spec=dataclasses.replace(self.spec, partition_by=None)
        )
        return dataclasses.replace(
            self, patches=self.patches + unpartitioned.replace(df).folders
        )

    def append(self, df: DataFrame) -> Table:
        """Return a draft with ``df`` appended, without reading the stored rows."""
        df = self.spec.conform(df)
        if self.starts_as is not None:
            df = self.starts_as.unionByName(df)
        return self._write(df, keep=self.folders)

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> Table:
        """Return a draft with ``transform`` applied to the given partitions; the others are not read.

        Patches are compacted into the base data, so the partitions they affect are added to ``partitions``.
        """
        partitions = {
            *partitions,
            *(self.partitions_of(self._load(self.patches)) if self.patches else ()),
        }
        transformed_df = transform(self.rows(partitions)).select(*self.schema.names)
        return self.like(self)._write(
            transformed_df, keep=self.without(partitions).folders
        )

    def without(self, partitions: Collection[str]) -> Table:
        """Return a draft with the given stored partitions dropped."""
        remaining_folders = tuple(
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partitions
        )
        return dataclasses.replace(self, folders=remaining_folders)

    def including(self, draft: Table) -> Table:
        """Return a draft that also references the folders of another draft of this table, without copying them."""
        base = self if self.starts_as is None else self._write(self.starts_as, keep=())
        return dataclasses.replace(
            base, schema=draft.schema, folders=base.folders + draft.folders
        )

    def holding(self, other: Table) -> Table:
        """Return a draft that is a zero-copy clone of another table."""
        return self.like(other).including(other)

    def like(self, other: Table) -> Table:
        """Return an empty draft with another table's schema."""
        return dataclasses.replace(
            self, schema=other.schema, folders=(), patches=(), starts_as=None
        )

    def _load(self, folders: Collection[str]) -> DataFrame:
        spark = self.warehouse.spark
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return spark.range(1).select(*null_columns).limit(0)
        paths = [f"{self.warehouse.root}/{folder}" for folder in folders]
        return spark.read.load(
            paths,
            self.spec.file_format.name,
            self.schema,
            **self.spec.file_format.options,
        )

    def _write(self, df: DataFrame, keep: tuple[str, ...]) -> Table:
        folder = f"{self.spec.name}/{uuid.uuid4().hex}"
        path = f"{self.warehouse.root}/{folder}"
        file_format = self.spec.file_format
        if self.spec.partition_by is None:
            df.write.options(**file_format.options).save(path, file_format.name)
            new_folders = [folder]
        else:
            # Rebalance to write few, evenly sized files per partition and split skewed partitions across tasks.
            rebalanced_df = df.withColumn(
                _PARTITION_COLUMN, expr(self.spec.partition_by)
            ).hint("rebalance", _PARTITION_COLUMN)
            rebalanced_df.write.options(**file_format.options).save(
                path, file_format.name, partitionBy=_PARTITION_COLUMN
            )
            new_folders = self.warehouse.partition_folders(folder)
        return dataclasses.replace(
            self, schema=df.schema, folders=(*keep, *new_folders), starts_as=None
        )


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


class Warehouse:
    """A collection of tables under one root folder, which defaults to a new path in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.files = HadoopFileSystem(spark, self.root)
        self._listings = f"{self.root}/_published"

    def open(self, spec: TableSpec, starts_as: DataFrame | None = None) -> Table:
        """Return the current snapshot of a table.

        An unpublished table is either empty or seeded with ``starts_as``, whose rows are used as is.
        Seed rows are written together with the first change to avoid writing them twice.
        """
        entry = self._latest()[1].get(spec.name)
        if entry:
            # The stored layout takes precedence, so a changed spec cannot make an upsert miss existing rows.
            file_format = FileFormat(**entry["file_format"])
            spec = dataclasses.replace(
                spec, partition_by=entry["partition_by"], file_format=file_format
            )
            return Table(
                self,
                dataclasses.replace(spec, key=spec.key or tuple(entry.get("key", ()))),
                StructType.fromJson(entry["schema"]),
                tuple(entry["folders"]),
                entry["version"],
                patches=tuple(entry.get("patches", ())),
                as_of=entry.get("as_of") and datetime.fromisoformat(entry["as_of"]),
            )
        if starts_as is not None:
            starts_as = starts_as.select(
                *([field.name for field in spec.fields] or ["*"])
            )
            return Table(self, spec, starts_as.schema, starts_as=starts_as)
        return Table(self, spec, StructType.fromDDL(spec.ddl) if spec.fields else None)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.open(TableSpec(name)).rows()

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        return sorted(self._latest()[1])

    def retired_folders(self) -> list[str]:
        """List the folders that no live table references. They are safe to delete once no job or reader is running."""
        manifest = self._latest()[1]
        referenced = {
            folder
            for entry in manifest.values()
            for folder in entry["folders"] + entry.get("patches", [])
        }
        referenced_parents = {
            folder.rpartition("/")[0]
            for folder in referenced
            if _parse_partition_value(folder)
        }
        names = (name for name in self.files.names(self.root) if name in manifest)
        data_dirs = {
            f"{name}/{folder}"
            for name in names
            for folder in self.files.names(f"{self.root}/{name}")
        }
        partition_dirs = {
            path
            for folder in referenced_parents
            for path in self.partition_folders(folder)
        }
        return sorted(
            f"{self.root}/{folder}"
            for folder in (data_dirs | partition_dirs) - referenced_parents - referenced
        )

    def bytes_in(self, folders: Collection[str]) -> int:
        """Return the total size of the given folders in bytes."""
        return sum(self.files.size(f"{self.root}/{folder}") for folder in folders)

    def partition_folders(self, folder: str) -> list[str]:
        """List the partition folders in a write's output folder. All paths are relative to the warehouse root."""
        names = self.files.names(f"{self.root}/{folder}")
        return sorted(
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )

    def publish(self, *drafts: Table) -> None:
        """Commit all drafts atomically."""
        if any(draft.starts_as is not None for draft in drafts):
            raise ValueError(
                "A table's starting rows are stored by its first change; publish that instead."
            )
        with _publish_lock:
            version, manifest = self._latest()
            for draft in drafts:
                if manifest.get(draft.spec.name, {}).get("version", 0) != draft.version:
                    raise ConcurrentModificationError(
                        f"{draft.spec.name} changed after it was opened."
                    )
                manifest[draft.spec.name] = {
                    "version": version + 1,
                    "schema": draft.schema.jsonValue(),
                    "partition_by": draft.spec.partition_by,
                    "file_format": dataclasses.asdict(draft.spec.file_format),
                    "key": draft.spec.key,
                    "folders": draft.folders,
                    "patches": draft.patches,
                    "as_of": draft.as_of and draft.as_of.isoformat(),
                }
            self.files.create_text(
                self._listings, f"{version + 1}.json", json.dumps(manifest)
            )

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest. Versions are contiguous, which allows a binary search."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(f"{self._listings}/{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return version, (
            json.loads(self.files.read_text(f"{self._listings}/{version}.json"))
            if version
            else {}
        )
