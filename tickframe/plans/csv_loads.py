"""Load CSV files directly from a directory rather than from raw lines in a landing table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickframe import tables
from tickframe.functions.numbers import checked_cast
from tickframe.session import create_small_df
from tickframe.sinks.specs import Field, TableSpec
from tickframe.sinks.warehouse import Warehouse
from tickframe.sources import csv_files

log = logging.getLogger(__name__)

LOADED_FILES = TableSpec(
    "loaded_csv_files", (Field("table_name", "string"), Field("path", "string"))
)
_FILES_PER_APPEND = 10_000
_TARGET_SPECS = {spec.name: spec for spec in tables.SESSION_TABLES.values()}


def bulk_load(
    warehouse: Warehouse,
    locations: Mapping[str, str],
    specs: Mapping[str, TableSpec] = _TARGET_SPECS,
) -> list[DataFrame]:
    """Append the CSV files at each location to the corresponding table, and return each table's rows.

    Columns are matched by position. Any malformed row fails the entire load, and already loaded files are skipped.
    """
    spark = warehouse.spark
    load_history = warehouse.open(LOADED_FILES)
    drafts = []
    for table_name, location in locations.items():
        table = warehouse.open(specs[table_name])
        files = spark.read.format("binaryFile").load(location)
        source_files = files.select(
            lit(table_name).alias("table_name"),
            col("_metadata.file_path").alias("path"),
        )
        while new_files := source_files.subtract(load_history.rows()).take(
            _FILES_PER_APPEND
        ):
            paths = [csv_files.to_literal_path(file.path) for file in new_files]
            table = table.append(
                csv_files.read_by_position(spark, paths, table.spec.ddl)
            )
            load_history = load_history.append(
                create_small_df(spark, new_files, LOADED_FILES.ddl)
            )
        drafts.append(table)
    warehouse.publish(*drafts, load_history)
    return [draft.rows() for draft in drafts]


def read_movie_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a downloaded movie catalog using its header row, keep all seven text columns, and log the row count."""
    catalog = csv_files.read_catalog(spark, path)
    if "row_no" in catalog.columns:
        catalog = catalog.withColumn(
            "row_no", checked_cast(col("row_no"), "bigint", "row_no")
        )
    log.info("The catalog at %s has %d rows.", path, catalog.count())
    return catalog
