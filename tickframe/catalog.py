"""Resolve tables and models by name, so downstream reads always see the latest loaded data.

A name refers to one of the following:

- An input table. ``daily_bars``, ``bar_versions`` and the two session tables only seed warehouse tables,
  so their names resolve to the corresponding warehouse table once it exists.
- Any warehouse table.
- A model or chart dataset. These are not materialized; they are computed from the live price table on every read.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Mapping
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickframe import tables
from tickframe.operators import bars, indicators
from tickframe.schemas import BAR_KEY, INPUT_SCHEMAS
from tickframe.sinks.warehouse import Warehouse
from tickframe.sources.inputs import read_input

# A warehouse directory that a report reads but never writes. If None, the report uses only the input tables.
ReadOnlyWarehouse = Annotated[str | None, "only read"]

_SEEDS = {
    "daily_bars": tables.BARS,
    "bar_versions": tables.BAR_HISTORY,
    **{spec.name: spec for spec in tables.SESSION_TABLES.values()},
}

# Model name -> (upstream table or model, transformation).
MODELS: Mapping[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "staged_bars": ("bars", bars.staged),
    "price_metrics": ("staged_bars", indicators.metrics),
    "chart_closes": ("staged_bars", lambda df: df.select(*BAR_KEY, "close_price")),
    "chart_monthly_volume": ("staged_bars", bars.volume_by_month),
    "chart_daily_return": (
        "price_metrics",
        lambda df: df.select(*BAR_KEY, "pct_change"),
    ),
    "chart_moving_averages": (
        "price_metrics",
        lambda df: df.drop("pct_change", "rsi_14"),
    ),
    "chart_rsi": (
        "price_metrics",
        lambda df: df.select(
            *BAR_KEY,
            "rsi_14",
            lit(indicators.OVERSOLD_THRESHOLD).alias("oversold_below"),
            lit(indicators.OVERBOUGHT_THRESHOLD).alias("overbought_above"),
            indicators.band(col("rsi_14")).alias("band"),
        ),
    ),
}

# Temp views are session-scoped, and jobs sharing a session may resolve the same name to different tables.
_resolve_lock = threading.Lock()


class Catalog:
    """Resolves table and model names against an input directory and an optional warehouse."""

    def __init__(
        self, spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
    ):
        self._spark, self._input_dir = spark, input_dir
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None

    def read(self, name: str) -> DataFrame:
        """Return the current contents of a table or model. Raises ``LookupError`` if the name is unknown."""
        warehouse_tables = self._stored_names()
        if name in INPUT_SCHEMAS:
            input_df = read_input(self._spark, self._input_dir, name)
            in_warehouse = name in _SEEDS and _SEEDS[name].name in warehouse_tables
            return (
                self._warehouse.read(_SEEDS[name].name).select(input_df.columns)
                if in_warehouse
                else input_df
            )
        if name in warehouse_tables:
            return self._warehouse.read(name)
        if name == tables.BARS.name:
            return bars.get_latest_loads(self.read("daily_bars"))
        if name in MODELS:
            source, transform = MODELS[name]
            return transform(self.read(source))
        raise LookupError(f"There is no table or model {name}.")

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, registering the current version of each referenced table or model as a temp view."""
        known_names = {*INPUT_SCHEMAS, *MODELS, tables.BARS.name, *self._stored_names()}
        with _resolve_lock:
            for name in known_names.intersection(re.findall(r"\w+", query.lower())):
                self.read(name).createOrReplaceTempView(name)
            return self._spark.sql(query)

    def publish(self, name: str) -> DataFrame:
        """Register a table or model as a temp view and return its contents."""
        return self.sql(f"TABLE {name}")

    def _stored_names(self) -> list[str]:
        return self._warehouse.table_names() if self._warehouse else []
