"""Ingestion from live services into the input tables, using a caller-supplied client function.

Each request is a row, so Spark distributes the calls across tasks; repartition the requests to control concurrency.
Responses are non-deterministic, so they should be persisted once, with ``land``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.files import HadoopFileSystem
from tickframe.functions.dates import utc_now
from tickframe.operators.cleaning import FEED_COLUMNS
from tickframe.schemas import INPUT_SCHEMAS, MEASURE_COLUMNS
from tickframe.sources.inputs import input_path, read_input

BarClient = Callable[[str, date, int], pd.DataFrame | None]
"""Takes a symbol, an end date and a lookback in days, and returns bars with the feed's column names."""

_BARS_TYPE = (
    "array<struct<bar_time string, "
    + ", ".join(f"{name} double" for name in MEASURE_COLUMNS)
    + ">>"
)


def _fetch_responses(
    requests_df: DataFrame, fetch: Callable[[dict], dict], response_ddl: str
) -> DataFrame:
    """Call ``fetch`` for each request and add ``fetched_at`` and the response columns."""
    schema = StructType(
        [
            *requests_df.schema,
            *StructType.fromDDL(f"fetched_at timestamp_ntz, {response_ddl}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                record = {**request, **fetch(request), "fetched_at": utc_now()}
                yield pa.RecordBatch.from_pylist([record], arrow_schema)

    return requests_df.mapInArrow(fetch_partition, schema)


def _to_landing_record(pdf: pd.DataFrame | None) -> dict:
    """Convert a client's pandas DataFrame to a header line and bars. Supports a date index and MultiIndex columns."""
    if pdf is None or pdf.empty:
        return {"header_line": "", "bars": []}
    flat_pdf = pdf.set_axis(pdf.columns.get_level_values(0), axis=1).reset_index(
        drop=pdf.index.name is None
    )
    bars_pdf = (
        flat_pdf.reindex(columns=list(FEED_COLUMNS))
        .rename(columns=FEED_COLUMNS)
        .astype({"bar_time": str})
    )
    return {
        "header_line": ",".join(flat_pdf.columns),
        "bars": bars_pdf.to_dict("records"),
    }


def fetch_frames(requests_df: DataFrame, client: BarClient) -> DataFrame:
    """Fetch a ``bars`` array for each request row (``symbol``, ``as_of``, ``lookback_days``)."""

    def fetch_frame(request: dict) -> dict:
        return _to_landing_record(
            client(request["symbol"], request["as_of"], request["lookback_days"])
        )

    return _fetch_responses(
        requests_df, fetch_frame, f"header_line string, bars {_BARS_TYPE}"
    )


def fetch_bars(requests_df: DataFrame, client: BarClient) -> DataFrame:
    """Explode the result of ``fetch_frames`` to one row per bar. Symbols without data produce no rows."""
    return fetch_frames(requests_df, client).select("*", inline("bars")).drop("bars")


def fetch_payloads(
    symbols_df: DataFrame, client: Callable[[str], str | None]
) -> DataFrame:
    """Fetch the quote service's response for each ``symbol`` into the string column ``payload``."""
    return _fetch_responses(
        symbols_df,
        lambda request: {"payload": client(request["symbol"])},
        "payload string",
    )


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved quote service responses, one per ``<symbol>.json`` file."""
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return spark.read.text(path, wholetext=True).select(
        regexp_replace(file_name, r"\.json\z", "").alias("symbol"),
        convert_timezone(None, lit("UTC"), modified_at).alias("fetched_at"),
        col("value").alias("payload"),
    )


def land(responses_df: DataFrame, input_dir: str, name: str) -> None:
    """Append responses to ``raw_bars``, ``price_frames`` or ``quote_payloads``, with IDs above the current maximum."""
    spark = responses_df.sparkSession
    path = input_path(input_dir, name)
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    id_column = schema.names[0]
    max_id = 0
    if HadoopFileSystem(spark, input_dir).exists(path):
        max_id = (
            read_input(spark, input_dir, name).agg(F.max(id_column)).first()[0] or 0
        )
    with_ids_df = responses_df.withColumn(
        id_column, monotonically_increasing_id() + (max_id + 1)
    )
    with_ids_df.to(schema).write.mode("append").parquet(path)
