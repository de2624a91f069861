"""Specifications for the warehouse tables that the jobs maintain."""

from dataclasses import replace

from tickframe.operators.collection import EMBEDDING_DIMENSION
from tickframe.operators.documents import METADATA_COLUMNS
from tickframe.operators.session_files import MAX_TEXT_LENGTH
from tickframe.schemas import (
    BAR_KEY,
    MEASURE_TYPES,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    TRACKED_COLUMNS,
    VOLUME_TYPE,
)
from tickframe.sinks.specs import CSV, Field, TableSpec, fields

# Loads and corrections affect recent dates, so partitioning by month avoids rewriting most of a table.
BY_BAR_MONTH = "trunc(bar_date, 'month')"

BARS = TableSpec(
    "bars",
    (
        Field("symbol", "string", required=True, max_length=16),
        Field("bar_date", "date", required=True),
        *(Field(name, MEASURE_TYPES[name]) for name in MEASURE_COLUMNS),
        Field("source_name", "string", max_length=32, default="'feed'"),
        Field(
            "load_ts",
            "timestamp_ntz",
            default="convert_timezone('UTC', localtimestamp())",
        ),
        # ID of the source record; null for the table's seed rows.
        Field("record_id", "bigint"),
    ),
    key=BAR_KEY,
    partition_by=BY_BAR_MONTH,
)

# The last validated and snapshotted version of the price table. It shares data files with ``bars``.
CHECKED_BARS = replace(BARS, name="checked_bars")
# The price table as of the last indicator refresh. It also shares data files with ``bars``.
REFRESHED_BARS = replace(BARS, name="refreshed_bars")

# Bitmap of the record IDs processed by the price load, one bit per ID.
LOADED_RECORDS = TableSpec("loaded_records", fields(word_no="bigint", seen="bigint"))

BAR_HISTORY = TableSpec(
    "bar_history",
    (
        Field("symbol_date_key", "string", required=True),
        Field("symbol", "string"),
        Field("bar_date", "date"),
        *(Field(name, MEASURE_TYPES[name]) for name in TRACKED_COLUMNS),
        Field("valid_from", "timestamp_ntz", required=True),
        Field("valid_to", "timestamp_ntz"),
    ),
    key=(*BAR_KEY, "valid_from"),
    partition_by=BY_BAR_MONTH,
)

FETCH_HISTORY = TableSpec("fetch_history", key=BAR_HISTORY.key)

LOAD_LEDGER = TableSpec(
    "load_ledger",
    (
        Field("load_date", "date", required=True),
        *(
            Field(name, "bigint")
            for name in ("staged_rows", "inserted_rows", "updated_rows", "table_rows")
        ),
    ),
    key=("load_date",),
)

RUN_LEDGER = TableSpec(
    "run_ledger",
    (
        Field("run_id", "bigint", required=True),
        *(
            Field(name, "bigint")
            for name in (
                "record_count",
                "staged_rows",
                "inserted_rows",
                "updated_rows",
                "stale_rows",
            )
        ),
    ),
    key=("run_id",),
)

STORED_METRICS = TableSpec("stored_metrics", key=BAR_KEY, partition_by=BY_BAR_MONTH)

PRICE_HISTORY = TableSpec(
    "price_history",
    fields(
        symbol="string", bar_date="date", **dict.fromkeys(TRACKED_COLUMNS, "double")
    ),
)

RECENT_QUOTES = TableSpec(
    "recent_quotes",
    (
        Field("symbol", "string", required=True),
        Field("bar_date", "date", required=True),
        *(Field(name, "double") for name in PRICE_COLUMNS),
        Field("volume", VOLUME_TYPE),
    ),
    key=BAR_KEY,
)

SESSION_CHANNELS = TableSpec(
    "session_channels",
    (
        Field("user_id", "bigint", required=True),
        Field("session_id", "string", max_length=MAX_TEXT_LENGTH),
        Field("channel", "string", max_length=MAX_TEXT_LENGTH, default="'direct'"),
    ),
)

SESSION_TIMES = TableSpec(
    "session_times",
    (
        Field("session_id", "string", max_length=MAX_TEXT_LENGTH),
        Field("ts", "timestamp_ntz"),
    ),
)

SESSION_TABLES = {"channels": SESSION_CHANNELS, "times": SESSION_TIMES}

SESSION_FILES = TableSpec(
    "session_files",
    fields(
        delivery_id="bigint",
        file_kind="string",
        accepted="boolean",
        first_fault="struct<file_kind:string,line_no:bigint,reason:string>",
    ),
)

SEARCH_DOCUMENTS = TableSpec("search_documents", file_format=CSV)


def vector_collection(
    name: str, dimension: int, element_type: str, **metadata: str
) -> TableSpec:
    """Build a table spec for dot-product search, with one fixed-dimension unit vector and metadata per document."""
    vector_field = Field(
        "unit_vector", f"array<{element_type}>", required=True, dimension=dimension
    )
    return TableSpec(
        name,
        (Field("doc_id", "string", required=True), *fields(**metadata), vector_field),
        key=("doc_id",),
    )


MOVIE_METADATA = dict.fromkeys(METADATA_COLUMNS, "string")

# Casting an external encoder's unit vectors to float would change about 0.1% of scores by one in the sixth
# decimal place, so the search collection uses doubles while the store for downstream systems uses floats.
VECTOR_COLLECTION = vector_collection(
    "vector_collection",
    EMBEDDING_DIMENSION,
    "double",
    vector_id="bigint",
    **MOVIE_METADATA,
)
VECTOR_STORE = vector_collection(
    "vector_store", EMBEDDING_DIMENSION, "float", vector_id="bigint", norm="double"
)
