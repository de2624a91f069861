"""Input table schemas and column groups shared across modules."""

PRICE_TYPE = "decimal(18,6)"
VOLUME_TYPE = "decimal(38,0)"
AVERAGE_TYPE = "decimal(15,2)"

BAR_KEY = ("symbol", "bar_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# A change in any of these columns creates a new version of a bar. The adjusted close is excluded because
# every dividend restates it for the entire history.
TRACKED_COLUMNS = (*PRICE_COLUMNS, "volume")
MEASURE_COLUMNS = (*TRACKED_COLUMNS, "adj_close")
MEASURE_TYPES = {
    name: VOLUME_TYPE if name == "volume" else PRICE_TYPE for name in MEASURE_COLUMNS
}

_STORED_BAR_DDL = "symbol string, bar_date date, " + ", ".join(
    f"{c} {MEASURE_TYPES[c]}" for c in TRACKED_COLUMNS
)
_FLOAT_PRICES_DDL = ", ".join(f"{name} double" for name in PRICE_COLUMNS)

INPUT_SCHEMAS = {
    "extract_runs": "run_id bigint, run_ts timestamp_ntz, symbol_list string, lookback_days int",
    "raw_bars": (
        "record_id bigint, run_id bigint, fetched_at timestamp_ntz, symbol string, header_line string, "
        f"bar_time string, {_FLOAT_PRICES_DDL}, adj_close double, volume double"
    ),
    "daily_bars": f"{_STORED_BAR_DDL}, adj_close {PRICE_TYPE}, source_name string, load_ts timestamp_ntz",
    "bar_versions": f"{_STORED_BAR_DDL}, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "price_frames": (
        "frame_id bigint, symbol string, fetched_at timestamp_ntz, "
        f"bars array<struct<bar_time string, {_FLOAT_PRICES_DDL}, volume double>>"
    ),
    "quote_payloads": "response_id bigint, symbol string, fetched_at timestamp_ntz, payload string",
    "session_lines": "delivery_id bigint, file_kind string, line_no bigint, line_text string",
    "session_channels": "user_id bigint, session_id string, channel string",
    "session_times": "session_id string, ts timestamp_ntz",
    "movie_catalog": (
        "row_no bigint, movie_id string, title string, original_title string, overview string, "
        "genres string, keywords string, release_date string"
    ),
    "movie_vectors": "vector_id bigint, doc_id string, embedding array<float>",
    "search_queries": "query_id bigint, query_text string, embedding array<float>",
}
