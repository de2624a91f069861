"""DuckDB SQL fragments shared by the ``*_sql`` modules: expressions, column lists and CTEs."""

FEED_HEADER = "['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']"
TRACKED_COLUMNS = "open_price, high_price, low_price, close_price, volume"


def strip_whitespace(expr: str) -> str:
    whitespace_pattern = r"[\pZ\x09-\x0d\x85]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def try_parse_date(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001', try_cast({expr} AS DATE), NULL)"


def finite_or_null(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


def cast_to_price(expr: str) -> str:
    """Build a DECIMAL(18, 6) cast via VARCHAR, so rounding applies to the number's string representation."""
    return f"try_cast({expr}::VARCHAR AS DECIMAL(18, 6))"


def last_rows(count: int) -> str:
    return f"(PARTITION BY symbol ORDER BY bar_date ROWS {count - 1} PRECEDING)"


def rounded_moving_avg(column: str, count: int) -> str:
    """Build a moving average using integer arithmetic, because DuckDB averages decimals as doubles."""
    scaled_sum = (
        f"sum(({column}::DECIMAL(30, 6) * 1000000)::HUGEINT) OVER {last_rows(count)}"
    )
    divisor = f"(10000 * count(*) OVER {last_rows(count)})"
    cents = (
        f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({cents})::DECIMAL(20, 0) * 0.01)::DECIMAL(15, 2)"


def list_changed_columns(
    new_alias: str, old_alias: str, columns: str = TRACKED_COLUMNS
) -> str:
    comparisons = (
        f"if({new_alias}.{name} IS DISTINCT FROM {old_alias}.{name}, '{name}', NULL)"
        for name in columns.split(", ")
    )
    return f"concat_ws(',', {', '.join(comparisons)})"


LATEST_LOADS = """last_loads AS (
    FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY load_ts DESC) = 1)"""
BARS = f"{LATEST_LOADS}, bars AS (FROM last_loads WHERE close_price IS NOT NULL)"
POSITIVE_CLOSE_BARS = f"{LATEST_LOADS}, bars AS (FROM last_loads WHERE close_price > 0)"

METRIC_COLUMNS = (
    "symbol, bar_date, close_price, moving_avg_7d, moving_avg_30d, pct_change, rsi_14"
)
INDICATORS = f"""changes AS (
    SELECT *, row_number() OVER w AS bar_no, lag(close_price) OVER w AS previous,
        (close_price::DECIMAL(19, 6) - previous)::DECIMAL(19, 6) AS price_change,
        if(price_change > 0, price_change, 0) AS gain, if(price_change < 0, -price_change, 0) AS loss,
        close_price::DOUBLE / nullif(previous, 0)::DOUBLE - 1 AS pct_change
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
indicators AS (
    SELECT *, {rounded_moving_avg("close_price", 7)} AS moving_avg_7d,
        {rounded_moving_avg("close_price", 30)} AS moving_avg_30d,
        sum(gain) OVER {last_rows(14)} AS gains, sum(loss) OVER {last_rows(14)} AS losses,
        if(losses = 0, 100, 100 * gains::DOUBLE / (gains + losses)::DOUBLE) AS rsi_14,
        CASE WHEN losses = 0 OR 3 * gains > 7 * losses THEN 'overbought'
            WHEN 7 * gains < 3 * losses THEN 'oversold' ELSE 'neutral' END AS band
    FROM changes)"""

RECORDS = f"""numbers AS (
    SELECT * REPLACE ({finite_or_null("open_price")} AS open_price, {finite_or_null("high_price")} AS high_price,
        {finite_or_null("low_price")} AS low_price, {finite_or_null("close_price")} AS close_price,
        {finite_or_null("adj_close")} AS adj_close, {finite_or_null("volume")} AS volume),
        {try_parse_date("left(bar_time, 10)")} AS bar_date
    FROM raw_bars),
records AS (
    SELECT *, CASE WHEN NOT list_has_all(string_split(header_line, ','), {FEED_HEADER}) THEN 'missing_columns'
        WHEN bar_date IS NULL THEN 'bad_date'
        WHEN close_price IS NULL THEN 'no_close'
        WHEN (low_price <= high_price) IS NOT TRUE THEN 'bad_range'
        WHEN (volume >= 0) IS NOT TRUE THEN 'bad_volume' END AS reason
    FROM numbers),
valid AS (FROM records WHERE reason IS NULL),
rounded AS (
    SELECT * REPLACE ({cast_to_price("open_price")} AS open_price, {cast_to_price("high_price")} AS high_price,
        {cast_to_price("low_price")} AS low_price, {cast_to_price("close_price")} AS close_price,
        {cast_to_price("adj_close")} AS adj_close, volume::VARCHAR::DECIMAL(38, 0) AS volume)
    FROM valid),
batch AS (
    FROM rounded
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, record_id DESC) = 1)"""

LOADED_BARS = f"""{RECORDS}, {LATEST_LOADS}, loaded AS (
    SELECT symbol, bar_date, {TRACKED_COLUMNS}, adj_close, 'feed' AS source_name, fetched_at AS load_ts FROM batch
    UNION ALL FROM last_loads ANTI JOIN batch USING (symbol, bar_date))"""

REQUESTS = f"""requests AS (
    SELECT DISTINCT run_id, {strip_whitespace("item")} AS symbol, run_ts::DATE AS as_of,
        coalesce(lookback_days, 180) AS lookback_days
    FROM (SELECT *, unnest(string_split(symbol_list, ',')) AS item FROM extract_runs) WHERE symbol <> '')"""

HISTORY = f"""last_frames AS (FROM price_frames QUALIFY frame_id = max(frame_id) OVER (PARTITION BY symbol)),
frame_bars AS (
    SELECT *, {try_parse_date("left(bar_time, 10)")} AS bar_date
    FROM (SELECT symbol, fetched_at, unnest(bars, recursive := true) FROM last_frames)),
history AS (SELECT symbol, bar_date, {TRACKED_COLUMNS} FROM frame_bars WHERE bar_date IS NOT NULL)"""


def parse_quote_number(
    key: str, data_type: str = "DOUBLE", pattern: str = r"-?\d+(\.\d+)?"
) -> str:
    expr = f"""(entry ->> '$."{key}"')"""
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"


QUOTES = f"""answers AS (
    SELECT response_id, symbol, json_extract(document, '$."Time Series (Daily)"') AS series
    FROM (SELECT *, try_cast(payload AS JSON) AS document FROM quote_payloads)
    WHERE json_type(document) = 'OBJECT'),
raw_entries AS (
    SELECT response_id, member.key AS date_key, symbol, arg_max_null(member.value, member.id) AS entry
    FROM answers, json_each(series) AS member WHERE json_type(series) = 'OBJECT' GROUP BY ALL),
entries AS (
    SELECT response_id, date_key, symbol, {try_parse_date("date_key")} AS bar_date,
        (row_number() OVER (PARTITION BY response_id ORDER BY date_key DESC))::INT AS recency,
        {parse_quote_number("1. open")} AS open_price, {parse_quote_number("2. high")} AS high_price,
        {parse_quote_number("3. low")} AS low_price, {parse_quote_number("4. close")} AS close_price,
        {parse_quote_number("5. volume", "DECIMAL(38, 0)", "[0-9]+")} AS volume
    FROM raw_entries)"""
