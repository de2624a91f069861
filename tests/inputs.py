"""Helpers for building small input tables."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.schemas import INPUT_SCHEMAS

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


class InputFolder:
    """A directory of input tables. Each ``land`` call appends one Parquet file to each given table."""

    def __init__(self, root: Path):
        self.root = root
        self.files = 0

    def land(self, **tables: list) -> str:
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            records = [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(schema.names, row, strict=True))
                )
                for row in rows
            ]
            table_dir = self.root / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            self.files += 1
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_dir / ".landing"
            )
            (table_dir / ".landing").rename(table_dir / f"{self.files:03d}.parquet")
        return str(self.root)


def day(day_no: int) -> date:
    """Convert a day number to a date, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_no)


def make_timestamp(day_no: int, hour: int = 0) -> datetime:
    return datetime(2023, 12, 31, hour) + timedelta(day_no)


def _make_ohlcv(close) -> dict:
    price = None if close is None else Decimal(str(close))
    return {
        "open_price": price,
        "high_price": price,
        "low_price": price,
        "close_price": price,
        "volume": Decimal(100),
    }


def make_stored_bar(
    symbol: str, day_no: int, close, loaded: int = 400, **other
) -> dict:
    key = {"symbol": symbol, "bar_date": day(day_no)}
    return (
        key
        | _make_ohlcv(close)
        | {"source_name": "archive", "load_ts": make_timestamp(loaded)}
        | other
    )


def version(
    symbol: str,
    day_no: int,
    close,
    valid_from: datetime,
    valid_to: datetime | None = None,
    **other,
) -> dict:
    key = {"symbol": symbol, "bar_date": day(day_no)}
    return (
        key
        | _make_ohlcv(close)
        | {"valid_from": valid_from, "valid_to": valid_to}
        | other
    )


def make_raw_bar(
    record_id: int,
    symbol: str,
    day_no: int,
    close: float | None,
    fetched: int = 401,
    **other,
) -> dict:
    metadata = {
        "record_id": record_id,
        "run_id": 1,
        "fetched_at": make_timestamp(fetched),
        "header_line": HEADER,
    }
    defaults = {
        "open_price": 1.0,
        "high_price": 2.0,
        "low_price": 1.0,
        "adj_close": 1.0,
        "volume": 100.0,
    }
    return (
        metadata
        | {"symbol": symbol, "bar_time": str(day(day_no)), "close_price": close}
        | defaults
        | other
    )


def frame(frame_id: int, symbol: str, closes: list[tuple[int, float | None]]) -> tuple:
    bars = [
        {"bar_time": f"{day(day_no)}T00:00:00+09:00", "close_price": close}
        for day_no, close in closes
    ]
    return frame_id, symbol, make_timestamp(200), bars
