import csv
import json
import random

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.inputs import day, make_timestamp
from tickframe.operators import extract
from tickframe.plans import csv_loads, forecasts, price_load, quotes, search
from tickframe.session import create_small_df
from tickframe.sources import feeds
from tickframe.sources.inputs import read_input

QUOTE = {
    "1. open": "1",
    "2. high": "2",
    "3. low": "1",
    "4. close": "1.5",
    "5. volume": "9",
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_movie_catalog_preserves_external_csv_values(spark, tmp_path, line_end):
    overviews = [
        " padded ",
        'a "quote", a \\',
        "two\nlines",
        "cr\r\nlf\rcr",
        "#hash",
        '""',
        "\U0001f600" * 20_000,
    ]
    with open(tmp_path / "catalog.csv", "w", newline="", encoding="utf-8") as file:
        rows = [
            ("overview", "budget", "id"),
            *((overview, 1, f"00{i}") for i, overview in enumerate(overviews)),
        ]
        csv.writer(file, lineterminator=line_end).writerows(rows)
    catalog_df = csv_loads.read_movie_catalog(spark, str(tmp_path / "catalog.csv"))
    expected = [(f"00{i}", "", overview) for i, overview in enumerate(overviews)]
    assert (
        sorted(catalog_df.select("movie_id", "title", "overview").collect()) == expected
    )


def test_document_export_round_trips_special_characters(spark, warehouse):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices('a ,"\\\n\r\t#\0\ufeff\u2028', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    ddl = "doc_id string, doc_text string, title string, release_date string, movie_id string"
    documents_df = create_small_df(
        spark, [(text, text, text, "", text) for text in texts], ddl
    )
    assert_same_rows(search.export_documents(warehouse, documents_df), documents_df)
    assert warehouse.read("search_documents").count() == len(texts)


def test_bulk_load_ingests_each_file_once_and_is_atomic(spark, tmp_path, warehouse):
    locations = {
        name: tmp_path / name for name in ("session_channels", "session_times")
    }
    for path in locations.values():
        path.mkdir()

    def write_and_load(file_name, channel_line, time_line):
        (locations["session_channels"] / file_name).write_text(
            f"userId,sessionId,channel\n{channel_line}\n"
        )
        (locations["session_times"] / file_name).write_text(
            f"sessionId,ts\n{time_line}\n"
        )
        return csv_loads.bulk_load(
            warehouse, {name: str(path) for name, path in locations.items()}
        )

    write_and_load("first [1] 50%.csv", '1,s1,"say ""hi"""', "s1,2024-01-01 00:00:00")
    channels_df, times_df = write_and_load("second.csv", "2,s2,", "s2,")
    assert sorted(channels_df.collect()) == [(1, "s1", 'say "hi"'), (2, "s2", None)]
    assert sorted(times_df.collect()) == [("s1", make_timestamp(1)), ("s2", None)]

    with pytest.raises((PySparkException, Py4JJavaError)):
        write_and_load("third.csv", "3,s3,web", "s3,yesterday")
    assert warehouse.read("session_channels").count() == 2


def test_jobs_consume_bars_fetched_from_client(spark, inputs):
    def fake_client(symbol, last_day, days):
        """Return fake bars with a timezone-aware date index and two-level MultiIndex columns."""
        if symbol == "UNKNOWN":
            return pd.DataFrame()
        columns = ["Open", "High", "Low", "Close", "Volume"] + ["Adj Close"] * (
            symbol == "FULL"
        )
        dates = pd.date_range(end=last_day, periods=days, tz="Asia/Tokyo", name="Date")
        return pd.DataFrame(1.0, dates, pd.MultiIndex.from_product([columns, [symbol]]))

    input_dir = inputs.land(
        extract_runs=[(1, make_timestamp(10), "FULL,PARTIAL,UNKNOWN", 2)]
    )
    requests_df = extract.requests(read_input(spark, input_dir, "extract_runs"))
    for _ in range(2):
        feeds.land(feeds.fetch_bars(requests_df, fake_client), input_dir, "raw_bars")
    feeds.land(feeds.fetch_frames(requests_df, fake_client), input_dir, "price_frames")

    coverage_df = price_load.extract_coverage(spark, input_dir).select(
        "symbol", "record_count", "status"
    )
    assert sorted(coverage_df.collect()) == [
        ("FULL", 4, "ok"),
        ("PARTIAL", 4, "skipped"),
        ("UNKNOWN", 0, "no_data"),
    ]
    assert {
        row.bar_date for row in price_load.clean_bars(spark, input_dir).collect()
    } == {day(9), day(10)}
    assert forecasts.job_history_refresh(spark, input_dir).count() == 4


def test_loads_quote_payloads_from_client_and_files(spark, tmp_path, warehouse):
    input_dir = str(tmp_path / "inputs")
    payload = json.dumps({"Time Series (Daily)": {"2024-01-01": QUOTE}}, indent=2)
    symbols_df = create_small_df(spark, [("A",), ("B",)], "symbol string")
    feeds.land(
        feeds.fetch_payloads(symbols_df, {"A": payload}.get),
        input_dir,
        "quote_payloads",
    )
    (tmp_path / "^C+D.X.json").write_text(payload)
    feeds.land(
        feeds.read_payload_files(spark, f"{tmp_path}/*.json"),
        input_dir,
        "quote_payloads",
    )

    stored_df = quotes.job_recent_quotes(spark, input_dir, warehouse.root)
    assert sorted(stored_df.select("symbol", "close_price").collect()) == [
        ("A", 1.5),
        ("^C+D.X", 1.5),
    ]
    assert warehouse.read("unloadable_quotes").select(
        "symbol", "problem"
    ).collect() == [("B", "bad_json")]
