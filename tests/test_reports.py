"""Check that jobs write run reports regardless of the log level."""

import json
import logging

from tests.inputs import day, make_timestamp
from tickframe.plans import csv_loads, quotes, search
from tickframe.sinks.reports import read_latest_report


def make_api_response(close, days):
    bar = {
        "1. open": "1",
        "2. high": "2",
        "3. low": "1",
        "4. close": close,
        "5. volume": "10",
    }
    return json.dumps({"Time Series (Daily)": {str(day(n)): bar for n in days}})


def test_quote_job_reports_row_count_and_first_five_rows(spark, inputs, warehouse):
    input_dir = inputs.land(
        quote_payloads=[
            (1, "A", make_timestamp(9), make_api_response("1.5", range(1, 8))),
            (2, "B", make_timestamp(9), "<html>"),
        ]
    )
    quotes.job_recent_quotes(spark, input_dir, warehouse.root)
    assert read_latest_report(warehouse, "recent_quotes") == {
        "row_count": 7,
        "unloadable_answers": 1,
        "first_rows": [["A", str(day(n)), 1, 2, 1, 1.5, "10"] for n in range(1, 6)],
    }


def test_rejects_unquoted_scientific_notation_and_trailing_content(spark, inputs):
    # These responses are deliberately corrupted for this test.
    payloads = [
        make_api_response("X", [1]).replace('"X"', literal)
        for literal in ("1e2", "-1.5E+2", "100.25")
    ]
    payloads += [
        make_api_response("1", [1]) + suffix
        for suffix in ('],"x":[1', ',"x":null', '},"x":{"y":1')
    ]
    input_dir = inputs.land(
        quote_payloads=[
            (response_id, "A", make_timestamp(9), text)
            for response_id, text in enumerate(payloads)
        ]
    )
    entries = quotes.quote_entries(spark, input_dir).select(
        "response_id", "close_price"
    )
    assert sorted(entries.collect()) == [(0, None), (1, None), (2, 100.25)]


def test_document_job_reports_catalog_row_count(spark, inputs, warehouse):
    input_dir = inputs.land(
        movie_catalog=[{"row_no": 1, "movie_id": "1", "title": "A"}, {"row_no": 2}]
    )
    assert search.job_search_documents(spark, input_dir, warehouse.root).count() == 1
    assert read_latest_report(warehouse, "search_documents") == {"catalog_rows": 2}


def test_read_movie_catalog_logs_row_count(spark, tmp_path, caplog):
    (tmp_path / "movies.csv").write_text('id,title\n1,"Two\nlines"\n2,B\n')
    with caplog.at_level(logging.INFO, "tickframe"):
        csv_loads.read_movie_catalog(spark, str(tmp_path / "movies.csv"))
    assert "has 2 rows" in caplog.text
