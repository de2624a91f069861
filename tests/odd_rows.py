"""Edge cases for every input table. All rows, including the corrupted ones, are synthetic test data."""

import json
import random
from datetime import datetime
from decimal import Decimal
from math import inf, nan

from tests.inputs import (
    day,
    frame,
    make_timestamp,
    make_raw_bar,
    make_stored_bar,
    version,
)

_random = random.Random(7)
# Falls in the hour skipped by the daylight saving transition in the test time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def _random_closes(days) -> list[tuple[int, float]]:
    return [
        (day_no, round(50 + 10 * _random.random() + day_no % 23, 2)) for day_no in days
    ]


def _make_payload(series: dict) -> str:
    return json.dumps({"Meta Data": {}, "Time Series (Daily)": series})


def _make_quote(close="10.50", volume="7") -> dict:
    return {
        "1. open": "1",
        "2. high": "-2.5",
        "3. low": "0.10",
        "4. close": close,
        "5. volume": volume,
    }


def _make_vector(*leading_values) -> list:
    return [*leading_values, *[0.0] * (384 - len(leading_values))]


_DAILY_BARS = [
    *(
        make_stored_bar("WALK", day_no, close, loaded=399 + (day_no == 40))
        for day_no, close in _random_closes(range(1, 100))
    ),
    *(
        make_stored_bar("GAPPY", day_no, close, loaded=399)
        for day_no, close in _random_closes(range(1, 200, 5))
    ),
    *(make_stored_bar("FLAT", day_no, 5) for day_no in range(1, 40)),
    make_stored_bar("FLAT", 40, 6),
    *(
        make_stored_bar("SIGNS", day_no, close)
        for day_no, close in enumerate(["-1.01", "-1.00", 0, 2, "0.000001"], 1)
    ),
    *(
        make_stored_bar("HUGE", day_no, "999999999999.994999")
        for day_no in range(1, 13)
    ),
    *(
        make_stored_bar("AT70", day_no, close)
        for day_no, close in enumerate(["0.1", "0.8", "0.5"], 1)
    ),
    *(
        make_stored_bar("AT30", day_no, close)
        for day_no, close in enumerate(["0.8", "1.1", "0.4"], 1)
    ),
    make_stored_bar("GAPPY", 11, None),
    make_stored_bar("walk", 1, 3, open_price=None, volume=None, source_name=None),
    make_stored_bar("walk", 2, 4, volume=Decimal(10**30)),
    make_stored_bar("TWICE", 1, 1, loaded=398),
    make_stored_bar("TWICE", 1, 2),
    make_stored_bar("TWICE", 1, 2),
    make_stored_bar("", 1, 1),
    make_stored_bar("NOCLOSE", 300, None),
]

_RAW_BARS = [
    *(
        make_raw_bar(day_no, "WALK", day_no, close, fetched=401 + day_no % 3)
        for day_no, close in _random_closes(range(60, 110))
    ),
    make_raw_bar(200, "WALK", 100, 1.0, fetched=405),
    make_raw_bar(200, "WALK", 100, 1.0, fetched=405),
    make_raw_bar(201, "WALK", 100, 2.0, fetched=405, open_price=nan, adj_close=inf),
    make_raw_bar(202, "WALK", 100, 3.0, fetched=404),
    make_raw_bar(203, "WALK", 100, 3.0000001, fetched=406),
    make_raw_bar(204, "WALK", 100, 3.0000002, fetched=407, adj_close=9.0),
    *(make_raw_bar(300 + day_no, "SPLIT", day_no, 10.0) for day_no in range(1, 6)),
    *(
        make_raw_bar(310 + day_no, "SPLIT", day_no, 5.0, fetched=402, volume=200.0)
        for day_no in (1, 2)
    ),
    *(
        make_raw_bar(310 + day_no, "SPLIT", day_no, 100.0, fetched=402, volume=10.0)
        for day_no in (3, 4)
    ),
    make_raw_bar(320, "SPLIT", 5, 0.0, fetched=402, volume=0.0),
    make_raw_bar(321, "SPLIT", 5, 10.0, fetched=403),
    make_raw_bar(
        -1, "NEW", 1, -0.0000005, volume=0.5, bar_time="2024-01-01T00:00:00+09:00"
    ),
    make_raw_bar(
        2**63 - 1,
        "NEW",
        2,
        0.0,
        volume=0.0,
        low_price=2.0,
        fetched_at=DST_GAP_TIMESTAMP,
    ),
    make_raw_bar(210, "BAD", 1, nan, fetched=410),
    make_raw_bar(210, "BAD", 1, nan, fetched=410),
    make_raw_bar(211, "BAD", 1, None),
    make_raw_bar(212, "BAD", 1, 1.0, low_price=3.0),
    make_raw_bar(213, "BAD", 1, 1.0, high_price=nan),
    make_raw_bar(214, "BAD", 1, 1.0, low_price=-inf),
    make_raw_bar(215, "BAD", 1, 1.0, volume=-1.0),
    make_raw_bar(216, "BAD", 1, 1.0, volume=nan),
    make_raw_bar(
        217, "BAD", 1, 1.0, header_line="Date,Open Interest,High,Low,Adj Close,volume"
    ),
    make_raw_bar(218, "BAD", 1, None, header_line=""),
    *(
        make_raw_bar(220 + i, "BAD", 1, 1.0, bar_time=text)
        for i, text in enumerate(
            [None, "", "2024-02-30", "2024-1-2", " 2024-01-02", "0000-01-01", "2024"]
        )
    ),
]

_VERSIONS = [
    *(
        version("WALK", day_no, close, make_timestamp(day_no + 1))
        for day_no, close in _random_closes(range(1, 50))
    ),
    version("WALK", 5, 500, make_timestamp(184, 3), open_price=None),
    version("FLAT", 1, 5, make_timestamp(2)),
    version("FLAT", 2, 4, make_timestamp(3)),
    version("FLAT", 2, 5, make_timestamp(4)),
    version("FLAT", 3, 5, make_timestamp(4), make_timestamp(32)),
    version("GONE", 1, 1, make_timestamp(2), make_timestamp(5)),
    version("GONE", 1, 1, make_timestamp(4), make_timestamp(4)),
    version("GONE", 1, 2, make_timestamp(32), make_timestamp(184, 3)),
    version("GONE", 1, 3, make_timestamp(200)),
]

_FRAMES = [
    frame(1, "WALK", [(1, 1.0)]),
    frame(2, "WALK", _random_closes(range(95, 0, -2))),
    frame(3, '" WALK"', _random_closes(range(1, 35))),
    frame(4, "FLAT", [(day_no, 5.0) for day_no in range(1, 36)]),
    frame(5, "REPEAT", [(1, 1.0), (1, 1.0), (2, 2.0), (3, 3.0)]),
    frame(6, "SHORT", [(1, 1.0), (2, nan), (3, None), (4, inf), (5, 2.0)]),
    frame(7, "EMPTIED", _random_closes(range(1, 5))),
    frame(8, "EMPTIED", []),
    (9, "NULL", make_timestamp(200), None),
    (
        10,
        "ODD",
        make_timestamp(200),
        [None, {"bar_time": "NaT", "close_price": 1.0}, {"close_price": 1.0}],
    ),
    frame(11, "HUGE", [(1, 1e15), (2, 1.0)]),
]

_PAYLOADS = [
    (
        "WALK",
        _make_payload(
            {
                str(day(day_no)): _make_quote("N/A" if day_no == 1 else "10.50")
                for day_no in range(1, 92)
            }
        ),
    ),
    (
        "WALK",
        _make_payload(
            {
                "2024-02-30": _make_quote(),
                "2024-01-05": _make_quote("1,204.50", "1.5"),
                "2024-01-06": _make_quote(),
            }
        ),
    ),
    (
        "FLAT",
        _make_payload(
            {"2024-01-01": _make_quote("5.004999"), "2024-01-02": _make_quote("5.005")}
        ),
    ),
    (
        "TWICE",
        _make_payload(
            {"2024-01-01": _make_quote("x"), "AGAIN": _make_quote("3")}
        ).replace("AGAIN", "2024-01-01"),
    ),
    (
        "MIXED",
        _make_payload(
            {
                "2024-01-01": 5,
                "2024-01-02": _make_quote(),
                "2024-01-03": None,
                "2024-01-04": [1],
            }
        ),
    ),
    ("NOTICE", _make_payload({"2024-01-01": _make_quote()})),
    ("NOTICE", '{"Note": "try again later"}'),
    ("BROKEN", _make_payload({"2024-01-01": _make_quote()})),
    ("BROKEN", _make_payload({"2024-01-02": _make_quote()})[:-1]),
    ("BROKEN", _make_payload({"2024-01-03": _make_quote()}) + " and more"),
    ("BROKEN", _make_payload({"2024-01-04": _make_quote()}) + "}"),
    ("BROKEN", _make_payload({"2024-01-05": _make_quote()}).replace('"', "'")),
    ("BROKEN", f"[{_make_payload({'2024-01-06': _make_quote()})}]"),
    (
        "BROKEN",
        _make_payload(
            {
                "2024-01-07": _make_quote("1e3"),
                "2024-01-08": _make_quote("1\n"),
                "2024-01-09": {},
            }
        ),
    ),
    *(("BROKEN", text) for text in (None, "", "null", "<html></html>")),
    ("NO_OBJECT", '{"Time Series (Daily)": [1, 2]}'),
]

_DELIVERIES = {
    (1, "channels"): [
        "1,a,web",
        '"2","b","x, ""y"""',
        "-3,c,",
        '4,"", padded ',
        f"5,{'é' * 32},web",
        "6,lone,ads",
    ],
    (1, "times"): [
        "a,2024-12-01 10:00:00",
        f'"b","{DST_GAP_TIMESTAMP}.123456"',
        "c,",
        ",2024-12-01 10:00:00.5",
    ],
    (2, "channels"): ["7,d,web"],
    (2, "times"): [
        "d,2024-02-30 00:00:00",
        "d,2024-12-01 24:00:00",
        "d,2024-12-01T00:00:00",
        "d,,",
        "d",
        "",
    ],
    (3, "channels"): [
        "x,e,web",
        ",e,web",
        " 1,e,web",
        f"{2**63},e,web",
        "1.0,e,web",
        f"1,{'e' * 33},web",
        "1,e",
    ],
    (4, "channels"): ['1,"open,web', '1,"a"b,web', "8,f,fine"],
    (5, "clicks"): ["1,g,web"],
    (6, "times"): [],
}
_LINES = [
    (*file_key, line_no, text)
    for file_key, lines in _DELIVERIES.items()
    for line_no, text in enumerate(["header", *lines], 1)
]

_MANY_NAMES = json.dumps(
    [{"id": i, "name": name} for i, name in enumerate("ABCDEFGHIJKL")]
)
_CATALOG = [
    (1, "7.0", "", " Red Sky　", "A voyage.", _MANY_NAMES, _MANY_NAMES, "2015-01-01"),
    (
        2,
        "007",
        'Say "hi", \\ ok',
        None,
        "two\nlines\r\nand\rmore ",
        "[{'id': 1, 'name': 'War'}]",
        "[]",
        "2016-02-29",
    ),
    (
        3,
        "8",
        " ",
        "Hidden",
        "\U0001f600" * 80,
        '[1, {"id": 2}, {"name": ""}, null, {"name": "B"}]',
        "5",
        "2015-02-30",
    ),
    (
        4,
        "x9",
        "\U0001f600" * 80,
        None,
        None,
        '{"name": "A"}',
        '[{"name": "A"}',
        "2020-01-01",
    ),
    (
        5,
        "10",
        None,
        None,
        "\t",
        '[{"name": "A"}] tail',
        '[{"name": 5}, {"name": "\\u00e9 "}]',
        "2020-01-01",
    ),
    (6, None, "No id", None, "Text", None, None, None),
    (7, "", "Empty id", None, "Text", "", "unknown", ""),
    (
        8,
        "0" + "9" * 40,
        "#Long id",
        None,
        '""',
        '["{\\"name\\": \\"A\\"}"]',
        None,
        " 1998 ",
    ),
    (9, "000", "Zero", None, "\\", None, None, "2014-12-31"),
    (10, "8", None, None, None, None, None, "2021-05-05"),
]

_VECTORS = [
    ("movie-7", _make_vector(9.0, 9.0)),
    ("movie-7", _make_vector(1.0)),
    ("movie-7", _make_vector(nan, 1.0)),
    ("movie-8", _make_vector(3.0, 4.0)),
    ("movie-x9", _make_vector(6.0, 8.0)),
    ("movie-10", _make_vector(0.0, 1e-30)),
    ("movie-0", _make_vector(-3e38, 3e38)),
    ("orphan", _make_vector(1.0, 1.0, 1.0, 1.0)),
    *(
        ("unusable", invalid_vector)
        for invalid_vector in (
            None,
            [],
            [1.0],
            _make_vector(),
            _make_vector(-0.0),
            _make_vector(None, 1.0),
            _make_vector(-inf),
        )
    ),
]

TABLES = {
    "extract_runs": [
        (1, make_timestamp(50, 2), " WALK, , BAD\t,WALK,walk,UNKNOWN", 10),
        (2, make_timestamp(181), "WALK,NOCLOSE,TWICE", None),
        (3, make_timestamp(50), None, 5),
        (4, make_timestamp(50), "WALK", 0),
        (5, make_timestamp(400), "NOCLOSE,TWICE,", 2**31 - 1),
    ],
    "raw_bars": _RAW_BARS,
    "daily_bars": _DAILY_BARS,
    "bar_versions": _VERSIONS,
    "price_frames": _FRAMES,
    "quote_payloads": [
        (i, symbol, make_timestamp(300), text)
        for i, (symbol, text) in enumerate(_PAYLOADS)
    ],
    "session_lines": _LINES + _LINES[:4],
    "session_channels": [
        *[(1, "copied", "web")] * 3,
        (1, "same-time", None),
        (1, "later", ""),
        (2, "disputed", "web"),
        (2, "disputed", "Web"),
        (3, "null-or-empty", None),
        (3, "null-or-empty", ""),
        (4, "timeless", "ads"),
        (5, "two-times", "ads"),
        (6, "only-here", "ads"),
        (7, "", "ads"),
        *[(8, None, "ads")] * 3,
    ],
    "session_times": [
        *[("copied", DST_GAP_TIMESTAMP)] * 2,
        ("same-time", DST_GAP_TIMESTAMP),
        ("later", make_timestamp(71)),
        ("disputed", make_timestamp(1)),
        ("null-or-empty", make_timestamp(1)),
        ("timeless", None),
        ("two-times", make_timestamp(100)),
        ("two-times", None),
        ("ONLY-HERE", None),
        ("", make_timestamp(366, 23)),
        (None, make_timestamp(1)),
    ],
    "movie_catalog": _CATALOG,
    "movie_vectors": [(i, *row) for i, row in enumerate(_VECTORS)],
    "search_queries": [
        (1, "red sky", _make_vector(1.0)),
        (2, " RED SKY\t", _make_vector(250.0)),
        (3, None, _make_vector(0.0, -1.0)),
        (4, " ", _make_vector()),
        (5, "?!", None),
    ],
}
