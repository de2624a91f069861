from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, transform

from tickframe.functions import csv_text, dates, json_text, numbers, text, vectors
from tickframe.session import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (input, expected) pairs."""

    def assert_cases(expression, cases, data_type="string"):
        df = create_small_df(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        assert [row[0] for row in df.select(expression(col("value"))).collect()] == [
            expected for _, expected in cases
        ]

    return assert_cases


def test_trading_date_uses_local_date(check):
    valid = ["2024-01-02", "2024-01-02T00:00:00+09:00", "2024-01-02 23:59:59-05:00"]
    invalid = ["2023-02-29", "2024-1-2", "2024", "01/02/2024", "", None]
    check(
        dates.trading_date,
        [(s, date(2024, 1, 2)) for s in valid] + [(s, None) for s in invalid],
    )


def test_timestamps_ignore_daylight_saving(check):
    cases = [
        ("2024-03-10 02:30:00.5", datetime(2024, 3, 10, 2)),
        ("2024-03-10 02:30:00\n", None),
    ]
    check(lambda value: dates.hour_start(dates.parse_iso_timestamp(value)), cases)


def test_symbol_lists_are_stripped_and_deduplicated(check):
    check(
        text.list_items,
        [(" AAA, ,BBB,AAA", ["AAA", "BBB"]), (" a\t,A", ["a", "A"]), ("", [])],
    )


def test_plain_id(check):
    check(
        text.plain_id,
        [
            ("007", "7"),
            ("7.0", "7"),
            ("000.0", "0"),
            ("70", "70"),
            ("07.5", "07.5"),
            ("x07", "x07"),
        ],
    )


def test_hit_line_always_ends_with_ellipsis(check):
    cases = [
        (None, "ID: a, Score: 0.1235, Title: ..."),
        ("é" * 71, f"ID: a, Score: 0.1235, Title: {'é' * 70}..."),
    ]
    check(lambda title: text.hit_line(lit("a"), lit(0.12346), title), cases)


def test_object_names(check):
    with_name = [
        '[{"id":1,"name":"A"},{"id":2},{"name":""}]',
        "[{'id':1,'name':'A'}]",
        '[1,{"name":"A"},{"name":2}]',
    ]
    without_names = [
        '{"name":"A"}',
        "oops",
        "[]",
        None,
        "5",
        "[{'id':None,'name':'A'}]",
        '[{"name":"A"}]]',
    ]
    without_names += [
        '[{"name":"A"}]' + suffix
        for suffix in ('],"x":[1', ',"x":[]', '},"body":{"value":[]', "}}")
    ]
    duplicate_key = ('[{"name":"A","name":"B"}]', ["B"])
    apostrophe = ("""[{'name': "it's"}]""", ["it's"])
    cases = [(payload, ["A"]) for payload in with_name] + [
        (payload, []) for payload in without_names
    ]
    check(json_text.object_names, [*cases, duplicate_key, apostrophe])


def test_csv_fields(check):
    cases = [
        ("a,, b ", ["a", None, " b "]),
        ('"a,""b""","",c', ['a,"b"', None, "c"]),
        ('"' + 'x""' * 50_000 + '"', ['x"' * 50_000]),
        ('"open', None),
        ('a,"open"",b', None),
        ('1,s1,say "hi" now', ["1", "s1", 'say "hi" now']),
        ('a"b,"c,"d"e', ['a"b', 'c,d"e']),
    ]
    check(
        lambda line: transform(csv_text.split_fields(line), csv_text.field_value), cases
    )


def test_is_valid_vector(check):
    invalid = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, nan],
        [1.0, None],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    cases = [([-1.0, 0.0], True), ([1e-40, 0.0], True)] + [
        (vector, False) for vector in invalid
    ]
    check(
        lambda vector: vectors.is_valid_vector(vector, 2).eqNullSafe(True),
        cases,
        "array<float>",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_rounds_and_raises_on_overflow_regardless_of_ansi_mode(
    spark, check, ansi
):
    def cast(value):
        return numbers.checked_cast(value, "decimal(3,1)", "price")

    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        check(
            cast,
            [(0.25, Decimal("0.3")), (-0.25, Decimal("-0.3")), (None, None)],
            "double",
        )
        with pytest.raises(PySparkException, match="price does not fit"):
            check(cast, [(100.0, None)], "double")
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
