"""Fuzz tests checking that randomly corrupted synthetic JSON parses the same as with Python's strict parser."""

import json
import random

from pyspark.sql.functions import col, collect_list, lit

from tickframe.functions.json_text import object_names
from tickframe.operators import quotes
from tickframe.session import create_small_df


def damaged(text, count=4000):
    rng = random.Random(4)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", "", *'{}[]",: x1\\\n'])
                + mutated[pos + rng.choice([0, 1, 1, 3]) :]
            )
        yield mutated


def parse_or_none(text, expected_type):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def test_fuzzed_name_lists_match_python_parser(spark):
    def parse_names(payload):
        names = (
            item.get("name")
            for item in parse_or_none(payload, list) or []
            if isinstance(item, dict)
        )
        return [name for name in names if isinstance(name, str) and name]

    payloads = damaged(
        '[{"id": 1, "name": "A"}, {"name": "B", "more": [true, {"k": null}]}, {"name": 3}]'
    )
    rows = (
        create_small_df(spark, zip(payloads), "cell string")
        .select("cell", object_names(col("cell")))
        .collect()
    )
    assert [
        (payload, actual) for payload, actual in rows if actual != parse_names(payload)
    ] == []


def test_fuzzed_quote_responses_match_python_parser(spark):
    def parse_date_keys(payload):
        series = (parse_or_none(payload, dict) or {}).get(quotes.SERIES_KEY)
        return sorted(series) if isinstance(series, dict) else []

    series = {
        "2024-01-01": {"4. close": "1.5", "x": [1]},
        "2024-01-02": {"4. close": None},
    }
    payloads = list(
        damaged(json.dumps({"Meta": {"a": "b"}, quotes.SERIES_KEY: series, "n": 1}))
    )
    responses = create_small_df(
        spark, enumerate(payloads), "response_id bigint, payload string"
    )
    responses = responses.withColumn("symbol", lit("A"))
    keys_by_id = dict(
        quotes.entries(responses)
        .groupBy("response_id")
        .agg(collect_list("date_key"))
        .collect()
    )
    rejected_ids = {
        row.response_id
        for row in quotes.validate_responses(responses).collect()
        if row.problem == "bad_json"
    }
    assert [
        text
        for n, text in enumerate(payloads)
        if sorted(keys_by_id.get(n, [])) != parse_date_keys(text)
    ] == []
    assert [
        text
        for n, text in enumerate(payloads)
        if (n in rejected_ids) != (parse_or_none(text, dict) is None)
    ] == []
