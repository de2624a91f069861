"""Check that skew handling, triggered by low thresholds, returns the same rows as regular joins and windows."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickframe.operators import history, skew


@pytest.fixture(scope="module")
def versions(spark):
    """Return skewed versions where one key holds a third of the rows, with repeated and null values."""
    return spark.range(0, 900, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 200)) AS k",
        "nullif(pmod(xxhash64(id), 3), 0) AS value",
        "timestamp_ntz '2024-01-01' + make_dt_interval(0, int(id)) AS valid_from",
        "valid_from + make_dt_interval(0, int(nullif(id % 7, 5))) AS valid_to",
    )


def test_find_hot_keys_returns_only_keys_above_threshold(versions):
    assert skew.find_hot_keys([versions], ["k"], 50).collect() == [("hot", [6])]
    assert skew.find_hot_keys([versions], ["k"], 1000) is None


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (history.corrections, (["k"], ["value"])),
        (history.broken_links, (["k"],)),
        (
            history.versions_from_observations,
            (["k"], ["value"], "valid_from", "valid_to"),
        ),
    ],
)
@pytest.mark.parametrize("limit", [2, 50])
def test_skew_aware_windows_match_regular_windows(versions, operator, arguments, limit):
    assert_same_rows(
        operator(versions, *arguments, rows_per_window=limit),
        operator(versions, *arguments),
    )


def test_two_sided_skew_join_matches_regular_join_with_bounded_salt_buckets(spark):
    left = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS k", "id % 400 AS a"
    )
    right = spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS k", "id AS b"
    )
    assert_same_rows(
        skew.skew_join(left, right, ["k"], rows_per_tile=20), left.join(right, "k")
    )
    for salted_df in skew.salt_hot_keys(left, right, ["k"], 20)[:2]:
        assert (
            salted_df.groupBy("k", *skew.TILE_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 40
        )


@pytest.mark.parametrize("partitions", [1, 32])
def test_salting_distributes_duplicate_rows_evenly_on_both_sides(spark, partitions):
    left = spark.range(0, 300, numPartitions=partitions).selectExpr(
        "if(id < 290, 0, id) AS k", "'left' AS a"
    )
    right = left.selectExpr("k", "CAST(NULL AS INT) AS b")
    assert_same_rows(
        skew.skew_join(left, right, ["k"], rows_per_tile=20), left.join(right, "k")
    )
    for salted_df in skew.salt_hot_keys(left, right, ["k"], 20)[:2]:
        assert (
            salted_df.groupBy("k", *skew.TILE_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            == 20
        )
