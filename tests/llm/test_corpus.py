import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, sqrt

from tests.llm.corpora import EDGE_CASE_ROWS, documents, deduplicate_rows
from tickframe.llm import corpus
from tickframe.llm.batches import map_groups


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf[name] = spark.conf.get(name)
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_deduplicates_texts_by_id_and_assigns_folds(spark):
    rows = (
        corpus.deduplicate_texts(documents(spark, EDGE_CASE_ROWS))
        .withColumn("fold", corpus.fold(7))
        .collect()
    )
    assert sorted(rows) == [
        (*row, zlib.crc32(b"%d" % row[0]) % 7)
        for row in deduplicate_rows(EDGE_CASE_ROWS).items()
    ]


def test_filter_by_ids_returns_same_rows_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(spark, EDGE_CASE_ROWS)
    ids = spark.range(9003, 9007).toDF("doc_id")
    broadcast_rows = corpus.filter_by_ids(docs, ids).collect()
    monkeypatch.setattr(corpus, "_BROADCAST_IDS", 3)
    assert (
        sorted(corpus.filter_by_ids(docs, ids).collect()) == sorted(broadcast_rows)
        and len(broadcast_rows) == 5
    )


def test_skewed_partition_is_split_when_joining_with_own_aggregate(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined = df.join(
        corpus.prepare_for_skew_join(df.groupBy("key").agg(F.min("id").alias("first"))),
        "key",
    )
    assert len(joined.collect()) == 60_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_map_groups_preserves_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    sizes = map_groups(
        df,
        "key",
        lambda group: (group["key"][:1], pa.array([len(group)])),
        "key long, size long",
    )
    assert sorted(sizes.collect()) == [(key, 2 * key + 1) for key in range(20)]
