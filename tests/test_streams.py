"""Final tables must not depend on arrival order, batching, duplicates or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows
from tests.compare import assert_matches_sql
from tests.inputs import make_timestamp, make_raw_bar
from tests.sql_cases import EXPECTED_SQL
from tickframe.sinks.warehouse import Warehouse
from tickframe.streaming import prices, search, sessions
from tickframe.streaming.runner import Pace

STREAMED_TABLES = {
    prices.stream_bar_upsert: ["raw_bars"],
    prices.stream_price_metrics: ["raw_bars"],
    prices.stream_close_corrections: ["raw_bars"],
    prices.stream_feed_health: ["raw_bars"],
    sessions.stream_session_load: ["session_lines"],
    sessions.stream_session_summary: ["session_channels", "session_times"],
    sessions.stream_hourly_sessions: ["session_times"],
    search.stream_standing_searches: ["movie_vectors"],
}


def split_into_overlapping_batches(rows):
    """Shuffle the rows into three batches, each also containing a few rows from the next batch."""
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[i::3] + shuffled[(i + 1) % 3 :: 9] for i in range(3)]


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_batches_match_sql_after_post_commit_failure(
    spark, inputs, warehouse, monkeypatch, job
):
    batches_by_table = {
        name: split_into_overlapping_batches(odd_rows.TABLES[name])
        for name in STREAMED_TABLES[job]
    }
    input_dir = inputs.land(search_queries=odd_rows.TABLES["search_queries"])
    inputs.land(**{name: batches[0] for name, batches in batches_by_table.items()})
    original_publish = Warehouse.publish

    def publish_then_fail(self, *drafts):
        original_publish(self, *drafts)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Warehouse, "publish", publish_then_fail)
        job(spark, input_dir, warehouse.root)

    for i in (1, 2):
        inputs.land(**{name: batches[i] for name, batches in batches_by_table.items()})
    assert_matches_sql(
        job(spark, input_dir, warehouse.root, Pace(files_per_batch=1)),
        input_dir,
        EXPECTED_SQL[job],
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_without_input_files_returns_empty_table(spark, inputs, job):
    input_dir = inputs.land(search_queries=[])
    for name in STREAMED_TABLES[job]:
        (inputs.root / f"{name}.parquet").mkdir()
    assert job(spark, input_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        prices.stream_bar_upsert,
        prices.stream_price_metrics,
        prices.stream_close_corrections,
        sessions.stream_hourly_sessions,
    ],
)
def test_small_batch_on_large_state_has_low_write_amplification(
    spark, inputs, warehouse, job
):
    def count_written_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(warehouse.root).rglob("*.parquet")
        )

    rng = random.Random(0)
    input_dir = inputs.land(
        raw_bars=[
            make_raw_bar(n * 64, f"S{n % 2000}", n // 4000 + 1, rng.random())
            for n in range(20_000)
        ],
        session_times=[
            (f"s{n}", make_timestamp(n % 401, n % 24)) for n in range(20_000)
        ],
    )
    job(spark, input_dir, warehouse.root)
    initial_row_count = count_written_rows()

    inputs.land(
        raw_bars=[make_raw_bar(2**30, "S7", 3, 2.0)],
        session_times=[("late", make_timestamp(5, 5))],
    )
    assert_matches_sql(
        job(spark, input_dir, warehouse.root), input_dir, EXPECTED_SQL[job]
    )
    assert count_written_rows() - initial_row_count <= 10


def test_running_stream_processes_new_files(spark, inputs, warehouse):
    input_dir = inputs.land(raw_bars=[make_raw_bar(1, "A", 1, 1.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            prices.stream_bar_upsert,
            spark,
            input_dir,
            warehouse.root,
            Pace(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                inputs.land(raw_bars=[make_raw_bar(2, "A", 1, 2.0)])
                query.processAllAvailable()
            finally:
                query.stop()
    assert [row.close_price for row in future.result().collect()] == [2]


def test_replacing_top_hit_promotes_document_from_earlier_batch(
    spark, sample_dir, inputs, warehouse
):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("movie_vectors", "search_queries")
    }
    input_dir = inputs.land(
        **{name: table.to_pylist() for name, table in tables.items()}
    )
    job = search.stream_standing_searches
    top_hit = job(spark, input_dir, warehouse.root).where("hit_rank = 1").first()

    distant_vector = [(-1.0) ** dim for dim in range(384)]
    inputs.land(movie_vectors=[(2**62, top_hit.doc_id, distant_vector)])
    assert_matches_sql(
        job(spark, input_dir, warehouse.root), input_dir, EXPECTED_SQL[job]
    )
    vectors_df = search.get_current_vectors(
        warehouse.open(search.LIVE_VECTORS), warehouse.open(search.REPLACED_VECTORS)
    )
    assert [
        row.vector_id
        for row in vectors_df.where(vectors_df.doc_id == top_hit.doc_id).collect()
    ] == [2**62]
