import pytest
from pyspark.errors import PySparkException

from tests import odd_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.inputs import (
    InputFolder,
    day,
    make_timestamp,
    make_raw_bar,
    make_stored_bar,
    version,
)
from tickframe import tables
from tickframe.operators.checks import DataQualityError
from tickframe.plans import (
    bar_history,
    price_load,
    price_load_sql,
    price_models,
    price_models_sql,
)
from tickframe.sources.inputs import read_input


def test_daily_runs_are_incremental_and_idempotent(spark, inputs, warehouse):
    records = odd_rows.TABLES["raw_bars"]
    input_dir = inputs.land(**odd_rows.TABLES | {"raw_bars": records[:30]})
    price_models.job_price_indicators(
        spark, input_dir, warehouse.root, at=make_timestamp(420)
    )
    inputs.land(raw_bars=records[30:])
    metrics = price_models.job_price_indicators(
        spark, input_dir, warehouse.root, at=make_timestamp(421)
    )
    assert_matches_sql(metrics, input_dir, price_models_sql.METRICS_AFTER_LOAD)

    history = warehouse.read("bar_history")
    price_models.job_price_indicators(
        spark, input_dir, warehouse.root, at=make_timestamp(422)
    )
    assert_matches_sql(
        warehouse.read("bars").drop("record_id"),
        input_dir,
        price_load_sql.LOADED_PRICES,
    )
    assert_same_rows(warehouse.read("bar_history"), history)
    staged_df = spark.table("staged_bars")
    assert staged_df.subtract(
        history.where("valid_to IS NULL").select(*staged_df.columns)
    ).isEmpty()


def test_snapshot_includes_months_loaded_by_interrupted_run(spark, inputs, warehouse):
    input_dir = inputs.land(
        daily_bars=[],
        bar_versions=[],
        raw_bars=[make_raw_bar(1, "A", 1, 1.0), make_raw_bar(2, "A", 70, 7.0)],
    )
    price_models.job_price_indicators(
        spark, input_dir, warehouse.root, at=make_timestamp(420)
    )
    inputs.land(raw_bars=[make_raw_bar(3, "A", 1, 2.0, fetched=402)])
    price_load.job_price_load(
        spark, input_dir, warehouse.root, fetched_from=make_timestamp(402)
    )
    inputs.land(raw_bars=[make_raw_bar(4, "A", 40, 3.0, fetched=403)])
    price_models.job_price_indicators(
        spark,
        input_dir,
        warehouse.root,
        at=make_timestamp(421),
        fetched_from=make_timestamp(403),
    )
    versions = warehouse.read("bar_history").select("close_price", "valid_to")
    assert dict(versions.collect()) == {
        1: make_timestamp(421),
        2: None,
        3: None,
        7: None,
    }


def test_duplicate_price_keys_fail_pipeline_before_snapshot(spark, inputs, warehouse):
    input_dir = inputs.land(
        daily_bars=[make_stored_bar("A", 1, 1)] * 2, bar_versions=[], raw_bars=[]
    )
    warehouse.publish(
        warehouse.open(tables.BARS).append(read_input(spark, input_dir, "daily_bars"))
    )
    with pytest.raises(DataQualityError, match="unique_symbol_date on staged"):
        price_models.job_price_indicators(spark, input_dir, warehouse.root)
    assert warehouse.table_names() == ["bars", "loaded_records"]


def test_empty_batch_returns_zero_and_skips_publish(spark, inputs, warehouse):
    input_dir = inputs.land(
        daily_bars=[make_stored_bar("A", 1, 1)],
        raw_bars=[make_raw_bar(1, "A", 1, None)],
    )
    price_load.job_price_load(spark, input_dir, warehouse.root)
    bars_table = warehouse.open(tables.BARS)
    assert (
        price_load.load_prices(bars_table, read_input(spark, input_dir, "raw_bars"))
        == 0
    )
    assert warehouse.open(tables.BARS).version == bars_table.version


def test_backfill_keeps_committed_loads_and_resumes_from_failure(
    spark, tmp_path, warehouse
):
    valid_bars = [
        make_raw_bar(n, "A", n // 2, float(n), fetched=400 + n) for n in range(1, 5)
    ]
    existing_bars = [make_stored_bar("A", 0, 7)]
    invalid_dir = InputFolder(tmp_path / "faulty").land(
        daily_bars=existing_bars,
        raw_bars=[*valid_bars, make_raw_bar(9, "A", 1, 1e15, 403)],
    )
    with pytest.raises(PySparkException, match="does not fit"):
        price_load.price_load_catch_up(spark, invalid_dir, warehouse.root)
    assert sorted(row.load_date for row in warehouse.read("load_ledger").collect()) == [
        day(401),
        day(402),
    ]
    assert sorted(row.close_price for row in warehouse.read("bars").collect()) == [1, 2]

    corrected_dir = InputFolder(tmp_path / "mended").land(
        daily_bars=existing_bars, raw_bars=valid_bars
    )
    ledger = price_load.price_load_catch_up(
        spark, corrected_dir, warehouse.root, loads_per_step=1
    )
    assert_matches_sql(ledger, corrected_dir, price_load_sql.LOAD_LEDGER)
    assert_matches_sql(
        warehouse.read("bars").drop("record_id"),
        corrected_dir,
        price_load_sql.LOADED_PRICES,
    )

    committed_version = warehouse.open(tables.BARS).version
    price_load.price_load_catch_up(spark, corrected_dir, warehouse.root)
    assert warehouse.open(tables.BARS).version == committed_version


def test_late_arriving_load_does_not_overwrite_newer_data(spark, inputs, warehouse):
    input_dir = inputs.land(
        daily_bars=[],
        raw_bars=[make_raw_bar(1, "A", 1, 5.0, 402), make_raw_bar(2, "A", 1, 9.0, 403)],
    )
    price_load.price_load_catch_up(spark, input_dir, warehouse.root, before=day(403))
    inputs.land(
        raw_bars=[make_raw_bar(3, "A", 1, 4.0, 401), make_raw_bar(4, "A", 2, 6.0, 401)]
    )
    assert (
        price_load.price_load_catch_up(
            spark, input_dir, warehouse.root, before=day(403)
        ).count()
        == 2
    )
    assert sorted(row.close_price for row in warehouse.read("bars").collect()) == [5, 6]


def test_load_skips_records_fetched_before_cutoff(spark, inputs):
    input_dir = inputs.land(
        daily_bars=[],
        raw_bars=[
            make_raw_bar(1, "OLD", 1, 5.0, 401),
            make_raw_bar(2, "NEW", 1, 5.0, 402),
        ],
    )
    loaded_df = price_load.job_price_load(
        spark, input_dir, fetched_from=make_timestamp(402)
    )
    assert [row.symbol for row in loaded_df.collect()] == ["NEW"]


def test_snapshot_runs_only_when_quality_checks_pass(spark, inputs, warehouse):
    bars = [
        make_stored_bar("A", 1, 10),
        make_stored_bar("A", 2, 11),
        make_stored_bar("A", 3, 12),
    ]
    input_dir = inputs.land(
        daily_bars=bars,
        bar_versions=[version("A", n, 10, make_timestamp(5)) for n in (1, 2)],
    )
    report = price_models.job_price_models(spark, input_dir, warehouse.root)
    assert_matches_sql(report, input_dir, price_models_sql.MODEL_RUN_REPORT)
    assert {(row.snapshot_taken, row.history_rows) for row in report.collect()} == {
        (True, 4)
    }

    inputs.land(daily_bars=[make_stored_bar("A", 4, 13)] * 2)
    report = price_models.job_price_models(spark, input_dir, warehouse.root).collect()
    assert {(row.snapshot_taken, row.history_rows) for row in report} == {(False, 4)}
    assert (len(report), sum(row.failures for row in report)) == (8, 2)


def test_snapshots_version_changes_and_keep_missing_bars_current(
    spark, inputs, warehouse
):
    input_dir = inputs.land(
        daily_bars=[make_stored_bar("A", n, 9 + n) for n in (1, 2, 3)], bar_versions=[]
    )
    first_ts = make_timestamp(500)
    second_ts = make_timestamp(501)
    bar_history.bar_snapshot(spark, input_dir, warehouse.root, first_ts)
    inputs.land(
        daily_bars=[
            make_stored_bar("A", n, close, loaded=401)
            for n, close in enumerate([None, 11, 13, 14], 1)
        ]
    )
    bar_history.bar_snapshot(spark, input_dir, warehouse.root, second_ts)
    history = bar_history.bar_snapshot(
        spark, input_dir, warehouse.root, make_timestamp(502)
    )
    assert sorted(
        history.select(
            "symbol_date_key", "close_price", "valid_from", "valid_to"
        ).collect()
    ) == [
        ("A-2024-01-01", 10, first_ts, None),
        ("A-2024-01-02", 11, first_ts, None),
        ("A-2024-01-03", 12, first_ts, second_ts),
        ("A-2024-01-03", 13, second_ts, None),
        ("A-2024-01-04", 14, second_ts, None),
    ]

    inputs.land(daily_bars=[make_stored_bar("A", 4, 15, loaded=402)])
    with pytest.raises(ValueError, match="needs a later time"):
        bar_history.bar_snapshot(spark, input_dir, warehouse.root, second_ts)
    bar_history.bar_snapshot(spark, input_dir, warehouse.root, make_timestamp(503))
    inputs.land(daily_bars=[make_stored_bar("A", 4, 16, loaded=403)])
    with pytest.raises(PySparkException, match="needs a later time"):
        bar_history.bar_snapshot(spark, input_dir, warehouse.root, make_timestamp(503))


def test_incremental_refresh_matches_full_rebuild(spark, inputs, warehouse):
    input_dir = inputs.land(daily_bars=odd_rows.TABLES["daily_bars"])
    price_models.metrics_incremental_refresh(spark, input_dir, warehouse.root)
    assert_matches_sql(
        warehouse.read("stored_metrics"), input_dir, price_models_sql.PRICE_METRICS
    )
    january_partitions = {
        f
        for f in warehouse.open(tables.STORED_METRICS).folders
        if f.endswith("2024-01-01")
    }

    inputs.land(
        daily_bars=[
            make_stored_bar("WALK", 65, 1, loaded=405),
            make_stored_bar("GAPPY", 196, None, loaded=405),
        ]
    )
    for _ in range(2):
        assert (
            price_models.metrics_incremental_refresh(
                spark, input_dir, warehouse.root
            ).count()
            == 30
        )
        assert_matches_sql(
            warehouse.read("stored_metrics"), input_dir, price_models_sql.PRICE_METRICS
        )
    assert january_partitions and january_partitions <= set(
        warehouse.open(tables.STORED_METRICS).folders
    )


def test_incremental_refresh_processes_all_loads_since_last_refresh(
    spark, inputs, warehouse
):
    input_dir = inputs.land(
        daily_bars=[make_stored_bar(symbol, 1, 5) for symbol in "AB"]
    )
    price_models.metrics_incremental_refresh(spark, input_dir, warehouse.root)
    inputs.land(
        daily_bars=[
            make_stored_bar("A", 2, 6, loaded=401),
            make_stored_bar("B", 2, 7, loaded=402),
        ]
    )
    price_models.metrics_incremental_refresh(spark, input_dir, warehouse.root)
    assert_matches_sql(
        warehouse.read("stored_metrics"), input_dir, price_models_sql.PRICE_METRICS
    )


def test_distinguishes_stock_splits_from_feed_glitches(spark, odd_dir):
    assert sorted(bar_history.stock_splits(spark, odd_dir).collect()) == [
        ("SPLIT", 0.1, make_timestamp(402), day(3), day(4), 2),
        ("SPLIT", 2.0, make_timestamp(402), day(1), day(2), 2),
    ]
    assert sorted(bar_history.feed_glitches(spark, odd_dir).collect()) == [
        ("SPLIT", day(5), make_timestamp(402), make_timestamp(403), 0, 10),
        ("WALK", day(100), make_timestamp(405), make_timestamp(406), 2, 3),
    ]


def test_sorted_metrics_are_in_key_order(spark, odd_dir):
    keys = [row[:2] for row in price_models.sorted_metrics(spark, odd_dir).collect()]
    assert keys == sorted(keys)
