from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.inputs import day
from tickframe import tables
from tickframe.functions.dates import utc_now
from tickframe.operators.checks import DataQualityError
from tickframe.session import new_scratch_path, create_small_df
from tickframe.sinks import loads
from tickframe.sinks.specs import TableSpec
from tickframe.sinks.warehouse import ConcurrentModificationError, Warehouse

NUMBERS = TableSpec("numbers")


def closes(spark, *rows):
    return create_small_df(
        spark, rows, "symbol string, bar_date date, close_price double"
    )


def load(warehouse, batch_df):
    table = warehouse.open(tables.BARS)
    warehouse.publish(loads.upsert(table, loads.stage_batch(table, batch_df)))


def read_stored_closes(warehouse):
    return {row.bar_date: row.close_price for row in warehouse.read("bars").collect()}


def test_draft_is_invisible_before_publish_and_durable_after(spark, warehouse):
    draft = warehouse.open(NUMBERS).replace(spark.range(3))
    with pytest.raises(LookupError):
        warehouse.read("numbers")
    warehouse.publish(draft)
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 3


def test_open_returns_latest_version(warehouse):
    for expected_version in range(1, 20):
        warehouse.publish(warehouse.open(tables.BARS))
        assert warehouse.open(tables.BARS).version == expected_version


def test_stale_draft_aborts_multi_table_commit(spark, warehouse):
    stale_draft = warehouse.open(NUMBERS).replace(spark.range(1))
    other_draft = warehouse.open(TableSpec("other")).replace(spark.range(1))
    loads.overwrite_table(warehouse, NUMBERS, spark.range(2))
    with pytest.raises(ConcurrentModificationError):
        warehouse.publish(other_draft, stale_draft)
    assert warehouse.table_names() == ["numbers"]
    assert warehouse.read("numbers").count() == 2


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(
    spark, warehouse
):
    load(
        warehouse,
        closes(spark, ("A", day(1), 10.0), ("A", day(40), 11.0), ("A", day(41), 12.0)),
    )
    january_dir, february_dir = warehouse.open(tables.BARS).folders
    load(warehouse, closes(spark, ("A", day(41), None), ("A", day(70), 14.0)))
    assert read_stored_closes(warehouse) == {
        day(1): 10,
        day(40): 11,
        day(41): None,
        day(70): 14,
    }
    assert january_dir in warehouse.open(tables.BARS).folders
    assert warehouse.retired_folders() == [f"{warehouse.root}/{february_dir}"]

    closes_before = read_stored_closes(warehouse)
    loads.compact(warehouse, tables.BARS)
    assert (
        read_stored_closes(warehouse),
        len(warehouse.open(tables.BARS).folders),
    ) == (closes_before, 3)


@pytest.mark.parametrize(
    ("bad_row", "error", "message"),
    [
        (("A" * 17, day(2), 1.0), PySparkException, "more than 16 characters"),
        (("A", None, 1.0), PySparkException, "bar_date must not be null"),
        (("A", day(2), 1e12), PySparkException, "close_price does not fit"),
        (("A", day(1), 1.0), DataQualityError, "not unique"),
    ],
)
def test_invalid_batch_raises_and_leaves_table_unchanged(
    spark, warehouse, bad_row, error, message
):
    load(warehouse, closes(spark, ("A", day(1), 10.0)))
    with pytest.raises(error, match=message):
        load(warehouse, closes(spark, ("A", day(1), 99.0), bad_row))
    assert read_stored_closes(warehouse) == {day(1): 10}


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    bar = tables.BARS.conform(closes(spark, ("A", day(1), 1.0))).first()
    assert (bar.source_name, bar.open_price) == ("feed", None)
    assert abs(bar.load_ts - utc_now()) < timedelta(minutes=5)
    assert (
        tables.SESSION_CHANNELS.conform(spark.sql("SELECT 1 AS user_id"))
        .first()
        .channel
        == "direct"
    )
    assert (
        tables.SESSION_CHANNELS.conform(
            spark.sql("SELECT 1 AS user_id, NULL AS channel")
        )
        .first()
        .channel
        is None
    )


def test_vector_collection_upserts_by_document_and_rejects_dimension_mismatch(
    spark, warehouse
):
    spec = tables.vector_collection("vectors", 2, "float")

    def upsert(*rows):
        collection = warehouse.open(spec)
        batch_df = create_small_df(spark, rows, spec.ddl)
        warehouse.publish(
            loads.upsert(collection, loads.stage_batch(collection, batch_df))
        )

    upsert(("a", [1.0, 0.0]), ("b", [1.0, 0.0]))
    upsert(("b", [0.0, 1.0]))
    with pytest.raises(PySparkException, match="must have 2 values"):
        upsert(("a", [1.0]))
    assert sorted(warehouse.read("vectors").collect()) == [("a", [1, 0]), ("b", [0, 1])]


def test_create_if_not_exists_preserves_existing_rows(spark, warehouse):
    assert loads.create_if_not_exists(warehouse, tables.BARS).rows().count() == 0
    load(warehouse, closes(spark, ("A", day(1), 10.0)))
    assert loads.create_if_not_exists(warehouse, tables.BARS).rows().count() == 1


def test_overwrite_optionally_rejects_empty_batch(spark, warehouse):
    loads.overwrite_table(warehouse, NUMBERS, spark.range(2))
    with pytest.raises(ValueError, match="empty batch"):
        loads.overwrite_table(warehouse, NUMBERS, spark.range(0), allow_empty=False)
    assert warehouse.read("numbers").count() == 2
    assert loads.overwrite_table(warehouse, NUMBERS, spark.range(0)).count() == 0


def test_audit_and_swap_publishes_only_when_audit_passes(spark, warehouse):
    def swap(letters, key=("k",)):
        return loads.audit_and_swap(
            warehouse, "t", create_small_df(spark, letters, "k string"), key
        )

    def read_letters(table_name):
        return "".join(sorted(row.k for row in warehouse.read(table_name).collect()))

    assert swap("xy").published and read_letters("t_previous") == ""
    rejected = swap("aaabbc")
    assert not rejected.published
    assert (
        rejected.audit.top_key.k,
        rejected.audit.top_count,
        rejected.audit.repeated_keys,
    ) == ("a", 3, 2)
    assert (read_letters("t"), read_letters("t_candidate")) == ("xy", "aaabbc")
    assert swap("zz", key=()).published
    assert (read_letters("t"), read_letters("t_previous")) == ("zz", "xy")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "x")


def test_patches_are_merged_and_eventually_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(loads, "MAX_PATCHES", 2)
    spec = TableSpec("numbers", key=("id",), partition_by="id DIV 10000")
    expected = {}

    def upsert_and_count_patches(start, end, value):
        warehouse.publish(
            loads.patch(
                warehouse.open(spec),
                spark.range(start, end)
                .selectExpr("id", f"{value} AS value")
                .coalesce(1),
            )
        )
        expected.update(dict.fromkeys(range(start, end), value))
        assert sorted(warehouse.read("numbers").collect()) == sorted(expected.items())
        return len(warehouse.open(spec).patches)

    assert [
        upsert_and_count_patches(*change)
        for change in [(0, 30_000, 0), (5, 9, 1), (7, 11, 2), (29_999, 30_002, 3)]
    ] == [0, 1, 2, 1]
    table = warehouse.open(spec)
    assert not {f"{warehouse.root}/{patch_dir}" for patch_dir in table.patches} & set(
        warehouse.retired_folders()
    )
    assert (
        upsert_and_count_patches(20_000, 30_000, 4) == 0
        and table.folders[1] in warehouse.open(spec).folders
    )
