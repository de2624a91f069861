import pytest

from tests.compare import assert_matches_sql
from tickframe.plans import sessions, sessions_sql
from tickframe.sinks.warehouse import Table


def make_delivery(delivery_id, **files):
    return [
        (delivery_id, file_type, line_no, line)
        for file_type, lines in files.items()
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def session_ids(df):
    return sorted(row.session_id for row in df.collect())


def test_session_load_is_idempotent_and_reports_rejected_deliveries(
    spark, odd_dir, warehouse
):
    sessions.job_session_load(spark, odd_dir, warehouse.root)
    rerun_df = sessions.job_session_load(spark, odd_dir, warehouse.root)
    assert_matches_sql(rerun_df, odd_dir, sessions_sql.TABLES_AFTER_LOAD)
    rejected_df = (
        warehouse.read("session_files")
        .where("NOT accepted")
        .select("delivery_id", "first_fault.reason")
    )
    assert dict(rejected_df.collect()) == {
        2: "bad_ts",
        3: "bad_user_id",
        4: "bad_shape",
        5: "bad_shape",
    }


def test_session_load_is_atomic_when_one_table_write_fails(
    spark, odd_dir, warehouse, monkeypatch
):
    original_append = Table.append

    def fail_on_session_times(table, df):
        if table.spec.name == "session_times":
            raise OSError("disk full")
        return original_append(table, df)

    monkeypatch.setattr(Table, "append", fail_on_session_times)
    with pytest.raises(OSError, match="disk full"):
        sessions.job_session_load(spark, odd_dir, warehouse.root)
    assert warehouse.table_names() == []


def test_late_arriving_files_are_joined_and_failed_audit_preserves_published_summary(
    spark, inputs, warehouse
):
    input_dir = inputs.land(
        session_lines=make_delivery(1, channels=["1,s1,web", "2,s2,", "3,s3,ads"])
    )
    assert session_ids(sessions.job_sessions(spark, input_dir, warehouse.root)) == []

    inputs.land(
        session_lines=make_delivery(1, times=["s1,2024-12-01 10:00:00", "s2,", "s4,"])
    )
    assert session_ids(sessions.job_sessions(spark, input_dir, warehouse.root)) == [
        "s1",
        "s2",
    ]

    inputs.land(session_lines=make_delivery(2, channels=["9,s1,ads"]))
    assert session_ids(sessions.job_sessions(spark, input_dir, warehouse.root)) == [
        "s1",
        "s2",
    ]
    assert session_ids(warehouse.read("session_summary_candidate")) == [
        "s1",
        "s1",
        "s2",
    ]


def test_candidate_summary_is_published_when_session_ids_are_unique(
    spark, inputs, warehouse
):
    input_dir = inputs.land(
        session_channels=[(1, "s1", "web"), (2, None, "ads")],
        session_times=[("s1", None)],
    )
    candidate_df = sessions.job_session_summary(spark, input_dir, warehouse.root)
    assert_matches_sql(candidate_df, input_dir, sessions_sql.AUDITED_CANDIDATE)
    assert session_ids(warehouse.read("session_summary")) == ["s1"]


def test_repair_quarantines_conflicts_and_null_ids(spark, odd_dir, warehouse):
    sessions.session_summary_repair(spark, odd_dir, warehouse.root)
    quarantine_counts = (
        warehouse.read("session_quarantine")
        .groupBy("session_id", "reason")
        .sum("copies")
    )
    assert set(quarantine_counts.collect()) == {
        (None, "null_id", 4),
        ("disputed", "conflict", 3),
        ("null-or-empty", "conflict", 3),
        ("two-times", "conflict", 3),
    }
