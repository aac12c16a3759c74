"""Streaming output is independent of batching, restarts and replays. Patient data is synthetic."""

import logging
import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from starward.plans.intake.tables import PATIENTS_TABLE, VISITS_TABLE
from starward.sources.drops import DropFolder
from starward.sources.stored import StoredTable
from starward.streaming.drop_folder import watch_drop_folder
from starward.streaming.patient_files import NewPatientSplit
from starward.streaming.row_images import PatientHistory, VisitMirror
from starward.streaming.step_board import StepStatusTracker
from starward.streaming.visit_files import (
    HourlyCharges,
    LiveVisitReport,
    VisitIngestion,
)
from tests.support import (
    DEFAULT_RECEIVED_AT,
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    SimulatedCrash,
    crash,
    make_delivery,
    make_df,
    lines,
    record,
    make_valid_sources,
    values,
    write_file,
    write_parquet,
)

FILE = "20251201Visits.csv"
VISIT = "9:00,1,1,1,100"


def apply_twice(job, *batches) -> None:
    """Apply each micro-batch, then replay it as Spark would after a crash."""
    for batch_id, batch_df in enumerate(batches):
        job.apply(batch_df, batch_id)
        job.apply(batch_df, batch_id)


def test_batch_replay_is_idempotent_after_post_commit_crash(spark, tmp_path):
    class CrashingVisitIngestion(VisitIngestion):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            crash()

    input_dir = str(tmp_path / "inbox")
    location = str(tmp_path / "job")
    write_parquet(
        f"{input_dir}/1.parquet",
        "visit_lines",
        make_delivery("harbor", FILE, VISIT, "oops"),
    )
    with pytest.raises(StreamingQueryException):
        CrashingVisitIngestion(spark, location).catch_up(input_dir)

    earlier_received_at = datetime(2025, 12, 2)
    redelivery = make_delivery("harbor", FILE, VISIT, received_at=earlier_received_at)
    write_parquet(f"{input_dir}/2.parquet", "visit_lines", redelivery)
    for _ in range(2):
        job = VisitIngestion(spark, location)
        job.catch_up(input_dir)
        assert values(job.result(), "line_count", "first_received_at") == [
            (2, earlier_received_at)
        ]
    assert values(job.visits.quarantine(), "line_text") == ["oops"]


def test_out_of_order_delivery_reclassifies_late_visit_as_on_time(
    spark, tmp_path, monkeypatch
):
    deadline = datetime(2025, 12, 4, 9, 0)
    late_delivery = make_delivery(
        "harbor", FILE, VISIT, received_at=deadline.replace(microsecond=1)
    )
    other_day_delivery = make_delivery("harbor", "20251203Visits.csv", VISIT)
    on_time_df = lines(
        spark, make_delivery("harbor", FILE, VISIT, received_at=deadline)
    )
    job = HourlyCharges(spark, tmp_path)
    apply_twice(job, lines(spark, late_delivery, other_day_delivery))
    assert values(job.result(), "visit_count", "late_count") == [(0, 1), (1, 0)]

    monkeypatch.setattr(job.hours, "replace", crash)
    with pytest.raises(SimulatedCrash):
        job.apply(on_time_df, 1)
    HourlyCharges(spark, tmp_path).apply(on_time_df, 1)
    assert values(job.result(), "visit_count", "late_count") == [(1, 0), (1, 0)]


def test_live_report_deduplicates_and_keeps_unresolved_visits(spark, tmp_path):
    job = LiveVisitReport(spark, tmp_path, make_valid_sources(spark))
    files = [
        make_delivery("harbor", FILE, VISIT),
        make_delivery("harbor", FILE, VISIT, "9:00,5,1,1,100"),
    ]
    apply_twice(job, *(lines(spark, file) for file in files))
    assert values(job.result(), "patient_name", "clinic_name", "is_resolved") == [
        ("Ana Berg", "Harbor", True),
        (None, "Harbor", False),
    ]


def test_each_patient_line_is_routed_to_one_sink_exactly_once(
    spark, tmp_path, monkeypatch, caplog
):
    valid_line = "A,B,a@example.com,,,,"
    invalid_line = "A,B,nobody,,,,"
    batch_df = lines(
        spark,
        make_delivery("harbor", "a.csv", valid_line, valid_line, invalid_line, "short"),
    )
    crashing_job = NewPatientSplit(spark, tmp_path)
    job = NewPatientSplit(spark, tmp_path)
    monkeypatch.setattr(crashing_job.outputs["invalid"], "append", crash)
    with pytest.raises(SimulatedCrash):
        crashing_job.apply(batch_df, 0)
    with caplog.at_level(logging.INFO, "starward"):
        job.apply(batch_df, 0)
    assert values(job.outputs["valid"].read(), "line_id") == [2, 3]
    assert values(job.outputs["invalid"].read(), "reason") == ["email", "malformed"]
    assert "batch 0: 2 valid, 2 invalid" in caplog.text


def test_late_arriving_row_splits_or_backdates_scd2_version(spark, tmp_path):
    def make_batch(*observations):
        rows = [
            record("patients", 1, extract_date=day, city=city)
            for day, city in observations
        ]
        return make_df(spark, "patients", rows)

    job = PatientHistory(spark, tmp_path)
    apply_twice(
        job,
        make_batch((DAY_4, "A"), (DAY_2, "A")),
        make_batch((DAY_3, "B")),
        make_batch((DAY_1, "A")),
    )
    assert values(
        job.result(), "start_date", "last_seen", "end_date", "city", "is_current"
    ) == [
        (DAY_1, DAY_2, DAY_3, "A", 0),
        (DAY_3, DAY_3, DAY_4, "B", 0),
        (DAY_4, DAY_4, None, "A", 1),
    ]


def test_stale_upsert_keeps_latest_values_and_does_not_rewrite_other_keys(
    spark, tmp_path
):
    latest_rows = [
        record("visits", 1, extract_date=DAY_3, charge=None),
        record("visits", 2),
    ]
    job = VisitMirror(spark, tmp_path)
    job.apply(make_df(spark, "visits", latest_rows), 0)
    paths_before = set(job.mirror.paths())
    job.apply(make_df(spark, "visits", [record("visits", 1, extract_date=DAY_2)]), 1)
    assert values(
        job.result(), "visit_id", "charge", "first_seen", "last_seen", "is_deleted"
    ) == [
        (1, None, DAY_2, DAY_3, False),
        (2, 100, DAY_1, DAY_1, True),
    ]
    assert paths_before < set(job.mirror.paths())
    assert values(
        spark.read.parquet(*set(job.mirror.paths()) - paths_before), "visit_id"
    ) == [1]


def test_late_arriving_success_clears_only_earlier_failures(
    spark, tmp_path, monkeypatch
):
    def make_log_df(message: str, *log_ids: int):
        entry = {
            "etl_action": "sync",
            "logged_at": DEFAULT_RECEIVED_AT,
            "log_message": message,
        }
        return make_df(
            spark, "etl_log", [{"log_id": log_id, **entry} for log_id in log_ids]
        )

    columns = ("attempts", "status", "last_success_id", "open_failures", "is_alert")
    crashing_job = StepStatusTracker(spark, tmp_path)
    job = StepStatusTracker(spark, tmp_path)
    monkeypatch.setattr(crashing_job.board, "replace", crash)
    with pytest.raises(SimulatedCrash):
        crashing_job.apply(make_log_df("broke", 1, 3, 4), 0)
    job.apply(make_log_df("broke", 1, 3, 4), 0)
    assert values(job.result(), *columns) == [(3, -1, None, 3, True)]
    job.apply(make_log_df("all synced", 2), 1)
    assert values(job.result(), *columns) == [(4, -1, 2, 2, False)]


@pytest.mark.parametrize(
    ("spec", "name", "text"),
    [
        (VISITS_TABLE, "Visits", VISIT),
        (PATIENTS_TABLE, "NewPatients", "A,B,a@example.com,,,,1"),
    ],
)
def test_drop_folder_files_are_ingested_once_regardless_of_age(
    spark, tmp_path, spec, name, text
):
    drop_folder = DropFolder(spark, str(tmp_path / "drops"))
    table = StoredTable(spark, tmp_path, spec)

    def ingest_and_count_rows() -> int:
        watch_drop_folder(
            drop_folder, table, str(tmp_path / "progress")
        ).awaitTermination()
        return table.read().count()

    first_path, second_path = (
        tmp_path / "drops" / "harbor" / f"2025120{day}{name}.csv" for day in (1, 2)
    )
    write_file(first_path, "header", text)
    assert (ingest_and_count_rows(), ingest_and_count_rows()) == (1, 1)
    write_file(second_path, "header", text)
    os.utime(second_path, (0, 10**9))
    assert ingest_and_count_rows() == 2


def test_large_batch_rewrites_partitions_to_avoid_merge_on_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starward.operators.joins.BROADCAST_BYTES", 0)
    large_id = 10**8
    first_rows = [
        record("visits", 1, extract_date=DAY_3, charge=None),
        record("visits", 2),
    ]
    second_rows = [
        record("visits", 1, extract_date=DAY_2),
        record("visits", 3, extract_date=DAY_3),
    ]
    job = VisitMirror(spark, tmp_path)
    batches = ([*first_rows, record("visits", large_id)], second_rows)
    apply_twice(job, *(make_df(spark, "visits", rows) for rows in batches))
    assert values(
        job.result(), "visit_id", "charge", "first_seen", "last_seen", "is_deleted"
    ) == [
        (1, None, DAY_2, DAY_3, False),
        (2, 100, DAY_1, DAY_1, True),
        (3, 100, DAY_3, DAY_3, False),
        (large_id, 100, DAY_1, DAY_1, True),
    ]
    stored_df = spark.read.parquet(*job.mirror.paths(), recursiveFileLookup=True)
    assert values(stored_df, "visit_id") == [1, 2, 3, large_id]


def test_large_batch_preserves_history_of_patients_not_in_batch(
    spark, tmp_path, monkeypatch
):
    def make_batch(patient_id: int, day, city: str):
        row = record("patients", patient_id, extract_date=day, city=city)
        return make_df(spark, "patients", [row])

    job = PatientHistory(spark, tmp_path)
    job.apply(make_batch(1, DAY_1, "A"), 0)
    job.apply(make_batch(1, DAY_2, "B"), 1)
    monkeypatch.setattr("starward.operators.joins.BROADCAST_BYTES", 0)
    job.apply(make_batch(2, DAY_3, "C"), 2)
    assert values(job.result(), "patient_id", "start_date", "end_date", "city") == [
        (1, DAY_1, DAY_2, "A"),
        (1, DAY_2, None, "B"),
        (2, DAY_3, None, "C"),
    ]
