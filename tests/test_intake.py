"""File and extract ingestion: reruns, failures and ID assignment. All personal data is synthetic."""

import csv
import os
from datetime import datetime
from pathlib import Path

import pytest

from starward.operators.integrity import IntegrityError
from starward.operators.merge import pair_rows
from starward.plans.intake import file_stage
from starward.plans.intake.corrections import VisitRegister, visit_corrections_nightly
from starward.plans.intake.deliveries import validate_headers, land_lines
from starward.plans.intake.landing import land_extracts
from starward.plans.intake.patient_files import load_patients, split_by_email
from starward.plans.intake.tables import PATIENTS_TABLE, VISITS_TABLE, adopt
from starward.plans.intake.visit_files import stage_visit_files, visit_listing
from starward.plans.intake.visit_loads import (
    load_visits,
    load_whole_days,
    reload_visits,
)
from starward.sources.csv_export import CsvExport
from starward.sources.drops import DropFolder
from starward.sources.extracts import Extracts, get_landed_table, read_table
from starward.sources.stored import StoredTable
from starward.sources.visit_lines import parse_visit_lines
from tests.support import (
    DEFAULT_RECEIVED_AT,
    DAY_1,
    DAY_2,
    DAY_3,
    make_delivery,
    make_df,
    lines,
    record,
    make_valid_sources,
    values,
    write_file,
    write_tables,
)

# The file name for the seeded visit's date, and that visit as a CSV line in harbor's layout.
STORED_DAY = "20251103Visits.csv"
STORED_VISIT = "9:00,1,1,1,100"
GOOD_PATIENT = "Eva,Falk,eva@example.com,3 Ash Rd,Alton,XN,44444"
BAD_PATIENT = "Gus,Holm,gus.example.com,4 Ash Rd,Alton,XN,44444"
LATER_RECEIVED_AT = DEFAULT_RECEIVED_AT.replace(day=9)


def create_seeded_table(spark, folder: Path, spec, *records: dict) -> StoredTable:
    return adopt(StoredTable(spark, folder, spec), make_df(spark, spec.name, records))


def read_csv_rows(export: CsvExport) -> list[dict]:
    files = Path(export.path.removeprefix("file:")).glob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_load_visits_assigns_sequential_ids_and_is_idempotent(spark, tmp_path):
    table = create_seeded_table(spark, tmp_path, VISITS_TABLE, record("visits", 50))
    lines_df = lines(
        spark,
        make_delivery("summit", STORED_DAY, "8:00,3,1,1,1,5", "8:00,2,1,1,1,5"),
        make_delivery(
            "harbor",
            STORED_DAY,
            "10:00,1,1,1,5",
            STORED_VISIT,
            "10:00,1,1,1,5.0",
            "oops",
        ),
    )
    assert values(load_visits(table, lines_df), "visit_id", "clinic_id") == [
        (51, 2),
        (52, 3),
        (53, 1),
    ]
    assert load_visits(table, lines_df).isEmpty()
    assert values(table.read(), "visit_id") == [50, 51, 52, 53]
    assert values(table.quarantine(), "line_text", "reason") == [
        ("oops", "field_count")
    ]


def test_malformed_line_rejects_only_its_own_day(spark, tmp_path, caplog):
    table = StoredTable(spark, tmp_path, VISITS_TABLE)
    lines_df = lines(
        spark,
        make_delivery("harbor", "20251201Visits.csv", STORED_VISIT),
        make_delivery("meadow", "20251201Visits.csv", "oops"),
        make_delivery("harbor", "20251202Visits.csv", STORED_VISIT),
    )
    for _ in range(2):
        status_df = load_whole_days(table, lines_df)
        assert values(status_df, "file_date", "status", "visit_count") == [
            (DAY_1, -1, 0),
            (DAY_2, 1, 1),
        ]
    assert "the visits of 2025-12-01 were not loaded" in caplog.text


def test_corrected_file_overwrites_only_its_day_and_clinic(spark, tmp_path):
    existing_rows = [
        record("visits", 1),
        record("visits", 2, patient_id=2),
        record("visits", 3, clinic_id=2),
        record("visits", 4, visit_at=DEFAULT_RECEIVED_AT),
    ]
    table = create_seeded_table(spark, tmp_path, VISITS_TABLE, *existing_rows)
    (december_partition,) = (path for path in table.paths() if path.endswith("202512"))
    lines_df = lines(
        spark,
        make_delivery("harbor", STORED_DAY, "9:00,8,1,1,100"),
        make_delivery(
            "harbor",
            STORED_DAY,
            STORED_VISIT,
            "9:00,9,1,1,100",
            "oops",
            received_at=LATER_RECEIVED_AT,
        ),
    )
    for _ in range(2):
        reload_visits(table, lines_df)
        assert values(table.read(), "visit_id", "patient_id") == [
            (1, 1),
            (3, 1),
            (4, 1),
            (5, 9),
        ]
    assert december_partition in table.paths() and table.quarantine().count() == 1


def test_restaging_overwrites_staged_and_quarantined_rows(spark, tmp_path):
    stage_visit_files(
        lines(spark, make_delivery("harbor", "a", "a,b,c,d,e", "short")), tmp_path
    )
    table = stage_visit_files(
        lines(spark, make_delivery("harbor", "b", ' 1,"2",,4,5', "x")), tmp_path
    )
    assert values(table.read()) == [("harbor", None, " 1", "1", '"2"', "", "4", "5")]
    assert values(table.quarantine(), "line_text") == ["x"]


def test_visit_listing_is_sorted_across_output_files(
    spark, sample_dir, many_partitions
):
    files = sorted(visit_listing(spark, sample_dir).inputFiles())
    ranks = [
        row.list_rank for file in files for row in spark.read.parquet(file).collect()
    ]
    assert len(files) > 1 and ranks == sorted(ranks)


def test_load_patients_keeps_duplicate_lines_but_skips_processed_deliveries(
    spark, tmp_path
):
    table = create_seeded_table(spark, tmp_path, PATIENTS_TABLE, record("patients", 7))
    original = make_delivery("harbor", "a.csv", GOOD_PATIENT, GOOD_PATIENT)
    invalid_only = make_delivery("meadow", "a.csv", BAD_PATIENT)
    redelivery = make_delivery(
        "harbor", "a.csv", GOOD_PATIENT, received_at=LATER_RECEIVED_AT
    )
    assert values(
        load_patients(table, lines(spark, original, invalid_only)), "patient_id"
    ) == [8, 9]
    assert values(
        load_patients(table, lines(spark, original, invalid_only, redelivery)),
        "patient_id",
    ) == [10]
    assert values(table.read(), "zip_code") == [11111, 44444, 44444, 44444]
    assert values(table.quarantine(), "line_text", "reason") == [(BAD_PATIENT, "email")]


def test_split_by_email_writes_valid_and_invalid_csvs_with_headers(spark, tmp_path):
    delivery = make_delivery(
        "harbor", "a.csv", GOOD_PATIENT, BAD_PATIENT, 'un"closed, line'
    )
    split_by_email(lines(spark, delivery, delivery), tmp_path)
    split = split_by_email(lines(spark, delivery), tmp_path)
    assert (split.valid.row_count, split.invalid.row_count) == (1, 2)
    assert [row["email"] for row in read_csv_rows(split.valid)] == ["eva@example.com"]
    invalid_rows = sorted(
        (row["reason"], row["raw_text"]) for row in read_csv_rows(split.invalid)
    )
    assert invalid_rows == [("email", ""), ("malformed", 'un"closed, line')]


@pytest.fixture
def drops(spark, tmp_path) -> DropFolder:
    folder = tmp_path / "drops" / "harbor"
    write_file(folder / STORED_DAY, "header", STORED_VISIT, "9:00,77,1,1,100", "oops")
    write_file(folder / "20251103NewPatients.csv", "header", GOOD_PATIENT, BAD_PATIENT)
    return DropFolder(spark, str(folder.parent))


def test_orphan_visits_are_loaded_and_reported(spark, tmp_path, drops):
    sources = make_valid_sources(spark)
    result = file_stage.load_visit_files(drops, tmp_path, sources)
    flagged_df = file_stage.flag_orphans(result.appended, sources)
    assert values(flagged_df, "patient_id", "is_orphan") == [(77, True)]
    report_table = StoredTable(spark, tmp_path, file_stage.UNKNOWN_IDS)
    assert values(report_table.read()) == [("patient_id", 77, 1)]


def test_previously_loaded_patient_is_not_reported_as_unknown(spark, tmp_path, drops):
    file_stage.load_files(drops, tmp_path, make_valid_sources(spark))
    write_file(
        Path(drops.path) / "harbor" / "20251104Visits.csv", "header", "9:00,2,1,1,100"
    )
    file_stage.load_files(drops, tmp_path, make_valid_sources(spark))
    assert values(
        StoredTable(spark, tmp_path, file_stage.UNKNOWN_IDS).read(), "id"
    ) == [77]


def test_failed_load_is_isolated_and_completes_on_retry(spark, tmp_path, drops):
    sources = make_valid_sources(spark)
    invalid_sources = {**sources, "visits": sources["visits"].drop("charge")}
    columns = ("load_name", "data_lines", "loaded", "skipped", "rejected")

    stage = file_stage.load_files(drops, tmp_path, invalid_sources)
    assert stage.statuses == {"visits": -1, "patients": 1}
    assert values(stage.account(), *columns) == [("patients", 2, 1, 0, 1)]

    stage = file_stage.load_files(drops, tmp_path, sources)
    assert stage.statuses == {"visits": 1, "patients": 1}
    assert values(stage.account(), *columns) == [("visits", 3, 1, 1, 1)]
    assert StoredTable(spark, tmp_path, PATIENTS_TABLE).read().count() == 2


def test_only_new_files_are_read_and_mtime_change_adds_no_patients(
    spark, tmp_path, drops
):
    def load_and_get_names() -> list[str]:
        result = file_stage.load_patient_files(
            drops, tmp_path, make_valid_sources(spark)
        )
        return values(result.appended, "first_name")

    folder = Path(drops.path) / "harbor"
    file = folder / "20251103NewPatients.csv"
    content = file.read_bytes()
    original_stat = file.stat()
    assert load_and_get_names() == ["Eva"]

    # Change the content but keep the mtime, so an unexpected re-read would show in the results.
    file.write_bytes(content.replace(b"Eva", b"Ida"))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_file(
        folder / "20251104NewPatients [2] 5%.csv", "header", f"Jo{GOOD_PATIENT[3:]}"
    )
    assert load_and_get_names() == ["Jo"]

    file.write_bytes(content)
    assert load_and_get_names() == []
    write_file(
        folder / "20251105T020000" / file.name, "header", GOOD_PATIENT, BAD_PATIENT
    )
    assert load_and_get_names() == ["Eva"]


def test_correction_withdraws_only_visits_missing_from_all_current_files(
    spark, tmp_path
):
    def make_visit_delivery(
        day: int, file_name: str, *patient_ids: int | str, hour: int = 2
    ) -> list[dict]:
        data_lines = [f"9:00,{patient_id},1,1,100" for patient_id in patient_ids]
        return make_delivery(
            "harbor", file_name, *data_lines, received_at=datetime(2025, 12, day, hour)
        )

    other_file_name = "20251103Visits2.csv"
    lines_df = lines(
        spark,
        make_visit_delivery(1, STORED_DAY, 1, 2, 3, "oops"),
        make_visit_delivery(1, other_file_name, 3),
        make_visit_delivery(2, STORED_DAY, 9, hour=1),
        make_visit_delivery(2, STORED_DAY, 1),
        make_visit_delivery(3, STORED_DAY, 1, 2),
        make_visit_delivery(3, other_file_name),
    )
    for run_date in (DAY_1, DAY_2, DAY_2, DAY_3):
        register = VisitRegister(spark, tmp_path)
        register.run(run_date, lines_df)
    history = values(
        register.stays(), "loaded_on", "patient_id", "withdrawn_on", "visit_id"
    )
    assert [row[:3] for row in history] == [
        (DAY_1, 1, None),
        (DAY_1, 2, DAY_2),
        (DAY_1, 3, DAY_3),
        (DAY_3, 2, None),
    ]
    initial_ids = values(register.table.read(version=1), "patient_id", "visit_id")
    assert [(row[1], row[3]) for row in history[:3]] == initial_ids
    assert history[3][3] > max(visit_id for _, visit_id in initial_ids)
    assert values(register.table.quarantine(), "bad_value") == ["oops"]


def test_land_lines_assigns_ids_in_arrival_order_and_skips_landed_files(
    spark, tmp_path
):
    early = make_delivery("summit", "b", "early")
    late = make_delivery("harbor", "a", "late", received_at=LATER_RECEIVED_AT)
    land_lines(lines(spark, late, early).drop("line_id"), tmp_path, "visits")
    land_lines(
        lines(spark, early, make_delivery("meadow", "c")).drop("line_id"),
        tmp_path,
        "visits",
    )
    landed_rows = values(
        read_table(spark, tmp_path, "visit_lines"), "line_id", "line_text"
    )
    assert landed_rows == list(
        enumerate(["header", "early", "header", "late", "header"], 1)
    )


def test_missing_first_line_is_reported_as_no_header(spark):
    validation_df = validate_headers(
        {"visits": lines(spark, make_delivery("harbor", "a", "x")[1:])}
    )
    assert values(validation_df, "header_text", "verdict", "data_lines") == [
        (None, "no_header", 1)
    ]


def test_relanding_overwrites_only_matching_extract_partition(spark, tmp_path):
    table = get_landed_table(spark, tmp_path, "shifts")
    initial_rows = [record("shifts", 1), record("shifts", 2, extract_date=DAY_2)]
    land_extracts(table, make_df(spark, "shifts", initial_rows))
    land_extracts(
        table, make_df(spark, "shifts", [record("shifts", 3, extract_date=DAY_2)])
    )
    assert values(table.read(), "extract_date", "shift_id") == [(DAY_1, 1), (DAY_2, 3)]

    # Extract dates come from partition directory names, so listing them works with corrupt files.
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"corrupted for the test")
    assert Extracts.open(spark, tmp_path, "shifts").runs == [DAY_1, DAY_2]


def test_extract_is_not_published_when_source_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    table = get_landed_table(spark, tmp_path, "shifts")
    source_df = make_df(spark, "shifts", [record("shifts", 1)])
    corrupted_df = make_df(spark, "shifts", [record("shifts", 1, shift_end="17:00:01")])
    monkeypatch.setattr(table, "read_draft", lambda _draft: corrupted_df)
    with pytest.raises(IntegrityError, match="differ"):
        land_extracts(table, source_df)
    assert not table.exists


def test_newer_extract_prunes_most_unchanged_rows_before_join(
    spark, tmp_path, monkeypatch
):
    join_input_counts = []

    def spy_pair_rows(old, new, on):
        join_input_counts.extend([old.count(), new.count()])
        return pair_rows(old, new, on)

    existing_rows = {
        visit_id: record("visits", visit_id) for visit_id in range(1, 2000)
    }
    existing_rows[700] = record("visits", 700, clinic_id=None)
    table = create_seeded_table(spark, tmp_path, VISITS_TABLE, *existing_rows.values())
    updated_rows = existing_rows | {
        700: record("visits", 700, patient_id=None),
        2000: record("visits", 2000),
    }
    del updated_rows[70]
    extract_df = make_df(
        spark,
        "visits",
        [row | {"extract_date": DAY_2} for row in updated_rows.values()],
    )
    monkeypatch.setattr("starward.plans.intake.tables.pair_rows", spy_pair_rows)
    assert values(adopt(table, extract_df).read().drop("month_id")) == values(
        extract_df.drop("extract_date")
    )
    assert 0 < max(join_input_counts) < 200


def test_nightly_run_parses_only_its_own_files_in_parallel(
    spark, tmp_path, many_partitions, monkeypatch
):
    input_files, partition_counts = [], []

    def spy_parse_visit_lines(df, *layouts, **options):
        input_files.append(set(df.inputFiles()))
        partition_counts.append(
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return parse_visit_lines(df, *layouts, **options)

    data_lines = [f"9:00,{patient_id},1,1,100" for patient_id in range(100)]
    original = make_delivery("harbor", STORED_DAY, *data_lines)
    corrected = make_delivery(
        "harbor", STORED_DAY, *data_lines[1:], received_at=LATER_RECEIVED_AT
    )
    data_dir = write_tables(tmp_path, {"visit_lines": original + corrected})
    monkeypatch.setattr(
        "starward.plans.intake.corrections.parse_visit_lines", spy_parse_visit_lines
    )
    history_df = visit_corrections_nightly(spark, data_dir)
    assert values(history_df.groupBy("withdrawn_on").count()) == [
        (LATER_RECEIVED_AT.date(), 1),
        (None, 99),
    ]
    assert min(partition_counts) > 1 and not input_files[0] & input_files[1]


def test_initial_extract_is_written_without_shuffle(spark, tmp_path):
    sc, job_group = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        table = create_seeded_table(
            spark, tmp_path, VISITS_TABLE, record("visits", 1), record("visits", 2)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert values(table.read(), "visit_id", "month_id") == [(1, 202511), (2, 202511)]
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    assert [len(job.stageIds) for job in jobs] == [1]
