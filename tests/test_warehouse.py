"""Warehouse sync tests: surrogate keys, SCD versions, facts, failures, restarts, views, exports."""

import csv
import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest

from starward.plans.daily import run_day
from starward.plans.intake.tables import with_stored_tables
from starward.plans.monitoring.audit_log import build_run_history
from starward.plans.warehouse.backfill import warehouse_guarded_run
from starward.plans.warehouse.calendar import CALENDAR, Calendar, fill_calendar
from starward.plans.warehouse.export import export_reports
from starward.plans.warehouse.inspection import (
    build_integrity_report,
    get_quarantined_rows,
)
from starward.plans.warehouse.log import MESSAGE_WIDTH, StepResult
from starward.plans.warehouse.model import STEPS, VISITS
from starward.plans.warehouse.sync import SyncPolicy, Warehouse
from starward.plans.warehouse.views import create_views
from starward.sources.drops import DropFolder
from starward.sources.extracts import Extracts
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import simulate_guarded_loads
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_df,
    record,
    make_valid_sources,
    values,
    write_file,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    warehouse.sync(DAY_1, make_valid_sources(spark))
    return warehouse


def sync_one(
    warehouse: Warehouse, run_date: date, table: str, *records: dict
) -> StepResult:
    sources = {table: make_df(warehouse.spark, table, records)}
    (result,) = warehouse.sync(run_date, sources, [f"dim_{table}"])
    return result


def get_unsuccessful_steps(results: list[StepResult]) -> dict[str, str]:
    return {result.step: result.outcome for result in results if result.status == -1}


def clinic(clinic_id: int, **changes) -> dict:
    return record("clinics", clinic_id, **changes)


def test_scd1_surrogate_keys_are_stable_and_never_reused(warehouse):
    def get_surrogate_keys() -> dict[int, int]:
        return dict(values(warehouse.read("dim_clinics"), "clinic_id", "clinic_key"))

    sync_one(warehouse, DAY_1, "clinics", *map(clinic, (1, 2, 3, 4)))
    day_1_keys = get_surrogate_keys()
    day_2_rows = [
        clinic(1),
        clinic(2, city="ALTON"),
        clinic(3, city=None, zip_code="9"),
        clinic(5),
    ]
    assert sync_one(warehouse, DAY_2, "clinics", *day_2_rows).counts == (1, 1, 1, 1)
    assert sync_one(warehouse, DAY_2, "clinics", *day_2_rows).counts == (0, 0, 0, 1)
    assert values(warehouse.read("dim_clinics"), "clinic_id", "city", "zip_code") == [
        (1, "Alton", "33333"),
        (2, "ALTON", "33333"),
        (3, "Alton", "33333"),
        (5, "Alton", "33333"),
    ]
    assert values(
        get_quarantined_rows(warehouse), "run_date", "source_id", "reason"
    ) == [(DAY_2, 3, "no_city")]
    day_2_keys = get_surrogate_keys()
    assert all(
        day_2_keys[clinic_id] == day_1_keys[clinic_id] > 0 for clinic_id in (1, 2, 3)
    )

    sync_one(warehouse, DAY_3, "clinics")
    sync_one(warehouse, DAY_4, "clinics", clinic(4))
    assert get_surrogate_keys()[4] > day_2_keys[5] > max(day_1_keys.values())


def test_scd2_reverted_value_adds_version_and_preserves_closed_versions(warehouse):
    for run_date, city in (
        (DAY_1, "A"),
        (DAY_2, "B"),
        (DAY_3, "A"),
        (DAY_3, "A"),
        (DAY_4, None),
    ):
        sync_one(warehouse, run_date, "patients", record("patients", 1, city=city))
    columns = ("patient_key", "city", "start_date", "end_date", "is_current")
    assert [
        version[1:] for version in values(warehouse.read("dim_patients"), *columns)
    ] == [
        ("A", DAY_1, DAY_2, 0),
        ("B", DAY_2, DAY_3, 0),
        ("A", DAY_3, None, 1),
    ]


def test_scd2_same_day_versions_are_ordered_by_surrogate_key(warehouse):
    for city in "AB":
        sync_one(warehouse, DAY_1, "patients", record("patients", 1, city=city))
    versions = values(warehouse.read("dim_patients"), "patient_key", "city", "end_date")
    assert [version[1:] for version in versions] == [("A", DAY_1), ("B", None)]


@pytest.mark.parametrize("table", ["clinics", "patients"])
def test_duplicate_source_id_fails_dimension_sync(warehouse, table):
    result = sync_one(
        warehouse, DAY_1, table, record(table, 1), record(table, 1, city="B")
    )
    assert (
        result.status == -1
        and f"2 rows have a repeated {table[:-1]}_id" in result.message
    )
    assert warehouse.read(f"dim_{table}").isEmpty()


def test_rejects_run_date_before_last_sync(warehouse):
    sync_one(warehouse, DAY_2, "clinics", clinic(1))
    assert sync_one(warehouse, DAY_1, "clinics").outcome == "failed"
    assert warehouse.read("dim_clinics").count() == 1


def test_fact_sync_applies_only_changed_rows(spark, warehouse):
    def sync_visits(run_date: date, patient_city: str, *visits: dict) -> StepResult:
        patients = [record("patients", 1), record("patients", 2, city=patient_city)]
        sources = make_valid_sources(spark, visits=visits, patients=patients)
        return warehouse.sync(run_date, sources, VISITS.steps)[-1]

    def visit(visit_id: int, month: int, **changes) -> dict:
        return record("visits", visit_id, visit_at=datetime(2025, month, 1), **changes)

    unchanged_visit = visit(1, 1)
    moved_patient_visit = visit(2, 2, patient_id=2)
    sync_visits(
        DAY_1,
        "A",
        unchanged_visit,
        moved_patient_visit,
        visit(3, 3),
        visit(4, 4),
        visit(5, 5),
    )
    (january_partition,) = (
        path for path in warehouse.tables["fact_visits"].paths() if path.endswith("01")
    )
    day_2_visits = [
        unchanged_visit,
        moved_patient_visit,
        visit(3, 6, charge=7),
        visit(4, 4, doctor_id=9),
        visit(6, 6),
    ]

    assert sync_visits(DAY_2, "B", *day_2_visits).counts == (2, 1, 3, 1)
    assert sync_visits(DAY_2, "B", *day_2_visits).counts == (0, 0, 0, 1)
    columns = ("visit_id", "date_key", "charge", "inserted_on")
    assert values(warehouse.read("fact_visits"), *columns) == [
        (1, 20250101, 100, DAY_1),
        (2, 20250201, 100, DAY_2),
        (3, 20250601, 7, DAY_1),
        (6, 20250601, 100, DAY_2),
    ]
    assert january_partition in warehouse.tables["fact_visits"].paths()
    assert values(get_quarantined_rows(warehouse), "source_id", "reason") == [
        (4, "doctor")
    ]

    assert (
        "a repeated visit_id"
        in sync_visits(DAY_3, "B", visit(7, 1), visit(7, 2)).message
    )
    assert warehouse.read("fact_visits").count() == 4


def test_failed_dimension_skips_only_dependent_facts(spark, loaded):
    sources = make_valid_sources(spark, visits=[], doctor_shifts=[])
    results = loaded.sync(
        DAY_2, {**sources, "shifts": sources["shifts"].drop("shift_end")}
    )
    assert [result.step for result in results] == list(STEPS)
    assert get_unsuccessful_steps(results) == {
        "dim_shifts": "failed",
        "fact_doctor_shifts": "skipped",
    }
    counts = [loaded.read(name).count() for name in ("dim_shifts", *STEPS[-2:])]
    assert counts == [1, 1, 0]

    log_df = loaded.read("etl_log")
    assert values(log_df, "log_id") == list(range(1, 17))
    assert "shift_end" in log_df.filter("log_id = 13").first().log_message
    assert values(build_run_history(log_df), "first_log_id", "outcome") == [
        (1, "ok"),
        (9, "failed"),
    ]


def test_failure_message_cannot_be_parsed_as_success():
    for error_text in ("table not synced", "x" * 5000):
        message = StepResult(DAY_1, "dim_shifts", "failed", error_text).message
        assert message.endswith(")") and len(message) <= MESSAGE_WIDTH


def test_policy_blocks_deleting_referenced_dimension_rows(spark, loaded):
    guarded_warehouse = Warehouse(
        spark, loaded.location, SyncPolicy(protect_used_rows=True)
    )
    assert (
        sync_one(guarded_warehouse, DAY_2, "clinics", clinic(1), clinic(2)).status == 1
    )
    assert sync_one(guarded_warehouse, DAY_3, "clinics", clinic(1)).counts.deleted == 1
    assert (
        "facts use" in sync_one(guarded_warehouse, DAY_4, "clinics", clinic(2)).message
    )
    assert values(guarded_warehouse.read("dim_clinics"), "clinic_id") == [1]


def test_stopped_run_resumes_from_persisted_state(spark, loaded):
    def get_integrity_violations() -> list[tuple]:
        return values(build_integrity_report(loaded))

    sources = make_valid_sources(
        spark,
        patients=[record("patients", 1, city="B")],
        procedure_catalog=[record("procedure_catalog", 2)],
        visits=[record("visits", 1, procedure_id=2)],
    )
    facts_before = values(loaded.read("fact_visits"))
    stopped_results = loaded.sync(DAY_2, sources, stop_requested=lambda: True)
    assert get_unsuccessful_steps(stopped_results) == {
        "fact_doctor_shifts": "stopped",
        "fact_visits": "stopped",
    }
    assert values(loaded.read("fact_visits")) == facts_before
    assert get_integrity_violations() == [
        ("fact_visits", "an unknown procedure_key", 1)
    ]

    versions = values(loaded.read("dim_patients"))
    assert not get_unsuccessful_steps(
        Warehouse(spark, loaded.location).sync(DAY_2, sources)
    )
    assert values(loaded.read("dim_patients")) == versions
    assert values(loaded.read("fact_visits"), "patient_key") == [versions[-1][0]]
    assert (get_integrity_violations(), loaded.read("etl_log").count()) == ([], 24)


def test_extended_calendar_loads_later_facts_with_positive_overnight_hours(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), SyncPolicy(overnight_hours=True))
    dim_dates = warehouse.tables["dim_dates"]
    next_year = Calendar(date(2026, 6, 1), date(2026, 12, 31))
    inserted_counts = [
        fill_calendar(dim_dates, date_range)
        for date_range in (CALENDAR, next_year, next_year, CALENDAR)
    ]
    assert inserted_counts == [7670, 365, 0, 0]

    night_shift = record("shifts", 1, shift_start="22:00:00", shift_end="06:00:00")
    doctor_shift = record("doctor_shifts", 1, shift_date=date(2026, 1, 5))
    warehouse.sync(
        DAY_1,
        make_valid_sources(spark, shifts=[night_shift], doctor_shifts=[doctor_shift]),
    )
    facts_df = warehouse.read("fact_doctor_shifts")
    assert values(facts_df, "date_key", "hours_worked") == [(20260105, 8)]


def test_views_are_queryable_and_recreate_empties_all_tables(spark, loaded):
    create_views(loaded)
    visits_df = spark.sql(
        "SELECT patient_name, doctor_name, charge FROM report_patient_visits"
    )
    shifts_df = spark.sql("SELECT shift_start, hours_worked FROM report_doctor_shifts")
    log_df = spark.sql(
        "SELECT etl_action, log_message FROM report_etl_log WHERE log_id = 1"
    )
    assert values(visits_df) == [("Ana Berg", " Cole", Decimal(100))]
    assert values(shifts_df) == [("09:30:00", 8)]
    assert values(log_df) == [("fill_dim_dates", "dim_dates filled")]
    loaded.recreate()
    assert all(
        table.exists and table.read().isEmpty() for table in loaded.tables.values()
    )


def read_csv_column(folder, column: str) -> list[str]:
    """Return a column's sorted values from all CSVs under a folder, using a plain CSV reader."""
    readers = (
        csv.DictReader(file.read_text().splitlines()) for file in folder.rglob("*.csv")
    )
    return sorted(row[column] for reader in readers for row in reader if column in row)


def test_export_overwrites_only_its_own_run_date(spark, loaded, tmp_path):
    for run_date in (DAY_1, DAY_2):
        export_reports(loaded, tmp_path, run_date)
    visits = [record("visits", 1, charge=5)]
    loaded.sync(DAY_2, make_valid_sources(spark, visits=visits), ["fact_visits"])
    export_reports(loaded, tmp_path, DAY_2)
    assert read_csv_column(tmp_path / "clinic_reports_2025-12-01", "charge") == [
        "100.0000"
    ]
    assert read_csv_column(tmp_path / "clinic_reports_2025-12-02", "charge") == [
        "5.0000"
    ]


def test_large_report_is_compressed_and_round_trips(spark, loaded, tmp_path):
    sources = make_valid_sources(spark)
    row_count = 100_001
    visits_df = (
        spark.range(row_count)
        .toDF("visit_id")
        .crossJoin(sources["visits"].drop("visit_id"))
    )
    loaded.sync(DAY_2, {**sources, "visits": visits_df}, ["fact_visits"])
    export = export_reports(loaded, tmp_path, DAY_2)["patient_visits"]
    part_files = (tmp_path / "clinic_reports_2025-12-02" / "patient_visits").glob(
        "part-*"
    )
    csv_texts = [gzip.decompress(file.read_bytes()).decode() for file in part_files]
    charges = [
        row["charge"] for text in csv_texts for row in csv.DictReader(text.splitlines())
    ]
    assert charges == ["100.0000"] * row_count
    assert values(export.read().groupBy("charge").count()) == [(100, row_count)]


def test_duplicate_new_visit_fails_even_if_one_row_is_rejected(spark, loaded):
    visits = [
        record("visits", 1),
        record("visits", 2),
        record("visits", 2, charge=None),
    ]
    (result,) = loaded.sync(
        DAY_2, make_valid_sources(spark, visits=visits), ["fact_visits"]
    )
    assert result.status == -1 and "2 rows have a repeated visit_id" in result.message
    assert values(loaded.read("fact_visits"), "visit_id") == [1]


def test_report_views_show_only_completed_runs_and_log_view_shows_every_step(
    spark, loaded
):
    def read_views() -> tuple[list, int]:
        report_df = spark.table("report_patient_visits")
        return (
            values(report_df, "clinic_name", "doctor_id"),
            spark.table("report_etl_log").count(),
        )

    create_views(loaded)
    updated_sources = make_valid_sources(
        spark,
        clinics=[clinic(1, clinic_name="Bay")],
        doctors=[record("doctors", 2)],
        visits=[record("visits", 1, doctor_id=2)],
    )
    Warehouse(spark, loaded.location).sync(
        DAY_2, updated_sources, stop_requested=lambda: True
    )
    assert read_views() == ([("Harbor", 1)], 16)
    Warehouse(spark, loaded.location).sync(DAY_2, updated_sources, ["fact_visits"])
    assert read_views() == ([("Bay", 2)], 17)


def test_duplicate_existing_visit_fails_even_if_one_row_is_unchanged(spark, loaded):
    sources = make_valid_sources(
        spark, visits=[record("visits", 1), record("visits", 1, charge=20)]
    )
    (result,) = loaded.sync(DAY_2, sources, ["fact_visits"])
    assert result.status == -1 and "2 rows have a repeated visit_id" in result.message
    assert values(loaded.read("fact_visits"), "charge") == [100]
    assert values(loaded.read("etl_log").filter("log_id = 9"), "log_message") == [
        result.message
    ]


def test_incremental_sync_writes_small_fraction_of_fact_rows(
    spark, warehouse, sample_dir
):
    extracts = Extracts.open(spark, sample_dir, *VISITS.sources)
    fact_table = warehouse.tables[VISITS.name]
    for run_date in extracts.runs[-2:]:
        paths_before = set(fact_table.paths())
        warehouse.sync(run_date, extracts.snapshot(run_date), VISITS.steps)
    written_df = spark.read.parquet(
        *set(fact_table.paths()) - paths_before, recursiveFileLookup=True
    )
    assert 0 < written_df.count() < fact_table.read().count() / 10


def test_guarded_loads_match_reference_simulation(spark, awkward_dir):
    expected = sorted(simulate_guarded_loads(generate_edge_case_tables(seed=1)))
    assert any(blocked_ids for _, _, _, blocked_ids, *_ in expected)
    assert values(warehouse_guarded_run(spark, awkward_dir)) == expected


def test_second_daily_run_applies_new_extracts_without_duplicating_file_rows(
    spark, tmp_path
):
    # Two synthetic new patients. They are assigned IDs 2 and 3, then 3 and 4 on the second run.
    folder = tmp_path / "drops" / "harbor"
    next_year = date(2026, 1, 6)
    patient_lines = [
        f"{name},Falk,e@example.com,Rd,Alton,XN,4" for name in ("Eva", "Ida")
    ]
    write_file(folder / "20251103NewPatients.csv", "header", *patient_lines)
    write_file(
        folder / "20251103Visits.csv", "header", "9:00,1,1,1,50", "9:00,3,1,1,60"
    )
    drop_folder = DropFolder(spark, str(folder.parent))
    first_sources = make_valid_sources(
        spark, visits=[record("visits", 1), record("visits", 2, charge=2)]
    )
    assert not run_day(drop_folder, first_sources, tmp_path, DAY_1).problems

    def make_next_year_record(table: str, row_id: int, **changes) -> dict:
        return record(table, row_id, extract_date=next_year, **changes)

    write_file(folder / "20260105Visits.csv", "header", "9:00,4,1,1,70")
    write_file(folder / "20260105NewPatients.csv", "header", "oops")
    second_sources = make_valid_sources(
        spark,
        patients=[
            make_next_year_record("patients", 1, city="Brook"),
            make_next_year_record("patients", 2, city=None),
        ],
        visits=[
            make_next_year_record("visits", 1, charge=7),
            make_next_year_record("visits", 4, charge=50),
        ],
    )
    for _ in range(2):
        summary_df = (
            run_day(drop_folder, second_sources, tmp_path, next_year)
            .patient_summary()
            .drop("run_date")
        )
        assert values(summary_df) == [
            (1, False, next_year, "Brook", 2, 57),
            (3, True, None, None, 1, 60),
            (4, True, None, None, 1, 70),
        ]
    stored_tables = with_stored_tables(spark, f"{tmp_path}/operational", {})
    assert values(stored_tables["visits"], "visit_id", "charge") == [
        (1, 7),
        (4, 50),
        (6, 60),
        (7, 70),
    ]
    assert values(stored_tables["patients"], "patient_id", "first_name")[2:] == [
        (3, "Ida"),
        (4, "Eva"),
    ]
    assert read_csv_column(tmp_path / "new_patients" / "2025-12-01", "first_name") == [
        "Eva",
        "Ida",
    ]
    assert read_csv_column(tmp_path / "new_patients" / "2026-01-06", "raw_text") == [
        "oops"
    ]


def test_failed_daily_run_exports_nothing_and_can_be_retried(spark, tmp_path):
    # A synthetic new patient and their first visit, which references the ID they will be assigned.
    folder = tmp_path / "drops" / "harbor"
    write_file(
        folder / "20251103NewPatients.csv",
        "header",
        "Eva,Falk,e@example.com,Rd,Alton,XN,4",
    )
    write_file(folder / "20251103Visits.csv", "header", "9:00,2,1,1,50")
    drop_folder = DropFolder(spark, str(folder.parent))
    sources = make_valid_sources(spark)

    invalid_sources = {**sources, "doctors": sources["doctors"].drop("city")}
    failed_run = run_day(drop_folder, invalid_sources, tmp_path, DAY_1)
    assert len(failed_run.problems) == 3 and not (tmp_path / "reports").exists()
    for _ in range(2):
        summary_df = run_day(drop_folder, sources, tmp_path, DAY_1).visit_summary()
        assert values(summary_df) == [(date(2025, 11, 3), 1, "Harbor", 2, 2, 150)]
