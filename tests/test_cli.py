"""End-to-end CLI tests, from files and extracts to reports. All personal data is synthetic."""

import json

import pytest

from starward.catalog import discover_jobs
from starward.cli import main
from starward.sources.schemas import OPERATIONAL_SCHEMAS
from tests.support import (
    DEFAULT_RECEIVED_AT,
    record,
    values,
    write_file,
    write_parquet,
    write_tables,
)


@pytest.fixture
def starward(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to `tmp_path` and returns the exit code and stdout."""
    tables = {table: [record(table, 1)] for table in OPERATIONAL_SCHEMAS}
    tables["doctors"].append(record("doctors", 2, email=None))
    write_tables(tmp_path / "source", tables)
    lakeside_dir = tmp_path / "drops" / "Lakeside"
    write_file(lakeside_dir / "20251201Visits.csv", "header", "1,9:00,1,1,50", "oops")
    new_patient = "Eva,Falk,e@example.com,,A,XN,4"
    write_file(lakeside_dir / "20251201NewPatients.csv", "header", new_patient, "oops")
    layouts = {
        "Lakeside": {"header": "Patient,Time,Doctor,Procedure,Charge", "clinic_id": 1}
    }
    (tmp_path / "layouts.json").write_text(json.dumps(layouts))

    def run_cli(command: str, *extra_args: str) -> tuple[int, str]:
        command = command.replace("--drops", "--layouts @/layouts.json --drops @/drops")
        exit_code = main(
            [
                *(arg.replace("@", str(tmp_path)) for arg in command.split()),
                *extra_args,
            ],
            spark,
        )
        return exit_code, capsys.readouterr().out

    return run_cli


def test_pipeline_runs_from_landing_to_reports(spark, tmp_path, starward):
    assert starward("land-extracts @/source --data @/data")[0] == 0
    exit_code, output = starward(
        "run-day --drops --data @/data --home @/home --date 2025-12-02"
    )
    assert exit_code == 0 and "fact_visits synced: 2 inserted" in output
    assert "clinic_reports_2025-12-02/patient_visits" in output
    assert "etl_log: 2 folders, now 1" in starward("compact-tables --home @/home")[1]
    assert starward("check-warehouse --home @/home")[0] == 0
    assert (
        "fact_visits synced"
        in starward("run-job etl_daily_status --data @/home/warehouse")[1]
    )

    query = "SELECT sum(charge) AS charges FROM report_patient_visits"
    starward("query-warehouse --home @/home --output @/sum", query)
    assert values(spark.read.parquet(f"{tmp_path}/sum"), "charges") == [150]

    assert "visit_lines: 3 lines" in starward("land-files --drops --data @/data")[1]
    assert "Lakeside" in starward("run-job new_patient_email_counts --data @/data")[1]


def test_failures_return_nonzero_exit_code(starward):
    exit_code, output = starward(
        "sync-warehouse --strict --data @/source --home @/home"
    )
    assert (
        exit_code == 1
        and "1 incomplete source rows" in output
        and "fact_visits skipped" in output
    )
    assert starward("load-whole-days --drops --data @/source --home @/home")[0] == 1


def test_file_ingestion_commands_succeed(starward):
    assert "1 valid, 1 invalid" in starward("split-patients --drops --home @/home")[1]
    for command in ("watch-drops", "load-files", "reload-visits"):
        assert starward(f"{command} --drops --data @/source --home @/home")[0] == 0


def test_warehouse_backfill_rebuild_and_export_commands(starward):
    dir_args = "--data @/source --home @/home"
    assert "8035 inserted" in starward(f"backfill-warehouse {dir_args}")[1]
    assert "20301231" in starward(f"rebuild-warehouse --last-year 2030 {dir_args}")[1]
    assert "doctor_shifts" in starward("export-reports --home @/home")[1]


def test_stream_processes_available_files_and_stops(tmp_path, starward):
    entry = {
        "log_id": 1,
        "logged_at": DEFAULT_RECEIVED_AT,
        "etl_action": "sync_x",
        "log_message": "x synced",
    }
    write_parquet(tmp_path / "inbox" / "1.parquet", "etl_log", [entry])
    assert (
        "sync_x" in starward("run-stream step-board --inbox @/inbox --home @/home")[1]
    )


def test_list_jobs_shows_every_job_with_description(starward):
    output_lines = starward("list-jobs")[1].splitlines()
    assert [line.split()[0] for line in output_lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in output_lines)
