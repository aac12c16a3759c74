"""CLI command handlers. Each handler returns whether it succeeded."""

import json
from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starward.catalog import discover_jobs
from starward.plans import daily
from starward.plans.intake import (
    deliveries,
    file_stage,
    landing,
    patient_files,
    visit_loads,
)
from starward.plans.intake.tables import PATIENTS_TABLE, VISITS_TABLE, adopt
from starward.plans.warehouse import backfill, export, first_load, inspection, views
from starward.plans.warehouse.calendar import CALENDAR, Calendar, get_calendar_for_run
from starward.plans.warehouse.log import StepResult
from starward.plans.warehouse.sync import SyncPolicy, Warehouse
from starward.sources.csv_export import CsvExport
from starward.sources.database import Database
from starward.sources.drops import DropFolder
from starward.sources.extracts import (
    Extracts,
    get_landed_table,
    read_latest_extract,
    table_path,
)
from starward.sources.schemas import OPERATIONAL_SCHEMAS, REFERENCES
from starward.sources.stored import StoredTable, TableSpec
from starward.sources.visit_lines import VISIT_LAYOUTS, VisitLayout
from starward.streaming.drop_folder import watch_drop_folder
from starward.streaming.patient_files import NewPatientSplit
from starward.streaming.row_images import PatientHistory, VisitMirror
from starward.streaming.step_board import StepStatusTracker
from starward.streaming.visit_files import (
    HourlyCharges,
    LiveVisitReport,
    VisitIngestion,
)

STREAMS = {
    "visit-pickup": VisitIngestion,
    "hourly-charges": HourlyCharges,
    "visit-report": LiveVisitReport,
    "new-patient-split": NewPatientSplit,
    "patient-history": PatientHistory,
    "visit-mirror": VisitMirror,
    "step-board": StepStatusTracker,
}


def run_day(spark: SparkSession, args: Namespace) -> bool:
    """Load the day's files, sync the warehouse and export the reports."""
    sources = Extracts.open(spark, args.data).snapshot(args.date)
    policy = _build_policy(args, args.date)
    run = daily.run_day(
        _build_drop_folder(spark, args), sources, args.home, args.date, policy
    )
    _print_load_statuses(run.files)
    _print_step_results(run.steps)
    _print_export_paths(*run.exports.values())
    return not run.problems


def load_files(spark: SparkSession, args: Namespace) -> bool:
    """Load visit and new-patient files into the operational tables and reconcile line counts."""
    sources = Extracts.open(
        spark, args.data, "visits", *REFERENCES["visits"]
    ).snapshot()
    stage = file_stage.load_files(
        _build_drop_folder(spark, args), f"{args.home}/{daily.OPERATIONAL}", sources
    )
    _output_result(stage.account().orderBy("load_name", "file_date"), args)
    return _print_load_statuses(stage)


def load_whole_days(spark: SparkSession, args: Namespace) -> bool:
    """Load visit files, rejecting the entire day if any of its lines is malformed."""
    drops = _build_drop_folder(spark, args)
    table = _open_operational_table(spark, args, VISITS_TABLE)
    status_df = visit_loads.load_whole_days(table, drops.lines("visits"), drops.layouts)
    _output_result(status_df.orderBy("file_date"), args)
    return status_df.filter("status <> 1").isEmpty()


def reload_visits(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite stored visits for the days and clinics covered by resent or corrected files."""
    drops = _build_drop_folder(spark, args)
    table = _open_operational_table(spark, args, VISITS_TABLE)
    status_df = visit_loads.reload_visits(table, drops.lines("visits"), drops.layouts)
    return _output_result(
        status_df.filter("replaced").orderBy("visit_date", "clinic_id"), args
    )


def split_patients(spark: SparkSession, args: Namespace) -> bool:
    """Split the new-patient files into valid and invalid CSV outputs by e-mail address."""
    lines = _build_drop_folder(spark, args).lines("patients")
    split = patient_files.split_by_email(lines, f"{args.home}/{daily.NEW_PATIENTS}")
    print(f"{split.valid.row_count} valid, {split.invalid.row_count} invalid")
    return _print_export_paths(split.valid, split.invalid)


def land_files(spark: SparkSession, args: Namespace) -> bool:
    """Land the raw lines of newly delivered files in the data folder for downstream checks."""
    for kind in deliveries.LINE_TABLES:
        table = deliveries.land_lines(
            _build_drop_folder(spark, args).lines(kind), args.data, kind
        )
        print(f"{table.spec.name}: {table.notes['last_id']} lines")
    return True


def land_extracts(spark: SparkSession, args: Namespace) -> bool:
    """Copy extracts of the seven operational tables into the data folder, with control totals."""
    is_database = args.source.endswith(".json")
    database = (
        Database(**json.loads(Path(args.source).read_text())) if is_database else None
    )
    for name in OPERATIONAL_SCHEMAS:
        table = get_landed_table(spark, args.data, name)
        if database:
            landing.land_extracts(table, database.extract(spark, name, args.date))
        else:
            landing.land_extracts(
                table, spark.read.parquet(table_path(args.source, name))
            )
        landing.compute_control_totals(table).orderBy("extract_date").show()
    return True


def sync_warehouse(spark: SparkSession, args: Namespace) -> bool:
    """Run the eight warehouse steps for one date."""
    sources = Extracts.open(spark, args.data).snapshot(args.date)
    return _print_step_results(
        _build_warehouse(spark, args, _build_policy(args, args.date)).sync(
            args.date, sources
        )
    )


def backfill_warehouse(spark: SparkSession, args: Namespace) -> bool:
    """Backfill a new warehouse by syncing it with every extract, oldest first."""
    extracts = Extracts.open(spark, args.data)
    warehouse = _build_warehouse(
        spark, args, _build_policy(args, first_load.get_latest_extract_date(extracts))
    )
    outcomes = [
        _print_step_results(results)
        for results in backfill.backfill(warehouse, extracts)
    ]
    return all(outcomes)


def rebuild_warehouse(spark: SparkSession, args: Namespace) -> bool:
    """Truncate the warehouse, its history and its log, then reload from the latest extracts."""
    extracts = Extracts.open(spark, args.data)
    warehouse = _build_warehouse(
        spark, args, _build_policy(args, first_load.get_latest_extract_date(extracts))
    )
    first_load.rebuild(warehouse, extracts)
    return _output_result(
        inspection.build_table_inventory(warehouse).orderBy("table_name"), args
    )


def check_warehouse(spark: SparkSession, args: Namespace) -> bool:
    """Check the keys, required values and referential integrity of all stored warehouse tables."""
    violations = sorted(
        inspection.build_integrity_report(_build_warehouse(spark, args)).collect()
    )
    for table_name, rule, row_count in violations:
        print(f"{table_name}: {row_count} rows have {rule}")
    print(f"{len(violations)} rules are broken")
    return not violations


def compact_tables(spark: SparkSession, args: Namespace) -> bool:
    """Compact tables by merging the changes appended by loads and stopped streams."""
    operational_dir = f"{args.home}/{daily.OPERATIONAL}"
    streams_dir = f"{args.home}/streams"
    tables = [
        *(
            StoredTable(spark, operational_dir, spec)
            for spec in (VISITS_TABLE, PATIENTS_TABLE)
        ),
        *_build_warehouse(spark, args).tables.values(),
        PatientHistory(spark, f"{streams_dir}/patient-history").history,
        VisitMirror(spark, f"{streams_dir}/visit-mirror").mirror,
    ]
    for table in tables:
        folders_before = len(table.paths())
        table.compact()
        print(f"{table.spec.name}: {folders_before} folders, now {len(table.paths())}")
    return True


def export_reports(spark: SparkSession, args: Namespace) -> bool:
    """Write both reports as dated CSV files."""
    folder = f"{args.home}/{daily.REPORTS}"
    return _print_export_paths(
        *export.export_reports(
            _build_warehouse(spark, args), folder, args.date
        ).values()
    )


def query_warehouse(spark: SparkSession, args: Namespace) -> bool:
    """Run SQL against the warehouse's tables, its three views and its `quarantine`."""
    warehouse = _build_warehouse(spark, args)
    for name in warehouse.tables:
        warehouse.read(name).createOrReplaceTempView(name)
    inspection.get_quarantined_rows(warehouse).createOrReplaceTempView("quarantine")
    for name in views.VIEWS:
        if name in args.statement.lower():
            views.create_views(warehouse, name)
    return _output_result(spark.sql(args.statement), args)


def run_job(spark: SparkSession, args: Namespace) -> bool:
    """Run a check, analysis or model listed by `list-jobs` on a data folder."""
    return _output_result(discover_jobs()[args.job](spark, args.data), args)


def run_stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job over the Parquet files that land in an inbox folder."""
    job_type = STREAMS[args.stream]
    location = f"{args.home}/streams/{args.stream}"
    if job_type is LiveVisitReport:
        sources = Extracts.open(spark, args.data, *REFERENCES["visits"]).snapshot()
        job = LiveVisitReport(spark, location, sources)
    else:
        job = job_type(spark, location)
    job.start(args.inbox, args.every).awaitTermination()
    return _output_result(job.result(), args)


def watch_drops(spark: SparkSession, args: Namespace) -> bool:
    """Load visit and new-patient files as they land, reading each file only once."""
    drops = _build_drop_folder(spark, args)
    tables = [
        _open_operational_table(spark, args, spec)
        for spec in (VISITS_TABLE, PATIENTS_TABLE)
    ]
    queries = [
        watch_drop_folder(
            drops, table, f"{args.home}/streams/drops/{table.spec.name}", args.every
        )
        for table in tables
    ]
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]
    return True


def _build_drop_folder(spark: SparkSession, args: Namespace) -> DropFolder:
    layouts = VISIT_LAYOUTS
    if args.layouts:
        layout_config = json.loads(Path(args.layouts).read_text())
        layouts = {
            folder: VisitLayout(**layout) for folder, layout in layout_config.items()
        }
    return DropFolder(spark, args.drops, layouts, args.undated_as)


def _build_policy(args: Namespace, run_date: date) -> SyncPolicy:
    calendar = get_calendar_for_run(run_date)
    if args.last_year:
        calendar = Calendar(CALENDAR.first, date(args.last_year, 12, 31))
    return SyncPolicy(
        args.strict, args.protect_used_rows, args.overnight_hours, calendar
    )


def _build_warehouse(
    spark: SparkSession, args: Namespace, policy: SyncPolicy = SyncPolicy()
) -> Warehouse:
    return Warehouse(spark, f"{args.home}/{daily.WAREHOUSE}", policy)


def _open_operational_table(
    spark: SparkSession, args: Namespace, spec: TableSpec
) -> StoredTable:
    table = StoredTable(spark, f"{args.home}/{daily.OPERATIONAL}", spec)
    return adopt(table, read_latest_extract(spark, args.data, spec.name))


def _output_result(df: DataFrame, args: Namespace) -> bool:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)
    return True


def _print_export_paths(*exports: CsvExport) -> bool:
    for csv_export in exports:
        print(f"{csv_export.row_count} rows in {csv_export.path}")
    return True


def _print_load_statuses(stage: file_stage.FileStageResult) -> bool:
    for name, status in stage.statuses.items():
        print(f"{status:>2}  {name} files")
    return -1 not in stage.statuses.values()


def _print_step_results(results: list[StepResult]) -> bool:
    for result in results:
        counts = ", ".join(
            f"{count} {name}" for name, count in result.counts._asdict().items()
        )
        print(f"{result.status:>2}  {result.run_date}  {result.message}: {counts}")
    return all(result.status == 1 for result in results)
