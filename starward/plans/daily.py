"""Daily pipeline: load files into the operational tables, sync the warehouse, export reports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit, zeroifnull

from starward.functions.money import amount_or_zero, total
from starward.plans.intake.file_stage import FileStageResult, load_files
from starward.plans.intake.patient_files import split_by_email
from starward.plans.intake.tables import PATIENTS_TABLE, with_stored_tables
from starward.plans.warehouse.calendar import get_calendar_for_run
from starward.plans.warehouse.dimensions import get_current_rows
from starward.plans.warehouse.export import export_reports
from starward.plans.warehouse.log import StepResult
from starward.plans.warehouse.model import PATIENTS
from starward.plans.warehouse.sync import SyncPolicy, Warehouse
from starward.sources.csv_export import CsvExport
from starward.sources.drops import DropFolder
from starward.sources.frames import union_by_name
from starward.sources.schemas import LINE_COLUMNS
from starward.sources.stored import StoredTable, TableSpec

logger = logging.getLogger(__name__)

# Output directory of each stage, relative to the home directory.
OPERATIONAL = "operational"
WAREHOUSE = "warehouse"
REPORTS = "reports"
NEW_PATIENTS = "new_patients"

# New-patient lines ingested on each run date, retained so a rerun can regenerate that day's files.
_DAILY_PATIENT_LINES = TableSpec(
    "patient_lines", {**LINE_COLUMNS, "run_date": "date"}, "run_date", gather=False
)


@dataclass(frozen=True)
class DailyRunResult:
    """Results of each stage of a daily run. `exports` is empty if an earlier stage had a failure."""

    files: FileStageResult
    steps: list[StepResult]
    current_patients: DataFrame
    exports: Mapping[str, CsvExport] = field(default_factory=dict)

    @property
    def problems(self) -> list[str]:
        """One message for each unsuccessful load or step."""
        failed_loads = [
            name for name, status in self.files.statuses.items() if status != 1
        ]
        failures = [
            f"{name} load failed ({self.files.loads[name]})" for name in failed_loads
        ]
        return failures + [step.message for step in self.steps if step.status != 1]

    def visit_summary(self) -> DataFrame:
        """Aggregate the exported visits, distinct patients and charges by day and clinic."""
        report = self._visit_report().fillna("", ["clinic_name"])
        return report.groupBy("visit_date", "clinic_id", "clinic_name").agg(
            count("*").alias("visit_count"),
            count_distinct("patient_id").alias("patient_count"),
            total().alias("charge_total"),
        )

    def patient_summary(self) -> DataFrame:
        """Return each current patient with the count and total charges of their exported visits.

        `start_date` and `city` are null for patients loaded from a file.
        """
        visits_by_patient = self._visit_report().groupBy("patient_id")
        visit_totals = visits_by_patient.agg(
            count("*").alias("visits"), total().alias("charges")
        )
        return self.current_patients.join(visit_totals, "patient_id", "left").select(
            lit(self.steps[0].run_date).alias("run_date"),
            "patient_id",
            "from_file",
            *(
                expr(f"if(from_file, NULL, {name}) AS {name}")
                for name in ("start_date", "city")
            ),
            zeroifnull("visits").alias("visit_count"),
            amount_or_zero("charges").alias("charge_total"),
        )

    def _visit_report(self) -> DataFrame:
        if self.problems:
            raise RuntimeError(f"nothing was exported: {'; '.join(self.problems)}")
        return self.exports["patient_visits"].read()


def run_day(
    drop_folder: DropFolder,
    sources: Mapping[str, DataFrame],
    home: str,
    run_date: date,
    policy: SyncPolicy | None = None,
) -> DailyRunResult:
    """Run the file, warehouse and report stages in order, writing their output under `home`.

    `sources` holds the day's extract of each operational table. Visits and patients combine the
    extracts with the incrementally loaded files. By default the calendar extends past the run date.
    A failed file load adds no rows and does not block the warehouse sync, but reports are exported
    only if everything succeeded. Every stage is idempotent, so rerun the day to recover from any
    failure.
    """
    spark = drop_folder.spark
    operational_path = f"{home}/{OPERATIONAL}"
    file_result = load_files(
        drop_folder, operational_path, sources, partial(_split_patients, home, run_date)
    )
    operational_tables = with_stored_tables(spark, operational_path, sources)
    policy = policy or SyncPolicy(calendar=get_calendar_for_run(run_date))
    warehouse = Warehouse(spark, f"{home}/{WAREHOUSE}", policy)
    steps = warehouse.sync(run_date, operational_tables)

    stored_patients = StoredTable(spark, operational_path, PATIENTS_TABLE).read()
    lineage = stored_patients.selectExpr(
        "patient_id", "file_name IS NOT NULL AS from_file"
    )
    patients = get_current_rows(warehouse.tables[PATIENTS.name], PATIENTS).join(
        lineage, "patient_id"
    )
    result = DailyRunResult(file_result, steps, patients)
    if result.problems:
        logger.error("no reports for %s: %s", run_date, "; ".join(result.problems))
        return result
    return replace(
        result, exports=export_reports(warehouse, f"{home}/{REPORTS}", run_date)
    )


def _split_patients(home: str, run_date: date, lines: DataFrame) -> None:
    table = StoredTable(
        lines.sparkSession, f"{home}/{OPERATIONAL}", _DAILY_PATIENT_LINES
    )
    daily_lines = union_by_name(
        [table.read([run_date]), lines.withColumn("run_date", lit(run_date))]
    )
    table.replace(table.stage(daily_lines.distinct()), partitions=[run_date])
    split_by_email(table.read([run_date]), f"{home}/{NEW_PATIENTS}", run_date)
