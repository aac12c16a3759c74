"""Jobs that run an initial warehouse load from the latest extracts and report on it."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, zeroifnull

from starward.functions.dates import month_id
from starward.functions.money import total
from starward.plans.warehouse.export import export_reports
from starward.plans.warehouse.inspection import (
    get_quarantined_rows,
    build_table_inventory,
)
from starward.plans.warehouse.log import require_success
from starward.plans.warehouse.model import DOCTOR_SHIFTS, STEPS, VISITS, Fact
from starward.plans.warehouse.sync import Warehouse
from starward.plans.warehouse.views import create_views
from starward.scratch import new_scratch_path
from starward.sources.extracts import Extracts
from starward.sources.frames import union_by_name


def get_latest_extract_date(extracts: Extracts) -> date:
    """Return the latest extract date across all tables, or today if there are no extracts."""
    return max(extracts.runs, default=date.today())


def rebuild(
    warehouse: Warehouse, extracts: Extracts, steps: Collection[str] = STEPS
) -> Warehouse:
    """Recreate the warehouse and load each table's latest extract; raise if a step fails."""
    warehouse.recreate()
    require_success(
        warehouse.sync(get_latest_extract_date(extracts), extracts.snapshot(), steps)
    )
    return warehouse


def _build_report(
    spark: SparkSession, data_dir: str, fact: Fact, view_name: str
) -> DataFrame:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    extracts = Extracts.open(spark, data_dir, *fact.sources)
    require_success(
        warehouse.sync(
            get_latest_extract_date(extracts), extracts.snapshot(), fact.steps
        )
    )
    return create_views(warehouse, view_name)[view_name]


def report_patient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visits star schema and report patient, doctor, clinic, procedure and charge."""
    return _build_report(spark, data_dir, VISITS, "report_patient_visits")


def report_doctor_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shifts star schema and report each shift's doctor, clinic and hours."""
    return _build_report(spark, data_dir, DOCTOR_SHIFTS, "report_doctor_shifts")


def warehouse_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse with its log and views, load it, and return its table inventory."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    create_views(rebuild(warehouse, Extracts.open(spark, data_dir)))
    return build_table_inventory(warehouse)


def warehouse_quarantine_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows rejected by an initial load, with reasons, for data owners to fix."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    rejected_df = get_quarantined_rows(
        rebuild(warehouse, Extracts.open(spark, data_dir))
    )
    return rejected_df.select("table_name", "source_id", "reason")


def reports_dated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both reports, then read the files back and compute monthly control totals.

    `text_chars` sums the length of each report's text column most prone to CSV escaping errors,
    so it changes if a quote, line break or space is lost in the round trip.
    """
    extracts = Extracts.open(spark, data_dir)
    warehouse = rebuild(
        Warehouse(spark, new_scratch_path(spark, "warehouse")), extracts
    )
    run_date = get_latest_extract_date(extracts)
    exports = export_reports(warehouse, new_scratch_path(spark, "reports"), run_date)

    def read_export(
        report: str, date_column: str, amount_column: str, text_column: str
    ) -> DataFrame:
        return (
            exports[report]
            .read()
            .select(
                lit(report).alias("report"),
                month_id(date_column).alias("month_id"),
                lit(run_date).alias("run_date"),
                col(amount_column).alias("amount"),
                zeroifnull(length(text_column)).alias("chars"),
            )
        )

    visits_df = read_export("patient_visits", "visit_date", "charge", "procedure_desc")
    shifts_df = read_export(
        "doctor_shifts", "shift_date", "hours_worked", "clinic_name"
    )
    return (
        union_by_name([visits_df, shifts_df])
        .groupBy("report", "month_id", "run_date")
        .agg(
            count("*").alias("row_count"),
            total("amount").alias("total"),
            F.sum("chars").alias("text_chars"),
        )
    )
