"""Nightly report publishing, including a simulated load interruption."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lit, zeroifnull

from starward.functions.ids import bitmap_bit_mask, bitmap_word_index
from starward.functions.money import MONEY_TYPE, total
from starward.plans.warehouse.export import export_reports
from starward.plans.warehouse.log import require_success
from starward.plans.warehouse.sync import Warehouse
from starward.plans.warehouse.views import create_views
from starward.scratch import checkpoint, new_scratch_path
from starward.sources.csv_export import CsvExport
from starward.sources.extracts import Extracts
from starward.sources.frames import create_empty_df, union_by_name

_MEASURE_COLUMNS = {"patient_visits": "charge", "doctor_shifts": "hours_worked"}
_GROUP_COLUMNS = {
    "run_date": "date",
    "stage": "string",
    "report": "string",
    "clinic_name": "string",
}


def reports_nightly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and export at every extract date, then compute clinic totals from the exported files.

    The last run is first stopped before its fact steps and exported. This 'interrupted' export
    must still reflect the previous run. The run is then completed and exported again, and the
    exports for all dates are read back as 'final'.
    """
    extracts = Extracts.open(spark, data_dir)
    export_dir = new_scratch_path(spark, "reports")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    create_views(warehouse)
    interrupted_totals, exports = [], {}
    for run_date in extracts.runs:
        sources = extracts.snapshot(run_date)
        if run_date == extracts.runs[-1]:
            warehouse.sync(run_date, sources, stop_requested=lambda: True)
            interrupted_exports = {
                run_date: export_reports(warehouse, export_dir, run_date)
            }
            interrupted_totals.append(
                checkpoint(
                    _compute_clinic_totals(spark, interrupted_exports, "interrupted")
                )
            )
        require_success(warehouse.sync(run_date, sources))
        exports[run_date] = export_reports(warehouse, export_dir, run_date)
    return union_by_name(
        [*interrupted_totals, _compute_clinic_totals(spark, exports, "final")]
    )


def _compute_clinic_totals(
    spark: SparkSession, exports: Mapping[date, Mapping[str, CsvExport]], stage: str
) -> DataFrame:
    dfs = [
        export.read().select(
            lit(run_date).alias("run_date"),
            lit(stage).alias("stage"),
            lit(report).alias("report"),
            expr("coalesce(clinic_name, '') AS clinic_name"),
            "doctor_id",
            col(_MEASURE_COLUMNS[report]).alias("amount"),
        )
        for run_date, reports in exports.items()
        for report, export in reports.items()
    ]
    # Count distinct doctors with a bitmap so tasks shuffle one row per word, not one per doctor.
    partial_totals_df = (
        union_by_name(
            [
                create_empty_df(
                    spark,
                    {**_GROUP_COLUMNS, "doctor_id": "bigint", "amount": MONEY_TYPE},
                ),
                *dfs,
            ]
        )
        .groupBy(*_GROUP_COLUMNS, bitmap_word_index("doctor_id"))
        .agg(
            count("*").alias("row_count"),
            bit_count(bit_or(bitmap_bit_mask("doctor_id"))).alias("doctor_count"),
            F.sum("amount").alias("amount"),
        )
    )
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("row_count", "doctor_count")
    )
    return partial_totals_df.groupBy(*_GROUP_COLUMNS).agg(
        *counts, total("amount").alias("total")
    )
