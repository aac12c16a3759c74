"""Dated CSV exports of the visit and shift reports for spreadsheet users."""

from datetime import date
from functools import partial

from starward.plans.warehouse.sync import Warehouse
from starward.plans.warehouse.views import VIEWS, create_views
from starward.session import run_concurrently
from starward.sources.csv_export import CsvExport, export_csv

REPORTS = ("patient_visits", "doctor_shifts")
# Reports above this row count (about 20 MB of text) are compressed.
MAX_UNCOMPRESSED_ROWS = 100_000


def export_reports(
    warehouse: Warehouse, folder: str, run_date: date
) -> dict[str, CsvExport]:
    """Write each report view to `<folder>/clinic_reports_<run_date>/<report>`.

    Rerunning for the same date overwrites only that date's export, so reruns never duplicate rows.
    Every export is a full, denormalized snapshot that repeats names and descriptions in each row,
    so reports with more than `MAX_UNCOMPRESSED_ROWS` rows are gzipped.
    """

    def export_report(report: str) -> CsvExport:
        view_name = f"report_{report}"
        report_df = create_views(warehouse, view_name)[view_name]
        is_large = warehouse.read(VIEWS[view_name][1]).count() > MAX_UNCOMPRESSED_ROWS
        return export_csv(
            report_df, folder, f"clinic_reports_{run_date}/{report}", compress=is_large
        )

    exports = run_concurrently(
        warehouse.spark, *(partial(export_report, report) for report in REPORTS)
    )
    return dict(zip(REPORTS, exports))
