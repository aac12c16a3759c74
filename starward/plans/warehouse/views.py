"""Reporting views: two reports over the star schema and the ETL log for the dashboard."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, date_format, substring, to_date

from starward.functions.dates import clock_text, second_of_day
from starward.operators.joins import balanced_join
from starward.plans.warehouse.calendar import DIM_DATES
from starward.plans.warehouse.log import LOG
from starward.plans.warehouse.model import DOCTOR_SHIFTS, VISITS, Fact

if TYPE_CHECKING:
    from starward.plans.warehouse.sync import Warehouse


def join_dimensions(
    warehouse: Warehouse, fact: Fact, dates: DataFrame | None = None
) -> DataFrame:
    """Join a fact table to its dimensions, aliased so columns resolve as e.g. `patient.city`.

    Dimensions are read at the versions used by the last fact sync, so a run that has written its
    dimensions but not yet its facts does not affect the result. `dates` is an optional projection
    of the date dimension to join as well.
    """
    table = warehouse.tables[fact.name]
    fact_df = table.read()
    dim_versions = table.notes.get("synced_with", {})
    base = (
        fact_df
        if dates is None
        else fact_df.join(broadcast(dates), ["date_key", "month_id"])
    )
    df = base.alias("fact")
    for dimension in fact.join_order:
        dim_df = warehouse.tables[dimension.name].read(
            version=dim_versions.get(dimension.name)
        )
        lookup_df = dim_df.alias(dimension.member)
        df = balanced_join(
            df, lookup_df, [dimension.key], spread_by=[fact.id], counted=fact_df
        )
    return df


def _join_dimensions_with_dates(warehouse: Warehouse, fact: Fact) -> DataFrame:
    # One row per day. Including month_id in the join key lets date filters prune month partitions.
    dates = warehouse.read(DIM_DATES.name).select("date_key", "month_id", "full_date")
    return join_dimensions(warehouse, fact, dates)


def patient_visits(warehouse: Warehouse) -> DataFrame:
    """Return one row per visit fact, with names and source IDs instead of surrogate keys."""
    return _join_dimensions_with_dates(warehouse, VISITS).selectExpr(
        "full_date AS visit_date",
        "patient_id",
        "patient.full_name AS patient_name",
        "doctor_id",
        "doctor.full_name AS doctor_name",
        "clinic_id",
        "clinic_name",
        "clinic.city AS clinic_city",
        "clinic.state_code AS clinic_state",
        "procedure_id",
        "procedure_name",
        "procedure_desc",
        "fact.charge AS charge",
    )


def doctor_shifts(warehouse: Warehouse) -> DataFrame:
    """Return one row per shift fact, with doctor, clinic, start and end times, and hours worked."""
    times = {
        f"shift_{bound}": clock_text(col(f"{bound}_second"))
        for bound in ("start", "end")
    }
    return (
        _join_dimensions_with_dates(warehouse, DOCTOR_SHIFTS)
        .withColumns(times)
        .selectExpr(
            "full_date AS shift_date",
            "clinic_name",
            "clinic.city AS clinic_city",
            "clinic.state_code AS clinic_state",
            "shift_id",
            "shift_start",
            "shift_end",
            "doctor_id",
            "doctor.full_name AS doctor_name",
            "hours_worked",
        )
    )


def format_log_entries(log_df: DataFrame) -> DataFrame:
    """Format each log entry's date in long US English form and its time as HH:mm."""
    return log_df.select(
        "log_id",
        date_format(to_date("logged_at"), "EEEE, MMMM d, yyyy").alias("log_date"),
        substring(clock_text(second_of_day("logged_at")), 1, 5).alias("log_time"),
        "etl_action",
        "log_message",
    )


LOG_VIEW = "report_etl_log"
# View name -> (builder function, table whose version determines when the view is stale).
VIEWS = {
    "report_patient_visits": (patient_visits, VISITS.name),
    "report_doctor_shifts": (doctor_shifts, DOCTOR_SHIFTS.name),
    LOG_VIEW: (
        lambda warehouse: format_log_entries(warehouse.read(LOG.name)),
        LOG.name,
    ),
}


def create_views(warehouse: Warehouse, *names: str) -> dict[str, DataFrame]:
    """Register the named views (all by default) as temp views that later syncs refresh."""
    views = {name: _get_or_build_view(warehouse, name) for name in names or VIEWS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        warehouse.spark.conf.set(
            f"starward.views.{name}", _get_view_version(warehouse, name)
        )
    return views


def refresh_views(warehouse: Warehouse) -> None:
    """Recreate any stale views of this warehouse that are registered in the session."""
    for name in VIEWS:
        version = warehouse.spark.conf.get(f"starward.views.{name}", "")
        if version.startswith(
            f"{warehouse.location}@"
        ) and version != _get_view_version(warehouse, name):
            create_views(warehouse, name)


def _get_or_build_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Return a view, cached per version because building a report counts all its fact join keys."""
    version = _get_view_version(warehouse, name)
    if name not in warehouse.views or warehouse.views[name][0] != version:
        warehouse.views[name] = version, VIEWS[name][0](warehouse)
    return warehouse.views[name][1]


def _get_view_version(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.location}@{warehouse.tables[VIEWS[name][1]].version}"
