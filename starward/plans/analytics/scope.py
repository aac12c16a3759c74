"""Filters that select the visits in scope for an analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from starward.plans.warehouse.calendar import CALENDAR
from starward.plans.warehouse.model import VISITS
from starward.plans.warehouse.qualify import build_dimension_members, validate_visits


def build_visit_facts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the visits in `sources` that pass warehouse validation, with a `day` column."""
    return validate_visits(
        sources["visits"], build_dimension_members(VISITS, sources)
    ).filter("reason IS NULL")


def filter_calendar_visits(visits: DataFrame, *required_columns: str) -> DataFrame:
    """Keep visits in the calendar range with non-null `required_columns`, adding `visit_date`."""
    dated_visits = visits.withColumn("visit_date", to_date("visit_at"))
    return dated_visits.filter(CALENDAR.covers("visit_at")).dropna(
        subset=list(required_columns)
    )


def filter_past_visits(visits: DataFrame, *required_columns: str) -> DataFrame:
    """Like `filter_calendar_visits`, but end at the extract date to exclude future-dated visits."""
    dated_visits = visits.withColumn("visit_date", to_date("visit_at"))
    is_past_visit = f"visit_date BETWEEN DATE '{CALENDAR.first}' AND extract_date"
    return dated_visits.filter(is_past_visit).dropna(subset=list(required_columns))
