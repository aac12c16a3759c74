"""Validate fact source rows: look up surrogate keys and assign reject reasons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, to_date, when

from starward.functions.dates import hours_worked
from starward.functions.text import first_matching_name
from starward.operators.integrity import disagrees
from starward.operators.joins import balanced_join
from starward.plans.warehouse.calendar import CALENDAR, Calendar
from starward.plans.warehouse.model import (
    DOCTOR_SHIFTS,
    SHIFTS,
    VISITS,
    Dimension,
    Fact,
)
from starward.sources.schemas import value_columns

# The current rows of each dimension, one per id.
Members = Mapping[Dimension, DataFrame]


def build_dimension_members(fact: Fact, sources: Mapping[str, DataFrame]) -> Members:
    """Build dimension members directly from `sources`, for analyses without a warehouse."""
    return {dim: dim.members(sources[dim.source]) for dim in fact.dimensions}


def _look_up_keys(
    df: DataFrame, fact: Fact, members: Members, source_df: DataFrame
) -> DataFrame:
    """Add each dimension's surrogate key, or null where there is no match.

    Lookups include only the id and key, plus start and end times for shifts. For a dimension too
    large to broadcast, join keys that are skewed in `source_df` are spread across many tasks.
    """
    for dimension in fact.join_order:
        time_columns = SHIFTS.attribute_names if dimension is SHIFTS else []
        lookup_df = members[dimension].select(
            dimension.id, dimension.key, *time_columns
        )
        df = balanced_join(
            df,
            lookup_df,
            [dimension.id],
            "left",
            spread_by=[fact.id],
            counted=source_df,
        )
    return df


def _date_reject_rules(calendar: Calendar) -> dict[str, Column]:
    return {"no_date": isnull("day"), "outside_calendar": ~calendar.covers("day")}


def _key_reject_rules(fact: Fact) -> dict[str, Column]:
    return {dimension.member: isnull(dimension.key) for dimension in fact.dimensions}


def validate_visits(
    visits_df: DataFrame, members: Members, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Add each visit's `day`, four surrogate keys and first reject `reason` (null if valid)."""
    df = visits_df.select(VISITS.id, *value_columns("visits"))
    reject_rules = {
        **_date_reject_rules(calendar),
        "no_charge": isnull("charge"),
        **_key_reject_rules(VISITS),
    }
    keyed_df = _look_up_keys(df, VISITS, members, visits_df).withColumn(
        "day", to_date("visit_at")
    )
    return keyed_df.withColumn("reason", first_matching_name(reject_rules))


def validate_shifts(
    roster_df: DataFrame,
    members: Members,
    calendar: Calendar = CALENDAR,
    *,
    overnight: bool = False
) -> DataFrame:
    """Return each roster id with its `day`, three surrogate keys, hours and first reject `reason`.

    `reason` is null for valid rows. The roster has no primary key constraint, so identical rows
    are deduplicated. If rows with the same id differ, the correct one cannot be determined and
    the id is rejected as a 'conflict'.
    """
    columns = value_columns("doctor_shifts")
    deduplicated_df = roster_df.groupBy(DOCTOR_SHIFTS.id).agg(
        *(when(~disagrees(name), F.min(name)).alias(name) for name in columns),
        greatest(*map(disagrees, columns)).alias("is_conflict"),
    )
    reject_rules = {"conflict": col("is_conflict"), **_date_reject_rules(calendar)}
    reject_rules |= _key_reject_rules(DOCTOR_SHIFTS)
    hours = hours_worked(col("start_second"), col("end_second"), overnight=overnight)
    dated_df = deduplicated_df.withColumn("day", col("shift_date"))
    keyed_df = _look_up_keys(dated_df, DOCTOR_SHIFTS, members, roster_df)
    return keyed_df.withColumns(
        {"hours_worked": hours, "reason": first_matching_name(reject_rules)}
    )
