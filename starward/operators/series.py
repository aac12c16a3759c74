"""Gap filling for sparse daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lead,
    row_number,
    sequence,
    when,
)


def fill_missing_days(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    day: str,
    *,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row with null values for each day missing from a group.

    `daily_df` has one row per group and day, so group size is bounded by the date range. A series
    runs from the group's first day to its last, unless overridden by `first` or `last`.
    Each row generates the missing days that follow it, which avoids a join with a calendar table.
    """
    day_window = Window.partitionBy(*group_cols).orderBy(day)
    row_date = col(day)
    start = (
        row_date
        if first is None
        else when(row_number().over(day_window) == 1, first).otherwise(row_date)
    )
    end = coalesce(
        date_sub(lead(day).over(day_window), 1), row_date if last is None else last
    )
    spans_df = daily_df.withColumns(
        {"_from": datediff(start, row_date), "_to": datediff(end, row_date)}
    )
    value_cols = [name for name in daily_df.columns if name not in (*group_cols, day)]
    return spans_df.withColumn("_offset", explode(sequence("_from", "_to"))).selectExpr(
        *group_cols,
        f"date_add({day}, _offset) AS {day}",
        *(f"if(_offset = 0, {name}, NULL) AS {name}" for name in value_cols),
    )
