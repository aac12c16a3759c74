"""The date dimension and the valid date range for facts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_format, expr, lit, year

from starward.functions.dates import date_key, month_id
from starward.scratch import checkpoint_and_measure, new_scratch_path
from starward.sources.extracts import Extracts
from starward.sources.frames import union_by_name
from starward.sources.stored import StoredTable, TableSpec

DIM_DATES = TableSpec(
    "dim_dates",
    {
        "date_key": "int",
        "full_date": "date",
        "full_date_name": "string",
        "month_id": "int",
        "month_name": "string",
        "year_id": "int",
        "year_name": "string",
    },
)


@dataclass(frozen=True)
class Calendar:
    """A contiguous, inclusive date range."""

    first: date
    last: date

    @classmethod
    def stored_in(cls, table: StoredTable) -> "Calendar | None":
        """Return the range recorded in the date dimension's metadata, or None if absent."""
        date_range = table.notes.get("span")
        return cls(*map(date.fromisoformat, date_range)) if date_range else None

    def covers(self, date_column: str) -> Column:
        """Return whether a date or timestamp column is within the range; null for null input."""
        return expr(
            f"to_date({date_column}) BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate one date dimension row per day in the range."""
        offsets_df = spark.range((self.last - self.first).days + 1, numPartitions=1)
        full_date = date_add(lit(self.first), col("id").cast("int"))
        return offsets_df.select(full_date.alias("full_date")).select(
            date_key("full_date").alias("date_key"),
            "full_date",
            date_format("full_date", "EEEE, MM-dd-yyyy").alias("full_date_name"),
            month_id("full_date").alias("month_id"),
            date_format("full_date", "MMMM - yyyy").alias("month_name"),
            year("full_date").alias("year_id"),
            year("full_date").cast("string").alias("year_name"),
        )


CALENDAR = Calendar(date(2005, 1, 1), date(2025, 12, 31))


def get_calendar_for_run(run_date: date) -> Calendar:
    """Return the default calendar, extended if needed through the year after `run_date`.

    The run's roster may include shifts scheduled for that year.
    """
    return Calendar(CALENDAR.first, max(CALENDAR.last, date(run_date.year + 1, 12, 31)))


def fill_calendar(table: StoredTable, target: Calendar) -> int:
    """Append the dates needed to cover `target` without gaps and return the number added."""
    existing = Calendar.stored_in(table)
    if existing:
        target = Calendar(
            min(existing.first, target.first), max(existing.last, target.last)
        )
    if target == existing:
        return 0
    dates_df = target.days(table.spark)
    staged = table.stage(
        dates_df.filter(~existing.covers("full_date")) if existing else dates_df
    )
    table.append(staged, span=[str(target.first), str(target.last)])
    return staged.metrics["row_count"]


def extend_calendar(
    table: StoredTable, visits_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Extend a populated date dimension by whole years to cover every visit and shift date.

    Returns each date with its visit and shift row counts and whether this call added it.
    """
    original_calendar = Calendar.stored_in(table)
    source_dates_df = union_by_name(
        [
            visits_df.selectExpr("to_date(visit_at) AS full_date", "1 AS visit"),
            roster_df.selectExpr("shift_date AS full_date", "1 AS shift"),
        ]
    )
    daily_counts_df, years = checkpoint_and_measure(
        source_dates_df.groupBy("full_date").agg(
            count("visit").alias("visit_rows"), count("shift").alias("shift_rows")
        ),
        first=F.min(year("full_date")),
        last=F.max(year("full_date")),
    )
    if years["first"] is not None:
        fill_calendar(
            table, Calendar(date(years["first"], 1, 1), date(years["last"], 12, 31))
        )
    return (
        table.read()
        .join(daily_counts_df, "full_date", "left")
        .select(
            "date_key",
            "full_date_name",
            "month_id",
            "month_name",
            "year_id",
            (~original_calendar.covers("full_date")).alias("is_added"),
            "visit_rows",
            "shift_rows",
        )
        .fillna(0, ["visit_rows", "shift_rows"])
    )


def calendar_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default calendar and extend it to cover the latest visit and roster extracts."""
    extracts = Extracts.open(spark, data_dir, "visits", "doctor_shifts")
    table = StoredTable(spark, new_scratch_path(spark, "calendar"), DIM_DATES)
    fill_calendar(table, CALENDAR)
    return extend_calendar(
        table, extracts.latest("visits"), extracts.latest("doctor_shifts")
    )
