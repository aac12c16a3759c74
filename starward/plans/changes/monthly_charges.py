"""A persisted summary of visits and charges per month and clinic, with a change journal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from starward.functions.dates import month_id
from starward.functions.money import MONEY_TOTAL_TYPE, amount_or_zero, total
from starward.operators.merge import differs, pair_rows
from starward.scratch import new_scratch_path
from starward.sources.extracts import Extracts
from starward.sources.frames import union_by_name
from starward.sources.stored import StoredTable, TableSpec

_SUMMARY_KEY = ["month_id", "clinic_id"]
SUMMARY = TableSpec(
    "monthly_charges",
    {
        "month_id": "int",
        "clinic_id": "bigint",
        "visit_count": "bigint",
        "charge_total": MONEY_TOTAL_TYPE,
    },
)
JOURNAL = TableSpec(
    "monthly_charge_changes",
    {
        "extract_date": "date",
        **SUMMARY.columns,
        "count_change": "bigint",
        "charge_change": MONEY_TOTAL_TYPE,
        "is_restated": "boolean",
    },
    partition_by="extract_date",
    gather=False,
)


class MonthlyCharges:
    """The monthly summary table and its change journal, stored under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.summary = StoredTable(spark, location, SUMMARY)
        self.journal = StoredTable(spark, location, JOURNAL)

    def update(self, extract_date: date, visits: DataFrame) -> None:
        """Journal the aggregates changed by a full extract, then upsert or delete only those rows.

        The journal is written first by overwriting the extract's partition, so a run that fails
        between the two writes is safe to retry. Extracts at or before the last applied extract
        date are skipped.
        """
        previous_extract_date = self.summary.notes.get("extract_date")
        if previous_extract_date and previous_extract_date >= str(extract_date):
            return
        existing_totals = self.summary.read()
        staged_changes = self.journal.stage(
            _find_changed_aggregates(
                existing_totals, visits, extract_date, previous_extract_date
            )
        )
        self.journal.replace(staged_changes, partitions=[extract_date])

        changes = self.journal.read_draft(staged_changes)
        summary_dfs = [
            existing_totals.join(changes, _SUMMARY_KEY, "left_anti"),
            changes.filter("visit_count > 0"),
        ]
        self.summary.replace(
            self.summary.stage(union_by_name(summary_dfs)),
            extract_date=str(extract_date),
        )


def _find_changed_aggregates(
    existing_totals: DataFrame,
    visits: DataFrame,
    extract_date: date,
    previous_extract_date: str | None,
) -> DataFrame:
    new_totals = (
        visits.dropna(subset=["visit_at", "clinic_id"])
        .groupBy(month_id("visit_at").alias("month_id"), "clinic_id")
        .agg(count("*").alias("visit_count"), total().alias("charge_total"))
    )
    # Months that ended before the previous extract were already reported as final.
    is_closed_month = col("month_id") < month_id(
        lit(previous_extract_date).cast("date")
    )
    return (
        pair_rows(existing_totals, new_totals, _SUMMARY_KEY)
        .filter(differs(["visit_count", "charge_total"]))
        .select(
            lit(extract_date).alias("extract_date"),
            *_SUMMARY_KEY,
            zeroifnull("new.visit_count").alias("visit_count"),
            amount_or_zero("new.charge_total").alias("charge_total"),
            expr(
                "zeroifnull(new.visit_count) - zeroifnull(old.visit_count) AS count_change"
            ),
            (
                amount_or_zero("new.charge_total") - amount_or_zero("old.charge_total")
            ).alias("charge_change"),
            is_closed_month.eqNullSafe(True).alias("is_restated"),
        )
    )


def monthly_charges_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all extracts and return the journal, covering late, corrected and deleted visits."""
    extracts = Extracts.open(spark, data_dir, "visits")
    charges = MonthlyCharges(spark, new_scratch_path(spark, "monthly"))
    for extract_date in extracts.runs:
        charges.update(extract_date, extracts.as_of("visits", extract_date))
    return charges.journal.read()
