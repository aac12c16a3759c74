"""Stream visit files into deduplicated visits, hourly totals and a report enriched with names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, to_date, when

from starward.functions.dates import hour_start
from starward.functions.money import MONEY_TOTAL_TYPE, total
from starward.operators.integrity import any_null_sql
from starward.operators.joins import balanced_join
from starward.plans.warehouse.model import CLINICS, DOCTORS, PATIENTS, PROCEDURES
from starward.scratch import checkpoint_and_measure
from starward.sources.frames import union_by_name
from starward.sources.schemas import TABLE_SCHEMAS, VISIT_VALUE_COLUMNS
from starward.sources.stored import StoredTable, TableSpec, as_rejects
from starward.sources.visit_lines import VISIT_LAYOUTS, Layouts, parse_visit_lines
from starward.streaming.job import StreamJob, is_batch_committed

# A visit is late if it is first received more than this many hours after it took place.
ON_TIME_HOURS = 72

INGESTED_VISITS = TableSpec(
    "picked_up_visits",
    {
        **VISIT_VALUE_COLUMNS,
        "line_count": "bigint",
        "first_received_at": "timestamp_ntz",
        "file_date": "date",
    },
    partition_by="file_date",
    reject_columns={
        **TABLE_SCHEMAS["visit_lines"],
        "reason": "string",
        "bad_value": "string",
    },
)
HOURLY_CHARGES = TableSpec(
    "hourly_charges",
    {
        "clinic_id": "bigint",
        "hour_start": "timestamp_ntz",
        "visit_count": "bigint",
        "charge_total": MONEY_TOTAL_TYPE,
        "late_count": "bigint",
        "late_charge_total": MONEY_TOTAL_TYPE,
    },
)
# Maps each name column in the live report to its source dimension and attribute.
_NAME_LOOKUPS = {
    "clinic_name": (CLINICS, "clinic_name"),
    "patient_name": (PATIENTS, "full_name"),
    "doctor_name": (DOCTORS, "full_name"),
    "procedure_name": (PROCEDURES, "procedure_name"),
}
LIVE_REPORT = TableSpec(
    "live_visit_report",
    {
        **VISIT_VALUE_COLUMNS,
        **dict.fromkeys(_NAME_LOOKUPS, "string"),
        "is_resolved": "boolean",
        "file_date": "date",
    },
    partition_by="file_date",
)


def _parse_batch(batch_df: DataFrame, layouts: Layouts) -> tuple[DataFrame, list[str]]:
    """Return the batch's parsed lines and its sorted, distinct visit dates."""
    visit_dates = expr("collect_set(string(to_date(visit_at)))")
    parsed, metrics = checkpoint_and_measure(
        parse_visit_lines(batch_df, layouts), days=visit_dates
    )
    return parsed, sorted(metrics["days"])


class VisitIngestion(StreamJob):
    """Deduplicates visits, tracking how many times and when each was first received.

    Malformed lines go to the table's quarantine in the same write.
    """

    source = "visit_lines"

    def __init__(
        self, spark: SparkSession, location: str, layouts: Layouts = VISIT_LAYOUTS
    ):
        super().__init__(spark, location)
        self.layouts = layouts
        self.visits = StoredTable(spark, location, INGESTED_VISITS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.visits, batch_id):
            return
        parsed, dates = _parse_batch(batch_df, self.layouts)
        incoming = parsed.filter("reason IS NULL").selectExpr(
            *VISIT_VALUE_COLUMNS,
            "file_date",
            "1L AS line_count",
            "received_at AS first_received_at",
        )
        grouped = union_by_name([self.visits.read(dates), incoming]).groupBy(
            *VISIT_VALUE_COLUMNS, "file_date"
        )
        visits = grouped.agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_received_at").alias("first_received_at"),
        )
        rejects = as_rejects(parsed.filter("reason IS NOT NULL"), INGESTED_VISITS)
        staged = self.visits.stage(union_by_name([visits, rejects]))
        self.visits.replace(staged, partitions=dates, batch_id=batch_id, touched=dates)

    def result(self) -> DataFrame:
        return self.visits.read().drop("file_date")


class HourlyCharges(VisitIngestion):
    """Aggregates visits and charges by clinic and clock hour, counting late visits separately.

    A duplicate with an earlier receipt time can arrive out of order and make a late visit on time,
    so hourly totals for a batch's affected dates are recomputed from the deduplicated visits.
    """

    def __init__(
        self, spark: SparkSession, location: str, layouts: Layouts = VISIT_LAYOUTS
    ):
        super().__init__(spark, location, layouts)
        self.hours = StoredTable(spark, location, HOURLY_CHARGES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        if is_batch_committed(self.hours, batch_id):
            return
        dates = self.visits.notes["touched"]
        is_late = expr(f"first_received_at > visit_at + INTERVAL {ON_TIME_HOURS} HOURS")
        recomputed = (
            self.visits.read(dates)
            .groupBy("clinic_id", hour_start("visit_at").alias("hour_start"))
            .agg(
                count_if(~is_late).alias("visit_count"),
                total(when(~is_late, col("charge"))).alias("charge_total"),
                count_if(is_late).alias("late_count"),
                total(when(is_late, col("charge"))).alias("late_charge_total"),
            )
        )
        unchanged = self.hours.read().filter(
            ~to_date("hour_start").cast("string").isin(dates)
        )
        self.hours.replace(
            self.hours.stage(union_by_name([unchanged, recomputed])), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class LiveVisitReport(StreamJob):
    """Appends each new visit once, enriched with names from the operational tables in `sources`.

    Visits with unmatched ids are kept and flagged as unresolved.
    """

    source = "visit_lines"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sources: Mapping[str, DataFrame],
        layouts: Layouts = VISIT_LAYOUTS,
    ):
        super().__init__(spark, location)
        self.layouts = layouts
        self.report = StoredTable(spark, location, LIVE_REPORT)
        self._names = {
            dim.id: dim.members(sources[dim.source]).selectExpr(
                dim.id, f"{attribute} AS {name}"
            )
            for name, (dim, attribute) in _NAME_LOOKUPS.items()
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.report, batch_id):
            return
        parsed, dates = _parse_batch(batch_df, self.layouts)
        value_cols = list(VISIT_VALUE_COLUMNS)
        visits = parsed.filter("reason IS NULL").select(*value_cols, "file_date")
        new_visits = visits.distinct().join(
            self.report.read(dates), value_cols, "left_anti"
        )
        for join_key, lookup_df in self._names.items():
            new_visits = balanced_join(
                new_visits,
                lookup_df,
                [join_key],
                "left",
                spread_by=value_cols,
                counted=visits,
            )
        new_visits = new_visits.withColumn(
            "is_resolved", ~expr(any_null_sql(list(_NAME_LOOKUPS)))
        )
        self.report.append(self.report.stage(new_visits), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.report.read().drop("file_date")
