"""Late-arriving dimension handling: keep visits pending until their patient is registered."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, when

from starward.operators.joins import balanced_join
from starward.scratch import new_scratch_path
from starward.session import run_concurrently
from starward.sources.extracts import Extracts
from starward.sources.frames import union_by_name
from starward.sources.stored import StoredTable, TableSpec

PENDING_VISITS = TableSpec(
    "parked_visits",
    {
        "visit_id": "bigint",
        "patient_id": "bigint",
        "parked_on": "date",
        "outcome": "string",
        "resolved_on": "date",
    },
)
SEEN_VISITS = TableSpec("seen_visits", {"visit_id": "bigint"})


class PendingVisitStore:
    """Pending visits and the ids of all processed visits, stored under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.parked = StoredTable(spark, location, PENDING_VISITS)
        self.seen = StoredTable(spark, location, SEEN_VISITS)

    def run(self, run_date: date, visits: DataFrame, patients: DataFrame) -> None:
        """Retry pending visits, and mark new visits with an unregistered patient as pending.

        A pending visit is 'released' once its patient id, which may have been corrected, is
        registered, or 'withdrawn' if the visit was deleted. Each table records its last applied run
        date, so reruns are idempotent, even after a failure between the two commits.
        """
        visits = visits.select("visit_id", "patient_id")
        new_visits = visits.join(self.seen.read(), "visit_id", "left_anti")
        unmatched_visits = _with_registration(new_visits.dropna(), patients).filter(
            "is_registered IS NULL"
        )
        existing_visits = self.parked.read()
        pending_dfs = [
            existing_visits.filter("outcome <> 'waiting'"),
            _retry_pending_visits(
                existing_visits.filter("outcome = 'waiting'"),
                run_date,
                visits,
                patients,
            ),
            unmatched_visits.withColumns(
                {"parked_on": lit(run_date), "outcome": lit("waiting")}
            ),
        ]
        staged_pending, staged_seen = run_concurrently(
            self.spark,
            partial(self.parked.stage, union_by_name(pending_dfs)),
            partial(self.seen.stage, new_visits),
        )
        if self.parked.notes.get("run_date", "") < str(run_date):
            self.parked.replace(staged_pending, run_date=str(run_date))
        if self.seen.notes.get("run_date", "") < str(run_date):
            self.seen.append(staged_seen, run_date=str(run_date))

    def report(self) -> DataFrame:
        """Return every visit that was ever pending, with its outcome and days to resolution."""
        return self.parked.read().withColumn(
            "days_waited", datediff("resolved_on", "parked_on")
        )


def _with_registration(visits: DataFrame, patients: DataFrame) -> DataFrame:
    registered_patients = patients.selectExpr("patient_id", "true AS is_registered")
    return balanced_join(
        visits, registered_patients, ["patient_id"], "left", spread_by=["visit_id"]
    )


def _retry_pending_visits(
    pending_visits: DataFrame, run_date: date, visits: DataFrame, patients: DataFrame
) -> DataFrame:
    retried_visits = _with_registration(
        visits.join(pending_visits, "visit_id", "left_semi"), patients
    )
    outcome = "if(is_registered, 'released', 'waiting') AS outcome"
    retry_outcomes = retried_visits.selectExpr("visit_id", outcome)
    return (
        pending_visits.drop("outcome")
        .join(retry_outcomes, "visit_id", "left")
        .fillna("withdrawn", ["outcome"])
        .withColumn("resolved_on", when(col("outcome") != "waiting", run_date))
    )


def late_arriving_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits from all runs that arrived before their patient, with their outcomes."""
    extracts = Extracts.open(spark, data_dir, "visits", "patients")
    store = PendingVisitStore(spark, new_scratch_path(spark, "parked"))
    for run_date in extracts.runs:
        store.run(run_date, **extracts.snapshot(run_date))
    return store.report()
