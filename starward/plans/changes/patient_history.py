"""Patient history from extracts: SCD2 versions, restatements, point-in-time joins and moves."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lag, struct

from starward.functions.text import normalize_text
from starward.operators.history import build_scd2_versions
from starward.operators.joins import balanced_join
from starward.plans.warehouse.model import PATIENTS
from starward.sources.extracts import Extracts, read_table
from starward.sources.frames import create_small_df


def build_patient_versions(extracts: Extracts) -> DataFrame:
    """Build the patient dimension's SCD2 versions from all extracts, without surrogate keys."""
    history = PATIENTS.conform(extracts.linked_history("patients"))
    return build_scd2_versions(history, "patient_id", PATIENTS.attribute_names)


def get_restated_visits(extracts: Extracts) -> DataFrame:
    """Return the visits that each run reassigns from an expired patient version to its successor.

    Facts always reference the current version, so this changes where past visits are reported.
    """
    version_window = Window.partitionBy("patient_id").orderBy("start_date")
    previous_version = lag(struct("start_date", "end_date", "city", "zip_code")).over(
        version_window
    )
    version_changes = (
        build_patient_versions(extracts)
        .withColumn("old", previous_version)
        .filter("old.end_date = start_date")
        .selectExpr(
            "start_date AS run_date",
            "patient_id",
            "old.start_date AS old_start_date",
            "old.city AS old_city",
            "city AS new_city",
            "old.zip_code AS old_zip_code",
            "zip_code AS new_zip_code",
        )
    )
    visits = extracts.history("visits")
    run_extract_dates = [
        (
            run_date,
            extracts.date_as_of("visits", run_date),
            extracts.date_as_of("visits", previous_run_date),
        )
        for previous_run_date, run_date in pairwise(extracts.runs)
    ]
    schema = dict.fromkeys(["run_date", "extract_date", "extract_before"], "date")
    runs = broadcast(create_small_df(visits.sparkSession, run_extract_dates, schema))
    run_visits = visits.join(runs, "extract_date")
    previous_visits = visits.selectExpr(
        "visit_id", "patient_id", "extract_date AS extract_before"
    )
    return (
        balanced_join(
            run_visits,
            version_changes,
            ["run_date", "patient_id"],
            spread_by=["visit_id"],
        )
        .join(previous_visits, previous_visits.columns)
        .select("run_date", "visit_id", *version_changes.columns[1:], "charge")
    )


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits restated in each run by a change to their patient's attributes."""
    return get_restated_visits(Extracts.open(spark, data_dir, "patients", "visits"))


def join_patient_version_as_of_visit(
    visits: DataFrame, history: DataFrame
) -> DataFrame:
    """Left join each visit to the patient version in `history` that was valid on the visit date.

    A patient has at most one version per extract, so each visit is compared with only a few rows.
    """
    dated_visits = visits.selectExpr(
        "visit_id", "patient_id", "to_date(visit_at) AS visit_date"
    )
    is_valid_at_visit = expr(
        "visit_date >= start_date AND (end_date IS NULL OR visit_date < end_date)"
    )
    visits_with_version = balanced_join(
        dated_visits,
        history,
        ["patient_id"],
        "left",
        spread_by=["visit_id"],
        condition=is_valid_at_visit,
    )
    return visits_with_version.selectExpr(
        *dated_visits.columns,
        "start_date",
        "city",
        "state_code",
        "zip_code",
        "if(start_date IS NULL, NULL, end_date IS NULL) AS is_current",
    )


def visits_as_of_patient_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extract's visits with the patient's location as of the visit date."""
    extracts = Extracts.open(spark, data_dir, "visits", "patients")
    return join_patient_version_as_of_visit(
        extracts.latest("visits"), build_patient_versions(extracts)
    )


def count_patient_moves(patients: DataFrame) -> DataFrame:
    """Count moves, and returns to a previous location, per extract, origin and destination."""
    patient_window = Window.partitionBy("patient_id").orderBy("extract_date")
    location_window = Window.partitionBy("patient_id", "to_city", "to_state")
    locations = patients.dropna(subset=["city", "state_code"]).withColumns(
        {"to_city": normalize_text("city"), "to_state": normalize_text("state_code")}
    )
    return (
        locations.withColumns(
            {
                "from_city": lag("to_city").over(patient_window),
                "from_state": lag("to_state").over(patient_window),
                "first_there": F.min("extract_date").over(location_window),
            }
        )
        .filter("from_city <> to_city OR from_state <> to_state")
        .groupBy("extract_date", "from_city", "from_state", "to_city", "to_state")
        .agg(
            count("*").alias("patient_count"),
            expr("count_if(first_there < extract_date) AS returning_count"),
        )
    )


def patient_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient moves between cities, comparing locations case-insensitively."""
    return count_patient_moves(read_table(spark, data_dir, "patients"))
