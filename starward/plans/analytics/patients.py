"""Patient analytics: episodes of care, cohort retention and visit summaries.

Visits are heavily skewed towards one shared walk-in account. To handle this, windows and collected
lists operate on a patient's days or months, never on individual visits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lag,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starward.functions.money import amount_or_zero, total
from starward.operators.joins import splittable_join
from starward.operators.median import lower_median
from starward.plans.analytics.scope import filter_calendar_visits, filter_past_visits
from starward.sources.extracts import Extracts, read_latest_extract

# A visit more than this many days after the patient's previous visit starts a new episode.
EPISODE_GAP_DAYS = 30


def build_care_episodes(
    visits: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize visits into one row per patient and episode, splitting on gaps over `gap_days`."""
    day_keys = ["patient_id", "visit_date"]
    episode_keys = ["patient_id", "episode_no"]
    doctor_totals = (
        filter_calendar_visits(visits, "patient_id")
        .groupBy(*day_keys, "doctor_id")
        .agg(count("*").alias("visits"), F.sum("charge").alias("charge"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("visit_date")
    gap = datediff("visit_date", lag("visit_date").over(patient_window))
    daily_totals = (
        doctor_totals.groupBy(*day_keys)
        .agg(F.sum("visits").alias("visits"), F.sum("charge").alias("charge"))
        .withColumn("pause", when(gap > gap_days, gap))
        .withColumn("episode_no", (count("pause").over(patient_window) + 1).cast("int"))
    )
    episode_totals = daily_totals.groupBy(*episode_keys).agg(
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
        F.sum("visits").alias("visit_count"),
        count("*").alias("visit_days"),
        total().alias("charge_total"),
        F.max("pause").alias("days_since_previous"),
    )
    doctor_counts = (
        splittable_join(
            doctor_totals, daily_totals.select(*day_keys, "episode_no"), day_keys
        )
        .groupBy(*episode_keys)
        .agg(count_distinct("doctor_id").alias("doctor_count"))
    )
    return episode_totals.join(doctor_counts, episode_keys).select(
        *episode_keys,
        "first_date",
        "last_date",
        "visit_count",
        "visit_days",
        "doctor_count",
        "charge_total",
        "days_since_previous",
    )


def patient_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's visits in the latest extract into episodes of care."""
    return build_care_episodes(read_latest_extract(spark, data_dir, "visits"))


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly retention by first-visit month, including months with no active patients."""
    patient_months = (
        filter_past_visits(visits, "patient_id")
        .selectExpr(
            "patient_id",
            "year(visit_date) * 12 + month(visit_date) - 1 AS month",
            "year(extract_date) * 12 + month(extract_date) - 1 AS last_month",
        )
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
    )
    return (
        patient_months.groupBy("cohort", "last_month", "month")
        .count()
        .groupBy("cohort", "last_month")
        .agg(expr("map_from_entries(collect_list(struct(month, count))) AS active"))
        .withColumn("month", explode(sequence("cohort", "last_month")))
        .selectExpr(
            "CAST(cohort DIV 12 * 100 + cohort % 12 + 1 AS int) AS cohort_month",
            "month - cohort AS months_since",
            "active[cohort] AS cohort_size",
            "zeroifnull(active[month]) AS active_patients",
        )
        .withColumn("retention", expr("active_patients / cohort_size"))
    )


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly patient cohort retention from the latest extract."""
    return compute_cohort_retention(read_latest_extract(spark, data_dir, "visits"))


def visit_summary(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Summarize visits per patient: count, first and last, charges, main doctor and last clinic."""
    past_visits = filter_past_visits(visits, "patient_id")
    doctor_totals = past_visits.groupBy("patient_id", "doctor_id").agg(
        count("*").alias("visits"),
        F.min("visit_at").alias("first_at"),
        F.max(struct("visit_at", "visit_id", "clinic_id")).alias("last"),
        F.sum("charge").alias("charge"),
    )
    doctor_sort_key = expr("if(doctor_id IS NULL, NULL, struct(-visits, doctor_id))")
    patient_totals = doctor_totals.groupBy("patient_id").agg(
        F.sum("visits").alias("visits"),
        F.min("first_at").alias("first_visit_at"),
        F.max("last").alias("last"),
        F.sum("charge").alias("charge"),
        F.min(doctor_sort_key).alias("main"),
    )
    medians = lower_median(past_visits, ["patient_id"], "charge", "median_charge")
    return (
        patients.select("patient_id")
        .join(patient_totals, "patient_id", "left")
        .join(medians, "patient_id", "left")
        .select(
            "patient_id",
            zeroifnull("visits").alias("visit_count"),
            "first_visit_at",
            col("last.visit_at").alias("last_visit_at"),
            amount_or_zero("charge").alias("charge_total"),
            "median_charge",
            col("main.doctor_id").alias("main_doctor_id"),
            col("last.clinic_id").alias("last_clinic_id"),
        )
    )


def patient_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per registered patient, including patients with no visits."""
    extracts = Extracts.open(spark, data_dir, "patients", "visits")
    return visit_summary(extracts.latest("patients"), extracts.latest("visits"))
