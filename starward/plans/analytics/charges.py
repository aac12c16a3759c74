"""Charge analytics: rollups by time and location, top procedures and list price comparisons."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead, row_number, year

from starward.functions.dates import month_id
from starward.functions.money import safe_divide, total
from starward.operators.joins import balanced_join
from starward.plans.analytics.scope import build_visit_facts
from starward.plans.warehouse.model import CLINICS, PROCEDURES, VISITS
from starward.sources.extracts import Extracts

# Grouping columns for each level of the time and location hierarchies.
TIME_LEVELS = {"all": [], "year": ["year_id"], "month": ["year_id", "month_id"]}
LOCATION_LEVELS = {
    "all": [],
    "state": ["clinic_state"],
    "clinic": ["clinic_state", "clinic_id"],
}


def roll_up_charges(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate visits, exact distinct patients and charges for all nine level combinations.

    Grouping sets with a distinct count would shuffle nine copies of the facts. Instead, the facts
    are pre-aggregated by patient, month and clinic, which leaves few rows even for the walk-in
    account, and repartitioned by patient. The nine copies are then generated and aggregated
    within each task.
    """
    hierarchy_cols = [*TIME_LEVELS["month"], *LOCATION_LEVELS["clinic"]]
    group_cols = ["time_level", "place_level", *hierarchy_cols]

    def build_grouping_set_sql(time_level: str, location_level: str) -> str:
        level_cols = TIME_LEVELS[time_level] + LOCATION_LEVELS[location_level]
        fields = ", ".join(
            name if name in level_cols else f"NULL AS {name}" for name in hierarchy_cols
        )
        return f"struct('{time_level}' AS time_level, '{location_level}' AS place_level, {fields})"

    grouping_sets = ", ".join(
        build_grouping_set_sql(*levels)
        for levels in product(TIME_LEVELS, LOCATION_LEVELS)
    )
    clinics_df = CLINICS.members(sources["clinics"]).withColumnRenamed(
        "state_code", "clinic_state"
    )
    return (
        build_visit_facts(sources)
        .groupBy("patient_id", month_id("day").alias("month_id"), "clinic_id")
        .agg(count("*").alias("visits"), F.sum("charge").alias("charge"))
        .join(clinics_df.select("clinic_id", "clinic_state"), "clinic_id")
        .repartition("patient_id")
        .withColumn("year_id", expr("CAST(month_id DIV 100 AS int)"))
        .selectExpr("patient_id", "visits", "charge", f"inline(array({grouping_sets}))")
        .groupBy("patient_id", *group_cols)
        .agg(F.sum("visits").alias("visits"), F.sum("charge").alias("charge"))
        .groupBy(*group_cols)
        .agg(
            F.sum("visits").alias("visit_count"),
            count("*").alias("patient_count"),
            total().alias("charge_total"),
        )
    )


def charges_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visit facts at every level of the time and location hierarchies."""
    return roll_up_charges(Extracts.open(spark, data_dir, *VISITS.sources).snapshot())


def get_top_procedures(sources: Mapping[str, DataFrame], top_n: int = 10) -> DataFrame:
    """Return the top procedures by charges per clinic and year, with their share of its total."""
    clinic_year_window = Window.partitionBy("clinic_id", "year_id")
    rank_window = clinic_year_window.orderBy(desc("charge_total"), "procedure_id")
    ranking_exprs = {
        "charge_rank": row_number().over(rank_window),
        "charge_share": safe_divide(
            col("charge_total"), F.sum("charge_total").over(clinic_year_window)
        ),
    }
    return (
        build_visit_facts(sources)
        .groupBy("clinic_id", year("day").alias("year_id"), "procedure_id")
        .agg(count("*").alias("visit_count"), total().alias("charge_total"))
        .withColumns(ranking_exprs)
        .filter(f"charge_rank <= {top_n}")
        .join(PROCEDURES.members(sources[PROCEDURES.source]), "procedure_id")
        .select(
            "clinic_id",
            "year_id",
            "charge_rank",
            "procedure_id",
            "procedure_name",
            "visit_count",
            "charge_total",
            "charge_share",
        )
    )


def top_procedures_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten procedures with the highest total charges for each clinic and year."""
    return get_top_procedures(
        Extracts.open(spark, data_dir, *VISITS.sources).snapshot()
    )


def compare_to_list_price(
    visits_df: DataFrame, catalog_history_df: DataFrame
) -> DataFrame:
    """Count visits billed below, at and above that day's list price, per clinic and procedure.

    A price is effective from its extract date until a later extract supersedes it, so a retired
    procedure keeps its last price. Visits before the first known price are counted as unpriced.
    """
    history_window = Window.partitionBy("procedure_id").orderBy("extract_date")
    prices_df = catalog_history_df.filter("charge IS NOT NULL").select(
        "procedure_id",
        col("charge").alias("list_price"),
        col("extract_date").alias("valid_from"),
        lead("extract_date").over(history_window).alias("valid_until"),
    )
    billed_df = visits_df.dropna(
        subset=["clinic_id", "procedure_id", "charge", "visit_at"]
    ).selectExpr(
        "visit_id", "clinic_id", "procedure_id", "charge", "to_date(visit_at) AS day"
    )
    is_effective = expr(
        "day >= valid_from AND (valid_until IS NULL OR day < valid_until)"
    )
    return (
        balanced_join(
            billed_df,
            prices_df,
            ["procedure_id"],
            "left",
            spread_by=["visit_id"],
            condition=is_effective,
        )
        .groupBy("clinic_id", "procedure_id")
        .agg(
            expr("count(*) AS visit_count"),
            expr("count_if(list_price IS NULL) AS unpriced_count"),
            expr("count_if(charge < list_price) AS below_count"),
            expr("count_if(charge = list_price) AS at_count"),
            expr("count_if(charge > list_price) AS above_count"),
            total(expr("if(list_price IS NULL, NULL, charge)")).alias("billed_total"),
            total("list_price").alias("list_total"),
        )
    )


def charge_versus_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where clinics discount or overcharge relative to the list price."""
    extracts = Extracts.open(spark, data_dir, "visits", PROCEDURES.source)
    return compare_to_list_price(
        extracts.latest("visits"), extracts.history(PROCEDURES.source)
    )
