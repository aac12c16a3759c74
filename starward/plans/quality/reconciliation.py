"""Reconcile visits from source files to the fact table, and deduplicate repeated loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, to_date, when

from starward.functions.dates import month_id
from starward.functions.money import total
from starward.operators.joins import balanced_join
from starward.plans.intake.visit_loads import parse_distinct_visits
from starward.plans.warehouse.model import VISITS
from starward.plans.warehouse.qualify import build_dimension_members, validate_visits
from starward.scratch import checkpoint_and_measure, new_scratch_path
from starward.sources.extracts import Extracts, read_latest_extract, read_table
from starward.sources.frames import union_by_name
from starward.sources.schemas import VISIT_VALUE_COLUMNS
from starward.sources.stored import StoredTable, TableSpec

_VISIT_COLUMNS = {"visit_id": "bigint", **VISIT_VALUE_COLUMNS}
CLEAN_VISITS = TableSpec(
    "clean_visits",
    _VISIT_COLUMNS,
    reject_columns={
        **_VISIT_COLUMNS,
        "kept_visit_id": "bigint",
        "copy_count": "bigint",
    },
)


def summarize_visit_outcomes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Total visits and charges by month and outcome: 'loaded' or the fact sync's reject reason."""
    validated = validate_visits(
        sources["visits"], build_dimension_members(VISITS, sources)
    )
    return validated.groupBy(
        month_id("day").alias("month_id"), expr("coalesce(reason, 'loaded') AS outcome")
    ).agg(count("*").alias("visit_count"), total().alias("charge_total"))


def source_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the gap between the latest operational totals and the warehouse's by reason."""
    return summarize_visit_outcomes(
        Extracts.open(spark, data_dir, *VISITS.sources).snapshot()
    )


def compare_files_with_table(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Count distinct visits in the files, the table or both, per clinic and day the files cover."""
    file_visits, metrics = checkpoint_and_measure(
        parse_distinct_visits(lines), days=expr("collect_set(to_date(visit_at))")
    )
    visit_date = to_date("visit_at")
    tagged_sources = [
        file_visits.withColumn("in_files", lit(1)),
        visits.filter(visit_date.isin(list(metrics["days"]))).selectExpr(
            *VISIT_VALUE_COLUMNS, "1 AS in_table"
        ),
    ]
    charge_delta = expr(
        "CASE WHEN NOT in_table THEN charge WHEN NOT in_files THEN -charge END"
    )
    return (
        union_by_name(tagged_sources)
        .groupBy(*VISIT_VALUE_COLUMNS)
        .agg(
            expr("count(in_files) > 0 AS in_files"),
            expr("count(in_table) > 0 AS in_table"),
        )
        .groupBy(visit_date.alias("visit_date"), "clinic_id")
        .agg(
            expr("count_if(in_files AND in_table) AS in_both"),
            expr("count_if(NOT in_table) AS only_in_files"),
            expr("count_if(NOT in_files) AS only_in_table"),
            total(charge_delta).alias("charge_difference"),
        )
    )


def file_to_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest visits extract against the clinics' files."""
    lines = read_table(spark, data_dir, "visit_lines")
    return compare_files_with_table(
        lines, read_latest_extract(spark, data_dir, "visits")
    )


def remove_duplicates(visits: DataFrame, location: str) -> StoredTable:
    """Store `visits` deduplicated on the six value columns, keeping the lowest id.

    Removed rows go to the table's quarantine with the id of the retained row. Visits with a null
    value can't be confirmed as duplicates and are always retained.
    """
    duplicate_groups = (
        visits.groupBy(*VISIT_VALUE_COLUMNS)
        .agg(F.min("visit_id").alias("kept_visit_id"), count("*").alias("copy_count"))
        .filter("copy_count > 1")
    )
    reject_struct = when(
        expr("visit_id > kept_visit_id"), struct(*CLEAN_VISITS.reject_columns)
    )
    joined = balanced_join(
        visits,
        duplicate_groups,
        list(VISIT_VALUE_COLUMNS),
        "left",
        spread_by=["visit_id"],
    )
    flagged = joined.withColumn("reject", reject_struct)
    table = StoredTable(visits.sparkSession, location, CLEAN_VISITS)
    table.replace(table.stage(flagged), load_name="cleanup")
    return table


def duplicate_visit_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate double-loaded days in the latest visits extract and return the removed rows."""
    visits = read_latest_extract(spark, data_dir, "visits")
    duplicates = remove_duplicates(
        visits, new_scratch_path(spark, "cleanup")
    ).quarantine()
    return duplicates.select(
        "visit_id", "kept_visit_id", "copy_count", "visit_at", "clinic_id", "charge"
    )
