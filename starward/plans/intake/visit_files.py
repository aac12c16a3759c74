"""Views of the visit files for manual review: staging table, visit listing and quarantined lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from starward.operators.joins import splittable_join
from starward.operators.ordered import add_exclusive_prefix_sum
from starward.scratch import checkpoint, new_scratch_path
from starward.sources.extracts import read_table
from starward.sources.schemas import LINE_COLUMNS, VISIT_VALUE_COLUMNS
from starward.sources.stored import StoredTable, TableSpec
from starward.sources.visit_lines import (
    FIELD_PATTERNS,
    VISIT_LAYOUTS,
    Layouts,
    find_malformed_visit_lines,
    split_visit_lines,
    parse_valid_visits,
)

STAGING = TableSpec(
    "staged_visits",
    {
        "folder": "string",
        "file_date": "date",
        **{f"{field}_text": "string" for field in FIELD_PATTERNS},
    },
    reject_columns=LINE_COLUMNS,
)
LISTING = TableSpec(
    "visit_listing",
    {"list_rank": "bigint", **VISIT_VALUE_COLUMNS, "line_count": "bigint"},
)
BAD_LINES = TableSpec(
    "bad_visit_lines",
    {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "line_no": "int",
        "reason": "string",
        "bad_value": "string",
        "line_text": "string",
    },
)


def stage_visit_files(
    lines: DataFrame, location: str, layouts: Layouts = VISIT_LAYOUTS
) -> StoredTable:
    """Overwrite the staging table with the lines' raw field values in a standard column order.

    The table shows exactly what the clinics sent. Lines that match no layout are quarantined.
    """
    table = StoredTable(lines.sparkSession, location, STAGING)
    reject = expr(f"if(fits_layout, NULL, struct({', '.join(LINE_COLUMNS)}))")
    staged = table.stage(split_visit_lines(lines, layouts).withColumn("reject", reject))
    table.replace(staged, load_name="staging")
    return table


def rank_visits(lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS) -> DataFrame:
    """Return the distinct visits ranked by time and clinic, each with its source line count."""
    lines_by_visit = parse_valid_visits(lines, layouts).groupBy(*VISIT_VALUE_COLUMNS)
    visits = checkpoint(lines_by_visit.agg(count("*").alias("line_count")))
    rank_keys = ["visit_at", "clinic_id"]
    rank_offsets = add_exclusive_prefix_sum(
        visits.groupBy(*rank_keys).count(), rank_keys, col("count"), "earlier"
    )
    ranked = splittable_join(visits, rank_offsets, rank_keys)
    return ranked.selectExpr(
        "earlier + 1 AS list_rank", *VISIT_VALUE_COLUMNS, "line_count"
    )


def visit_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visits from all landed files, sorted by time and clinic, and return the listing."""
    listing = rank_visits(read_table(spark, data_dir, "visit_lines"))
    table = StoredTable(spark, new_scratch_path(spark, "listing"), LISTING)
    table.replace(table.stage(listing.orderBy(*VISIT_VALUE_COLUMNS)))
    return table.read()


def visit_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed visit lines with their reject reasons, for the clinics to correct."""
    table = StoredTable(spark, new_scratch_path(spark, "quarantine"), BAD_LINES)
    table.replace(
        table.stage(
            find_malformed_visit_lines(read_table(spark, data_dir, "visit_lines"))
        )
    )
    return table.read()
