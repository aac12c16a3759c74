"""Land the raw lines of file deliveries and detect late files, missing files and invalid headers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    trim,
    when,
    zeroifnull,
)

from starward.functions.dates import file_date
from starward.functions.text import ascii_lower, first_matching_name
from starward.operators.joins import balanced_join
from starward.operators.ordered import add_row_numbers
from starward.sources.extracts import get_landed_table, read_table
from starward.sources.frames import union_by_name
from starward.sources.patient_lines import PATIENT_FIELDS
from starward.sources.schemas import DELIVERY_COLUMNS
from starward.sources.stored import StoredTable
from starward.sources.visit_lines import VISIT_LAYOUTS, Layouts

# Landing table for the raw lines of each kind of file.
LINE_TABLES = {"visits": "visit_lines", "patients": "patient_lines"}

# A day's files are due by the end of the next day.
GRACE_DAYS = 1


def land_lines(lines: DataFrame, data_dir: str, kind: str) -> StoredTable:
    """Append new deliveries to the landing table for `kind`, assigning line ids in arrival order.

    The lines are retained so a delivery can be validated and loaded after its file is overwritten.
    """
    table = get_landed_table(lines.sparkSession, data_dir, LINE_TABLES[kind])
    landed = table.read().select(*DELIVERY_COLUMNS).distinct()
    new_lines = balanced_join(
        lines, landed, list(DELIVERY_COLUMNS), "left_anti", spread_by=["line_no"]
    )
    last_id = table.notes.get("last_id", 0)
    sort_columns = ["received_at", "folder", "file_name", "line_no"]
    staged = table.stage(
        add_row_numbers(new_lines, sort_columns, "line_id", after=last_id)
    )
    table.append(staged, last_id=last_id + staged.metrics["row_count"])
    return table


def _read_landed_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        kind: read_table(spark, data_dir, name) for kind, name in LINE_TABLES.items()
    }


def _deliveries(lines_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    all_lines = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in lines_by_kind.items()
    )
    return all_lines.groupBy("kind", *DELIVERY_COLUMNS).agg(
        expr("count_if(line_no > 1) AS data_lines")
    )


def get_delivery_status(
    lines_by_kind: Mapping[str, DataFrame], layouts: Layouts = VISIT_LAYOUTS
) -> DataFrame:
    """Return the status ('missing', 'late' or 'on_time') per file kind, clinic folder and date.

    Files are expected daily between the earliest and latest file dates across all clinics.
    """
    received = (
        _deliveries(lines_by_kind)
        .withColumn("file_date", file_date())
        .filter(col("folder").isin(*layouts) & isnotnull("file_date"))
    )
    expected = (
        received.agg(sequence(F.min("file_date"), F.max("file_date")).alias("days"))
        .select(explode("days").alias("file_date"))
        .withColumn("kind", explode(lit(list(lines_by_kind))))
        .withColumn("folder", explode(lit(list(layouts))))
    )
    status = (
        when(col("deliveries") == 0, "missing")
        .when(datediff("first_received_at", "file_date") > GRACE_DAYS, "late")
        .otherwise("on_time")
    )
    return (
        union_by_name([expected, received])
        .groupBy("kind", "folder", "file_date")
        .agg(
            count("received_at").alias("deliveries"),
            zeroifnull(F.sum("data_lines")).alias("data_lines"),
            F.min("received_at").alias("first_received_at"),
        )
        .withColumn("status", status)
    )


def file_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily files are missing or late, for follow-up with the clinics."""
    return get_delivery_status(_read_landed_lines(spark, data_dir))


def _names(header: Column) -> Column:
    return transform(split(ascii_lower(header), ","), lambda name: trim(name))


def validate_headers(
    lines_by_kind: Mapping[str, DataFrame], layouts: Layouts = VISIT_LAYOUTS
) -> DataFrame:
    """Return each delivery's header and the result of validating it against the expected layout."""
    header_text = regexp_replace("line_text", "\\A\ufeff", "").alias("header_text")
    headers = union_by_name(
        df.filter("line_no = 1").select(
            lit(kind).alias("kind"), *DELIVERY_COLUMNS, header_text
        )
        for kind, df in lines_by_kind.items()
    )
    expected_header = coalesce(
        when(col("kind") == "patients", ",".join(PATIENT_FIELDS)),
        *(
            when(col("folder") == folder, layout.header)
            for folder, layout in layouts.items()
        ),
    )
    actual_columns = _names(col("header_text"))
    expected_columns = _names(expected_header)
    verdict = first_matching_name(
        {
            "unknown_folder": isnull(expected_header),
            "no_header": isnull("header_text"),
            "ok": actual_columns == expected_columns,
            "reordered": sort_array(actual_columns) == sort_array(expected_columns),
            "different": lit(True),
        }
    )
    return (
        _deliveries(lines_by_kind)
        .join(headers, ["kind", *DELIVERY_COLUMNS], "left")
        .select(
            "kind",
            *DELIVERY_COLUMNS,
            "header_text",
            verdict.alias("verdict"),
            "data_lines",
        )
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landed files for header mismatches, which could cause wrong values to be loaded."""
    return validate_headers(_read_landed_lines(spark, data_dir))
