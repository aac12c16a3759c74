"""Single-table data quality checks: nulls, ranges, string lengths and duplicate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from starward.functions.dates import parse_clock
from starward.functions.text import all_matching_names
from starward.operators.integrity import disagrees
from starward.plans.warehouse.calendar import CALENDAR
from starward.plans.warehouse.model import (
    CLINICS,
    DOCTORS,
    PATIENTS,
    PROCEDURES,
    Dimension,
)
from starward.sources.extracts import Extracts, read_table
from starward.sources.frames import union_by_name
from starward.sources.schemas import OPERATIONAL_SCHEMAS, id_column, value_columns

# Source columns that the warehouse allows to be null. All others are required.
OPTIONAL_COLUMNS = {
    "patients": {"first_name", "last_name", "email", "address"},
    "doctors": {"first_name", "last_name"},
}


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Count nulls and blanks per extract and column of an operational table in a single scan."""

    def build_profile_struct(name: str) -> str:
        blank_count_sql = (
            f"count_if(trim({name}) = '')"
            if OPERATIONAL_SCHEMAS[table][name] == "string"
            else "0L"
        )
        is_required = name not in OPTIONAL_COLUMNS.get(table, ())
        return (
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({name}) AS null_count, {blank_count_sql} AS blank_count,"
            f" {is_required} AS is_required)"
        )

    profile = expr(
        f"array({', '.join(map(build_profile_struct, value_columns(table)))}) AS profile"
    )
    return (
        df.groupBy("extract_date")
        .agg(profile)
        .selectExpr(f"'{table}' AS table_name", "extract_date", "inline(profile)")
        .withColumn("passed", expr("NOT is_required OR null_count = 0"))
    )


def required_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each extract and flag the columns the warehouse requires."""
    return union_by_name(
        profile_columns(name, read_table(spark, data_dir, name))
        for name in OPERATIONAL_SCHEMAS
    )


def _range_rules() -> dict[str, dict[str, Column]]:
    def is_invalid_time(name: str) -> Column:
        return isnotnull(name) & isnull(parse_clock(name))

    return {
        "visits": {
            "visit_outside_calendar": ~CALENDAR.covers("visit_at"),
            "visit_in_future": expr("to_date(visit_at) > extract_date"),
        },
        "doctor_shifts": {"shift_outside_calendar": ~CALENDAR.covers("shift_date")},
        "shifts": {
            "shift_time_invalid": is_invalid_time("shift_start")
            | is_invalid_time("shift_end")
        },
        "patients": {"zip_out_of_range": expr("zip_code NOT BETWEEN 1 AND 99999")},
    }


def find_range_violations(extracts: Extracts) -> DataFrame:
    """Count violating rows per rule and id in the latest extracts. Nulls are not violations."""
    violations = union_by_name(
        extracts.latest(table)
        .filter(is_violation)
        .selectExpr(f"'{rule_name}' AS rule_name", f"{id_column(table)} AS row_id")
        for table, rules in _range_rules().items()
        for rule_name, is_violation in rules.items()
    )
    return violations.groupBy("rule_name", "row_id").agg(count("*").alias("row_count"))


def domain_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates, times and zip codes outside their allowed range."""
    tables = ("visits", "doctor_shifts", "shifts", "patients")
    return find_range_violations(Extracts.open(spark, data_dir, *tables))


def find_truncated_values(dimension: Dimension, source: DataFrame) -> DataFrame:
    """Find strings in `source` too long for their dimension column, with the truncated values."""
    attribute_structs = [
        struct(
            lit(attribute.name).alias("column_name"),
            attribute.source_value().alias("text"),
            lit(attribute.width).alias("max_length"),
        )
        for attribute in dimension.attributes
        if attribute.width
    ]
    return (
        source.select("extract_date", dimension.id, inline(array(*attribute_structs)))
        .filter("length(text) > max_length")
        .selectExpr(
            f"'{dimension.source}' AS table_name",
            "extract_date",
            f"{dimension.id} AS source_id",
            "column_name",
            "length(text) AS source_length",
            "max_length",
            "left(text, max_length) AS kept_text",
        )
    )


def dimension_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source strings, across all extracts, that a dimension silently truncates."""
    return union_by_name(
        find_truncated_values(dimension, read_table(spark, data_dir, dimension.source))
        for dimension in (PATIENTS, DOCTORS, CLINICS, PROCEDURES)
    )


def find_duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Find duplicate ids in each extract: a 'repeat' if the rows are equal, else a 'conflict'."""
    key_columns = ["extract_date", id_column(table)]
    columns = value_columns(table)
    return (
        df.groupBy(*key_columns, *columns)
        .count()
        .groupBy(*key_columns)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variant_count"),
            expr("if(count(*) = 1, 'repeat', 'conflict') AS problem"),
            *(disagrees(name).alias(name) for name in columns),
        )
        .filter("row_count > 1")
        .withColumn(
            "differing_columns",
            all_matching_names({name: col(name) for name in columns}),
        )
        .drop(*columns)
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate roster ids, since the roster's source doesn't enforce a primary key."""
    return find_duplicate_keys(
        "doctor_shifts", read_table(spark, data_dir, "doctor_shifts")
    )
