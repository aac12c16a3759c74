"""Validate and load new-patient files, and split their lines by email validity."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, length, lit, when

from starward.functions.dates import file_date
from starward.functions.text import zip_number
from starward.operators.joins import balanced_join
from starward.operators.ordered import add_row_numbers
from starward.scratch import checkpoint
from starward.session import run_concurrently
from starward.sources.csv_export import CsvExport, export_csv
from starward.sources.extracts import read_table
from starward.sources.frames import union_by_name
from starward.sources.patient_lines import (
    PATIENT_FIELDS,
    PATIENT_WIDTHS,
    email_fault,
    load_fault,
    parse_patient_lines,
)
from starward.sources.schemas import DELIVERY_COLUMNS
from starward.sources.stored import StoredTable, as_rejects

logger = logging.getLogger(__name__)

_FIELDS = list(PATIENT_FIELDS.values())
_VALID_COLUMNS = ["folder", *_FIELDS]


@dataclass(frozen=True)
class EmailSplit:
    """The valid and invalid CSV exports written by `split_by_email`."""

    valid: CsvExport
    invalid: CsvExport

    def read(self) -> DataFrame:
        """Return the union of both exports. Malformed lines have `raw_text` instead of fields."""
        # The CSV reader turns empty strings into nulls; use `reason` to restore the distinction.
        is_malformed = "reason <=> 'malformed'"
        return union_by_name([self.valid.read(), self.invalid.read()]).selectExpr(
            "coalesce(folder, '') AS folder",
            "reason IS NULL AS is_valid",
            *(
                f"if({is_malformed}, NULL, coalesce({name}, '')) AS {name}"
                for name in _FIELDS
            ),
            f"if({is_malformed}, coalesce(raw_text, ''), NULL) AS raw_text",
        )


def split_by_email(
    lines: DataFrame, location: str, run_date: date | None = None
) -> EmailSplit:
    """Write each data line to a `valid` or `invalid` CSV export based on its email address.

    Exports are written under `location`, in a `run_date` subfolder if given, overwriting earlier ones.
    """
    raw_text = expr("if(is_well_formed, NULL, line_text)")
    validated = parse_patient_lines(lines).withColumns(
        {"reason": email_fault(), "raw_text": raw_text}
    )
    validated = checkpoint(validated.select(*_VALID_COLUMNS, "reason", "raw_text"))
    outputs = {
        "valid": validated.filter("reason IS NULL").select(*_VALID_COLUMNS),
        "invalid": validated.filter("reason IS NOT NULL"),
    }
    prefix = f"{run_date}/" if run_date else ""
    export_tasks = (
        partial(export_csv, df, location, prefix + name) for name, df in outputs.items()
    )
    valid, invalid = run_concurrently(lines.sparkSession, *export_tasks)
    logger.info(
        "new patients: %d valid, %d invalid", valid.row_count, invalid.row_count
    )
    return EmailSplit(valid, invalid)


def load_patients(table: StoredTable, lines: DataFrame) -> DataFrame:
    """Atomically append the valid lines with consecutive new ids and return the appended rows.

    Invalid lines are quarantined with a reject reason. Identical lines count as separate
    registrations, so reruns are deduplicated by delivery: a delivery that already has a row in the
    table or its quarantine is skipped.
    """
    seen = union_by_name(
        [
            table.read().select(*DELIVERY_COLUMNS),
            table.quarantine().select(*DELIVERY_COLUMNS),
        ]
    )
    loaded_deliveries = seen.dropna().distinct()
    new_lines = balanced_join(
        lines,
        loaded_deliveries,
        list(DELIVERY_COLUMNS),
        "left_anti",
        spread_by=["line_no"],
    )
    derived_columns = {"reason": load_fault(), "zip_code": zip_number("zip_text")}
    validated = checkpoint(parse_patient_lines(new_lines).withColumns(derived_columns))

    last_id = table.notes.get("last_id", 0)
    accepted = validated.filter("reason IS NULL").drop("line_text")
    numbered = add_row_numbers(
        accepted, [*DELIVERY_COLUMNS, "line_no"], "patient_id", after=last_id
    )
    rejects = as_rejects(validated.filter("reason IS NOT NULL"), table.spec)
    staged = table.stage(
        union_by_name([numbered, rejects]).withColumn("reassigned_on", lit(None))
    )
    table.append(staged, last_id=last_id + staged.metrics["row_count"])
    return table.read_draft(staged)


def count_by_email_validity(lines: DataFrame) -> DataFrame:
    """Count valid and invalid lines per folder and file date; header-only files get zero counts."""
    headers = lines.filter("line_no <= 1")
    validated = parse_patient_lines(lines).withColumn("fault", email_fault())
    return (
        union_by_name([headers, validated])
        .groupBy("folder", file_date().alias("file_date"))
        .agg(
            expr("count_if(is_well_formed AND fault IS NULL) AS valid_count"),
            expr("count(fault) AS invalid_count"),
            expr("count_if(NOT is_well_formed) AS malformed_count"),
            expr("count_if(email = '') AS empty_count"),
        )
    )


def new_patient_email_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new patients with and without a valid email address per clinic and day."""
    return count_by_email_validity(read_table(spark, data_dir, "patient_lines"))


def find_invalid_fields(lines: DataFrame) -> DataFrame:
    """Return one row per over-length field or non-numeric zip code in the well-formed lines."""
    field_structs = ", ".join(
        f"struct('{header}' AS field_name, {name} AS field_value,"
        f" CAST({PATIENT_WIDTHS.get(name, 'NULL')} AS int) AS max_length)"
        for header, name in PATIENT_FIELDS.items()
    )
    is_invalid_zip = isnull("max_length") & isnull(zip_number("field_value"))
    problem = when(is_invalid_zip, "not_a_number")
    problem = problem.when(length("field_value") > col("max_length"), "too_long")
    return (
        parse_patient_lines(lines)
        .filter("is_well_formed")
        .selectExpr("line_id", f"inline(array({field_structs}))")
        .select(
            "line_id",
            "field_name",
            problem.alias("problem"),
            "field_value",
            length("field_value").alias("field_length"),
            "max_length",
        )
        .filter("problem IS NOT NULL")
    )


def new_patient_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed new-patient fields that do not fit the patients table's columns."""
    return find_invalid_fields(read_table(spark, data_dir, "patient_lines"))
