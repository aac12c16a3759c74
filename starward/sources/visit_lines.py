"""Parse the clinics' visit files: comma-delimited, unquoted, with one layout per folder."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    isnotnull,
    isnull,
    size,
    split,
    substring_index,
    when,
)

from starward.functions.dates import timestamp_at_minute, file_date
from starward.functions.money import MONEY_TYPE
from starward.functions.text import first_matching_name, is_full_match
from starward.sources.frames import union_by_name

# The regex for each field, ignoring surrounding spaces. The order sets reject reason precedence.
_ID = "[0-9]{1,18}"
FIELD_PATTERNS = {
    "time": "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]",
    "clinic": _ID,
    "patient": _ID,
    "doctor": _ID,
    "procedure": _ID,
    "charge": r"-?[0-9]{1,15}(?:\.[0-9]{1,4})?",
}


@dataclass(frozen=True)
class VisitLayout:
    """The expected header of a folder's files, and the clinic id if they have no clinic field."""

    header: str
    clinic_id: int | None = None

    def __post_init__(self):
        implied_fields = [] if self.clinic_id is None else ["clinic"]
        if sorted(self.fields + implied_fields) != sorted(FIELD_PATTERNS):
            raise ValueError(
                f"a layout needs each of {list(FIELD_PATTERNS)} once: {self}"
            )

    @property
    def fields(self) -> list[str]:
        """The lowercase field names in file order."""
        return self.header.lower().split(",")


Layouts = Mapping[str, VisitLayout]

VISIT_LAYOUTS: Layouts = {
    "harbor": VisitLayout("Time,Patient,Doctor,Procedure,Charge", clinic_id=1),
    "meadow": VisitLayout("Time,Patient,Clinic,Doctor,Procedure,Charge"),
    "summit": VisitLayout("Time,Clinic,Patient,Doctor,Procedure,Charge"),
}


def split_visit_lines(lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS) -> DataFrame:
    """Split the data lines of all layouts into a common set of string columns.

    Adds `file_date`, a column `<field>_text` per field, `fits_layout` (the folder is known and the
    field count matches) and `is_well_formed` (the line can be parsed as a visit).
    The folder determines the field order; headers are often wrong and are ignored.
    """
    layout_cases = [
        (F.col("folder") == folder, layout) for folder, layout in layouts.items()
    ]

    def select_by_layout(get_value) -> Column:
        return coalesce(
            *(when(cond, get_value(layout)) for cond, layout in layout_cases)
        )

    def extract_field(name: str) -> Column:
        return select_by_layout(
            lambda layout: (
                get("fields", layout.fields.index(name))
                if name in layout.fields
                else str(layout.clinic_id)
            )
        )

    def matches_line_pattern(layout: VisitLayout) -> Column:
        pattern = ",".join(f" *{FIELD_PATTERNS[name]} *" for name in layout.fields)
        return is_full_match("line_text", pattern)

    data_lines = lines.filter("line_no > 1").withColumns(
        {"file_date": file_date(), "fields": split("line_text", ",")}
    )
    return data_lines.withColumns(
        {
            **{f"{name}_text": extract_field(name) for name in FIELD_PATTERNS},
            "fits_layout": size("fields").eqNullSafe(
                select_by_layout(lambda layout: len(layout.fields))
            ),
            "is_well_formed": select_by_layout(matches_line_pattern).eqNullSafe(True)
            & isnotnull("file_date"),
        }
    ).drop("fields")


def parse_visit_lines(
    lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS, *, with_headers: bool = False
) -> DataFrame:
    """Parse each data line into `file_date` and either six typed values or a reject `reason`.

    Use this to get both valid and malformed lines in a single pass. Only malformed data lines keep
    their raw text. Headers, if included, have null values and no reason.
    """
    is_valid = F.col("is_well_formed")
    values = {name: when(is_valid, value) for name, value in _typed_values().items()}
    reject_cols = {
        "reason": _first_reject_reason(layouts),
        "line_text": F.col("line_text"),
    }
    parsed = (
        split_visit_lines(lines, layouts)
        .withColumns(
            values | {name: when(~is_valid, col) for name, col in reject_cols.items()}
        )
        .select(*lines.columns, "file_date", *values, "reason", _bad_value())
    )
    if not with_headers:
        return parsed
    return union_by_name(
        [parsed, lines.filter("line_no <= 1").withColumn("file_date", file_date())]
    )


def parse_valid_visits(lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS) -> DataFrame:
    """Return the valid lines with `file_date` and the six typed values, without deduplicating."""
    values = [value.alias(name) for name, value in _typed_values().items()]
    valid_lines = split_visit_lines(lines, layouts).filter("is_well_formed")
    return valid_lines.select(*lines.columns, "file_date", *values)


def find_malformed_visit_lines(
    lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS
) -> DataFrame:
    """Return malformed data lines with the first failed check as `reason`, and its `bad_value`."""
    return (
        split_visit_lines(lines, layouts)
        .filter("NOT is_well_formed")
        .withColumn("reason", _first_reject_reason(layouts))
        .select(*lines.columns, "reason", _bad_value())
    )


def _typed_values() -> dict[str, Column]:
    hour, minute = (
        substring_index("time_text", ":", side).try_cast("int") for side in (1, -1)
    )
    id_fields = ("clinic", "patient", "doctor", "procedure")
    return {
        "visit_at": timestamp_at_minute("file_date", hour * 60 + minute),
        **{
            f"{name}_id": expr(f"try_cast({name}_text AS bigint)") for name in id_fields
        },
        "charge": expr(f"try_cast(charge_text AS {MONEY_TYPE})"),
    }


def _first_reject_reason(layouts: Layouts) -> Column:
    return first_matching_name(
        {
            "folder": ~F.col("folder").isin(*layouts),
            "file_date": isnull("file_date"),
            "field_count": expr("NOT fits_layout"),
            **{
                name: ~is_full_match(f"{name}_text", f" *{pattern} *")
                for name, pattern in FIELD_PATTERNS.items()
            },
        }
    )


def _bad_value() -> Column:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {name}_text" for name in FIELD_PATTERNS
    )
    return expr(f"CASE reason {when_clauses} END AS bad_value")
