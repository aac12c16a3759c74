"""Declared schemas for all inputs. Schemas are never inferred from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starward.functions.money import MONEY_TYPE

Columns = Mapping[str, str]

# Schemas for a delivered file and for a single line of that file.
DELIVERY_COLUMNS = {
    "folder": "string",
    "file_name": "string",
    "received_at": "timestamp_ntz",
}
LINE_COLUMNS = {**DELIVERY_COLUMNS, "line_no": "int", "line_text": "string"}

# Visit fields reported by a clinic. Rows that match on all six columns are duplicates.
VISIT_VALUE_COLUMNS = {
    "visit_at": "timestamp_ntz",
    "clinic_id": "bigint",
    "patient_id": "bigint",
    "doctor_id": "bigint",
    "procedure_id": "bigint",
    "charge": MONEY_TYPE,
}

PATIENT_VALUE_COLUMNS = {
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "address": "string",
    "city": "string",
    "state_code": "string",
    "zip_code": "int",
}

# Each operational table has its ID as the first column and one full snapshot per extract_date.
OPERATIONAL_SCHEMAS: Mapping[str, Columns] = {
    "visits": {"visit_id": "bigint", "extract_date": "date", **VISIT_VALUE_COLUMNS},
    "doctor_shifts": {
        "doctor_shift_id": "bigint",
        "extract_date": "date",
        "shift_date": "date",
        "shift_id": "bigint",
        "clinic_id": "bigint",
        "doctor_id": "bigint",
    },
    "patients": {
        "patient_id": "bigint",
        "extract_date": "date",
        **PATIENT_VALUE_COLUMNS,
    },
    "doctors": {
        "doctor_id": "bigint",
        "extract_date": "date",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "city": "string",
        "state_code": "string",
        "zip_code": "string",
    },
    "clinics": {
        "clinic_id": "bigint",
        "extract_date": "date",
        "clinic_name": "string",
        "city": "string",
        "state_code": "string",
        "zip_code": "string",
    },
    "procedure_catalog": {
        "procedure_id": "bigint",
        "extract_date": "date",
        "procedure_name": "string",
        "procedure_desc": "string",
        "charge": MONEY_TYPE,
    },
    "shifts": {
        "shift_id": "bigint",
        "extract_date": "date",
        "shift_start": "string",
        "shift_end": "string",
    },
}

# Table -> referenced tables. Each foreign key has the same name as the referenced ID column.
REFERENCES = {
    "visits": ("clinics", "patients", "doctors", "procedure_catalog"),
    "doctor_shifts": ("clinics", "shifts", "doctors"),
}

ETL_LOG_COLUMNS = {
    "log_id": "bigint",
    "logged_at": "timestamp_ntz",
    "etl_action": "string",
    "log_message": "string",
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    **OPERATIONAL_SCHEMAS,
    "visit_lines": {"line_id": "bigint", **LINE_COLUMNS},
    "patient_lines": {"line_id": "bigint", **LINE_COLUMNS},
    "etl_log": ETL_LOG_COLUMNS,
}


class SchemaError(ValueError):
    """Raised when a source does not match its declared schema."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def id_column(table: str) -> str:
    """Return the name of the column that identifies a row of `table` within one extract."""
    return next(iter(TABLE_SCHEMAS[table]))


def value_columns(table: str) -> list[str]:
    """Return an operational table's column names, excluding its ID and extract_date."""
    return list(OPERATIONAL_SCHEMAS[table])[2:]


def check_schema(table: str, df: DataFrame) -> None:
    """Raise `SchemaError` unless `df` has exactly the declared column names and types."""
    expected = TABLE_SCHEMAS[table]
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'missing')}, expected {expected.get(name, 'no such column')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
