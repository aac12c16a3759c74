"""Helpers for building test data and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starward.sources.extracts import table_path
from starward.sources.frames import create_small_df
from starward.sources.schemas import TABLE_SCHEMAS
from starward.specs import load_spec_sql

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2025, 12, day) for day in (1, 2, 3, 4))
DEFAULT_RECEIVED_AT = datetime(2025, 12, 4, 2, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
}

# A valid synthetic row for each operational table. Tests override only the fields they need.
_DEFAULT_LOCATION = {"city": "Alton", "state_code": "XN"}
_VALID_ROWS = {
    "visits": {
        "visit_at": datetime(2025, 11, 3, 9, 0),
        "clinic_id": 1,
        "patient_id": 1,
        "doctor_id": 1,
        "procedure_id": 1,
        "charge": 100,
    },
    "doctor_shifts": {
        "shift_date": DAY_1,
        "shift_id": 1,
        "clinic_id": 1,
        "doctor_id": 1,
    },
    "patients": {
        "first_name": "Ana",
        "last_name": "Berg",
        **_DEFAULT_LOCATION,
        "zip_code": 11111,
    },
    "doctors": {
        "last_name": "Cole",
        "email": "cole@example.com",
        **_DEFAULT_LOCATION,
        "zip_code": "22222",
    },
    "clinics": {"clinic_name": "Harbor", **_DEFAULT_LOCATION, "zip_code": "33333"},
    "procedure_catalog": {
        "procedure_name": "Check",
        "procedure_desc": "A check",
        "charge": 100,
    },
    "shifts": {"shift_start": "09:30:00", "shift_end": "17:00:00"},
}


def record(table: str, row_id: int, **overrides) -> dict:
    """Build an input table row from valid defaults and the given overrides."""
    schema = TABLE_SCHEMAS[table]
    row = {"extract_date": DAY_1, **_VALID_ROWS.get(table, {}), **overrides}
    row[next(iter(schema))] = row_id
    if row.get("charge") is not None:
        row["charge"] = Decimal(row["charge"])
    return {name: row.get(name) for name in schema}


def make_df(spark, table: str, records: Iterable[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    return create_small_df(
        spark, [tuple(map(row.get, schema)) for row in records], schema
    )


def make_valid_sources(spark, **overrides: list[dict]) -> dict[str, DataFrame]:
    """Build one extract per operational table, defaulting to a single valid row with ID 1."""
    return {
        table: make_df(spark, table, overrides.get(table, [record(table, 1)]))
        for table in _VALID_ROWS
    }


def make_delivery(
    folder: str, file_name: str, *data_lines: str, received_at=DEFAULT_RECEIVED_AT
) -> list[dict]:
    """Build one file's line records: a placeholder header that no job relies on, then `data_lines`."""
    metadata = {"folder": folder, "file_name": file_name, "received_at": received_at}
    numbered_lines = enumerate(["header", *data_lines], 1)
    return [
        {**metadata, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def lines(spark, *deliveries: list[dict]) -> DataFrame:
    numbered_lines = enumerate(
        (line for delivery in deliveries for line in delivery), 1
    )
    return make_df(
        spark,
        "visit_lines",
        [{**line, "line_id": line_id} for line_id, line in numbered_lines],
    )


def write_file(path: Path, *text_lines: str) -> None:
    """Write a file in the format the clinics send: UTF-8 with a BOM and CRLF line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\r\n" for text in text_lines).encode("utf-8-sig"))


def write_parquet(path: Path | str, table: str, records: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_parquet(table_path(str(folder), table), table, tables.get(table, []))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples (nulls last), or scalars if one is selected."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _to_multiset(table: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def has_spec(job: Callable) -> bool:
    return bool(load_spec_sql(job) or load_spec_sql(job, "_without_keys"))


def assert_matches_spec(spark, job: Callable, data_dir: str) -> None:
    """Assert that the job's rows match its SQL spec, which may omit only key columns."""
    full_spec_sql = load_spec_sql(job)
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(
            full_spec_sql or load_spec_sql(job, "_without_keys")
        ).to_arrow_table()
    actual = job(spark, data_dir).toArrow()

    extra_columns = [
        name for name in actual.column_names if name not in expected.column_names
    ]
    assert (
        not extra_columns
        if full_spec_sql
        else all(name.endswith(("_key", "_id")) for name in extra_columns)
    )
    actual_rows = _to_multiset(actual.select(expected.column_names))
    expected_rows = _to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


class SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-run."""


def crash(*_args, **_options):
    raise SimulatedCrash
