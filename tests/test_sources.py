"""Test reading drop folders, lines, extracts and databases. All file contents are synthetic."""

import logging
import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader

from starward.sources.database import Database
from starward.sources.drops import DropFolder
from starward.sources.extracts import Extracts
from starward.sources.schemas import VISIT_VALUE_COLUMNS, SchemaError, check_schema
from starward.sources.visit_lines import (
    VisitLayout,
    find_malformed_visit_lines,
    parse_valid_visits,
)
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_delivery,
    make_df,
    lines,
    record,
    values,
    write_file,
)

VISITS_FILE = "20251203Visits.csv"


def test_all_layouts_parse_to_same_typed_values(spark):
    files = [
        make_delivery("harbor", VISITS_FILE, "9:05,7,8,9,120"),
        make_delivery("meadow", VISITS_FILE, "09:05, 007 ,1,8,9,120.00"),
        make_delivery("summit", VISITS_FILE, " 9:05 ,1,7,8,9,0120.0"),
    ]
    expected = (datetime(2025, 12, 3, 9, 5), 1, 7, 8, 9, Decimal(120))
    assert (
        values(parse_valid_visits(lines(spark, *files)), *VISIT_VALUE_COLUMNS)
        == [expected] * 3
    )


def test_malformed_visit_line_reports_first_error(spark):
    # These lines are intentionally malformed.
    files = [
        make_delivery("attic", "Visits.csv", "x"),
        make_delivery("harbor", "Visits.csv", "x"),
        make_delivery("harbor", VISITS_FILE, "", "25:00,x,8,9,1", "9:00,7,8,9, 1e3"),
        make_delivery("meadow", VISITS_FILE, "9:00,x,y,8,9,1"),
    ]
    assert values(
        find_malformed_visit_lines(lines(spark, *files)), "reason", "bad_value"
    ) == [
        ("charge", " 1e3"),
        ("clinic", "y"),
        ("field_count", None),
        ("file_date", None),
        ("folder", None),
        ("time", "25:00"),
    ]


def test_supports_custom_clinic_layouts(spark):
    layouts = {
        "Lakeside": VisitLayout("Charge,Procedure,Doctor,Patient,Time", clinic_id=4)
    }
    file = make_delivery("Lakeside", VISITS_FILE, "5,9,8,7,0:00")
    visits_df = parse_valid_visits(lines(spark, file), layouts)
    assert values(visits_df, *VISIT_VALUE_COLUMNS) == [
        (datetime(2025, 12, 3), 4, 7, 8, 9, Decimal(5))
    ]
    with pytest.raises(ValueError, match="clinic"):
        VisitLayout("Time,Patient,Doctor,Procedure,Charge")


def test_drop_folder_adds_delivery_metadata_and_line_numbers(spark, tmp_path):
    root = tmp_path / "drop folder"
    write_file(root / "harbor" / VISITS_FILE, "Time", "a", "", "é\rb")
    os.utime(root / "harbor" / VISITS_FILE, (0, 86_400))
    write_file(root / "harbor" / "20250309T023000" / "Copy+1 of Visits.csv", "Time")
    write_file(root / "harbor" / "20251203NewPatients.csv", "FName")
    first_delivery = ("harbor", VISITS_FILE, datetime(1970, 1, 2))
    assert values(DropFolder(spark, str(root)).lines("visits")) == [
        (*first_delivery, 1, "Time"),
        (*first_delivery, 2, "a"),
        (*first_delivery, 3, ""),
        (*first_delivery, 4, "é\rb"),
        ("harbor", "Copy+1 of Visits.csv", datetime(2025, 3, 9, 2, 30), 1, "Time"),
    ]


def test_large_file_preserves_line_numbers_across_input_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    for folder, line_count in (("harbor", 3000), ("meadow", 30)):
        write_file(tmp_path / folder / VISITS_FILE, *map(str, range(1, line_count + 1)))
    lines_df = DropFolder(spark, str(tmp_path)).lines("visits")
    assert lines_df.rdd.getNumPartitions() > 10
    assert (lines_df.count(), lines_df.filter("line_no = line_text").count()) == (
        3030,
        3030,
    )


def test_missing_files_log_warnings(spark, tmp_path, caplog):
    for name in (VISITS_FILE, "20251131Visits.csv"):
        write_file(tmp_path / "harbor" / name, "Time")
    drop_folder = DropFolder(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING, "starward"):
        assert (
            drop_folder.lines("visits").count(),
            drop_folder.lines("patients").count(),
        ) == (2, 0)
        assert DropFolder(spark, str(tmp_path / "nowhere")).lines("visits").isEmpty()
    assert "the visits file of meadow is missing for 20251203" in caplog.text
    assert "the visits file of harbor" not in caplog.text


def test_undated_files_use_default_date(spark, tmp_path):
    for name in ("Visits.csv", VISITS_FILE):
        write_file(tmp_path / "harbor" / name, "Time", "9:00,7,8,9,1")
    lines_df = DropFolder(spark, str(tmp_path), default_date=DAY_1).lines("visits")
    assert values(parse_valid_visits(lines_df), "file_date") == [DAY_1, DAY_3]


def test_reads_latest_extract_per_table_as_of_run_date(spark):
    shifts = [record("shifts", 1), record("shifts", 2, extract_date=DAY_3)]
    clinics = [record("clinics", 1, extract_date=DAY_2)]
    extracts = Extracts(
        {
            "shifts": make_df(spark, "shifts", shifts),
            "clinics": make_df(spark, "clinics", clinics),
        }
    )
    assert extracts.runs == [DAY_1, DAY_2, DAY_3]
    assert extracts.as_of("clinics", DAY_1).isEmpty()
    assert values(extracts.as_of("shifts", DAY_2), "shift_id") == [1]
    assert values(extracts.latest("clinics"), "extract_date") == [DAY_2]


def test_schema_check_reports_all_mismatches(spark):
    drifted_df = make_df(spark, "shifts", []).selectExpr(
        "'1' AS shift_id", "extract_date", "1 AS extra"
    )
    error_pattern = "shift_id is string.*shift_start is missing.*extra is int"
    with pytest.raises(SchemaError, match=error_pattern):
        check_schema("shifts", drifted_df)


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    load_calls = []

    # Stub the JDBC read; the URL and rows are synthetic.
    def fake_load(_reader, **options):
        load_calls.append(options)
        if "query" in options:
            return spark.sql("SELECT 5, 900")
        return spark.sql(
            "SELECT 5 AS SHIFT_ID, '09:00:00' AS SHIFT_START, '17:00:00' AS SHIFT_END"
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    database = Database(
        {"url": "jdbc:example"}, {"shifts": "SELECT * FROM rota"}, connections=3
    )
    shifts_df = database.extract(spark, "shifts", DAY_1)

    check_schema("shifts", shifts_df)
    assert values(shifts_df) == [(5, DAY_1, "09:00:00", "17:00:00")]
    partition_options = {
        "partitionColumn": "shift_id",
        "lowerBound": 5,
        "upperBound": 901,
        "numPartitions": 3,
    }
    assert (
        load_calls[1].items()
        >= {**partition_options, "dbtable": "(SELECT * FROM rota) source_rows"}.items()
    )
