"""Unit tests for column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import col

from starward.functions import dates, text
from starward.plans.warehouse.calendar import CALENDAR, Calendar
from starward.plans.warehouse.views import format_log_entries
from starward.sources.frames import create_small_df
from tests.support import make_df, values


def assert_maps(spark, function, cases: dict, dtype: str = "string") -> None:
    """Assert that `function` maps each key of `cases` (a scalar or argument tuple) to its value."""
    input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = [f"argument_{position}" for position in range(len(input_rows[0]))]
    df = create_small_df(spark, input_rows, dict.fromkeys(columns, dtype))
    results = [row[0] for row in df.select(function(*map(col, columns))).collect()]
    assert dict(zip(cases, results)) == cases


def test_email_validation(spark):
    # All addresses are synthetic.
    valid = ["a.b-c_d@mail.example.com", "a@[1.2.3.4]", "josé@example.org", "a@b.123"]
    invalid = [
        "ab.example.com",
        "a@example",
        "a@b.clinic",
        " a@b.com",
        "a@b.com\n",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, text.is_email, cases)


def test_email_validation_handles_many_domain_labels_without_overflow(spark):
    domain = "b." * 50_000
    assert_maps(spark, text.is_email, {f"a@{domain}com": True, f"a@{domain}!": False})


def test_full_name_keeps_separator_when_name_is_null(spark):
    cases = {("Ana", "Berg"): "Ana Berg", (None, "Berg"): " Berg", (None, None): " "}
    assert_maps(spark, text.full_name, cases)


def test_truncate_text_counts_code_points(spark):
    cases = {"ab": "ab", "abc": "abc", "a😀cd": "a😀c", "a   ": "a  ", None: None}
    assert_maps(spark, lambda column: text.truncate_text(column, 3), cases)


def test_zip_number(spark):
    cases = {
        " 01234 ": 1234,
        "999999999": 999999999,
        "1234567890": None,
        "-1": None,
        "": None,
    }
    assert_maps(spark, text.zip_number, cases)


def test_file_date(spark):
    invalid_names = [
        "20250229Visits.csv",
        "2025123Visits.csv",
        "Copy of 20251203.csv",
        "00000101",
        "",
    ]
    cases = {"20240229Visits.csv": date(2024, 2, 29), **dict.fromkeys(invalid_names)}
    assert_maps(spark, dates.file_date, cases)


def test_time_of_day_parsing_and_formatting_round_trip(spark):
    valid = {"00:00:00": 0, "09:30:15": 34215, "23:59:59": 86399}
    invalid = dict.fromkeys(["24:00:00", "9:30:00", "09:30", "09:30:00\n", None])
    assert_maps(spark, dates.parse_clock, valid | invalid)
    format_cases = {seconds: time_text for time_text, seconds in valid.items()}
    assert_maps(spark, dates.clock_text, format_cases | {None: None}, "int")


def test_hours_worked_counts_hour_boundaries_crossed(spark):
    def make_hours_fn(**options):
        return lambda *times: dates.hours_worked(
            *map(dates.parse_clock, times), **options
        )

    day_shifts = {("09:30:00", "17:00:00"): 8, ("10:15:00", "10:45:00"): 0}
    assert_maps(spark, make_hours_fn(), day_shifts | {("22:00:00", "06:00:00"): -16})
    assert_maps(
        spark, make_hours_fn(overnight=True), day_shifts | {("22:00:00", "06:00:00"): 8}
    )


def test_calendar_contains_every_date_with_labels(spark):
    assert CALENDAR.days(spark).select("date_key").distinct().count() == 7670
    leap_day = date(2008, 2, 29)
    assert values(Calendar(leap_day, leap_day).days(spark)) == [
        (
            20080229,
            leap_day,
            "Friday, 02-29-2008",
            200802,
            "February - 2008",
            2008,
            "2008",
        )
    ]


def test_log_timestamp_in_session_dst_gap_is_not_shifted(spark):
    entry = {"log_id": 1, "logged_at": datetime(2025, 3, 9, 2, 7, 59)}
    formatted_df = format_log_entries(make_df(spark, "etl_log", [entry]))
    assert values(formatted_df, "log_date", "log_time") == [
        ("Sunday, March 9, 2025", "02:07")
    ]
