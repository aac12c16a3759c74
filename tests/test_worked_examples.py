"""Small edge cases for each job's business rules, with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from starward.catalog import discover_jobs
from starward.sources.schemas import OPERATIONAL_SCHEMAS
from tests.support import DAY_1, DAY_2, DAY_3, DAY_4, record, values, write_tables


def visit(visit_id: int, at: str | None = "2025-12-01 10:00", **changes) -> dict:
    return record(
        "visits", visit_id, visit_at=at and datetime.fromisoformat(at), **changes
    )


def make_doctor_shift(doctor_shift_id: int, shift_id: int = 1, **changes) -> dict:
    return record("doctor_shifts", doctor_shift_id, shift_id=shift_id, **changes)


def make_patient_city_history(patient_id: int, **cities: str | None) -> list[dict]:
    extract_dates = {"first": DAY_1, "second": DAY_2, "third": DAY_3, "fourth": DAY_4}
    return [
        record("patients", patient_id, extract_date=extract_dates[day], city=city)
        for day, city in cities.items()
    ]


# A day shift from 09:30 to 17:00, a night shift, and an early shift that ends at 09:30.
SHIFTS = [
    record("shifts", 1),
    record("shifts", 2, shift_start="22:00:00", shift_end="06:00:00"),
    record("shifts", 3, shift_start="05:45:00", shift_end="09:30:00"),
]
EARLIER_MONDAYS = [DAY_1 - timedelta(weeks=weeks) for weeks in range(1, 8)]

# Job name -> (table overrides, columns to compare, expected rows). Tables default to one valid row.
CASES = {
    "charges_rollup": (
        {
            "visits": [
                visit(1),
                visit(2, "2025-11-30", charge=-30),
                visit(3, "2026-01-01"),
            ]
        },
        "time_level month_id visit_count patient_count charge_total",
        [("all", None, 2, 1, 70)] * 3
        + [("month", 202511, 1, 1, -30)] * 3
        + [("month", 202512, 1, 1, 100)] * 3
        + [("year", None, 2, 1, 70)] * 3,
    ),
    "top_procedures_per_clinic": (
        {
            "procedure_catalog": [record("procedure_catalog", i) for i in range(1, 12)],
            "visits": [
                visit(i, procedure_id=i, charge=1 + i // 11 * 9) for i in range(12)
            ],
        },
        "charge_rank procedure_id charge_share",
        [(1, 11, 0.5), *((rank, rank - 1, 0.05) for rank in range(2, 11))],
    ),
    "charge_versus_list_price": (
        {
            "procedure_catalog": [
                record("procedure_catalog", 1, extract_date=day, charge=charge)
                for day, charge in ((DAY_1, 100), (DAY_2, None), (DAY_3, 120))
            ],
            "visits": [visit(i, str(DAY_1 + timedelta(i - 1))) for i in range(4)],
        },
        "unpriced_count below_count at_count above_count billed_total list_total",
        [(1, 1, 2, 0, 300, 320)],
    ),
    "clinic_daily_trend": (
        {
            "visits": [
                visit(1, "2024-12-30"),
                visit(2, "2025-01-01", charge=5),
                visit(3, None),
            ]
        },
        "visit_date visit_count charge_7_days charge_year_to_date charge_prior_year",
        [
            (date(2024, 12, 30), 1, 100, 100, None),
            (date(2024, 12, 31), 0, 100, 100, None),
            (date(2025, 1, 1), 1, 105, 5, None),
        ],
    ),
    "clinic_volume_anomalies": (
        {
            "visits": [
                visit(100 * week + i, str(day), clinic_id=1 if i < 6 else 2)
                for week, day in enumerate(EARLIER_MONDAYS)
                for i in range(11)
            ]
        },
        "clinic_id visit_date visit_count usual_count verdict",
        [(1, DAY_1, 0, 6, "low"), (2, DAY_1, 0, 5, "normal")],
    ),
    "patient_care_episodes": (
        {
            "visits": [
                visit(1, "2025-01-01"),
                visit(2, "2025-01-31 23:59"),
                visit(3, "2025-03-03"),
            ]
        },
        "episode_no visit_count charge_total days_since_previous",
        [(1, 2, 200, None), (2, 1, 100, 31)],
    ),
    "patient_cohort_retention": (
        {
            "visits": [
                visit(1, "2025-10-31"),
                visit(2, "2025-10-01", patient_id=7),
                *map(visit, (3, 4)),
            ]
        },
        "cohort_month months_since cohort_size retention",
        [(202510, 0, 2, 1), (202510, 1, 2, 0), (202510, 2, 2, 0.5)],
    ),
    "patient_visit_summary": (
        {
            "patients": [record("patients", 1), record("patients", 2)],
            "visits": [
                visit(1, doctor_id=9, charge=40),
                visit(2, doctor_id=8, charge=10),
                visit(3, doctor_id=None, charge=None, clinic_id=None),
                visit(4, "2025-12-02"),
            ],
        },
        "patient_id visit_count charge_total median_charge main_doctor_id last_clinic_id",
        [(1, 3, 50, 10, 8, None), (2, 0, 0, None, None, None)],
    ),
    "doctor_monthly_hours": (
        {
            "shifts": SHIFTS,
            "doctor_shifts": [
                make_doctor_shift(1),
                make_doctor_shift(2),
                make_doctor_shift(3, 2),
            ],
        },
        "duty_count overnight_count hours_worked hours_corrected clock_seconds",
        [(2, 1, -8, 16, 55_800)],
    ),
    "doctor_productivity": (
        {
            "shifts": SHIFTS,
            "doctor_shifts": [
                make_doctor_shift(1),
                make_doctor_shift(1),
                make_doctor_shift(2, 2),
                make_doctor_shift(3),
                make_doctor_shift(3, 2),
            ],
            "visits": [visit(1), visit(2), visit(3, "2025-11-01")],
        },
        "month_id shift_count hours_corrected visit_count charge_per_hour",
        [(202511, 0, 0, 1, None), (202512, 2, 16, 2, 12.5)],
    ),
    "visits_outside_roster": (
        {
            "shifts": SHIFTS,
            "doctor_shifts": [make_doctor_shift(1, 2)],
            "visits": [
                visit(1, "2025-12-01 21:59"),
                visit(2, "2025-12-01 22:00"),
                visit(3, "2025-12-02 05:59", clinic_id=2),
                visit(4, "2025-12-02 06:00"),
            ],
        },
        "visit_id reason",
        [(1, "off_hours"), (3, "other_clinic"), (4, "not_rostered")],
    ),
    "doctor_double_bookings": (
        {
            "shifts": SHIFTS,
            "doctor_shifts": [
                *(make_doctor_shift(doctor_shift_id, 2) for doctor_shift_id in (1, 2)),
                *(
                    make_doctor_shift(shift_id + 2, shift_id, shift_date=DAY_2)
                    for shift_id in (1, 3)
                ),
            ],
        },
        "shift_date_a shift_id_a shift_date_b shift_id_b overlap_seconds",
        [(DAY_1, 2, DAY_2, 3, 900)],
    ),
    "clinic_hourly_staffing": (
        {
            "shifts": SHIFTS,
            "doctor_shifts": [make_doctor_shift(1, 3)],
            "visits": [visit(1)],
        },
        "duty_seconds doctor_count visit_count",
        [(0, 0, 1), (900, 1, 0), (1800, 1, 0), *[(3600, 1, 0)] * 3],
    ),
    "dimension_truncation_audit": (
        {
            "clinics": [record("clinics", 1, city="😀" * 100, zip_code="12345 ")],
            "doctors": [record("doctors", 1, last_name="x" * 100)],
        },
        "table_name column_name source_length kept_text",
        [
            ("clinics", "zip_code", 6, "12345"),
            ("doctors", "full_name", 101, " " + "x" * 99),
        ],
    ),
    "duplicate_key_check": (
        {
            "doctor_shifts": [
                make_doctor_shift(1, None),
                make_doctor_shift(1, None),
                make_doctor_shift(2),
                make_doctor_shift(2),
                make_doctor_shift(2, None),
                make_doctor_shift(3),
            ]
        },
        "doctor_shift_id row_count variant_count problem differing_columns",
        [(1, 2, 1, "repeat", []), (2, 3, 2, "conflict", ["shift_id"])],
    ),
    "required_column_profile": (
        dict.fromkeys(OPERATIONAL_SCHEMAS, [])
        | {
            "shifts": [
                record("shifts", i, shift_start=" \t"[i], shift_end=None)
                for i in (0, 1)
            ]
        },
        "column_name row_count null_count blank_count passed",
        [("shift_end", 2, 2, 0, False), ("shift_start", 2, 0, 1, True)],
    ),
    "domain_rule_check": (
        {
            "visits": [
                visit(1, "2025-12-01 23:59"),
                visit(2, "2026-01-01"),
                visit(3, None),
            ],
            "shifts": [record("shifts", 4, shift_end="24:00:00")],
            "patients": [record("patients", i, zip_code=i) for i in (0, 1, 99_999)],
        },
        "rule_name row_id",
        [
            ("shift_time_invalid", 4),
            ("visit_in_future", 2),
            ("visit_outside_calendar", 2),
            ("zip_out_of_range", 0),
        ],
    ),
    "orphan_references": (
        {
            "patients": [
                *make_patient_city_history(1, second=None),
                *make_patient_city_history(2, first="A"),
            ],
            "visits": [
                visit(i, patient_id=patient_id)
                for i, patient_id in enumerate([1, 2, 2, 3, None])
            ],
        },
        "column_name missing_id row_count first_row_id last_seen",
        [("patient_id", 2, 2, 1, DAY_1), ("patient_id", 3, 1, 3, None)],
    ),
    "blocked_dimension_deletes": (
        {
            "clinics": [
                record("clinics", clinic_id, extract_date=day)
                for clinic_id, day in ((1, DAY_1), (2, DAY_2), (1, DAY_3))
            ],
            "doctor_shifts": [make_doctor_shift(1), make_doctor_shift(1)],
        },
        "extract_date source_id visit_count shift_count is_blocked returns_later",
        [(DAY_2, 1, 1, 1, True, True), (DAY_3, 2, 0, 0, False, False)],
    ),
    "patient_merge_actions": (
        {
            "patients": [
                *make_patient_city_history(1, first="A", second="a"),
                *make_patient_city_history(2, first="A", second=None),
                *make_patient_city_history(3, first="A"),
                *make_patient_city_history(4, second="A"),
            ]
        },
        "patient_id merge_action changed_columns null_columns",
        [
            (1, "update", ["city"], []),
            (2, "keep", [], ["city"]),
            (3, "delete", [], []),
            (4, "insert", [], []),
        ],
    ),
    "visit_merge_actions": (
        {
            "visits": [
                *map(visit, (1, 2, 3)),
                visit(1, "2025-12-01 23:00", extract_date=DAY_2, charge=None),
                visit(2, extract_date=DAY_2, charge=7),
                visit(3, extract_date=DAY_2, doctor_id=2),
            ]
        },
        "visit_id merge_action old_charge new_charge",
        [(2, "update", 100, 7), (3, "delete", 100, None), (3, "insert", None, 100)],
    ),
    "fact_restatement": (
        {
            "patients": [
                *make_patient_city_history(1, first="A", second=None, third="B"),
                *make_patient_city_history(2, first="A", third="B"),
            ],
            "visits": [visit(1), visit(2, patient_id=2)],
        },
        "run_date visit_id old_start_date old_city new_city",
        [(DAY_3, 1, DAY_1, "A", "B")],
    ),
    "visits_as_of_patient_version": (
        {
            "patients": make_patient_city_history(1, first="A", third="B"),
            "visits": [
                visit(1, "2025-11-30"),
                visit(2, f"{DAY_2} 23:59"),
                visit(3, str(DAY_3)),
            ],
        },
        "visit_id city is_current",
        [(1, None, None), (2, "A", False), (3, "B", True)],
    ),
    "patient_moves": (
        {
            "patients": [
                *make_patient_city_history(
                    1, first="A", second="B", third=None, fourth="a "
                ),
                *make_patient_city_history(2, first="É", second=" é"),
            ]
        },
        "extract_date from_city to_city patient_count returning_count",
        [(DAY_2, "a", "b", 1, 0), (DAY_4, "b", "a", 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently since each leaves most cores idle."""

    def run_job(name: str, folder) -> list[tuple]:
        table_overrides, columns, _ = CASES[name]
        data_dir = write_tables(
            folder,
            {table: [record(table, 1)] for table in OPERATIONAL_SCHEMAS}
            | table_overrides,
        )
        return values(
            discover_jobs()[name](spark.newSession(), data_dir), *columns.split()
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][-1]
