"""Generate small random input tables with edge cases and invalid data. All values are synthetic.

Values are drawn from small pools to produce collisions, duplicates, reverted updates, deletes and
reinserts. The tables have different extract dates, and some extracts contain no nulls.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from starward.sources.schemas import OPERATIONAL_SCHEMAS

_DAYS = [
    date(2025, 2, 27) + timedelta(days=offset) for offset in (0, 3, 10, 11, 45, 46)
]
_LONG_TEXT = "x" * 99 + "😀"
_TEXTS = [
    *("Alton", "alton", " Alton ", "", 'a "b", c', "two\r\nlines\n", "\\N"),
    *(f"{_LONG_TEXT}a", f"{_LONG_TEXT}b"),
]
_CHARGES = [
    "0",
    "-5",
    "120",
    "120.5",
    "120.5001",
    "121",
    "33.3333",
    "999999999999999.9999",
]
_TIMES = [
    "00:00:00",
    "06:30:00",
    "09:00:00",
    "09:30:15",
    "17:00:00",
    "22:00:00",
    "23:59:59",
]
# Includes times in the daylight saving gap and at the boundaries of the date dimension.
_TIMESTAMPS = [
    *(
        f"2025-03-{day:02} {time}"
        for day in (2, 8, 9, 10)
        for time in ("02:30", "09:00", "17:00")
    ),
    *(
        "2024-03-10 23:59:59.5",
        "2024-04-09 06:00",
        "2024-05-10 22:00",
        "2025-01-01 00:00",
    ),
    *(
        "2004-12-31 23:59:59",
        "2025-12-31 23:59:59",
        "2026-01-01 00:00",
        "2025-04-14 09:30:15",
    ),
]
_VALUE_POOLS = {
    "first_name": ["Ana", "ANA ", "Åsa", "", _LONG_TEXT],
    "last_name": ["Berg", "berg", "Borg", "O'Neil"],
    "email": [
        *("a@example.com", " A@example.com", "b@example.com", "c@example.org"),
        *("none", _LONG_TEXT * 2),
    ],
    "address": ["1 Elm St", "1 ELM ST ", "2 Oak Rd", " "],
    "city": _TEXTS,
    "state_code": ["XN", "xn", "QA"],
    "clinic_name": _TEXTS,
    "procedure_name": _TEXTS,
    "procedure_desc": [*_TEXTS, "lone\rreturn", "#" + "é" * 1000],
    "charge": [Decimal(text) for text in _CHARGES],
    "shift_start": _TIMES,
    "shift_end": _TIMES,
    "visit_at": [datetime.fromisoformat(text) for text in _TIMESTAMPS],
    "shift_date": [date.fromisoformat(text[:10]) for text in _TIMESTAMPS],
    "clinic_id": [1, 1, 2, 3, 9],
    "doctor_id": [1, 1, 2, 3, 4, 9],
    "procedure_id": [1, 1, 2, 3, 4, 9],
    "shift_id": [1, 2, 3, 4, 5, 6, 9],
    "patient_id": [*[1] * 10, *range(-1, 32)],
}
_ZIP_CODES = {
    "int": [11111, 11111, 22222, 0, 100000],
    "string": ["11111", "11111-2222", "2"],
}
_SIZES = {"visits": 400, "doctor_shifts": 120, "patients": 30, "shifts": 7}

_HEADERS = {
    "visit_lines": [
        "Time,Patient,Doctor,Procedure,Charge",
        "TIME, clinic,Patient,Doctor,Procedure,Charge",
    ],
    "patient_lines": [
        "FName,LName,Email,Address,City,State,ZipCode",
        "LName,FName,Email",
    ],
}
_BAD_VISIT_FIELDS = [
    *("", "24:00", "9:5", "x", "1" * 19, "１"),
    *("1.", "1.23456", "+1", "1\t", "1\x85", '"1"'),
]
_PATIENT_FIELDS = [
    ["Ana", "ana ", '"Ana"', "", "😀" * 28, "y" * 29],
    ["Berg", "Berg", "Borg", '"Berg, ""Jr"""', '""'],
    [
        *(
            "a@example.com",
            "b@example.com",
            "josé@example.org",
            "a@[1.2.3.4]",
            '"c@example.org"',
        ),
        *("a@b.clinic", " a@example.com", "a@example.com\u2028", "", "½²@example.com"),
    ],
    ["1 Elm St", "1 Elm St", "2 Oak Rd", '"Flat 1, Elm St"', "#3\rlone return"],
    [*["Alton"] * 8, 'Al"ton', '"Alton', '"Al"ton', "Al,ton"],
    ["XN"],
    ["11111", "11111", " 022222 ", "", "1234567890", "11111-2222"],
]
_MESSAGES = [
    *(
        "dim_dates filled",
        "dim_x synced",
        "dim_x SYNCED",
        "synced",
        "dim_x synced\n",
        "x ſynced",
    ),
    *("Key '12' isn't in 'dim_x' 345", "Key 'a\nb' isn't in '' 6", "", None),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    tables = {name: _generate_extracts(random, name) for name in OPERATIONAL_SCHEMAS}
    tables["visit_lines"] = _generate_lines(random, "visit_lines", _generate_visit_line)
    tables["patient_lines"] = _generate_lines(
        random, "patient_lines", _generate_patient_line
    )
    return tables | {"etl_log": _generate_log(random)}


def _generate_extracts(random: Random, table: str) -> list[dict]:
    id_column, _, *columns = OPERATIONAL_SCHEMAS[table]

    def random_value(name: str):
        data_type = OPERATIONAL_SCHEMAS[table][name]
        return random.choice(
            _ZIP_CODES[data_type] if name == "zip_code" else _VALUE_POOLS[name]
        )

    def invalid_value(name: str):
        return random.choice([None, "24:00:00"]) if name.endswith("_end") else None

    records = [
        {name: random_value(name) for name in columns}
        for _ in range(_SIZES.get(table, 5))
    ]
    rows = []
    for extract_date in sorted(random.sample(_DAYS, 4)):
        error_rate = (
            0.04
            if table in ("visits", "doctor_shifts")
            else random.choice([0, 0, 0.08])
        )
        for row_id, record in enumerate(records):
            if random.random() < 0.35:
                changed_column = random.choice(columns)
                record[changed_column] = random_value(changed_column)
            num_copies = (
                random.choice([1, 1, 1, 2, 3]) if table == "doctor_shifts" else 1
            )
            for _ in range(num_copies if random.random() < 0.88 else 0):
                overrides = {
                    name: invalid_value(name)
                    for name in columns
                    if random.random() < error_rate
                }
                rows.append(
                    {
                        id_column: row_id,
                        "extract_date": extract_date,
                        **record,
                        **overrides,
                    }
                )
    random.shuffle(rows)
    return rows


def _generate_visit_line(random: Random, folder: str) -> str:
    id_count = 3 if folder == "harbor" else 4
    ids = [random.choice(["1", "1", "1", "001", " 2 "]) for _ in range(id_count)]
    time = random.choice(["9:00", "09:00", " 2:30", "17:00", "23:59"])
    fields = [time, *ids, random.choice(["120.00", "-0", *_CHARGES])]
    while random.random() < 0.12:
        fields[random.randrange(len(fields))] = random.choice(_BAD_VISIT_FIELDS)
    return ",".join(random.choices([fields, [], [*fields, ""]], [30, 1, 1])[0])


def _generate_patient_line(random: Random, _folder: str) -> str:
    return (
        ",".join(map(random.choice, _PATIENT_FIELDS)) if random.random() < 0.95 else ""
    )


def _generate_lines(random: Random, table: str, make_line) -> list[dict]:
    folders = ["harbor", "meadow", "summit"] * 4 + ["Harbor", "_old 50%+é"]
    days = ["20250302", "20250304", "20250308", "20250309", "20250310", "20250311"]
    file_stems = [*days * 2, "20250230", "Copy of 20250302", ".2025"]
    files = {
        (
            random.choice(folders),
            random.choice(file_stems) + random.choice([".csv", ".csv", "_rest.csv"]),
            datetime(
                2025,
                3,
                random.choice([5, 9, 11, 12]),
                *random.choice([(2, 30), (9, 0)]),
            ),
        )
        for _ in range(40)
    }
    rows = []
    for folder, file_name, received_at in sorted(files):
        header = random.choice(["\ufeff", ""]) + random.choice(_HEADERS[table])
        num_records = random.choice([0, 1] if file_name < "20250305" else [0, 5, 20])
        lines = [header, *(make_line(random, folder) for _ in range(num_records))]
        metadata = {
            "folder": folder,
            "file_name": file_name,
            "received_at": received_at,
        }
        rows += [
            {**metadata, "line_no": i, "line_text": line}
            for i, line in enumerate(lines, 1)
        ]
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows, 1)]


def _generate_log(random: Random) -> list[dict]:
    actions = ["fill_dim_dates", *(f"sync_{i}" for i in range(7))]
    logged_actions = ["sync_1"] + [
        random.choices([action, action.upper(), None], [20, 1, 1])[0]
        for _ in range(12)
        for action in actions
        for _ in range(random.choices([1, 0, 2], [20, 1, 3])[0])
    ]
    timestamps = [None, *_VALUE_POOLS["visit_at"][:12]]
    return [
        {
            "log_id": 3 * position - 10,
            "logged_at": random.choice(timestamps),
            "etl_action": action,
            "log_message": random.choice(_MESSAGES if position > 40 else _MESSAGES[:3]),
        }
        for position, action in enumerate(logged_actions)
    ]
