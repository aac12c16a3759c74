"""Brute-force reference implementations used to compute expected test results."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b):
            current.append(
                min(previous[j] + (x != y), previous[j + 1] + 1, current[j] + 1)
            )
        previous = current
    return previous[-1]


def exact_page_rank(
    weights: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    n = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((n, n))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions, np.full(n, (1 - damping) / n)
    )
    return dict(zip(nodes, scores))


def simulate_guarded_loads(tables: dict[str, list[dict]]) -> Iterator[tuple]:
    """Simulate loads in which dimension rows referenced by facts cannot be deleted.

    Yield each step's run date, table, status, blocked ID count, row count and total charges.
    """
    location_columns = ["city", "state_code", "zip_code"]
    dimensions = {
        "patient": ("patients", location_columns),
        "procedure": (
            "procedure_catalog",
            ["procedure_name", "procedure_desc", "charge"],
        ),
        "clinic": ("clinics", ["clinic_name", *location_columns]),
        "shift": ("shifts", ["shift_start", "shift_end"]),
        "doctor": ("doctors", ["email", *location_columns]),
    }
    table_names = [
        "visits",
        "doctor_shifts",
        *(table for table, _ in dimensions.values()),
    ]
    dim_keys, facts = defaultdict(set), []

    def is_valid_value(dim: str, value) -> bool:
        if dim == "shift":
            return bool(
                re.fullmatch(r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}", value or "")
            )
        return value is not None

    def is_valid_fact(row: dict, day) -> bool:
        foreign_keys = [
            (dim, row[f"{dim}_id"]) for dim in dimensions if f"{dim}_id" in row
        ]
        return (
            bool(day)
            and 2005 <= day.year <= 2025
            and all(key in dim_keys[dim] for dim, key in foreign_keys)
        )

    for run_date in sorted(
        {row["extract_date"] for name in table_names for row in tables[name]}
    ):
        snapshots = {}
        for name in table_names:
            dates = [
                row["extract_date"]
                for row in tables[name]
                if row["extract_date"] <= run_date
            ]
            latest_date = max(dates, default=None)
            snapshots[name] = [
                row for row in tables[name] if row["extract_date"] == latest_date
            ]
        yield run_date, "dim_dates", 1, 0, 7670, None
        for dim, (table, required_columns) in dimensions.items():
            rows = {row[f"{dim}_id"]: row for row in snapshots[table]}
            referenced_keys = {
                row.get(f"{dim}_id") for row in facts if dim != "patient"
            }
            blocked_keys = (dim_keys[dim] - rows.keys()) & referenced_keys
            if not blocked_keys:
                valid_keys = {
                    key
                    for key in rows
                    if all(is_valid_value(dim, rows[key][c]) for c in required_columns)
                }
                dim_keys[dim] = dim_keys[dim] & rows.keys() | valid_keys
            yield run_date, f"dim_{dim}s", -1 if blocked_keys else 1, len(
                blocked_keys
            ), len(dim_keys[dim]), None
        variants = defaultdict(set)
        for row in snapshots["doctor_shifts"]:
            variants[row["doctor_shift_id"]].add(tuple(row.items()))
        consistent_shifts = [
            dict(*rows) for rows in variants.values() if len(rows) == 1
        ]
        shifts = [
            row for row in consistent_shifts if is_valid_fact(row, row["shift_date"])
        ]
        visits = [
            row for row in snapshots["visits"] if is_valid_fact(row, row["visit_at"])
        ]
        visits = [row for row in visits if row["charge"] is not None]
        facts = shifts + visits
        yield run_date, "fact_doctor_shifts", 1, 0, len(shifts), None
        yield run_date, "fact_visits", 1, 0, len(visits), sum(
            row["charge"] for row in visits
        )
