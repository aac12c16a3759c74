"""Tests for entity resolution across patient registrations. All personal data is synthetic."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from starward.plans.identity.misspelt import find_near_duplicates
from tests.brute_force import edit_distance
from tests.support import make_df, lines, record, values

FIELDS = (
    "first_name",
    "last_name",
    "email",
    "address",
    "city",
    "state_code",
    "zip_code",
)


def test_near_duplicates_match_brute_force_comparison(spark):
    rng = Random(1)

    def generate_name() -> str | None:
        return rng.choice([None, " ", *["".join(rng.choices("aAbé", k=3))] * 8])

    addresses = [
        *["1 Care Home Rd", " 1 CARE HOME RD"] * 8,
        "2 Elm St",
        "3 Elm St",
        "",
        None,
    ]
    patients = [
        record(
            "patients",
            patient_id,
            first_name=generate_name(),
            last_name=generate_name(),
            address=rng.choice(addresses),
            zip_code=rng.choice([1, 1, 1, 1, 2, None]),
        )
        for patient_id in range(300)
    ]
    normalized_patients = [
        (
            row["patient_id"],
            (row["zip_code"], (row["address"] or "").strip().lower()),
            f"{row['first_name'] or ''} {row['last_name'] or ''}".strip().lower(),
        )
        for row in patients
    ]
    candidates = [
        (patient_id, address_key, name)
        for patient_id, address_key, name in normalized_patients
        if all([*address_key, name])
    ]
    expected = [
        (id_a, id_b, address_key_a[0], distance)
        for (id_a, address_key_a, name_a), (
            id_b,
            address_key_b,
            name_b,
        ) in combinations(candidates, 2)
        if address_key_a == address_key_b
        and (distance := edit_distance(name_a, name_b)) <= 2
    ]
    assert {pair[-1] for pair in expected} == {0, 1, 2}
    assert (
        values(find_near_duplicates(make_df(spark, "patients", patients))) == expected
    )
