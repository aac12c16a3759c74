"""Test analyses with no SQL equivalent against brute-force results or error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from starward.plans.analytics import care_patterns, estimates
from tests.brute_force import exact_page_rank
from tests.support import make_df, record, values


@pytest.fixture(scope="module")
def visits() -> list[dict]:
    """Return visits with some nulls, reusing patients and timestamps to create ties and appointments."""
    rng = Random(1)
    timestamps = [
        datetime(2025, 1, 1) + timedelta(days=days)
        for days in (0, 0.9, 30, 61, 62, 400)
    ]
    return [
        record(
            "visits",
            visit_id,
            visit_at=rng.choice([None, *timestamps * 3]),
            patient_id=rng.choice([None, *[1] * 5, *range(2, 12)]),
            doctor_id=rng.choice([None, *[1, 1, 2, 3, 4] * 3]),
            procedure_id=rng.choice([None, 2, 2, 2, 10, 10, 11, 30, visit_id + 100]),
        )
        for visit_id in rng.sample(range(500), 500)
    ] + [record("visits", 900, patient_id=50, doctor_id=50)]


@pytest.fixture(scope="module")
def many_visits(spark):
    """Return enough visits to put sketches in estimation mode; a third belong to one patient."""
    return spark.range(240_000, numPartitions=4).selectExpr(
        "id AS visit_id",
        "make_timestamp_ntz(2024 + int(id % 2), 1 + int(id % 5), 1, 0, 0, 0) AS visit_at",
        "if(id < 7, 9, id DIV 10 % 2) AS clinic_id",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 61 = 0 THEN 2 WHEN id % 151 = 0 THEN 3"
        " WHEN id % 7 = 0 THEN NULL ELSE 10 + pmod(xxhash64(id), 90000) END AS patient_id",
        "id % 3 AS procedure_id",
        "CAST(pmod(xxhash64(id, 1), 500000) / 100 - 50 AS decimal(19,4)) AS charge",
    )


def test_handover_rank_matches_brute_force(spark, visits, many_partitions):
    get_fields = itemgetter("patient_id", "visit_at", "visit_id", "doctor_id")
    sorted_visits = sorted(
        row for row in map(get_fields, visits) if None not in row and row[1].year < 2026
    )
    weights = Counter({(row[3], row[3]): 0 for row in sorted_visits})
    for (patient, visit_at, _, source), (
        next_patient,
        next_visit_at,
        _,
        target,
    ) in pairwise(sorted_visits):
        if (
            patient == next_patient
            and source != target
            and (next_visit_at.date() - visit_at.date()).days <= 30
        ):
            weights[source, target] += 1
    expected = [
        (
            doctor,
            sum(count for (_, target), count in weights.items() if target == doctor),
            sum(count for (source, _), count in weights.items() if source == doctor),
            pytest.approx(score, abs=1e-9),
        )
        for doctor, score in exact_page_rank(weights).items()
    ]
    assert (
        values(
            care_patterns.rank_doctors_by_handovers(make_df(spark, "visits", visits))
        )
        == expected
    )


@pytest.mark.parametrize(
    "min_support", [Fraction(1, 1000), Fraction(1, 10), Fraction(1)]
)
def test_frequent_itemsets_match_brute_force(spark, visits, min_support):
    appointments = defaultdict(set)
    for row in map(
        itemgetter("patient_id", "doctor_id", "visit_at", "procedure_id"), visits
    ):
        if None not in row:
            appointments[row[:3]].add(row[3])
    counts = Counter(
        itemset
        for procedures in appointments.values()
        for size in range(2, len(procedures) + 1)
        for itemset in combinations(sorted(procedures), size)
    )
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), count, count / len(appointments))
        for itemset, count in counts.items()
        if count >= max(2, min_support * len(appointments))
    )
    itemsets_df = care_patterns.find_frequent_itemsets(
        make_df(spark, "visits", visits), min_support
    )
    assert values(itemsets_df) == expected


def test_distinct_patient_estimates_are_within_tolerance_at_every_level(
    spark, many_visits, tmp_path
):
    sketches_df = estimates.write_patient_sketches(many_visits, tmp_path).read()
    estimates_df = estimates.estimate_distinct_patients(sketches_df)
    visits_df = many_visits.dropna().selectExpr(
        "*",
        "year(visit_at) AS year_id",
        "year(visit_at) * 100 + month(visit_at) AS month_id",
    )
    for level, group_columns in estimates.SKETCH_LEVELS.items():
        exact_df = visits_df.groupBy(*group_columns).agg(
            F.count("*"), count_distinct("patient_id")
        )
        expected = [
            (*row[:-1], pytest.approx(row[-1], rel=0.03)) for row in values(exact_df)
        ]
        level_df = estimates_df.filter(col("group_level") == level)
        assert (
            values(level_df, *group_columns, "visit_count", "patient_estimate")
            == expected
        )


def test_quantile_estimates_are_observed_charges_within_rank_error(many_visits):
    for row in estimates.estimate_charge_quantiles(many_visits).collect():
        charges = values(
            many_visits.filter(col("procedure_id") == row.procedure_id), "charge"
        )
        assert row[1:4] == (len(charges), charges[0], charges[-1])
        for name, quantile in estimates.QUANTILES.items():
            lower_rank = bisect_left(charges, row[name])
            upper_rank = bisect_right(charges, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(charges) - 0.002
                <= quantile
                <= upper_rank / len(charges) + 0.002
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    low = Decimal("-123456789012345.6789")
    high = Decimal("999999999999999.9999")
    rows = [
        record("visits", i, charge=charge)
        for i, charge in enumerate([low, 5, high, None])
    ]
    quantiles_df = estimates.estimate_charge_quantiles(make_df(spark, "visits", rows))
    assert values(quantiles_df) == [(1, 3, low, high, low, 5, high, high)]


def test_finds_hot_keys_above_one_percent_of_rows(many_visits):
    exact_counts = dict(
        values(many_visits.filter("patient_id < 10").groupBy("patient_id").count())
    )
    assert exact_counts[2] > 2400 and exact_counts[3] < 1200
    expected = [
        ("patient_id", key, pytest.approx(exact_counts[key], abs=240), 240_000)
        for key in (1, 2)
    ]
    assert values(estimates.find_hot_keys(many_visits, ["patient_id"])) == expected


def test_audit_sample_is_uniform_per_stratum_weighted_and_deterministic(many_visits):
    sample_df = estimates.sample_visits_for_audit(many_visits, size=50)
    strata = sample_df.groupBy("clinic_id", "month_id", "stratum_size")
    for *_, stratum_size, sample_size, total_weight in values(
        strata.agg(F.count("*"), F.sum("sample_weight"))
    ):
        assert (sample_size, total_weight) == (
            min(stratum_size, 50),
            pytest.approx(stratum_size),
        )
    ids = values(sample_df, "visit_id")
    assert bisect_left(ids, 120_000) / len(ids) == pytest.approx(0.5, abs=0.05)
    assert (
        values(
            estimates.sample_visits_for_audit(many_visits.repartition(3), size=50),
            "visit_id",
        )
        == ids
    )
    assert (
        values(
            estimates.sample_visits_for_audit(many_visits, size=50, seed=1), "visit_id"
        )
        != ids
    )
