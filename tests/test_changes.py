"""Incremental table updates are idempotent and recover from interrupted runs."""

import pytest

from starward.plans.changes.key_map import KEY_MAP, update_key_map
from starward.plans.changes.monthly_charges import MonthlyCharges
from starward.plans.changes.parked_visits import PendingVisitStore
from starward.plans.quality.reconciliation import remove_duplicates
from starward.sources.stored import StoredTable
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    SimulatedCrash,
    crash,
    make_df,
    record,
    values,
)


def test_reinserted_patient_gets_next_surrogate_key(spark, tmp_path):
    table = StoredTable(spark, tmp_path, KEY_MAP)
    for run_date, ids in (
        (DAY_1, [9, 4]),
        (DAY_2, [4]),
        (DAY_3, [4, 9]),
        (DAY_3, [4, 9]),
    ):
        update_key_map(
            table,
            make_df(
                spark,
                "patients",
                [record("patients", patient_id) for patient_id in ids],
            ),
            run_date,
        )
    assert values(table.read()) == [
        (1, 4, DAY_1, None),
        (2, 9, DAY_1, DAY_2),
        (3, 9, DAY_3, None),
    ]


def test_retry_after_crash_does_not_duplicate_pending_visits(
    spark, tmp_path, monkeypatch
):
    def make_visits(*patient_ids: int):
        return make_df(
            spark,
            "visits",
            [
                record("visits", patient_id, patient_id=patient_id)
                for patient_id in patient_ids
            ],
        )

    def make_patients(*ids: int):
        return make_df(
            spark, "patients", [record("patients", patient_id) for patient_id in ids]
        )

    failing_store = PendingVisitStore(spark, tmp_path)
    monkeypatch.setattr(failing_store.seen, "append", crash)
    with pytest.raises(SimulatedCrash):
        failing_store.run(DAY_1, make_visits(1, 2, 3, 4), make_patients(1))

    store = PendingVisitStore(spark, tmp_path)
    store.run(DAY_1, make_visits(1, 2, 3, 4), make_patients(1))
    store.run(DAY_3, make_visits(1, 2, 3), make_patients(2))
    expected = [(2, "released", 2), (3, "waiting", None), (4, "withdrawn", 2)]
    assert values(store.report(), "visit_id", "outcome", "days_waited") == expected


def test_empty_groups_are_deleted_and_retry_does_not_duplicate_journal_entries(
    spark, tmp_path, monkeypatch
):
    initial_rows = [record("visits", i, clinic_id=i) for i in (1, 2, 3)]
    updated_df = make_df(
        spark, "visits", [initial_rows[0], record("visits", 2, clinic_id=2, charge=70)]
    )
    failing_charges = MonthlyCharges(spark, tmp_path)
    failing_charges.update(DAY_1, make_df(spark, "visits", initial_rows))
    monkeypatch.setattr(failing_charges.summary, "replace", crash)
    with pytest.raises(SimulatedCrash):
        failing_charges.update(DAY_2, updated_df)

    charges = MonthlyCharges(spark, tmp_path)
    for _ in range(2):
        charges.update(DAY_2, updated_df)
    assert values(charges.summary.read(), "clinic_id", "charge_total") == [
        (1, 100),
        (2, 70),
    ]
    journal_df = charges.journal.read([DAY_2])
    assert values(journal_df, "clinic_id", "charge_change") == [(2, -30), (3, -100)]


def test_deduplication_is_idempotent(spark, tmp_path):
    duplicate_rows = [record("visits", visit_id) for visit_id in (3, 1, 2)]
    null_key_rows = [record("visits", visit_id, doctor_id=None) for visit_id in (4, 5)]
    table = remove_duplicates(
        make_df(spark, "visits", duplicate_rows + null_key_rows), tmp_path
    )
    assert values(table.quarantine(), "visit_id", "kept_visit_id") == [(2, 1), (3, 1)]
    rerun_table = remove_duplicates(table.read(), tmp_path)
    assert (
        values(rerun_table.read(), "visit_id"),
        rerun_table.quarantine().count(),
    ) == ([1, 4, 5], 0)
