"""Test that models beat simple baselines on holdout data without data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, to_date

from starward.plans.models.patient_return import predict_return_probabilities
from starward.plans.models.segments import segment_patients
from starward.plans.models.usual_charge import impute_charges
from starward.plans.models.volume_forecast import backtest_forecast
from starward.sources.extracts import read_latest_extract
from tests.support import make_df, record, values


@pytest.fixture(scope="module")
def visits(spark, sample_dir):
    return read_latest_extract(spark, sample_dir, "visits")


def test_forecast_beats_seasonal_naive_baseline(visits):
    forecast = backtest_forecast(visits).collect()
    daily_counts = visits.groupBy("clinic_id", to_date("visit_at")).count().collect()
    counts = {(clinic_id, day): count for clinic_id, day, count in daily_counts}
    start = min(row.visit_date for row in forecast)

    def predict_baseline(row) -> int:
        day = start + timedelta(days=(row.visit_date - start).days % 7 - 7)
        return counts.get((row.clinic_id, day), 0)

    assert len(forecast) == 28 * len({row.clinic_id for row in forecast})
    assert all(row.actual_count == counts.get(row[:2], 0) for row in forecast)
    squared_error = sum(
        (row.forecast_count - row.actual_count) ** 2 for row in forecast
    )
    assert squared_error <= 0.9 * sum(
        (predict_baseline(row) - row.actual_count) ** 2 for row in forecast
    )


def test_forecast_ignores_holdout_period(visits):
    columns = ("clinic_id", "visit_date", "forecast_count")
    train_df = visits.where("datediff(extract_date, to_date(visit_at)) >= 28")
    without_holdout, with_holdout = (
        values(backtest_forecast(df), *columns) for df in (train_df, visits)
    )
    assert without_holdout == with_holdout


def test_forecast_covers_full_horizon_with_one_day_of_history(spark):
    rows = [
        record("visits", 1),
        record("visits", 2, clinic_id=2, visit_at=datetime(2025, 11, 4)),
    ]
    forecast_df = backtest_forecast(make_df(spark, "visits", rows))
    assert (
        values(forecast_df.where("forecast_count BETWEEN 0 AND 7"), "clinic_id")
        == [1] * 28
    )


def test_return_model_meets_auc_threshold_and_beats_base_rate(visits):
    patients = predict_return_probabilities(visits).toPandas()
    test = patients[patients.is_test]
    train = patients[~patients.is_test]
    positives, negatives = (
        test.return_probability[test.returned == label].to_numpy()
        for label in (True, False)
    )
    assert (positives[:, None] > negatives[None, :]).mean() >= 0.75
    brier_score = ((test.return_probability - test.returned) ** 2).mean()
    assert brier_score < ((train.returned.mean() - test.returned) ** 2).mean()


def test_return_model_ignores_holdout_outcomes(visits):
    is_holdout_outcome = (
        "patient_id % 5 = 0 AND datediff(extract_date, to_date(visit_at)) < 180"
    )
    with_outcomes, without_outcomes = (
        values(predict_return_probabilities(df), "patient_id", "return_probability")
        for df in (visits, visits.where(f"NOT ({is_holdout_outcome})").repartition(3))
    )
    assert with_outcomes == without_outcomes


def test_return_model_uses_smoothed_base_rate_for_single_class(spark):
    rows = [
        record("visits", i, patient_id=i, visit_at=datetime(2024, 1, 1))
        for i in (1, 2, 5)
    ]
    predictions_df = predict_return_probabilities(make_df(spark, "visits", rows))
    assert values(predictions_df, "return_probability") == [0.25] * 3


def test_imputed_charges_beat_procedure_mean_without_leakage(visits):
    train_df = visits.where("charge > 0 AND visit_id % 10 <> 0")
    means_df = train_df.groupBy("procedure_id").agg(avg("charge").alias("mean"))
    imputed_df = impute_charges(visits)
    test_df = imputed_df.where("row_role = 'test'").join(
        visits.drop("charge"), "visit_id"
    )
    error_exprs = [
        f"median(abs({column} - charge))" for column in ("predicted_charge", "mean")
    ]
    model_error, baseline_error = (
        test_df.join(means_df, "procedure_id").selectExpr(*error_exprs).first()
    )
    assert model_error < baseline_error

    perturbed_df = visits.withColumn(
        "charge", expr("if(visit_id % 10 = 0, charge * 3, charge)")
    )
    columns = ("visit_id", "predicted_charge")
    assert values(impute_charges(perturbed_df), *columns) == values(
        imputed_df, *columns
    )


def test_imputation_tracks_price_changes_and_handles_unseen_inputs(spark):
    june = datetime(2025, 6, 1)
    old_rows = [
        record("visits", 10 * i + 1, visit_at=june, charge=80) for i in range(20)
    ]
    new_rows = [
        record("visits", 10 * i + 2, charge=9000 if i == 0 else 90) for i in range(8)
    ]
    null_fields = dict.fromkeys(["visit_at", "clinic_id", "procedure_id", "charge"])
    null_charge_rows = [
        record("visits", 3, charge=None),
        record("visits", 4, **null_fields),
    ]
    imputed_df = impute_charges(
        make_df(spark, "visits", old_rows + new_rows + null_charge_rows)
    )
    assert values(imputed_df, "visit_id", "predicted_charge") == [(3, 90), (4, 80)]
    assert values(
        impute_charges(make_df(spark, "visits", null_charge_rows)), "predicted_charge"
    ) == [1, 1]


def test_segments_are_compact_and_independent_of_partitioning(visits, many_partitions):
    patients = segment_patients(visits).toPandas()
    total_charges = patients.charge_total.astype(float).clip(lower=0)
    features = np.c_[
        np.log(patients.visit_count), np.log1p(total_charges), patients.days_since_last
    ]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = [scaled[patients.segment_no == segment_no] for segment_no in range(5)]
    inertia = sum(((members - members.mean(axis=0)) ** 2).sum() for members in segments)
    assert all(map(len, segments)) and inertia <= 0.3 * (scaled**2).sum()

    repartitioned_segments = values(
        segment_patients(visits.repartition(3)), "patient_id", "segment_no"
    )
    assert repartitioned_segments == sorted(
        zip(patients.patient_id, patients.segment_no)
    )


def test_segmentation_is_robust_to_single_outlier(spark):
    inlier_rows = [
        record("visits", i, patient_id=i, charge=1000 + i) for i in range(200)
    ]
    outlier_rows = [
        record("visits", i, patient_id=999, charge=10**9) for i in range(200, 900)
    ]
    sizes_df = (
        segment_patients(make_df(spark, "visits", inlier_rows + outlier_rows))
        .groupBy("segment_no")
        .count()
    )
    assert values(sizes_df, "segment_no") == [0, 1, 2, 3, 4]
    assert values(sizes_df, "count")[0] == 1 and values(sizes_df, "count")[-1] < 70


def test_identical_patients_share_segment_in_small_dataset(spark):
    rows = [
        record("visits", i, patient_id=i, charge=-5 if i < 3 else 500) for i in range(4)
    ]
    patients_df = segment_patients(make_df(spark, "visits", rows))
    segments = dict(values(patients_df, "patient_id", "segment_no"))
    assert segments[0] == segments[1] == segments[2] != segments[3]
