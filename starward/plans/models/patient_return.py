"""Predict which patients will return, so that clinics can contact those at risk of churn."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, expr, lit

from starward.plans.analytics.scope import filter_past_visits
from starward.scratch import checkpoint_and_measure
from starward.sources.extracts import read_latest_extract

HORIZON_DAYS = 180

# Log-transform counts so that the walk-in account, an outlier, resembles a frequent patient.
_FEATURES = (
    "ln(1 + days_since_last)",
    "days_since_last / 365",
    "ln(1 + days_since_first)",
    "ln(visit_days)",
    "ln(1 + days_in_quarter)",
    "ln(1 + days_in_year)",
    "ln(1 + visit_days * days_since_last / (days_since_first + 30))",
)
# Round coefficients because their last digits vary with floating-point summation order.
_COEFFICIENT_DIGITS = 6


def _build_patient_features(visits: DataFrame, horizon_days: int) -> DataFrame:
    """Build recency and frequency features and the label for each patient seen by the cutoff."""
    return (
        filter_past_visits(visits, "patient_id")
        .selectExpr(
            "patient_id", f"datediff(extract_date, visit_date) - {horizon_days} AS age"
        )
        .distinct()
        .groupBy("patient_id")
        .agg(
            expr("bool_or(age < 0) AS returned"),
            expr("min(age) FILTER (WHERE age >= 0) AS days_since_last"),
            expr("max(age) AS days_since_first"),
            expr("count_if(age >= 0) AS visit_days"),
            expr("count_if(age BETWEEN 0 AND 90) AS days_in_quarter"),
            expr("count_if(age BETWEEN 0 AND 365) AS days_in_year"),
        )
        .filter("visit_days > 0")
        .withColumn("is_test", expr("patient_id % 5 = 0"))
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    features = [expr(feature) for feature in _FEATURES]
    examples = training_df.select(
        array_to_vector(array(*features)).alias("features"),
        expr("double(returned) AS label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(examples)
    coefficients = (model.intercept, *model.coefficients)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DIGITS) for value in coefficients
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)), intercept
    )
    return 1 / (1 + exp(-log_odds))


def predict_return_probabilities(
    visits: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each patient's probability of a visit in the extract's last `horizon_days`.

    The logistic regression's features use only earlier visits. Every fifth patient is held out
    of training but still scored, and the result includes actual outcomes for evaluation.
    """
    patient_features, training_metrics = checkpoint_and_measure(
        _build_patient_features(visits, horizon_days),
        size=expr("count_if(NOT is_test)"),
        returned=expr("count_if(returned AND NOT is_test)"),
    )
    if 0 < training_metrics["returned"] < training_metrics["size"]:
        probability = _fit_probability_expr(patient_features.filter("NOT is_test"))
    else:
        probability = lit(
            (training_metrics["returned"] + 1) / (training_metrics["size"] + 2)
        )
    return patient_features.select(
        "patient_id", "is_test", "returned", probability.alias("return_probability")
    )


def patient_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict patient return probabilities as of 180 days before the latest extract."""
    return predict_return_probabilities(read_latest_extract(spark, data_dir, "visits"))
