"""Cluster patients into five segments by recency, frequency and monetary value (RFM)."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starward.functions.money import total
from starward.operators.kmeans import fit_centroids, nearest_centroid
from starward.plans.analytics.scope import filter_past_visits
from starward.scratch import checkpoint_and_measure
from starward.sources.extracts import read_latest_extract

SEGMENTS = 5

_FEATURES = (
    "ln(visit_count)",
    "ln(1 + greatest(double(charge_total), 0))",
    "days_since_last",
)


def segment_patients(visits: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Compute each patient's recency, frequency and charges, and assign a k-means segment.

    The segments are fitted to all patients and don't depend on how the rows are partitioned. They
    are numbered in ascending order of visit frequency.
    """
    # Decimal sums are exact, so feature scaling is also independent of row order.
    moments_sql = ", ".join(
        f"array(max({expr}) - min({expr}), double(avg(CAST({expr} AS decimal(24,9)))),"
        f" double(avg(CAST(pow({expr}, 2) AS decimal(24,9)))))"
        for expr in _FEATURES
    )
    patients, metrics = checkpoint_and_measure(
        filter_past_visits(visits, "patient_id")
        .groupBy("patient_id")
        .agg(
            count("*").alias("visit_count"),
            total().alias("charge_total"),
            F.expr("min(datediff(extract_date, visit_date)) AS days_since_last"),
        ),
        size=count("*"),
        moments=F.expr(f"array({moments_sql})"),
    )
    if not metrics["size"]:
        return patients.withColumn("segment_no", lit(0))
    scaled_features = []
    for feature, (value_range, mean, mean_square) in zip(_FEATURES, metrics["moments"]):
        stddev = math.sqrt(max(mean_square - mean**2, 0)) or value_range
        scaled_features.append(
            (F.expr(feature) - mean) / stddev if value_range else lit(0.0)
        )
    centroids = fit_centroids(patients, scaled_features, "patient_id", num_segments)
    return patients.withColumn(
        "segment_no", nearest_centroid(scaled_features, centroids)
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment to every patient with a visit in the latest extract."""
    return segment_patients(read_latest_extract(spark, data_dir, "visits"))
