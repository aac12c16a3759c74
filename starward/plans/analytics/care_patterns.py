"""Care patterns: patient handovers between doctors and frequently co-occurring procedures."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct

from starward.operators.graph import page_rank
from starward.operators.joins import broadcast_if_small
from starward.operators.ordered import add_previous_non_null
from starward.plans.analytics.patients import EPISODE_GAP_DAYS
from starward.plans.analytics.scope import filter_calendar_visits
from starward.scratch import checkpoint, checkpoint_and_measure
from starward.sources.extracts import read_latest_extract
from starward.sources.frames import create_empty_df

_APPOINTMENT_KEY = ["patient_id", "doctor_id", "visit_at"]


def build_handover_edges(
    visits_df: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Count direct patient handovers from doctor `source` to doctor `target` as edge `weight`.

    A doctor without handovers has a self-loop of weight 0. Previous visits are found through a
    range-partitioned global ordering, so the skewed walk-in account isn't sorted in one task.
    """
    order_cols = ["patient_id", "visit_at", "visit_id"]
    doctor_visits_df = filter_calendar_visits(
        visits_df, "patient_id", "doctor_id"
    ).select(*order_cols, "doctor_id")
    is_handover = (
        "previous.patient_id = patient_id AND previous.doctor_id <> doctor_id"
        f" AND datediff(to_date(visit_at), to_date(previous.visit_at)) <= {gap_days}"
    )
    return (
        add_previous_non_null(
            doctor_visits_df,
            order_cols,
            struct("patient_id", "visit_at", "doctor_id"),
            "previous",
        )
        .selectExpr(
            f"if({is_handover}, previous.doctor_id, doctor_id) AS source", "doctor_id"
        )
        .groupBy("source", col("doctor_id").alias("target"))
        .agg(expr("count_if(source <> doctor_id) AS weight"))
    )


def rank_doctors_by_handovers(visits_df: DataFrame) -> DataFrame:
    """Compute each doctor's incoming and outgoing handovers and PageRank in the handover graph."""
    edges_df = checkpoint(build_handover_edges(visits_df))
    endpoints_sql = (
        "array(struct(target AS doctor_id, weight AS received, 0L AS given),"
        " struct(source AS doctor_id, 0L AS received, weight AS given))"
    )
    return (
        edges_df.selectExpr(f"inline({endpoints_sql})")
        .groupBy("doctor_id")
        .agg(
            F.sum("received").alias("handovers_in"),
            F.sum("given").alias("handovers_out"),
        )
        .join(page_rank(edges_df).withColumnRenamed("node", "doctor_id"), "doctor_id")
    )


def doctor_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by centrality in patient flow, to show whose absence would matter most."""
    return rank_doctors_by_handovers(read_latest_extract(spark, data_dir, "visits"))


def find_frequent_itemsets(
    visits_df: DataFrame, min_support: Fraction = Fraction(1, 1000), min_count: int = 2
) -> DataFrame:
    """Find all frequent itemsets of two or more procedures, with exact appointment counts.

    An appointment groups visits with the same patient, doctor and timestamp. An infrequent
    procedure can't be in any frequent itemset; pruning those first bounds the basket size.
    """
    items_df = visits_df.select(*_APPOINTMENT_KEY, "procedure_id").dropna()
    appointment_count = items_df.select(*_APPOINTMENT_KEY).distinct().count()
    min_frequency = max(min_count, math.ceil(min_support * appointment_count))
    frequent_items_df, metrics = checkpoint_and_measure(
        items_df.groupBy("procedure_id").count().filter(f"count >= {min_frequency}"),
        size=count("*"),
    )
    baskets_df, metrics = checkpoint_and_measure(
        items_df.join(
            broadcast_if_small(frequent_items_df, metrics["size"], row_bytes=32),
            "procedure_id",
            "semi",
        )
        .groupBy(*_APPOINTMENT_KEY)
        .agg(collect_set("procedure_id").alias("items"))
        .filter("size(items) > 1")
        .select("items"),
        size=count("*"),
    )
    itemsets_df = create_empty_df(
        visits_df.sparkSession, {"items": "array<bigint>", "freq": "bigint"}
    )
    if metrics["size"] >= min_frequency:
        # Subtract 0.5 so that floating-point error can't round the threshold up to the next count.
        itemsets_df = (
            FPGrowth(minSupport=(min_frequency - 0.5) / metrics["size"])
            .fit(baskets_df)
            .freqItemsets
        )
    return itemsets_df.filter("size(items) > 1").selectExpr(
        "array_join(CAST(sort_array(items) AS array<string>), ',') AS procedure_ids",
        "size(items) AS set_size",
        "freq AS appointment_count",
        f"freq / {appointment_count}L AS support",
    )


def procedure_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures often performed in the same appointment, as candidates for bundling."""
    return find_frequent_itemsets(read_latest_extract(spark, data_dir, "visits"))
