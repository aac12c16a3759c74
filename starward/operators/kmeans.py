"""K-means as iterative aggregations, with results that are independent of partitioning.

Spark ML seeds its fit per partition and can leave a cluster empty. Here sampling is based on a hash
of the row id, sums use fixed-point integers, and empty clusters are reseeded.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    explode,
    expr,
    lit,
)

from starward.sources.frames import create_small_df

Centroids = list[list[float]]

_NUM_INITIALIZATIONS = 8
_MAX_ITERATIONS = 40
# Continue while an iteration cuts the best sum of squared distances to this fraction or less.
_CONVERGENCE_RATIO = 0.995
# Sums are accumulated in millionths. For standardised features, 64 bits suffice for 10^11 rows.
_FIXED_POINT_SCALE = 1_000_000


class _FitResult(NamedTuple):
    """The centroids of a fit's non-empty clusters. Results compare as tuples; lower is better."""

    missing: int
    cost: float
    centres: Centroids


def fit_centroids(
    df: DataFrame, features: Sequence[Column], id_col: str, k: int
) -> Centroids:
    """Return the sorted centroids of `k` non-empty clusters, or fewer if too few points differ.

    `features` should be standardised. Multiple initialisations share each scan of the data.
    Each gains one centroid per iteration, sampled as in k-means++, until it has `k`. Only one row
    per initialisation and cluster is collected to the driver.
    """
    points_df = df.select(
        col(id_col).alias("id"),
        *(feature.alias(f"x{axis}") for axis, feature in enumerate(features)),
    ).withColumn("start", explode(lit(list(range(_NUM_INITIALIZATIONS)))))
    run_centroids = [[[0.0] * len(features)]] * _NUM_INITIALIZATIONS
    best_fit = _FitResult(k, math.inf, [])
    for iteration in range(_MAX_ITERATIONS):
        previous_best = best_fit
        for run, run_stats in groupby(
            _compute_cluster_stats(points_df, run_centroids, k, iteration),
            lambda row: row.start,
        ):
            cluster_stats = list(run_stats)
            active_centroids = [
                run_centroids[run][row.cluster] for row in cluster_stats
            ]
            fit = _FitResult(
                k - len(active_centroids),
                sum(row.cost for row in cluster_stats),
                active_centroids,
            )
            candidates = [
                (row.rank, row.drawn) for row in cluster_stats if row.rank is not None
            ]
            seeds = [min(candidates)[1]] if fit.missing and candidates else []
            run_centroids[run], best_fit = sorted(
                [*(row.mean for row in cluster_stats), *seeds]
            ), min(best_fit, fit)
        if not best_fit.cost or (
            not previous_best.missing
            and best_fit.cost > previous_best.cost * _CONVERGENCE_RATIO
        ):
            break
    return best_fit.centres


def nearest_centroid(features: Sequence[Column], centroids: Centroids) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(features, centroid)
        )

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_cluster_stats(
    points_df: DataFrame, run_centroids: list[Centroids], k: int, iteration: int
) -> list[Row]:
    """Compute the mean, cost and a cost-weighted sample point per initialisation and cluster.

    The centroids are joined as data, so all iterations reuse the same generated code. Every
    aggregate is fixed-width, which avoids sort-based aggregation.
    """
    schema = {"start": "int", "pass": "int", "centres": "array<array<double>>"}
    centroid_rows = [
        (run, iteration, centroids) for run, centroids in enumerate(run_centroids)
    ]
    axes = range(len(run_centroids[0][0]))
    cluster_ids = range(k)

    def squared_distance_sql(cluster_id: int) -> str:
        deltas = (f"(x{axis} - get(centres, {cluster_id})[{axis}])" for axis in axes)
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    def map_axes(template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(x=f'x{axis}') for axis in axes)})"
        )

    min_distance_sql = (
        f"least({', '.join(f'd{cluster_id}' for cluster_id in cluster_ids)}, NULL)"
    )
    when_clauses = " ".join(
        f"WHEN d{cluster_id} THEN {cluster_id}" for cluster_id in cluster_ids
    )
    uniform_sql = "(shiftrightunsigned(xxhash64(id, start, pass), 11) + 1) / pow(2, 53)"
    stats_df = (
        points_df.join(
            broadcast(create_small_df(points_df.sparkSession, centroid_rows, schema)),
            "start",
        )
        .selectExpr(
            "*",
            *(
                f"{squared_distance_sql(cluster_id)} AS d{cluster_id}"
                for cluster_id in cluster_ids
            ),
        )
        .selectExpr("*", f"{min_distance_sql} AS distance")
        .selectExpr(
            "*",
            f"CASE distance {when_clauses} END AS cluster",
            f"try_divide(-ln({uniform_sql}), distance) AS rank",
        )
        .groupBy("start", "cluster")
        .agg(
            map_axes(
                f"sum(bigint(rint({{x}} * {_FIXED_POINT_SCALE}))) / count(*) / {_FIXED_POINT_SCALE}"
            ).alias("mean"),
            expr(f"sum(ceil(distance * {_FIXED_POINT_SCALE})) AS cost"),
            expr("min(rank) AS rank"),
            map_axes("min_by({x}, rank)").alias("drawn"),
        )
    )
    return sorted(stats_df.collect())
