"""Test the physical plan properties required to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from starward import scratch
from starward.operators import graph
from starward.operators.joins import (
    BROADCAST_BYTES,
    balanced_join,
    broadcast_if_small,
    splittable_join,
)
from starward.operators.keys import assign_surrogate_keys
from starward.operators.ordered import add_previous_non_null
from starward.plans.analytics.estimates import find_hot_keys, visit_audit_sample
from starward.plans.analytics.patients import patient_cohort_retention
from starward.plans.changes.patient_history import join_patient_version_as_of_visit
from starward.plans.warehouse.model import VISITS
from starward.plans.warehouse.qualify import validate_visits
from starward.plans.warehouse.sync import Warehouse
from starward.plans.warehouse.views import patient_visits
from tests.support import DAY_1, make_valid_sources, values

ROW_COUNT = 60_000


@pytest.fixture
def as_if_large(settings):
    """Lower size thresholds so Spark plans the test data as if it had billions of rows."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )


@pytest.fixture
def unaided(settings):
    """Disable automatic broadcast joins, AQE skew handling and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.enabled": False,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def visits(spark) -> DataFrame:
    """Return skewed visits, a third of which belong to one patient."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id AS visit_id",
        "TIMESTAMP_NTZ '2025-01-01 09:00:00' AS visit_at",
        "if(id % 3 = 0, 1, id) AS patient_id",
        *(
            f"id AS {name}"
            for name in ("clinic_id", "doctor_id", "procedure_id", "charge")
        ),
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df: DataFrame) -> float:
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in sizes_df.collect()) / ROW_COUNT


def test_splittable_join_splits_hot_key_when_joining_own_aggregate(visits, as_if_large):
    counts_df = visits.groupBy("patient_id").count()
    assert largest_partition_share(visits.join(counts_df, "patient_id")) > 1 / 3
    assert (
        largest_partition_share(splittable_join(visits, counts_df, ["patient_id"]))
        < 0.1
    )


@pytest.mark.parametrize("heavy_id", ["1", "NULL"])
def test_balanced_join_distributes_hot_key_and_preserves_rows(spark, unaided, heavy_id):
    df = spark.range(ROW_COUNT).selectExpr(
        "id", f"if(id % 3 = 0, {heavy_id}, id) AS key"
    )
    lookup_df = spark.range(1, ROW_COUNT, 2).selectExpr(
        "int(id) AS key", "id * 2 AS found"
    )
    joined_df = balanced_join(df, lookup_df, ["key"], "left", spread_by=["id"])
    assert largest_partition_share(joined_df) < 0.1
    assert values(joined_df, "id", "found") == values(
        df.join(lookup_df, "key", "left"), "id", "found"
    )


def test_patient_as_of_join_avoids_partition_skew(spark, visits, unaided):
    history_df = spark.sql("""
        SELECT 1L AS patient_id, 'WA' AS state_code, 1 AS zip_code, * FROM VALUES
            (DATE '2024-01-01', DATE '2024-06-01', 'old'), (DATE '2024-06-01', NULL, 'new')
            AS versions(start_date, end_date, city)""")
    joined_df = join_patient_version_as_of_visit(visits, history_df)
    assert largest_partition_share(joined_df) < 0.1
    hot_key_count = ROW_COUNT // 3 + 1
    assert values(joined_df.groupBy("city").count()) == [
        ("new", hot_key_count),
        (None, ROW_COUNT - hot_key_count),
    ]


@pytest.mark.parametrize("hub", [-1, ROW_COUNT * 2])
def test_connected_components_avoids_join_skew_on_hub_node(
    spark, unaided, monkeypatch, hub
):
    partition_shares = []

    def join_and_record_skew(*args, **kwargs) -> DataFrame:
        joined_df = balanced_join(*args, **kwargs)
        partition_shares.append(largest_partition_share(joined_df))
        return joined_df

    monkeypatch.setattr(graph, "balanced_join", join_and_record_skew)
    edges_df = spark.range(ROW_COUNT).selectExpr(
        "id AS a", f"if(id % 3 = 0, {hub}, id + {ROW_COUNT}) AS b"
    )
    roots_df = graph.connected_components(edges_df)
    assert roots_df.filter(col("root") == min(hub, 0)).count() == ROW_COUNT // 3
    assert max(partition_shares) < 0.1


def test_small_components_result_is_broadcast_after_many_iterations(spark, capsys):
    roots_df = graph.connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    nodes_df = spark.range(10**9).toDF("node")
    assert "BroadcastHashJoin" in get_query_plan(
        nodes_df.join(roots_df, "node", "left"), capsys
    )


def test_dimension_key_lookup_avoids_partition_skew(spark, visits, unaided):
    skewed_df = visits.withColumns(
        {dimension.id: col("patient_id") for dimension in VISITS.dimensions}
    )
    dimension_dfs = {
        dimension: spark.range(ROW_COUNT).selectExpr(
            f"id AS {dimension.id}", f"id AS {dimension.key}"
        )
        for dimension in VISITS.dimensions
    }
    validated_df = validate_visits(skewed_df, dimension_dfs)
    assert values(validated_df.groupBy("reason").count()) == [(None, ROW_COUNT)]
    assert largest_partition_share(validated_df) < 0.1


def test_patient_visits_report_avoids_partition_skew(spark, tmp_path, visits, request):
    skewed_df = visits.withColumns(
        {dimension.id: lit(1).cast("bigint") for dimension in VISITS.dimensions}
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.sync(
        DAY_1, {**make_valid_sources(spark), "visits": skewed_df}, VISITS.steps
    )
    request.getfixturevalue("unaided")
    assert 0 < largest_partition_share(patient_visits(warehouse)) < 0.1


def test_surrogate_key_assignment_shuffles_only_new_rows(spark, capsys):
    df = spark.range(9).selectExpr("id", "nullif(id, 3) AS key")
    assign_surrogate_keys(df, "key", ["id"], 9).explain()
    existing_rows_plan, _, new_rows_plan = capsys.readouterr().out.partition("Window")
    assert "Exchange" not in existing_rows_plan and re.search(
        r"Exchange.*Filter _is_new", new_rows_plan, re.DOTALL
    )


def test_sketch_merge_avoids_single_partition(visits, capsys):
    hot_keys_df = find_hot_keys(visits, ["patient_id", "doctor_id"])
    assert "SinglePartition" not in get_query_plan(hot_keys_df, capsys)
    assert values(hot_keys_df, "column_name", "id_value") == [("patient_id", 1)]


def test_previous_non_null_avoids_partition_skew(visits, as_if_large):
    ordered_df = add_previous_non_null(
        visits, ["patient_id", "visit_id"], col("doctor_id"), "previous"
    )
    assert largest_partition_share(ordered_df) < 0.2


def test_broadcast_if_small_respects_size_threshold(spark, visits, as_if_large, capsys):
    def is_broadcast(row_count: int) -> bool:
        ids_df = broadcast_if_small(
            spark.range(9).toDF("visit_id"), row_count, row_bytes=1
        )
        return "BroadcastHashJoin" in get_query_plan(
            visits.join(ids_df, "visit_id"), capsys
        )

    assert is_broadcast(BROADCAST_BYTES) and not is_broadcast(BROADCAST_BYTES + 1)


def test_extract_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    plan = get_query_plan(patient_cohort_retention(spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: .*EqualTo\(extract_date,", plan)
    assert (
        "ReadSchema: struct<extract_date:date,visit_at:timestamp_ntz,patient_id:bigint>"
        in plan
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 20, Partial" in get_query_plan(
        visit_audit_sample(spark, sample_dir), capsys
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
