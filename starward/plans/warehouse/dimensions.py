"""Sync a dimension table with an extract of its source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starward.operators.integrity import (
    IntegrityError,
    RowsInUseError,
    find_orphaned_ids,
)
from starward.operators.keys import assign_surrogate_keys
from starward.operators.merge import MergeCounts, merge_scd1, merge_scd2
from starward.plans.warehouse.model import Dimension, quarantine_entry, source_record
from starward.sources.frames import union_by_name
from starward.sources.stored import StoredTable


def get_current_rows(table: StoredTable, dimension: Dimension) -> DataFrame:
    """Return the current row for each dimension member, excluding expired versions."""
    return table.read(_current_partition(dimension))


def _current_partition(dimension: Dimension) -> list[int] | None:
    return [1] if dimension.keeps_history else None


def sync_dimension(
    table: StoredTable,
    dimension: Dimension,
    source_df: DataFrame,
    run_date: date,
    *,
    strict: bool = False,
    used_by: Sequence[DataFrame] = (),
) -> MergeCounts:
    """Merge a full extract into the dimension, validate the result, and commit it.

    An incomplete source row is quarantined and its target row is left unchanged; with `strict` it
    fails the sync. Deleting a row referenced by a fact table in `used_by` also fails the sync.
    Surrogate keys are never reused, because their high-water mark is committed with the rows.
    """
    metadata = {"last_key": 0, "member_count": 0, **table.notes}
    conformed_df = dimension.conform(
        source_df.withColumn("record", source_record(dimension.source))
    )
    merged_df = _merge(
        dimension, get_current_rows(table, dimension), conformed_df, run_date
    )
    keyed_df = assign_surrogate_keys(
        merged_df, dimension.key, [dimension.id], metadata["last_key"]
    )
    staged = table.stage(
        union_by_name(
            [keyed_df, _build_incomplete_rejects(dimension, conformed_df, run_date)]
        ),
        inserted=expr("count_if(action = 'insert')"),
        updated=expr("count_if(action = 'update')"),
        last_key=expr(f"greatest(max({dimension.key}), {metadata['last_key']})"),
    )
    metrics = staged.metrics
    staged_df = table.read_draft(staged)

    if strict and metrics["reject_count"]:
        raise IntegrityError(
            f"there are {metrics['reject_count']} incomplete source rows"
        )
    dimension.constraints.enforce(staged_df)
    if used_by:
        foreign_keys_df = union_by_name(
            fact_df.select(dimension.key) for fact_df in used_by
        )
        if orphan_count := find_orphaned_ids(
            foreign_keys_df, {dimension.key: staged_df}
        ).count():
            raise RowsInUseError(orphan_count)

    expired_count = metrics["updated"] if dimension.keeps_history else 0
    table.replace(
        staged,
        partitions=_current_partition(dimension),
        load_name=str(run_date),
        run_date=str(run_date),
        last_key=metrics["last_key"],
        member_count=metrics["row_count"] - expired_count,
    )
    deleted_count = (
        metadata["member_count"] + metrics["inserted"] - metrics["row_count"]
    )
    return MergeCounts(
        metrics["inserted"], metrics["updated"], deleted_count, metrics["reject_count"]
    )


def _merge(
    dimension: Dimension, target_df: DataFrame, conformed_df: DataFrame, run_date: date
) -> DataFrame:
    attributes = dimension.attribute_names
    control_columns = [
        name
        for name in ("is_complete", "reassigned_on")
        if name in conformed_df.columns
    ]
    source_df = conformed_df.selectExpr(dimension.id, *attributes, *control_columns)
    merge_args = (dimension.id, dimension.key, attributes)
    if dimension.keeps_history:
        return merge_scd2(target_df, source_df, *merge_args, run_date)
    return merge_scd1(target_df, source_df, *merge_args)


def _build_incomplete_rejects(
    dimension: Dimension, conformed_df: DataFrame, run_date: date
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN 'no_{name}'" for name in dimension.attribute_names
    )
    return (
        conformed_df.filter("NOT is_complete")
        .selectExpr(dimension.id, "record", f"CASE {when_clauses} END AS reason")
        .select(quarantine_entry(dimension.source, run_date).alias("reject"))
    )
