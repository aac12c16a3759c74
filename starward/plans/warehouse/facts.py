"""Sync a fact table with its validated source rows."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_if, expr, isnotnull, when

from starward.functions.dates import date_key
from starward.operators.integrity import IntegrityError
from starward.operators.merge import MergeCounts, detect_fact_changes
from starward.plans.warehouse.model import Fact, quarantine_entry, source_record
from starward.scratch import checkpoint_and_measure
from starward.session import run_concurrently
from starward.sources.stored import StoredTable

# Skip the shuffle before writing if output files would average at least this many rows.
_MIN_ROWS_PER_FILE = 2_000


def sync_fact(
    table: StoredTable,
    fact: Fact,
    validated_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    run_date: date,
    **metadata: Any,
) -> MergeCounts:
    """Sync the fact table to the `validated_df` rows with no reject reason; quarantine the rest.

    Source and target are compared once. Only changed rows and the ids of replaced or deleted rows
    are written. `dimensions` maps each foreign key column to the rows it must reference.
    Referential integrity is checked before the changes are committed together with `metadata`.
    A duplicate source id fails the sync.
    """
    target_df = table.read().drop("month_id")
    source_df = _build_fact_rows(fact, validated_df, run_date)
    compare_columns = ["date_key", fact.measure]
    max_id = target_df.agg(F.max(fact.id)).first()[0]
    diff_df = detect_fact_changes(
        target_df, source_df, fact.id, fact.keys, compare_columns, max_id
    )
    new_month = expr("if(inserts OR updates, new.date_key DIV 100, NULL)")
    changes_df, metrics = checkpoint_and_measure(
        diff_df.withColumn("month_id", new_month),
        inserted=count_if("inserts"),
        updated=count_if("updates"),
        deleted=count_if("deletes"),
        months=collect_set("month_id"),
    )
    has_removals = metrics["updated"] + metrics["deleted"] > 0
    removals_df = changes_df.filter("old IS NOT NULL") if has_removals else None
    incoming_df = changes_df.filter("new IS NOT NULL").selectExpr(
        "new.*",
        f"if(inserts, DATE '{run_date}', old.inserted_on) AS inserted_on",
        "month_id",
    )

    max_files = changes_df.rdd.getNumPartitions() * max(len(metrics["months"]), 1)
    skip_shuffle = (
        metrics["inserted"] + metrics["updated"] >= max_files * _MIN_ROWS_PER_FILE
    )
    other_constraints = replace(fact.constraints(dimensions), unique={})
    _, staged, _ = run_concurrently(
        table.spark,
        lambda: _require_unique(incoming_df, fact.id),
        lambda: table.stage(
            incoming_df, removing=removals_df, is_gathered=skip_shuffle
        ),
        lambda: other_constraints.enforce(incoming_df.filter("reject IS NULL")),
    )
    table.replace(
        staged,
        partitions=(),
        load_name=str(run_date),
        run_date=str(run_date),
        **metadata,
    )
    reject_count = staged.metrics["reject_count"]
    return MergeCounts(
        metrics["inserted"], metrics["updated"], metrics["deleted"], reject_count
    )


def _require_unique(incoming_df: DataFrame, id_column: str) -> None:
    """Raise on duplicate ids. Unlike the other constraints, this also applies to rejected rows."""
    duplicates_df = incoming_df.groupBy(id_column).count().filter("count > 1")
    if duplicate_count := duplicates_df.agg(F.sum("count")).first()[0]:
        raise IntegrityError(f"{duplicate_count} rows have a repeated {id_column}")


def _build_fact_rows(fact: Fact, validated_df: DataFrame, run_date: date) -> DataFrame:
    reject = when(isnotnull("reason"), quarantine_entry(fact.source, run_date))
    return (
        validated_df.withColumns(
            {"date_key": date_key("day"), "record": source_record(fact.source)}
        )
        .withColumn("reject", reject)
        .select(fact.id, "date_key", *fact.keys, fact.measure, "reject")
    )
