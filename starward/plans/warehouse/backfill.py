"""Jobs that backfill a warehouse by syncing each historical extract in date order."""

from collections.abc import Collection, Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from starward.functions.money import MONEY_TYPE, amount_or_zero, total
from starward.operators.merge import MergeCounts, differs, merge_action, pair_rows
from starward.plans.warehouse.dimensions import get_current_rows
from starward.plans.warehouse.log import StepResult, require_success, step_results_to_df
from starward.plans.warehouse.model import (
    CLINICS,
    DOCTOR_SHIFTS,
    DOCTORS,
    PATIENTS,
    PROCEDURES,
    SHIFTS,
    STEPS,
    VISITS,
    Dimension,
    Fact,
)
from starward.plans.warehouse.sync import SyncPolicy, Warehouse
from starward.plans.warehouse.views import join_dimensions
from starward.scratch import new_scratch_path
from starward.sources.extracts import Extracts
from starward.sources.frames import create_empty_df, union_by_name


def backfill(
    warehouse: Warehouse, extracts: Extracts, steps: Collection[str] = STEPS
) -> Iterator[list[StepResult]]:
    """Sync at each extract date, oldest first, yielding a run's results before the next starts."""
    for run_date in extracts.runs:
        yield warehouse.sync(run_date, extracts.snapshot(run_date), steps)


def _create_scratch_warehouse(
    spark: SparkSession, policy: SyncPolicy = SyncPolicy()
) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), policy)


def _build_backfilled_warehouse(
    spark: SparkSession, extracts: Extracts, steps: Collection[str]
) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    for results in backfill(warehouse, extracts, steps):
        require_success(results)
    return warehouse


def dim_patients_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the SCD Type 2 patient dimension, with one row per patient version."""
    extracts = Extracts.open(spark, data_dir, PATIENTS.source)
    return _build_backfilled_warehouse(spark, extracts, [PATIENTS.name]).read(
        PATIENTS.name
    )


def _get_dimension_changes(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Diff consecutive snapshots of an SCD Type 1 dimension to get each row's action per run."""
    warehouse = _create_scratch_warehouse(spark)
    extracts = Extracts.open(spark, data_dir, dimension.source)
    empty_df = create_empty_df(spark, {**dimension.spec.columns, "run_date": "date"})
    old_dfs, new_dfs = [empty_df], [empty_df]
    for results in backfill(warehouse, extracts, [dimension.name]):
        require_success(results)
        run_date = lit(results[0].run_date)
        old_dfs.append(new_dfs[-1].withColumn("run_date", run_date))
        new_dfs.append(warehouse.read(dimension.name).withColumn("run_date", run_date))
    output_columns = [dimension.key, *dimension.attribute_names]
    return pair_rows(
        union_by_name(old_dfs), union_by_name(new_dfs), ["run_date", dimension.id]
    ).select(
        "run_date",
        dimension.id,
        merge_action(differs(dimension.attribute_names)).alias("sync_action"),
        *(
            expr(f"coalesce(new.{name}, old.{name}) AS {name}")
            for name in output_columns
        ),
    )


def dim_procedures_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's inserted, updated, deleted and unchanged procedure dimension rows."""
    return _get_dimension_changes(spark, data_dir, PROCEDURES)


def dim_clinics_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's inserted, updated, deleted and unchanged clinic dimension rows."""
    return _get_dimension_changes(spark, data_dir, CLINICS)


def dim_shifts_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's inserted, updated, deleted and unchanged shift dimension rows."""
    return _get_dimension_changes(spark, data_dir, SHIFTS)


def dim_doctors_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's inserted, updated, deleted and unchanged doctor dimension rows."""
    return _get_dimension_changes(spark, data_dir, DOCTORS)


def _get_backfilled_facts(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    warehouse = _build_backfilled_warehouse(
        spark, Extracts.open(spark, data_dir, *fact.sources), fact.steps
    )
    id_columns = [dimension.id for dimension in fact.dimensions]
    return join_dimensions(warehouse, fact).select(
        fact.id,
        "date_key",
        *fact.keys,
        *id_columns,
        f"fact.{fact.measure}",
        "inserted_on",
    )


def fact_doctor_shifts_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the shift facts, with natural keys and each row's last insert date."""
    return _get_backfilled_facts(spark, data_dir, DOCTOR_SHIFTS)


def fact_visits_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the visit facts, with natural keys and each row's last insert date."""
    return _get_backfilled_facts(spark, data_dir, VISITS)


def _build_step_report(
    warehouse: Warehouse, extracts: Extracts, *, all_versions: bool
) -> DataFrame:
    """Backfill all eight tables and return each step's result with its post-run control totals."""
    spark = warehouse.spark
    results = []
    snapshots = [create_empty_df(spark, {"attempt": "string", "charge": MONEY_TYPE})]
    for result in chain.from_iterable(backfill(warehouse, extracts)):
        table = warehouse.tables[result.step]
        read_all_rows = all_versions or result.step != PATIENTS.name
        table_df = table.read() if read_all_rows else get_current_rows(table, PATIENTS)
        attempt_sql = f"'{result.run_date} {result.step}' AS attempt"
        charge_sql = (
            "charge"
            if result.step == VISITS.name
            else f"CAST(NULL AS {MONEY_TYPE}) AS charge"
        )
        results.append(result)
        snapshots.append(table_df.selectExpr(attempt_sql, charge_sql))
    totals_df = (
        union_by_name(snapshots)
        .groupBy("attempt")
        .agg(count("*").alias("rows"), total().alias("sum"))
    )
    metrics = {
        "row_count": zeroifnull("rows"),
        "charge_total": when(col("step") == VISITS.name, amount_or_zero("sum")),
    }
    join_condition = expr("attempt = concat(run_date, ' ', step)")
    return (
        step_results_to_df(spark, results)
        .join(totals_df, join_condition, "left")
        .withColumns(metrics)
    )


def warehouse_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load at every extract date; report each step's status and control totals."""
    report_df = _build_step_report(
        _create_scratch_warehouse(spark),
        Extracts.open(spark, data_dir),
        all_versions=True,
    )
    return report_df.select(
        "run_date", "step", "step_no", "status", "row_count", "charge_total"
    )


def warehouse_strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly loads in strict mode and report each step's outcome.

    An incomplete source row fails its dimension's sync, and dependent fact tables are skipped.
    Patient row counts include only current versions.
    """
    warehouse = _create_scratch_warehouse(spark, SyncPolicy(strict=True))
    report_df = _build_step_report(
        warehouse, Extracts.open(spark, data_dir), all_versions=False
    )
    return report_df.select("run_date", "step", "outcome", "status", "row_count")


def warehouse_guarded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly loads, failing any dimension sync that would delete rows referenced by facts.

    `blocked_ids` counts those rows for each step. Patient row counts include only current versions.
    """
    warehouse = _create_scratch_warehouse(spark, SyncPolicy(protect_used_rows=True))
    report_df = _build_step_report(
        warehouse, Extracts.open(spark, data_dir), all_versions=False
    )
    return report_df.select(
        "run_date", "step", "status", "blocked_ids", "row_count", "charge_total"
    )


def warehouse_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, updated, deleted and rejected row counts per nightly load and step."""
    runs = backfill(_create_scratch_warehouse(spark), Extracts.open(spark, data_dir))
    results_df = step_results_to_df(spark, list(chain.from_iterable(runs)))
    return results_df.select(
        "run_date", "step", "status", "message", *MergeCounts._fields
    )


def warehouse_sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop the last run before its fact steps, restart it, then rerun it.

    Each attempt reopens the warehouse, so it relies only on persisted state. Returns each patient
    version with its fact count and charge total, which must match those of uninterrupted runs.
    """
    warehouse_path = new_scratch_path(spark, "warehouse")
    extracts = Extracts.open(spark, data_dir, *VISITS.sources)
    for run_date in extracts.runs:
        sync_args = (run_date, extracts.snapshot(run_date), VISITS.steps)
        if run_date == extracts.runs[-1]:
            Warehouse(spark, warehouse_path).sync(
                *sync_args, stop_requested=lambda: True
            )
            require_success(Warehouse(spark, warehouse_path).sync(*sync_args))
        require_success(Warehouse(spark, warehouse_path).sync(*sync_args))

    warehouse = Warehouse(spark, warehouse_path)
    grouped_visits = warehouse.read(VISITS.name).groupBy(PATIENTS.key)
    totals_df = grouped_visits.agg(count("*").alias("facts"), total().alias("charges"))
    return (
        warehouse.read(PATIENTS.name)
        .join(totals_df, PATIENTS.key, "left")
        .select(
            "patient_id",
            "start_date",
            "is_current",
            zeroifnull("facts").alias("fact_count"),
            amount_or_zero("charges").alias("charge_total"),
        )
    )
