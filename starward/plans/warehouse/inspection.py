"""Warehouse diagnostics: table inventory, quarantined rows and integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starward.operators.integrity import Constraints
from starward.plans.warehouse.calendar import DIM_DATES
from starward.plans.warehouse.model import DIMENSIONS, FACTS, STEPS
from starward.plans.warehouse.sync import Warehouse
from starward.sources.frames import create_small_df, union_by_name


def get_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return every quarantined source row with its table name, reject reason and values."""
    return union_by_name(
        table.quarantine().selectExpr(f"'{name}' AS table_name", "*")
        for name, table in warehouse.tables.items()
        if table.spec.reject_columns
    )


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, number of distinct quarantined source ids and date range."""
    names_df = create_small_df(
        warehouse.spark, [(name,) for name in STEPS], {"table_name": "string"}
    )
    dfs = [names_df, get_quarantined_rows(warehouse).select("table_name", "source_id")]
    for name in STEPS:
        date_columns = (
            ["date_key"] if "date_key" in warehouse.tables[name].spec.columns else []
        )
        dfs.append(
            warehouse.read(name).selectExpr(
                f"'{name}' AS table_name", "1 AS row", *date_columns
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("table_name")
        .agg(
            count("row").alias("row_count"),
            count_distinct("source_id").alias("rejected_ids"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
        )
    )


def build_integrity_report(warehouse: Warehouse) -> DataFrame:
    """Return each table's violated constraints with row counts; empty if there are none.

    A sync validates only what it writes, whereas this validates all rows. Use it, for example,
    after a run that committed its dimensions but not its facts, which may leave orphaned foreign
    keys until the next run.
    """
    table_constraints = {DIM_DATES.name: Constraints(unique={"date_key": "date_key"})}
    table_constraints |= {
        dimension.name: dimension.constraints for dimension in DIMENSIONS
    }
    for fact in FACTS:
        dimensions = {dim.key: warehouse.read(dim.name) for dim in fact.dimensions}
        table_constraints[fact.name] = fact.constraints(
            {**dimensions, "date_key": warehouse.read(DIM_DATES.name)}
        )
    return union_by_name(
        constraints.violations(warehouse.read(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, constraints in table_constraints.items()
    )
