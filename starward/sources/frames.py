"""Helpers for creating empty or small DataFrames and for unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starward.sources.schemas import Columns, to_ddl


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few control rows, such as run dates or statuses.

    Uses Arrow to avoid starting Python workers.
    """
    if not rows:
        return create_empty_df(spark, columns)
    arrow_table = pa.table(dict(zip(columns, map(list, zip(*rows)), strict=True)))
    return spark.createDataFrame(arrow_table, to_ddl(columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
