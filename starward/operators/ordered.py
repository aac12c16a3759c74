"""Row numbers, running totals and lagged values over a global ordering, without a global window.

Rows are range-partitioned into sorted partitions of roughly equal size, no more than the number of
shuffle partitions. Each is processed independently and needs only one carry value from earlier
partitions, accumulated from a summary with one row per partition. The sort columns must uniquely
identify each row; then even a skewed value in the first one is spread across many partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    spark_partition_id,
    zeroifnull,
)

from starward.scratch import checkpoint
from starward.sources.frames import create_small_df

_HELPER_COLUMNS = ("_slice", "_place", "_value", "_carry")
# Spark documents the lower 33 bits of this id as the row's index within its partition.
_PARTITION_ROW_INDEX_SQL = f"monotonically_increasing_id() % {1 << 33}"


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_cols`, starting at `after + 1`."""
    with_carry_df = _with_carry(
        _range_partition(df, order_cols), count("*"), add, after
    )
    return with_carry_df.withColumn(output_col, expr("_carry + _place + 1")).drop(
        *_HELPER_COLUMNS
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows, which is 0 for the first row."""
    partitioned_df = _range_partition(df, order_cols).withColumn(
        "_value", zeroifnull(value)
    )
    with_carry_df = _with_carry(partitioned_df, F.sum("_value"), add, 0)
    local_sum = zeroifnull(F.sum("_value").over(_preceding_rows_window()))
    return with_carry_df.withColumn(output_col, col("_carry") + local_sum).drop(
        *_HELPER_COLUMNS
    )


def add_previous_non_null(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null `value` among the preceding rows."""
    partitioned_df = _range_partition(df, order_cols).withColumn("_value", value)
    last_value = expr("max_by(_value, _place) FILTER (WHERE _value IS NOT NULL)")
    with_carry_df = _with_carry(
        partitioned_df, last_value, lambda acc, x: acc if x is None else x, None
    )
    local_previous = last("_value", ignorenulls=True).over(_preceding_rows_window())
    return with_carry_df.withColumn(
        output_col, coalesce(local_previous, "_carry")
    ).drop(*_HELPER_COLUMNS)


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitions.
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position_exprs = {
        "_slice": spark_partition_id(),
        "_place": expr(_PARTITION_ROW_INDEX_SQL),
    }
    return checkpoint(sorted_df.withColumns(position_exprs))


def _with_carry(
    partitioned_df: DataFrame,
    aggregate: Column,
    combine: Callable[[Any, Any], Any],
    initial: Any,
) -> DataFrame:
    """Add `_carry`: each earlier partition's `aggregate`, combined in order from `initial`."""
    summaries_df = partitioned_df.groupBy("_slice").agg(aggregate.alias("_carry"))
    summaries = summaries_df.toArrow().sort_by("_slice").to_pydict()
    carry_rows = zip(
        summaries["_slice"], accumulate([initial, *summaries["_carry"]], combine)
    )
    carry_df = create_small_df(
        partitioned_df.sparkSession, list(carry_rows), dict(summaries_df.dtypes)
    )
    return partitioned_df.join(broadcast(carry_df), "_slice")


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
