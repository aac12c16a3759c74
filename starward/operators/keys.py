"""Surrogate key generation for rows inserted by a merge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

_BUCKETS_PER_PARTITION = 4


def assign_surrogate_keys(
    df: DataFrame, key_col: str, unique_cols: Sequence[str], last_key: int
) -> DataFrame:
    """Assign a new key above `last_key` wherever `key_col` is null, preserving existing keys.

    Only the new rows are shuffled. They are hashed into n buckets by `unique_cols`, and each bucket
    assigns every n-th number, so keys are deterministic across task retries. Like an identity
    column this may leave gaps; `ordered.add_row_numbers` leaves none, at the cost of a sort.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    bucket = pmod(xxhash64(*unique_cols), lit(num_buckets))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_cols))
        .cast("bigint")
        - 1
    )
    new_key = last_key + row_index * num_buckets + bucket + 1
    # The generator blocks predicate pushdown, so both branches reuse the shuffles upstream of `df`.
    flagged_df = df.withColumn("_is_new", explode(array(isnull(key_col))))
    new_rows_df = flagged_df.filter("_is_new").withColumn(
        key_col, coalesce(key_col, new_key)
    )
    return flagged_df.filter("NOT _is_new").unionByName(new_rows_df).drop("_is_new")
