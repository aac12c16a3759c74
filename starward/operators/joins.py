"""Skew-resistant joins and size-checked broadcast hints."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starward.sources.frames import create_small_df

BROADCAST_BYTES = 64 << 20
# Target size of each split of a skewed key, as a fraction of an average shuffle partition.
_SKEW_SPLIT_FRACTION = 0.25
# Lower bound on the target split size.
_MIN_ROWS_PER_SPLIT = 50


def fits_broadcast_limit(row_count: int, *, row_bytes: int) -> bool:
    """Return whether the estimated size of `row_count` rows is within the broadcast limit."""
    return row_count * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, row_count: int, *, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if `rows` fits the broadcast limit; otherwise return it unchanged."""
    return (
        broadcast(rows)
        if fits_broadcast_limit(row_count, row_bytes=row_bytes)
        else rows
    )


def balanced_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    counted: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup_df` with few rows per key, salting the skewed keys of `rows`.

    Salting is skipped if Spark estimates that the lookup is small enough to broadcast. Otherwise
    the keys are counted first; pass `counted` to count them in a cheaper DataFrame with the same
    keys as `rows`. The rows of a skewed key, including null, are salted by the hash of `spread_by`,
    and its lookup rows are replicated once per salt value. Unlike AQE skew handling, this measures
    skew in rows rather than compressed bytes. `how` may be any join type that doesn't keep
    unmatched lookup rows. `condition` is an additional join predicate on top of key equality.
    """
    key_splits = (
        []
        if _is_broadcastable(lookup_df)
        else _find_skewed_keys(counted or rows, join_keys)
    )
    if not key_splits:
        return _join(rows, lookup_df, join_keys, how, condition)
    skewed_keys_df = create_small_df(
        rows.sparkSession, key_splits, {"_heavy_key": "bigint", "_parts": "bigint"}
    )
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in join_keys)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.join(
            broadcast(skewed_keys_df), key_hash == col("_heavy_key"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_heavy_key", "_parts")

    num_splits = expr("coalesce(_parts, 1L)")
    salted_df = add_salt(rows, pmod(xxhash64(*spread_by), num_splits))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_splits - 1)))
    return _join(salted_df, replicated_df, [*join_keys, "_salt"], how, condition).drop(
        "_salt"
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left_df.join(right_df, list(join_keys), how)
    aliases = _join_key_aliases(join_keys)
    join_condition = reduce(
        and_, [*(col(name) == col(alias) for name, alias in aliases.items()), condition]
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _join_key_aliases(join_keys: Sequence[str]) -> dict[str, str]:
    return {name: f"_joined_{name}" for name in join_keys}


def _is_broadcastable(rows: DataFrame) -> bool:
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _find_skewed_keys(
    rows: DataFrame, join_keys: Sequence[str]
) -> list[tuple[int, int]]:
    """Return each skewed key's hash and split count, for up to four keys per shuffle partition."""
    max_keys = int(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / _SKEW_SPLIT_FRACTION
    )
    observation = Observation()
    counts_df = (
        rows.groupBy(xxhash64(*join_keys).alias("key"))
        .count()
        .observe(observation, F.sum("count"))
    )
    top_keys = counts_df.orderBy(desc("count")).limit(max_keys).collect()
    if not top_keys:
        return []
    rows_per_split = max(observation.get["sum(count)"] / max_keys, _MIN_ROWS_PER_SPLIT)
    return [
        (key, math.ceil(count / rows_per_split))
        for key, count in top_keys
        if count > rows_per_split
    ]


def splittable_join(
    rows: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a per-key `summary_df` so that AQE can split a skewed key across tasks.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream reuses the join's partitioning. A summary that was just grouped by the join key
    violates the first condition, and grouping by the key afterwards violates the second. Also
    joining on the key's hash gives the join its own partitioning, which satisfies both.
    A summary that turns out to be small is still broadcast.
    """
    return _join(
        rows,
        summary_df,
        join_keys,
        how,
        F.hash(*join_keys) == F.hash(*_join_key_aliases(join_keys).values()),
    )
