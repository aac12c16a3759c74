"""Merge a full source snapshot into a target table.

Every function requires ids that are unique on both sides, so none of these joins can be skewed.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from starward.functions.ids import bitmap_word_index
from starward.operators.joins import fits_broadcast_limit
from starward.scratch import checkpoint_and_measure
from starward.sources.frames import union_by_name


class MergeCounts(NamedTuple):
    """Row counts for a merge. Closing an SCD Type 2 version counts as an update."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    rejected: int = 0


def pair_rows(
    old_df: DataFrame, new_df: DataFrame, join_keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join into one row per key, with each side as an `old` or `new` struct (null if absent)."""

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        non_key_exprs = (
            f"`{name}` AS `_{side}_{name}`"
            for name in df.columns
            if name not in join_keys
        )
        return df.selectExpr(f"true AS _{side}", *join_keys, *non_key_exprs)

    def build_struct_sql(df: DataFrame, side: str) -> str:
        fields = (
            name if name in join_keys else f"`_{side}_{name}` AS `{name}`"
            for name in df.columns
        )
        return f"if(_{side}, struct({', '.join(fields)}), NULL) AS {side}"

    # Build the structs after the join to avoid shuffling a second copy of the join keys.
    joined_df = prefix_columns(old_df, "old").join(
        prefix_columns(new_df, "new"), list(join_keys), how
    )
    return joined_df.selectExpr(
        *join_keys, build_struct_sql(old_df, "old"), build_struct_sql(new_df, "new")
    )


def drop_unchanged_id_ranges(
    old_df: DataFrame, new_df: DataFrame, id_col: str, columns: Sequence[str]
) -> list[DataFrame]:
    """Drop from both tables the ranges of 64 ids whose 64-bit checksums over `columns` match.

    Tasks shuffle a checksum per range instead of its rows. If the changed ranges are too many to
    broadcast, filtering would cost as much as joining all rows, so both are returned unfiltered.
    """
    range_id = zeroifnull(bitmap_word_index(id_col))
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    signed_hashes_df = union_by_name(
        df.select(
            range_id.alias("_run"), row_hash.alias("digest"), lit(sign).alias("sign")
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    # Sum the high and low 32 bits separately to avoid overflow.
    is_changed = "sum(sign * shiftright(digest, 32)) <> 0 OR sum(sign * (digest & 4294967295)) <> 0"
    ranges_df = (
        signed_hashes_df.groupBy("_run")
        .agg(expr(is_changed).alias("is_changed"))
        .filter("is_changed")
    )
    changed_df, metrics = checkpoint_and_measure(
        ranges_df.select("_run"), size=count("*")
    )
    if not fits_broadcast_limit(metrics["size"], row_bytes=32):
        return [old_df, new_df]
    return [
        df.join(broadcast(changed_df), range_id == col("_run"), "semi")
        for df in (old_df, new_df)
    ]


def differs(columns: Sequence[str], *, null_is_value: bool = True) -> Column:
    """Return whether any of the columns changed between `old` and `new`. Never evaluates to null.

    If `null_is_value` is false, a null on either side hides the change, as with SQL's `<>`.
    """
    operator = "IS DISTINCT FROM" if null_is_value else "<>"
    predicate = " OR ".join(f"old.{name} {operator} new.{name}" for name in columns)
    return expr(f"coalesce({predicate}, false)")


def merge_action(is_changed: Column) -> Column:
    """Classify paired rows as 'insert', 'delete', 'update' or 'keep'."""
    return (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(is_changed, "update")
        .otherwise("keep")
    )


def merge_scd1(
    target_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Apply an SCD Type 1 merge and return the resulting dimension rows, each with its `action`.

    New rows get a null surrogate key, changed rows keep theirs, and rows missing from the source
    are dropped. A source row whose `is_complete` is false prevents deletion but changes nothing.
    """
    pairs_df = pair_rows(target_df, source_df, [natural_key], "right")
    action = merge_action(expr("new.is_complete") & differs(attributes))
    attribute_exprs = [
        f"if(new.is_complete, new.{name}, old.{name}) AS {name}" for name in attributes
    ]
    return (
        pairs_df.filter("new.is_complete OR old IS NOT NULL")
        .withColumn("action", action)
        .selectExpr(f"old.{surrogate_key}", natural_key, *attribute_exprs, "action")
    )


def merge_scd2(
    current_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    attributes: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Apply an SCD Type 2 merge and return the kept, closed and new versions with their `action`.

    A version that is superseded or missing from the source is closed on `run_date` ('update'), and
    new versions get a null surrogate key ('insert'). Historical versions are not considered, so a
    member that reverts to earlier values gets a third version. An incomplete source row changes
    nothing, as in `merge_scd1`.

    An optional `reassigned_on` source column gives the date the natural key was reassigned to a
    different entity. A version that started before then is closed regardless of the new values.
    """
    run_date_sql = f"DATE '{run_date}'"
    reassigned_on = (
        "new.reassigned_on" if "reassigned_on" in source_df.columns else "NULL"
    )
    is_reassigned = expr(f"(old.start_date < {reassigned_on}) IS TRUE")
    opens_version = expr("new.is_complete IS TRUE") & (
        differs(attributes) | is_reassigned
    )
    old_values, new_values = (
        ", ".join(f"{side}.{name}" for name in attributes) for side in ("old", "new")
    )
    existing_version_sql = f"""struct(
        old.{surrogate_key}, {old_values}, old.start_date,
        if(closes, {run_date_sql}, NULL) AS end_date, if(closes, 0, 1) AS is_current,
        CASE WHEN old IS NULL THEN NULL WHEN closes THEN 'update' ELSE 'keep' END AS action)"""
    new_version_sql = f"""struct(
        CAST(NULL AS bigint) AS {surrogate_key}, {new_values}, {run_date_sql} AS start_date,
        CAST(NULL AS date) AS end_date, 1 AS is_current, if(opens, 'insert', NULL) AS action)"""
    return (
        pair_rows(current_df, source_df, [natural_key])
        .withColumns(
            {
                "opens": opens_version,
                "closes": opens_version | is_reassigned | isnull("new"),
            }
        )
        .selectExpr(
            natural_key, f"inline(array({existing_version_sql}, {new_version_sql}))"
        )
        .filter("action IS NOT NULL")
    )


def detect_fact_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    id_col: str,
    dimension_keys: Sequence[str],
    value_cols: Sequence[str],
    max_target_id: int | None,
) -> DataFrame:
    """Return the paired rows a fact merge must process, flagged `deletes`, `inserts` and `updates`.

    A fact is matched on its id and all dimension keys, so one whose key changed is deleted and
    reinserted, while changes to `value_cols` are updated in place. A source row whose `reject` is
    set never matches; it is returned so that it can be quarantined. So is every source row with a
    duplicate id, changed or not; counting duplicates reuses the join's shuffle and sort.

    Source rows with an id above `max_target_id`, or all of them if it is None, can't match a target
    row. They bypass the join and are all returned without a shuffle.
    """
    is_valid_source = expr("new IS NOT NULL AND new.reject IS NULL")
    is_in_target = isnotnull("old")
    is_matched = is_valid_source & is_in_target & ~differs(dimension_keys)
    flags = {
        "deletes": is_in_target & ~is_matched,
        "inserts": is_valid_source & ~is_matched,
        "updates": is_matched & differs(value_cols),
    }
    is_above_max_id = expr(
        "true"
        if max_target_id is None
        else f"{id_col} IS NOT NULL AND {id_col} > {max_target_id}L"
    )
    new_facts_df = source_df.filter(is_above_max_id).selectExpr(
        id_col, "struct(*) AS new"
    )
    rows_per_id = count("*").over(Window.partitionBy(id_col))
    candidates_df = source_df.filter(~is_above_max_id).withColumn("copies", rows_per_id)
    pairs_df = union_by_name(
        [pair_rows(target_df, candidates_df, [id_col]), new_facts_df]
    ).withColumns(flags)
    return pairs_df.filter(
        "deletes OR inserts OR updates OR new.copies > 1 OR new.reject IS NOT NULL"
    )
