"""Derive changes and SCD Type 2 versions from a full series of extracts in one pass.

The input history has one row per id and `extract_date`, with the date of the following extract in
`next_date`. An id has at most one row per extract, which bounds the size of each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, lag, last, lead, struct


def pair_consecutive_extracts(
    history: DataFrame, natural_key: str, columns: Sequence[str]
) -> DataFrame:
    """Pair each extract with the previous one, in the output format of `merge.pair_rows`.

    Return one row per `extract_date` and id present in that extract or the previous one. `old` is
    null for the first extract. A window shuffles each row once; a self-join would do so twice.
    """
    by_date = Window.partitionBy(natural_key).orderBy("extract_date")
    windowed = history.withColumn("row", struct(*columns)).withColumns(
        {
            "was_there": lag("next_date").over(by_date) == col("extract_date"),
            "previous_row": lag("row").over(by_date),
            "stays": lead("extract_date").over(by_date).eqNullSafe(col("next_date")),
        }
    )
    present_expr = (
        "struct(extract_date, if(was_there, previous_row, NULL) AS old, row AS new)"
    )
    deleted_expr = (
        "struct(if(stays, NULL, next_date) AS extract_date, row AS old, NULL AS new)"
    )
    pairs = windowed.selectExpr(
        natural_key, f"inline(array({present_expr}, {deleted_expr}))"
    )
    return pairs.filter("extract_date IS NOT NULL")


def build_scd2_versions(
    history: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions in one shuffle, equivalent to merging the extracts sequentially.

    A version is valid from `start_date` up to but excluding `end_date`, which is null while it is
    current. Rows with `is_complete` false keep their id active but don't start a new version.
    """
    by_date = Window.partitionBy(natural_key).orderBy("extract_date")
    # Gaps and islands: `stay_no` numbers each run of consecutive extracts that contain the id.
    island = Window.partitionBy(natural_key, "stay_no")
    island_by_date = island.orderBy("extract_date")
    is_island_start = ~lag("next_date").over(by_date).eqNullSafe(col("extract_date"))
    full_island = island_by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct(*attributes)
    return (
        history.withColumn("enters", is_island_start)
        .withColumn("stay_no", count_if("enters").over(by_date))
        .withColumn("left_on", last("next_date").over(full_island))
        .filter("is_complete")
        .withColumn(
            "is_repeat",
            tracked_values.eqNullSafe(lag(tracked_values).over(island_by_date)),
        )
        .filter("NOT is_repeat")
        .select(
            natural_key,
            *attributes,
            col("extract_date").alias("start_date"),
            coalesce(lead("extract_date").over(island_by_date), "left_on").alias(
                "end_date"
            ),
        )
    )
