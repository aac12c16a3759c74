"""Per-group medians computed without sorting or collecting a whole group.

Values are first counted in log-scale histogram bands, each under one percent wide. The full range
of monetary values spans fewer than ten thousand bands, which bounds each group's histogram size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, signum

from starward.operators.joins import splittable_join

_BANDS_PER_LOG_UNIT = 128


def assign_band(value_col: str) -> Column:
    """Map a value to its histogram band. The mapping is monotonically non-decreasing."""
    value = col(value_col).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)


def _select_at_rank(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str, rank: Column
) -> DataFrame:
    """Select the row that covers `rank` in each group, adding the relative `rank` within it."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - col("count")
    return counts_df.withColumn("rank", rank - preceding_count).filter(
        "rank BETWEEN 1 AND count"
    )


def find_median_band(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row of each group's histogram (`band`, `count`) that contains its lower median.

    Adds `group_size` and the median's `rank` within the band.
    """
    with_size_df = histogram_df.withColumn(
        "group_size", F.sum("count").over(Window.partitionBy(*group_cols))
    )
    return _select_at_rank(
        with_size_df, group_cols, "band", expr("(group_size + 1) DIV 2")
    )


def lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median, ignoring nulls and taking the lower of two middle values.

    The histogram locates the median's band, so only that band's distinct values are ranked.
    """
    band_keys = [*group_cols, "band"]
    counts_df = (
        df.dropna(subset=[*group_cols, value_col])
        .groupBy(*group_cols, value_col)
        .count()
    )
    counts_df = counts_df.withColumn("band", assign_band(value_col))
    median_bands_df = find_median_band(
        counts_df.groupBy(*band_keys).agg(F.sum("count").alias("count")), group_cols
    )
    candidates_df = splittable_join(
        counts_df, median_bands_df.select(*band_keys, "rank"), band_keys
    )
    medians_df = _select_at_rank(candidates_df, group_cols, value_col, col("rank"))
    return medians_df.select(*group_cols, col(value_col).alias(output_col))
