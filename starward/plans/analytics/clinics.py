"""Daily time series per clinic: charge trends and visit volume anomalies.

Visits are pre-aggregated by clinic and day, so window partitions are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    lag,
    lit,
    sort_array,
    transform,
    weekday,
    when,
    year,
    zeroifnull,
)

from starward.functions.money import amount_or_zero, total
from starward.operators.series import fill_missing_days
from starward.plans.analytics.scope import filter_calendar_visits, filter_past_visits
from starward.sources.extracts import read_latest_extract

# Each day is compared with the same weekday in this many preceding weeks.
BASELINE_WEEKS = 7


def compute_daily_trend(visits_df: DataFrame) -> DataFrame:
    """Compute daily charges per clinic, with 7-day and year-to-date totals and a 52-week lag."""
    daily_df = (
        filter_calendar_visits(visits_df, "clinic_id")
        .groupBy("clinic_id", "visit_date")
        .agg(F.count("*").alias("visit_count"), total().alias("charge_total"))
    )
    day_window = Window.partitionBy("clinic_id").orderBy("visit_date")
    ytd_window = Window.partitionBy("clinic_id", year("visit_date")).orderBy(
        "visit_date"
    )
    zero_fill_exprs = {
        "visit_count": zeroifnull("visit_count"),
        "charge_total": amount_or_zero("charge_total"),
    }
    trend_exprs = {
        "charge_7_days": F.sum("charge_total").over(day_window.rowsBetween(-6, 0)),
        "charge_year_to_date": F.sum("charge_total").over(ytd_window),
        "charge_prior_year": lag("charge_total", 52 * 7).over(day_window),
    }
    return (
        fill_missing_days(daily_df, ["clinic_id"], "visit_date")
        .withColumns(zero_fill_exprs)
        .withColumns(trend_exprs)
    )


def clinic_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series for each clinic, from its first visit to its last."""
    return compute_daily_trend(read_latest_extract(spark, data_dir, "visits"))


def compute_daily_volume(visits_df: DataFrame) -> DataFrame:
    """Count each clinic's daily visits from its first visit through `extract_date`, zero-filled."""
    group_cols = ["clinic_id", "extract_date"]
    visits_by_day = filter_past_visits(visits_df, "clinic_id").groupBy(
        *group_cols, "visit_date"
    )
    counts_df = visits_by_day.agg(F.count("*").alias("visit_count"))
    series_df = fill_missing_days(
        counts_df, group_cols, "visit_date", last=col("extract_date")
    )
    return series_df.fillna(0, ["visit_count"])


def _median(counts: Column | str) -> Column:
    return get(sort_array(counts), BASELINE_WEEKS // 2)


def detect_volume_anomalies(visits_df: DataFrame) -> DataFrame:
    """Classify each clinic day as 'high', 'low' or 'normal' against its trailing weekday median.

    The threshold scales with the clinic's baseline volume and median absolute deviation. Medians
    prevent an earlier missing or duplicated load from masking the next one.
    """
    weekday_window = Window.partitionBy(
        "clinic_id", "extract_date", weekday("visit_date")
    )
    baseline_window = weekday_window.orderBy("visit_date").rowsBetween(
        -BASELINE_WEEKS, -1
    )
    baseline = col("usual_count")
    median_abs_deviation = _median(
        transform("earlier", lambda count: F.abs(count - baseline))
    )
    threshold = greatest(lit(5), baseline / 2, median_abs_deviation * 4)
    deviation = col("visit_count") - baseline
    label = (
        when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return (
        compute_daily_volume(visits_df)
        .withColumn("earlier", collect_list("visit_count").over(baseline_window))
        .filter(f"size(earlier) = {BASELINE_WEEKS}")
        .withColumn("usual_count", _median("earlier"))
        .select(
            "clinic_id",
            "visit_date",
            "visit_count",
            "usual_count",
            label.alias("verdict"),
        )
    )


def clinic_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a clinic's file was probably missing or loaded twice."""
    return detect_volume_anomalies(read_latest_extract(spark, data_dir, "visits"))
