"""A four-week forecast of each clinic's daily visits, for planning the roster."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, try_divide, zeroifnull

from starward.plans.analytics.clinics import compute_daily_volume
from starward.sources.extracts import read_latest_extract

HORIZON_WEEKS = 4

# A clinic's volume drifts within months, while its weekly seasonality is mostly stable.
_LEVEL_HALF_LIFE_WEEKS = 6
_SEASONALITY_HALF_LIFE_WEEKS = 52
# Weight, in visits, of the chain-wide seasonality prior that stabilizes small clinics' estimates.
_SEASONALITY_PRIOR_VISITS = 50


def _decay_weight(half_life: int) -> Column:
    return F.pow(lit(0.5), col("weeks_ago") / half_life)


def backtest_forecast(visits: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast the extract's last `weeks` from earlier data, returning forecasts and actuals.

    A forecast is the clinic's recent daily level times its share for that weekday. Both are
    exponentially weighted means over one row per clinic and day, so all clinics are fitted at once.
    """
    horizon_days = 7 * weeks
    daily_volume = compute_daily_volume(visits).withColumn(
        "age", datediff("extract_date", "visit_date")
    )
    level_weight = _decay_weight(_LEVEL_HALF_LIFE_WEEKS)
    seasonality_weight = _decay_weight(_SEASONALITY_HALF_LIFE_WEEKS)
    weekday_stats = (
        daily_volume.filter(f"age >= {horizon_days}")
        .withColumn("weeks_ago", expr(f"(age - {horizon_days}) DIV 7"))
        .groupBy("clinic_id", "extract_date", expr("age % 7 AS weekday"))
        .agg(
            F.sum(level_weight * col("visit_count")).alias("recent_visits"),
            F.sum(level_weight).alias("recent_days"),
            F.sum(seasonality_weight * col("visit_count")).alias("visits"),
        )
    )
    clinic_stats = weekday_stats.groupBy("clinic_id", "extract_date").agg(
        expr("sum(recent_visits) / sum(recent_days) AS level"),
        expr("sum(visits) AS clinic_visits"),
        expr("map_from_entries(collect_list(struct(weekday, visits))) AS by_weekday"),
    )
    # With one row per clinic and weekday, summing across clinics gives chain-wide seasonality.
    weekday_window = Window.partitionBy("weekday")
    chain_share = try_divide(
        F.sum("visits").over(weekday_window),
        F.sum("clinic_visits").over(weekday_window),
    )
    smoothed_share = (
        col("visits") + _SEASONALITY_PRIOR_VISITS * zeroifnull(chain_share)
    ) / (col("clinic_visits") + _SEASONALITY_PRIOR_VISITS)
    forecast = (
        clinic_stats.withColumn("weekday", expr("explode(sequence(0, 6))"))
        .withColumn("visits", expr("zeroifnull(by_weekday[weekday])"))
        .withColumn("forecast_count", F.round(7 * col("level") * smoothed_share, 4))
        .withColumn("age", expr(f"explode(sequence(weekday, {horizon_days - 1}, 7))"))
        .selectExpr(
            "clinic_id", "date_sub(extract_date, age) AS visit_date", "forecast_count"
        )
    )
    return forecast.join(daily_volume, ["clinic_id", "visit_date"], "left").selectExpr(
        "clinic_id",
        "visit_date",
        "zeroifnull(visit_count) AS actual_count",
        "forecast_count",
    )


def clinic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last four weeks of the latest extract."""
    return backtest_forecast(read_latest_extract(spark, data_dir, "visits"))
