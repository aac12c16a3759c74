"""The audit log's dashboard view, and summaries by day, by load and by error."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    to_date,
    when,
)

from starward.operators.ordered import add_previous_non_null
from starward.operators.series import fill_missing_days
from starward.plans.warehouse.log import FIRST_ACTION, is_success
from starward.plans.warehouse.model import STEPS
from starward.plans.warehouse.views import LOG_VIEW, format_log_entries
from starward.scratch import checkpoint_and_measure
from starward.sources.extracts import read_table


def etl_log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the full log, with formatted dates and times, as the dashboard's temp view."""
    formatted_log = format_log_entries(read_table(spark, data_dir, "etl_log"))
    formatted_log.createOrReplaceTempView(LOG_VIEW)
    return formatted_log


def get_daily_status(log: DataFrame) -> DataFrame:
    """Return each step's status for every day of the log: 1 succeeded, -1 failed, 0 not run.

    A day's last entry is determined by `log_id`, since the timestamps are unreliable.
    """
    daily_status, date_range = checkpoint_and_measure(
        log.dropna(subset=["logged_at", "etl_action"])
        .withColumn("is_success", is_success())
        .groupBy("etl_action", to_date("logged_at").alias("log_date"))
        .agg(
            count("*").alias("attempts"),
            expr("count_if(NOT is_success) AS failures"),
            expr("max_by(if(is_success, 1, -1), log_id) AS status"),
            expr("max_by(log_message, log_id) AS last_message"),
        ),
        first=F.min("log_date"),
        last=F.max("log_date"),
    )
    date_bounds = {bound: lit(day).cast("date") for bound, day in date_range.items()}
    running_window = Window.partitionBy("etl_action").orderBy("log_date")
    last_success = F.max(expr("if(attempts > failures, log_date, NULL)")).over(
        running_window
    )
    return (
        fill_missing_days(daily_status, ["etl_action"], "log_date", **date_bounds)
        .select(
            "log_date", "etl_action", "attempts", "failures", "status", "last_message"
        )
        .fillna(0, ["attempts", "failures", "status"])
        .withColumn("days_since_success", datediff("log_date", last_success))
    )


def etl_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily status of each warehouse step and the staleness of its table."""
    return get_daily_status(read_table(spark, data_dir, "etl_log"))


def build_run_history(log: DataFrame) -> DataFrame:
    """Return one row per load with its start and end times, step counts and outcome.

    The log has no load id, so a load spans the entries from one calendar step up to the next.
    A step's status comes from its last entry in the load, so a successful retry clears a failure.
    """
    entries = log.select(
        "log_id", "logged_at", "etl_action", is_success().alias("is_success")
    )
    start_log_id = when(col("etl_action") == FIRST_ACTION, col("log_id"))
    outcome = (
        when(col("failed_steps") > 0, "failed")
        .when(col("step_count") < len(STEPS), "incomplete")
        .otherwise("ok")
    )
    return (
        add_previous_non_null(entries, ["log_id"], start_log_id, "earlier_start")
        .groupBy(coalesce(start_log_id, "earlier_start").alias("load"), "etl_action")
        .agg(
            F.min("log_id").alias("first_log_id"),
            count("*").alias("entry_count"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            max_by("is_success", "log_id").alias("ended_well"),
        )
        .groupBy("load")
        .agg(
            F.min("first_log_id").alias("first_log_id"),
            F.sum("entry_count").alias("entry_count"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            count("etl_action").alias("step_count"),
            expr("count_if(etl_action IS NOT NULL AND NOT ended_well) AS failed_steps"),
        )
        .withColumn("outcome", outcome)
        .drop("load")
    )


def etl_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the history of warehouse loads from the audit log."""
    return build_run_history(read_table(spark, data_dir, "etl_log"))


def group_errors(log: DataFrame) -> DataFrame:
    """Group failures by step and message template, masking quoted values as ? and numbers as #."""
    template = regexp_replace(
        regexp_replace("log_message", "'[^']*'", "?"), "[0-9]+", "#"
    )
    return (
        log.filter(isnotnull("log_message") & ~is_success())
        .groupBy("etl_action", template.alias("error_template"))
        .agg(
            count("*").alias("error_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            count_distinct(to_date("logged_at")).alias("day_count"),
            F.min("log_id").alias("example_log_id"),
        )
    )


def etl_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit log's failures to identify recurring errors."""
    return group_errors(read_table(spark, data_dir, "etl_log"))
