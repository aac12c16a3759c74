"""Roster analytics: hours worked, double bookings, staffing and visits outside the roster.

A duty is a distinct (doctor, clinic, date, shift) combination. Duties last less than a day, so
splitting them at midnight turns interval overlap checks into equi-joins on the day. Collected
arrays hold one doctor's shift types or clinics for one day, so they don't grow with the roster.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from starward.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_at_minute,
    hour_start,
    hours_worked,
    month_id,
    second_of_day,
)
from starward.functions.money import safe_divide, total
from starward.operators.joins import splittable_join
from starward.plans.analytics.scope import build_visit_facts
from starward.plans.warehouse.model import DOCTOR_SHIFTS, SHIFTS
from starward.plans.warehouse.qualify import build_dimension_members, validate_shifts
from starward.sources.extracts import Extracts
from starward.sources.frames import union_by_name


def get_valid_duties(roster: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return duties with valid shift times, adding those times and the duration in `seconds`."""
    duration = expr(f"pmod(end_second - start_second, {SECONDS_PER_DAY})")
    shift_times = (
        SHIFTS.members(shifts).drop(SHIFTS.key).withColumn("seconds", duration)
    )
    duties = roster.select("doctor_id", "clinic_id", "shift_date", "shift_id").dropna()
    return splittable_join(duties.distinct(), shift_times, ["shift_id"])


def _get_latest_duties(extracts: Extracts) -> DataFrame:
    return get_valid_duties(extracts.latest("doctor_shifts"), extracts.latest("shifts"))


def _split_at_midnight(duties: DataFrame) -> DataFrame:
    """Return one row for the `day` each duty starts, and a second if it runs past midnight.

    `span` is the duty's interval [`since`, `until`) in seconds from the start of that day.
    """
    end_second = "start_second + seconds"
    first_span = f"struct(start_second AS since, least({end_second}, {SECONDS_PER_DAY}) AS until)"
    second_span = f"struct(0 AS since, {end_second} - {SECONDS_PER_DAY} AS until)"
    daily_spans = (
        f"array(struct(shift_date AS day, {first_span} AS span),"
        f" struct(date_add(shift_date, 1) AS day, {second_span} AS span))"
    )
    return duties.selectExpr("*", f"inline({daily_spans})").filter(
        "day = shift_date OR span.until > 0"
    )


def compute_monthly_hours(duties: DataFrame) -> DataFrame:
    """Compute warehouse hours, overnight-corrected hours and elapsed time per doctor and month."""
    shift_times = col("start_second"), col("end_second")
    return duties.groupBy("doctor_id", month_id("shift_date").alias("month_id")).agg(
        count("*").alias("duty_count"),
        expr("count_if(end_second < start_second) AS overnight_count"),
        F.sum(hours_worked(*shift_times)).alias("hours_worked"),
        F.sum(hours_worked(*shift_times, overnight=True)).alias("hours_corrected"),
        F.sum("seconds").alias("clock_seconds"),
    )


def doctor_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse's monthly hours for each doctor with their actual time on duty."""
    return compute_monthly_hours(
        _get_latest_duties(Extracts.open(spark, data_dir, "doctor_shifts", "shifts"))
    )


def compute_productivity(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate shift and visit facts per doctor and month, using a union to avoid join fan-out."""
    month = month_id("day").alias("month_id")
    members = build_dimension_members(DOCTOR_SHIFTS, sources)
    shifts = (
        validate_shifts(sources["doctor_shifts"], members, overnight=True)
        .filter("reason IS NULL")
        .select("doctor_id", month, "hours_worked")
    )
    patient_totals = (
        build_visit_facts(sources)
        .groupBy("doctor_id", month, "patient_id")
        .agg(count("*").alias("visits"), F.sum("charge").alias("charge"))
    )
    return (
        union_by_name([shifts, patient_totals])
        .groupBy("doctor_id", "month_id")
        .agg(
            count("hours_worked").alias("shift_count"),
            zeroifnull(F.sum("hours_worked")).alias("hours_corrected"),
            zeroifnull(F.sum("visits")).alias("visit_count"),
            count("patient_id").alias("patient_count"),
            total().alias("charge_total"),
        )
        .withColumn(
            "charge_per_hour", safe_divide(col("charge_total"), col("hours_corrected"))
        )
    )


def doctor_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each doctor's monthly charges with their rostered hours."""
    return compute_productivity(Extracts.open(spark, data_dir).snapshot())


def find_visits_outside_roster(visits: DataFrame, duties: DataFrame) -> DataFrame:
    """Find visits whose doctor was not on duty at that clinic, with the most likely reason.

    'other_clinic': the doctor was on duty elsewhere. 'off_hours': the doctor had a duty starting
    that day, but was off duty at the visit time. 'not_rostered': neither applies.
    """
    daily_spans = _split_at_midnight(duties)
    clinic_spans = daily_spans.groupBy("doctor_id", "day", "clinic_id").agg(
        collect_set("span").alias("spans_here")
    )
    doctor_spans = daily_spans.groupBy("doctor_id", "day").agg(
        collect_set("span").alias("spans"),
        expr("bool_or(day = shift_date) AS starts_today"),
    )

    def is_within_spans(spans_column: str) -> Column:
        visit_second = col("second")
        is_covered = exists(
            spans_column,
            lambda span: (span.since <= visit_second) & (visit_second < span.until),
        )
        return is_covered.eqNullSafe(True)

    reason = when(is_within_spans("spans"), "other_clinic").when(
        col("starts_today"), "off_hours"
    )
    valid_visits = visits.select(
        "visit_id", "doctor_id", "clinic_id", "visit_at"
    ).dropna()
    visit_times = valid_visits.withColumns(
        {"day": to_date("visit_at"), "second": second_of_day("visit_at")}
    )
    with_clinic_spans = splittable_join(
        visit_times, clinic_spans, ["doctor_id", "day", "clinic_id"], "left"
    )
    unmatched_visits = with_clinic_spans.filter(~is_within_spans("spans_here")).drop(
        "spans_here"
    )
    with_doctor_spans = splittable_join(
        unmatched_visits, doctor_spans, ["doctor_id", "day"], "left"
    )
    return with_doctor_spans.select(
        *valid_visits.columns, reason.otherwise("not_rostered").alias("reason")
    )


def visits_outside_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits billed under a doctor who was not rostered at that clinic and time."""
    extracts = Extracts.open(spark, data_dir, "visits", "doctor_shifts", "shifts")
    return find_visits_outside_roster(
        extracts.latest("visits"), _get_latest_duties(extracts)
    )


def find_double_bookings(duties: DataFrame) -> DataFrame:
    """Find all pairs of overlapping duties for each doctor, with the overlap duration.

    The self-join compares only shift types on the same or adjacent days. Clinics are exploded after
    filtering for overlaps, so the remaining work is proportional to the output size.
    """
    doctor_shifts = (
        duties.filter("seconds > 0")
        .groupBy("doctor_id", "shift_date", "shift_id", "start_second", "seconds")
        .agg(collect_list("clinic_id").alias("clinics"))
    )
    shifts_a = _split_at_midnight(doctor_shifts).alias("a")
    shifts_b = doctor_shifts.withColumn("day", col("shift_date")).alias("b")
    start_b = (
        f"datediff(b.shift_date, a.shift_date) * {SECONDS_PER_DAY} + b.start_second"
    )
    overlap = (
        f"least(a.start_second + a.seconds, {start_b} + b.seconds)"
        f" - greatest(a.start_second, {start_b})"
    )
    duty_keys_a, duty_keys_b = (
        [f"{name}_{side}" for name in ("shift_date", "shift_id", "clinic_id")]
        for side in "ab"
    )
    return (
        shifts_a.join(shifts_b, ["doctor_id", "day"])
        .selectExpr(
            "doctor_id",
            *(
                f"{side}.{name} AS {name}_{side}"
                for side in "ab"
                for name in ("shift_date", "shift_id", "clinics")
            ),
            f"CAST({overlap} AS bigint) AS overlap_seconds",
        )
        .filter("overlap_seconds > 0")
        .withColumn("clinic_id_a", explode("clinics_a"))
        .withColumn("clinic_id_b", explode("clinics_b"))
        .filter(struct(*duty_keys_a) < struct(*duty_keys_b))
        .select("doctor_id", *duty_keys_a, *duty_keys_b, "overlap_seconds")
    )


def doctor_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's overlapping duties in the latest roster."""
    extracts = Extracts.open(spark, data_dir, "doctor_shifts", "shifts")
    return find_double_bookings(_get_latest_duties(extracts))


def compute_hourly_staffing(visits: DataFrame, duties: DataFrame) -> DataFrame:
    """Count doctors, duty seconds and visits per clinic and hour, omitting hours with none.

    Most doctors at a clinic on a given day share a few shift patterns, so duties are pre-aggregated
    by pattern before being exploded into 24 hours.
    """
    shift_patterns = (
        _split_at_midnight(duties)
        .groupBy("clinic_id", "day", "doctor_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
        .groupBy("clinic_id", "day", "spans")
        .agg(count("*").alias("doctors"))
    )
    hour_start_second = col("hour") * SECONDS_PER_HOUR

    def add_overlap(acc: Column, span: Column) -> Column:
        overlap = least(span.until, hour_start_second + SECONDS_PER_HOUR) - greatest(
            span.since, hour_start_second
        )
        return acc + greatest(overlap, lit(0))

    hourly_staffing = (
        shift_patterns.withColumn("hour", expr("explode(sequence(0, 23))"))
        .select(
            "clinic_id",
            timestamp_at_minute("day", col("hour") * 60).alias("hour_start"),
            "doctors",
            (col("doctors") * aggregate("spans", lit(0), add_overlap)).alias("seconds"),
        )
        .filter("seconds > 0")
    )
    visit_hours = visits.select(
        "clinic_id", hour_start("visit_at").alias("hour_start"), "visit_id"
    )
    return (
        union_by_name([hourly_staffing, visit_hours.dropna()])
        .groupBy("clinic_id", "hour_start")
        .agg(
            zeroifnull(F.sum("doctors")).alias("doctor_count"),
            zeroifnull(F.sum("seconds")).alias("duty_seconds"),
            count("visit_id").alias("visit_count"),
        )
    )


def clinic_hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly staffing and visit counts per clinic, to identify idle and unstaffed hours."""
    extracts = Extracts.open(spark, data_dir, "visits", "doctor_shifts", "shifts")
    return compute_hourly_staffing(
        extracts.latest("visits"), _get_latest_duties(extracts)
    )
