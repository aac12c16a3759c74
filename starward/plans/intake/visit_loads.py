"""Load visit files by appending new visits, replacing resent days, or rejecting invalid days."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, isnull, to_date

from starward.functions.dates import file_date, month_id
from starward.functions.money import total
from starward.operators.joins import balanced_join
from starward.operators.ordered import add_row_numbers
from starward.plans.intake.tables import (
    VISITS_TABLE,
    adopt,
    get_visits_on_matching_days,
    with_month,
)
from starward.scratch import checkpoint_and_measure, new_scratch_path
from starward.sources.extracts import read_latest_extract, read_table
from starward.sources.frames import union_by_name
from starward.sources.schemas import DELIVERY_COLUMNS, VISIT_VALUE_COLUMNS
from starward.sources.stored import StagedWrite, StoredTable, as_rejects
from starward.sources.visit_lines import (
    VISIT_LAYOUTS,
    Layouts,
    parse_visit_lines,
    parse_valid_visits,
)

logger = logging.getLogger(__name__)


def parse_distinct_visits(
    lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS
) -> DataFrame:
    """Parse valid visits and deduplicate them across lines and files."""
    return parse_valid_visits(lines, layouts).select(*VISIT_VALUE_COLUMNS).distinct()


class ParsedVisits(NamedTuple):
    """Checkpointed output of `parse_visit_lines` and the distinct months of its file dates."""

    rows: DataFrame
    months: list[int]

    @classmethod
    def of(cls, lines: DataFrame, layouts: Layouts) -> "ParsedVisits":
        """Parse and checkpoint the lines, collecting the months of their file dates."""
        months = collect_set(month_id("file_date"))
        rows, metrics = checkpoint_and_measure(
            parse_visit_lines(lines, layouts), months=months
        )
        return cls(rows, metrics["months"])

    @property
    def visits(self) -> DataFrame:
        """The six value columns of each well-formed line, including duplicates."""
        return self.rows.filter("reason IS NULL").select(*VISIT_VALUE_COLUMNS)

    @property
    def malformed(self) -> DataFrame:
        """The lines that have a rejection reason."""
        return self.rows.filter("reason IS NOT NULL")


def _stage_visits(
    table: StoredTable,
    new_visits: DataFrame,
    malformed: DataFrame,
    *retained_dfs: DataFrame,
) -> tuple[StagedWrite, int]:
    """Stage new visits with sequential ids, retained rows and rejects; also return the max id."""
    last_id = table.notes.get("last_id", 0)
    numbered = with_month(
        add_row_numbers(
            new_visits, list(VISIT_VALUE_COLUMNS), "visit_id", after=last_id
        )
    )
    new_rejects = malformed.join(
        table.quarantine(), [*DELIVERY_COLUMNS, "line_no"], "left_anti"
    )
    staged = table.stage(
        union_by_name([numbered, *retained_dfs, as_rejects(new_rejects, table.spec)]),
        last_id=expr(f"greatest(max(visit_id), {last_id})"),
    )
    return staged, staged.metrics["last_id"]


def append_visits(table: StoredTable, parsed: ParsedVisits) -> DataFrame:
    """Append and return new visits from already parsed lines. See `load_visits`."""
    existing = get_visits_on_matching_days(parsed.visits, table.read(parsed.months))
    new_visits = parsed.visits.distinct().join(
        existing, list(VISIT_VALUE_COLUMNS), "left_anti"
    )
    staged, last_id = _stage_visits(table, new_visits, parsed.malformed)
    table.append(staged, last_id=last_id)
    return table.read_draft(staged).drop("month_id")


def load_visits(
    table: StoredTable, lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS
) -> DataFrame:
    """Atomically append the visits that are not yet in the table, and return them.

    Ids continue without gaps, ordered by time and clinic. Malformed lines are quarantined. Only
    the month partitions matching the file dates are read, and the load is idempotent.
    """
    return append_visits(table, ParsedVisits.of(lines, layouts))


def load_whole_days(
    table: StoredTable, lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS
) -> DataFrame:
    """Load each file date atomically, rejecting the whole day if any line is malformed.

    Days are validated independently but written in one pass. Returns each date's status (1 loaded,
    -1 failed), line counts, and stored visit count and charge total. Undated files are ignored.
    """
    headers = lines.filter("line_no <= 1").select(file_date().alias("file_date"))
    parsed = ParsedVisits.of(lines, layouts)
    line_validity = parsed.rows.selectExpr(
        "file_date", "reason IS NULL AS is_well_formed"
    )
    daily_counts, metrics = checkpoint_and_measure(
        union_by_name([headers, line_validity])
        .filter("file_date IS NOT NULL")
        .groupBy("file_date")
        .agg(
            expr("count(is_well_formed) AS data_lines"),
            expr("count_if(NOT is_well_formed) AS bad_lines"),
        ),
        months=collect_set(month_id("file_date")),
        failed=expr(
            "collect_list(if(bad_lines > 0, struct(file_date, bad_lines), NULL))"
        ),
    )
    for day, bad_lines in sorted(metrics["failed"]):
        logger.error(
            "the visits of %s were not loaded: %d malformed lines", day, bad_lines
        )

    is_excluded = isnull("reason") & col("file_date").isin(
        [day for day, _ in metrics["failed"]]
    )
    append_visits(table, parsed._replace(rows=parsed.rows.filter(~is_excluded)))

    stored = table.read(metrics["months"]).withColumn("file_date", to_date("visit_at"))
    return (
        union_by_name([daily_counts, stored])
        .groupBy("file_date")
        .agg(
            expr("if(sum(bad_lines) = 0, 1, -1) AS status"),
            F.sum("data_lines").alias("data_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            count("visit_id").alias("visit_count"),
            total().alias("charge_total"),
        )
        .filter("data_lines IS NOT NULL")
    )


def visits_strict_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed visit lines into an empty table, rejecting days with malformed lines."""
    table = StoredTable(spark, new_scratch_path(spark, "operational"), VISITS_TABLE)
    return load_whole_days(table, read_table(spark, data_dir, "visit_lines"))


def reload_visits(
    table: StoredTable, lines: DataFrame, layouts: Layouts = VISIT_LAYOUTS
) -> DataFrame:
    """Replace stored visits for the days and clinics in each file's latest delivery.

    Visits omitted from a corrected file are therefore deleted. Only the month partitions matching
    the file dates are rewritten. Returns a before-and-after summary per day and clinic.
    """
    latest_deliveries = lines.groupBy("folder", "file_name").agg(
        F.max("received_at").alias("received_at")
    )
    lines = balanced_join(
        lines,
        latest_deliveries,
        list(DELIVERY_COLUMNS),
        "left_semi",
        spread_by=["line_no"],
    )
    parsed = ParsedVisits.of(lines, layouts)
    incoming = parsed.visits.distinct()
    group_keys = ["visit_date", "clinic_id"]

    def with_visit_date(visits: DataFrame) -> DataFrame:
        return visits.withColumn("visit_date", to_date("visit_at"))

    replaced_groups = with_visit_date(incoming).select(*group_keys).distinct()
    previous_snapshot = table.read()
    existing = table.read(parsed.months)
    unaffected = with_visit_date(existing).join(
        replaced_groups, group_keys, "left_anti"
    )
    # Unchanged visits keep their ids, so the warehouse sees only real changes.
    existing_ids = existing.groupBy(*VISIT_VALUE_COLUMNS).agg(
        F.min("visit_id").alias("visit_id")
    )
    joined = incoming.join(existing_ids, list(VISIT_VALUE_COLUMNS), "left")
    unchanged = with_month(joined.filter("visit_id IS NOT NULL"))
    new_visits = joined.filter("visit_id IS NULL")
    staged, last_id = _stage_visits(
        table, new_visits, parsed.malformed, unaffected, unchanged
    )
    table.replace(staged, partitions=parsed.months, last_id=last_id)

    summary_inputs = [
        with_visit_date(previous_snapshot).selectExpr(*group_keys, "1 AS was_stored"),
        with_visit_date(table.read()).selectExpr(
            *group_keys, "1 AS is_stored", "charge"
        ),
        replaced_groups.selectExpr(*group_keys, "1 AS is_replaced"),
    ]
    return (
        union_by_name(summary_inputs)
        .groupBy(*group_keys)
        .agg(
            expr("count(is_replaced) > 0 AS replaced"),
            count("was_stored").alias("previous_count"),
            count("is_stored").alias("visit_count"),
            total().alias("charge_total"),
        )
    )


def visits_resent_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all landed visit files over the latest extract of the visits table."""
    table = StoredTable(spark, new_scratch_path(spark, "operational"), VISITS_TABLE)
    adopt(table, read_latest_extract(spark, data_dir, "visits"))
    return reload_visits(table, read_table(spark, data_dir, "visit_lines"))
