"""Incremental visit loading with history: visits omitted from a corrected file are soft-deleted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from starward.operators.joins import broadcast_if_small
from starward.operators.keys import assign_surrogate_keys
from starward.scratch import checkpoint_and_measure, new_scratch_path
from starward.sources.extracts import read_table
from starward.sources.frames import union_by_name
from starward.sources.schemas import DELIVERY_COLUMNS, LINE_COLUMNS, VISIT_VALUE_COLUMNS
from starward.sources.stored import StoredTable, TableSpec, as_rejects
from starward.sources.visit_lines import VISIT_LAYOUTS, Layouts, parse_visit_lines

# One row per continuous validity period of a visit. `files` holds the files that currently list
# the visit, all dated on the visit date; it is empty for a withdrawn visit.
VISIT_LOAD_HISTORY = TableSpec(
    "visit_stays",
    {
        "visit_id": "bigint",
        **VISIT_VALUE_COLUMNS,
        "loaded_on": "date",
        "withdrawn_on": "date",
        "files": "array<struct<folder: string, file_name: string>>",
        "file_date": "date",
    },
    partition_by="file_date",
    # A nightly batch spans few dates, so repartitioning by date would leave one or two write tasks.
    gather=False,
    reject_columns={**LINE_COLUMNS, "reason": "string", "bad_value": "string"},
)
# Partitioned by arrival date so that each nightly run scans only its own lines.
_RECEIVED_LINES = TableSpec(
    "visit_lines", {**LINE_COLUMNS, "received_on": "date"}, partition_by="received_on"
)


class VisitRegister:
    """Active and withdrawn visits under `location`, according to each file's latest delivery."""

    def __init__(
        self, spark: SparkSession, location: str, layouts: Layouts = VISIT_LAYOUTS
    ):
        self.layouts = layouts
        self.table = StoredTable(spark, location, VISIT_LOAD_HISTORY)

    def run(self, run_date: date, lines: DataFrame) -> None:
        """Process deliveries received after the high-water mark, up to and including `run_date`.

        Only the affected file date partitions are read and rewritten. Inserts, withdrawals and
        malformed lines are committed together, and a visit that remains active keeps its id.
        """
        state = {"last_id": 0, "taken_until": "0001-01-01", **self.table.notes}
        new_lines = lines.filter(
            f"received_at > TIMESTAMP_NTZ '{state['taken_until']}'"
            f" AND received_at < TIMESTAMP_NTZ '{run_date}' + INTERVAL 1 DAY"
        )
        # Repartition for parallelism: a batch is only one or two files, and parsing dominates the cost.
        repartitioned = new_lines.repartition(*DELIVERY_COLUMNS, "line_no")
        parsed, metrics = checkpoint_and_measure(
            parse_visit_lines(
                repartitioned, self.layouts, with_headers=True
            ).withColumn("file", struct("folder", "file_name")),
            days=collect_set("file_date"),
            line_count=count("*"),
            file_count=approx_count_distinct(xxhash64("file")),
            newest=F.max("received_at").cast("string"),
        )
        if not metrics["line_count"]:
            return
        latest_deliveries = parsed.groupBy("file").agg(
            F.max("received_at").alias("received_at")
        )
        latest_deliveries = broadcast_if_small(
            latest_deliveries, metrics["file_count"], row_bytes=512
        )
        stored = self.table.read(metrics["days"])
        corrected = _apply_corrections(
            stored.filter("withdrawn_on IS NULL"), parsed, latest_deliveries, run_date
        )
        keyed = assign_surrogate_keys(
            corrected, "visit_id", list(VISIT_VALUE_COLUMNS), state["last_id"]
        )
        malformed = as_rejects(parsed.filter("reason IS NOT NULL"), VISIT_LOAD_HISTORY)
        staged = self.table.stage(
            union_by_name(
                [keyed, stored.filter("withdrawn_on IS NOT NULL"), malformed]
            ),
            last_id=expr(f"greatest(max(visit_id), {state['last_id']})"),
        )
        new_state = {
            "last_id": staged.metrics["last_id"],
            "taken_until": metrics["newest"],
        }
        self.table.replace(staged, partitions=metrics["days"], **new_state)

    def stays(self) -> DataFrame:
        """Return visits with their load and withdrawal dates; a reinstated visit has multiple rows."""
        return self.table.read().drop("files", "file_date")


def _apply_corrections(
    active: DataFrame, parsed: DataFrame, latest_deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Merge each file's latest delivery into the `active` visits, withdrawing those no file lists."""
    existing = (
        active.withColumn("file", explode("files"))
        .join(latest_deliveries, "file", "left")
        .withColumn("file", expr("if(received_at IS NULL, file, NULL)"))
    )
    incoming = parsed.filter("visit_at IS NOT NULL").join(
        latest_deliveries, ["file", "received_at"], "semi"
    )
    return (
        union_by_name([existing, incoming])
        .groupBy(*VISIT_VALUE_COLUMNS, "file_date")
        .agg(
            F.max("visit_id").alias("visit_id"),
            coalesce(F.max("loaded_on"), lit(run_date)).alias("loaded_on"),
            when(count("file") == 0, run_date).alias("withdrawn_on"),
            collect_set("file").alias("files"),
        )
    )


def visit_corrections_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the visit files in nightly batches and return each visit's load and withdrawal dates."""
    lines = read_table(spark, data_dir, "visit_lines")
    lines_table = StoredTable(
        spark, new_scratch_path(spark, "arrivals"), _RECEIVED_LINES
    )
    dated_lines = lines.withColumn("received_on", to_date("received_at"))
    staged = lines_table.stage(dated_lines, nights=collect_set("received_on"))
    lines_table.replace(staged)
    register = VisitRegister(spark, new_scratch_path(spark, "operational"))
    for run_date in sorted(staged.metrics["nights"]):
        register.run(run_date, lines_table.read([run_date]))
    return register.stays()
