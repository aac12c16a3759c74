"""Track the live status of each warehouse step from the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, zeroifnull

from starward.operators.joins import broadcast_if_small
from starward.plans.warehouse.log import is_success
from starward.scratch import checkpoint_and_measure
from starward.sources.frames import union_by_name
from starward.sources.stored import StoredTable, TableSpec
from starward.streaming.job import StreamJob, is_batch_committed

# Number of failures since a step's last success that triggers an alert.
ALERT_FAILURE_THRESHOLD = 3

STEP_STATUS = TableSpec(
    "step_board",
    {
        "etl_action": "string",
        "attempts": "bigint",
        "failures": "bigint",
        "last_log_id": "bigint",
        "last_logged_at": "timestamp_ntz",
        "status": "int",
        "last_success_id": "bigint",
        "open_failures": "bigint",
        "is_alert": "boolean",
    },
)
OPEN_FAILURES = TableSpec("open_failures", {"etl_action": "string", "log_id": "bigint"})


class StepStatusTracker(StreamJob):
    """Tracks each step's attempts, latest status and consecutive failures, in any arrival order.

    A late-arriving success may resolve only some of the failures, so open failures are stored
    individually in a second table. A resolved failure never reopens.
    """

    source = "etl_log"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.board = StoredTable(spark, location, STEP_STATUS)
        self.open_failures = StoredTable(spark, location, OPEN_FAILURES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.board, batch_id):
            return
        entries = batch_df.dropna(subset=["etl_action"]).withColumn(
            "is_success", is_success()
        )
        step_stats, metrics = checkpoint_and_measure(
            _merge_step_stats(self.board.read(), entries), size=count("*")
        )

        if not is_batch_committed(self.open_failures, batch_id):
            open_failures = (
                union_by_name(
                    [self.open_failures.read(), entries.filter("NOT is_success")]
                )
                .join(
                    broadcast_if_small(step_stats, metrics["size"], row_bytes=256),
                    "etl_action",
                )
                .filter("last_success_id IS NULL OR log_id > last_success_id")
            )
            self.open_failures.replace(
                self.open_failures.stage(open_failures), batch_id=batch_id
            )

        failure_counts = self.open_failures.read().groupBy("etl_action").count()
        step_status = (
            step_stats.join(failure_counts, "etl_action", "left")
            .withColumn("open_failures", zeroifnull("count"))
            .withColumn("is_alert", col("open_failures") >= ALERT_FAILURE_THRESHOLD)
        )
        self.board.replace(self.board.stage(step_status), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.board.read()


def _merge_step_stats(stored_stats: DataFrame, entries: DataFrame) -> DataFrame:
    incoming_stats = entries.selectExpr(
        "etl_action",
        "1L AS attempts",
        "if(is_success, 0L, 1L) AS failures",
        "log_id AS last_log_id",
        "logged_at AS last_logged_at",
        "if(is_success, 1, -1) AS status",
        "if(is_success, log_id, NULL) AS last_success_id",
    )
    return (
        union_by_name([stored_stats, incoming_stats])
        .groupBy("etl_action")
        .agg(
            *(F.sum(name).alias(name) for name in ("attempts", "failures")),
            *(F.max(name).alias(name) for name in ("last_log_id", "last_success_id")),
            *(
                max_by(name, "last_log_id").alias(name)
                for name in ("last_logged_at", "status")
            ),
        )
    )
