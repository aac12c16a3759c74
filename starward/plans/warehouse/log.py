"""The outcome of each warehouse step, and the audit log that records it."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, rlike

from starward.operators.merge import MergeCounts
from starward.plans.warehouse.calendar import DIM_DATES
from starward.plans.warehouse.model import STEPS
from starward.sources.frames import create_small_df
from starward.sources.schemas import ETL_LOG_COLUMNS
from starward.sources.stored import StoredTable, TableSpec

LOG = TableSpec("etl_log", ETL_LOG_COLUMNS)
MESSAGE_WIDTH = 2000
FIRST_ACTION = f"fill_{DIM_DATES.name}"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class StepResult:
    """The result of one step in a run: 'synced', 'failed', 'skipped' or 'stopped'."""

    run_date: date
    step: str
    outcome: str = "synced"
    problem: str = ""
    counts: MergeCounts = MergeCounts()
    blocked_ids: int = 0
    ended_at: datetime = field(default_factory=_utc_now)

    @property
    def step_no(self) -> int:
        """The step's 1-based position in `STEPS`."""
        return STEPS.index(self.step) + 1

    @property
    def status(self) -> int:
        """1 if the step's table is up to date, else -1."""
        return 1 if self.outcome == "synced" else -1

    @property
    def action(self) -> str:
        """The step's name in the log."""
        return FIRST_ACTION if self.step == DIM_DATES.name else f"sync_{self.step}"

    @property
    def message(self) -> str:
        """The log message. Failures end in ')' so that error text can never match `is_success`."""
        if self.status == 1:
            return (
                f"{self.step} {'filled' if self.step == DIM_DATES.name else 'synced'}"
            )
        return f"{self.step} {self.outcome} ({self.problem}"[: MESSAGE_WIDTH - 1] + ")"


def step_results_to_df(spark: SparkSession, results: Sequence[StepResult]) -> DataFrame:
    """Convert step results to a DataFrame with each step's status, message and merge counts."""
    schema = {
        "run_date": "date",
        "step": "string",
        "step_no": "int",
        "outcome": "string",
        "status": "int",
        "message": "string",
        "blocked_ids": "bigint",
    }
    rows = [
        (*(getattr(result, name) for name in schema), *result.counts)
        for result in results
    ]
    return create_small_df(
        spark, rows, schema | dict.fromkeys(MergeCounts._fields, "bigint")
    )


def is_success(message_column: str = "log_message") -> Column:
    """Return whether a log entry reports success; false if its message is null."""
    return coalesce(rlike(message_column, lit(r"(?i) (synced|filled)\z")), lit(False))


def append_to_log(log: StoredTable, results: Sequence[StepResult]) -> None:
    """Append one log entry per result, with sequential ids continuing from the last entry."""
    if not results:
        return
    last_id = log.notes.get("last_id", 0)
    entries = [
        (log_id, result.ended_at, result.action, result.message)
        for log_id, result in enumerate(results, last_id + 1)
    ]
    staged = log.stage(create_small_df(log.spark, entries, ETL_LOG_COLUMNS).coalesce(1))
    log.append(staged, last_id=last_id + len(entries))


def require_success(results: Sequence[StepResult]) -> None:
    """Raise if any step did not succeed, for callers that must not continue with a stale table."""
    errors = [result.message for result in results if result.status != 1]
    if errors:
        raise RuntimeError("; ".join(errors))
