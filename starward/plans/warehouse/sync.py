"""Nightly warehouse load: syncs six dimension tables, then two fact tables."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starward.operators.integrity import RowsInUseError
from starward.operators.merge import MergeCounts
from starward.plans.warehouse.calendar import (
    CALENDAR,
    DIM_DATES,
    Calendar,
    fill_calendar,
)
from starward.plans.warehouse.dimensions import get_current_rows, sync_dimension
from starward.plans.warehouse.facts import sync_fact
from starward.plans.warehouse.log import LOG, StepResult, append_to_log
from starward.plans.warehouse.model import (
    DIMENSIONS,
    FACTS,
    STEPS,
    VISITS,
    Dimension,
    Fact,
)
from starward.plans.warehouse.qualify import validate_shifts, validate_visits
from starward.plans.warehouse.views import refresh_views
from starward.session import run_concurrently
from starward.sources.stored import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncPolicy:
    """Options for handling invalid data and edge cases during a sync.

    Attributes:
        strict: Fail a dimension sync on an incomplete source row instead of quarantining the row.
        protect_used_rows: Fail a dimension sync that would delete a row still referenced by facts,
            like a foreign key constraint; the facts then sync against the unchanged dimension. By
            default the row is deleted and the fact sync removes the facts that reference it.
        overnight_hours: Compute a positive duration for shifts that cross midnight.
        calendar: The minimum date range of the date dimension.
    """

    strict: bool = False
    protect_used_rows: bool = False
    overnight_hours: bool = False
    calendar: Calendar = CALENDAR


class Warehouse:
    """The eight warehouse tables and the audit log under `location`, which hold all state."""

    def __init__(
        self, spark: SparkSession, location: str, policy: SyncPolicy = SyncPolicy()
    ):
        self.spark = spark
        self.location = location
        self.policy = policy
        specs = [DIM_DATES, *(table.spec for table in (*DIMENSIONS, *FACTS)), LOG]
        self.tables = {spec.name: StoredTable(spark, location, spec) for spec in specs}
        # Cached view definitions: view name -> (source table version, DataFrame).
        self.views: dict[str, tuple[str, DataFrame]] = {}

    def read(self, table: str) -> DataFrame:
        """Read the currently published version of a table."""
        return self.tables[table].read()

    def recreate(self) -> None:
        """Reset every table, including the log, to an empty table with its declared schema."""
        for table in reversed(self.tables.values()):
            table.reset()
        refresh_views(self)

    def sync(
        self,
        run_date: date,
        sources: Mapping[str, DataFrame],
        steps: Collection[str] = STEPS,
        stop_requested: Callable[[], bool] = lambda: False,
    ) -> list[StepResult]:
        """Sync the tables named in `steps` from full snapshots of the operational tables.

        Each step publishes its table atomically and is recorded in the log. A failed step blocks
        only the facts that depend on it. `stop_requested` is checked after the dimensions are
        written. The sync is idempotent: rerunning after a stop, crash or success adds no
        duplicates.
        """
        dimension_sync_fns = {DIM_DATES.name: self._fill_dates} | {
            dim.name: partial(self._sync_dimension, dim, sources, run_date)
            for dim in DIMENSIONS
        }
        dimension_jobs = [
            partial(self._attempt, run_date, step, sync_fn)
            for step, sync_fn in dimension_sync_fns.items()
            if step in steps
        ]
        results = run_concurrently(self.spark, *dimension_jobs)

        failed = [
            result.step
            for result in results
            if result.status < 1 and not result.blocked_ids
        ]
        is_stopped = stop_requested()

        def run_fact_step(fact: Fact) -> StepResult:
            if is_stopped:
                return StepResult(
                    run_date, fact.name, "stopped", "a stop was requested"
                )
            if failed_deps := [step for step in failed if step in fact.steps]:
                return StepResult(
                    run_date, fact.name, "skipped", f"needs {', '.join(failed_deps)}"
                )
            sync_fn = partial(self._sync_fact, fact, sources, run_date)
            return self._attempt(run_date, fact.name, sync_fn)

        write_log = partial(append_to_log, self.tables[LOG.name])
        fact_jobs = [
            partial(run_fact_step, fact) for fact in FACTS if fact.name in steps
        ]
        _, *fact_results = run_concurrently(
            self.spark, partial(write_log, results), *fact_jobs
        )
        write_log(fact_results)
        refresh_views(self)
        return results + fact_results

    def _attempt(
        self, run_date: date, step: str, sync_fn: Callable[[], MergeCounts]
    ) -> StepResult:
        last_run = self.tables[step].notes.get("run_date", "")
        if last_run > str(run_date):
            return StepResult(
                run_date, step, "failed", f"it holds the later run of {last_run}"
            )
        try:
            return StepResult(run_date, step, counts=sync_fn())
        except Exception as error:
            logger.error("%s failed in the run of %s: %s", step, run_date, error)
            error_message = f"{type(error).__name__}: {error}"
            blocked_ids = error.count if isinstance(error, RowsInUseError) else 0
            return StepResult(
                run_date, step, "failed", error_message, blocked_ids=blocked_ids
            )

    def _fill_dates(self) -> MergeCounts:
        return MergeCounts(
            fill_calendar(self.tables[DIM_DATES.name], self.policy.calendar)
        )

    def _sync_dimension(
        self, dimension: Dimension, sources: Mapping[str, DataFrame], run_date: date
    ) -> MergeCounts:
        restrict_deletes = self.policy.protect_used_rows and not dimension.keeps_history
        dependents = [
            fact for fact in FACTS if restrict_deletes and dimension in fact.dimensions
        ]
        return sync_dimension(
            self.tables[dimension.name],
            dimension,
            sources[dimension.source],
            run_date,
            strict=self.policy.strict,
            used_by=[self.read(fact.name) for fact in dependents],
        )

    def _sync_fact(
        self, fact: Fact, sources: Mapping[str, DataFrame], run_date: date
    ) -> MergeCounts:
        dim_dfs = {
            dim: get_current_rows(self.tables[dim.name], dim) for dim in fact.dimensions
        }
        calendar = (
            Calendar.stored_in(self.tables[DIM_DATES.name]) or self.policy.calendar
        )
        source_df = sources[fact.source]
        if fact is VISITS:
            validated = validate_visits(source_df, dim_dfs, calendar)
        else:
            overnight = self.policy.overnight_hours
            validated = validate_shifts(
                source_df, dim_dfs, calendar, overnight=overnight
            )
        fk_targets = {dim.key: df for dim, df in dim_dfs.items()}
        fk_targets["date_key"] = self.read(DIM_DATES.name)
        dim_versions = {
            dim.name: self.tables[dim.name].version for dim in fact.dimensions
        }
        table = self.tables[fact.name]
        return sync_fact(
            table, fact, validated, fk_targets, run_date, synced_with=dim_versions
        )
