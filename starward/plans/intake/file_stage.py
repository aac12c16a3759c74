"""File stage of the daily pipeline: load visit and patient files into their operational tables."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date

from starward.functions.dates import file_date
from starward.operators.integrity import count_rows_by_id, unknown_ids
from starward.operators.joins import balanced_join
from starward.plans.intake.inbox import NewFiles
from starward.plans.intake.patient_files import load_patients
from starward.plans.intake.tables import PATIENTS_TABLE, VISITS_TABLE, adopt
from starward.plans.intake.visit_loads import ParsedVisits, append_visits
from starward.session import run_concurrently
from starward.sources.drops import DropFolder
from starward.sources.frames import create_empty_df, union_by_name
from starward.sources.patient_lines import load_fault, parse_patient_lines
from starward.sources.schemas import REFERENCES, id_column
from starward.sources.stored import StoredTable, TableSpec

logger = logging.getLogger(__name__)

UNKNOWN_IDS = TableSpec(
    "unknown_ids", {"column_name": "string", "id": "bigint", "row_count": "bigint"}
)


@dataclass(frozen=True)
class LoadResult:
    """The data lines that a load read, with `file_date` and `reason`, and the rows it appended."""

    lines: DataFrame
    appended: DataFrame


def _prepare_load(
    drops: DropFolder, location: str, spec: TableSpec, sources: Mapping[str, DataFrame]
) -> tuple[StoredTable, NewFiles]:
    """Sync the target table with its extract and return it along with its unprocessed files."""
    table, new_files = run_concurrently(
        drops.spark,
        partial(adopt, StoredTable(drops.spark, location, spec), sources[spec.name]),
        partial(NewFiles, drops, spec.name, location),
    )
    return table, new_files


def load_visit_files(
    drops: DropFolder, location: str, sources: Mapping[str, DataFrame]
) -> LoadResult:
    """Load the new visit files and report their unmatched foreign keys.

    Orphan visits are still loaded, since a patient is often registered after their first visit.
    Unmatched ids are listed in the `unknown_ids` table at `location` and removed once they resolve.
    """
    spark = drops.spark
    reference_tables = {id_column(name): sources[name] for name in REFERENCES["visits"]}
    file_patients = (
        StoredTable(spark, location, PATIENTS_TABLE)
        .read()
        .filter("file_name IS NOT NULL")
    )
    reference_tables["patient_id"] = union_by_name(
        [reference_tables["patient_id"], file_patients]
    )
    table, new_files = _prepare_load(drops, location, VISITS_TABLE, sources)
    parsed = ParsedVisits.of(new_files.lines, drops.layouts)
    report = StoredTable(spark, location, UNKNOWN_IDS)
    id_counts = union_by_name(
        [report.read(), count_rows_by_id(parsed.visits, list(reference_tables))]
    )
    id_totals = id_counts.groupBy("column_name", "id").agg(
        F.sum("row_count").alias("row_count")
    )
    appended, staged_report, _ = run_concurrently(
        spark,
        partial(append_visits, table, parsed),
        partial(report.stage, unknown_ids(id_totals, reference_tables)),
        new_files.stage_entries,
    )
    report.replace(staged_report)
    new_files.mark_taken()
    if unknown_count := staged_report.metrics["row_count"]:
        logger.warning(
            "the visit files name %d unknown ids, see %s",
            unknown_count,
            report.paths()[0],
        )
    return LoadResult(parsed.rows, appended)


def flag_orphans(visits: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Add `is_orphan`: true if any of a visit's four foreign keys is missing from its parent table."""
    flagged = visits
    for name in REFERENCES["visits"]:
        join_keys = [id_column(name)]
        known_ids = sources[name].selectExpr(*join_keys, f"true AS in_{name}")
        flagged = balanced_join(
            flagged,
            known_ids,
            join_keys,
            "left",
            spread_by=["visit_id"],
            counted=visits,
        )
    is_orphan = " OR ".join(f"in_{name} IS NULL" for name in REFERENCES["visits"])
    return flagged.selectExpr(*visits.columns, f"{is_orphan} AS is_orphan")


def load_patient_files(
    drops: DropFolder,
    location: str,
    sources: Mapping[str, DataFrame],
    *further_uses: Callable[[DataFrame], object],
) -> LoadResult:
    """Load the new patient files and pass their lines to each callback in `further_uses`.

    The files are marked as processed only after the load and all callbacks have finished.
    """
    table, new_files = _prepare_load(drops, location, PATIENTS_TABLE, sources)
    tasks = (
        partial(consumer, new_files.lines)
        for consumer in (partial(load_patients, table), *further_uses)
    )
    appended, *_ = run_concurrently(drops.spark, *tasks, new_files.stage_entries)
    new_files.mark_taken()
    audit_columns = {"file_date": file_date(), "reason": load_fault()}
    return LoadResult(
        parse_patient_lines(new_files.lines).withColumns(audit_columns), appended
    )


@dataclass(frozen=True)
class FileStageResult:
    """Outcome of each of the two loads: a `LoadResult` on success, or the exception on failure."""

    drops: DropFolder
    loads: Mapping[str, LoadResult | Exception]

    @property
    def statuses(self) -> dict[str, int]:
        """Status code of each load: 1 for success, -1 for failure."""
        return {
            name: 1 if isinstance(result, LoadResult) else -1
            for name, result in self.loads.items()
        }

    def account(self) -> DataFrame:
        """Count loaded, skipped and rejected data lines per successful load and file date.

        Skipped lines are valid but duplicate another line or an existing row.
        """
        columns = {
            "load_name": "string",
            "file_date": "date",
            "is_bad": "boolean",
            "new": "int",
        }
        summaries = [create_empty_df(self.drops.spark, columns)]
        for name, result in self.loads.items():
            if isinstance(result, LoadResult):
                summaries.append(
                    _summarize_load(name, result).withColumn("load_name", lit(name))
                )
        return (
            union_by_name(summaries)
            .groupBy("load_name", "file_date")
            .agg(
                expr("count(is_bad) AS data_lines"),
                expr("count(new) AS loaded"),
                expr("count_if(NOT is_bad) - count(new) AS skipped"),
                expr("count_if(is_bad) AS rejected"),
            )
        )


def _summarize_load(name: str, result: LoadResult) -> DataFrame:
    row_date = to_date("visit_at") if name == "visits" else file_date()
    input_lines = result.lines.selectExpr("file_date", "reason IS NOT NULL AS is_bad")
    appended = result.appended.select(row_date.alias("file_date"), lit(1).alias("new"))
    return union_by_name([input_lines, appended])


def load_files(
    drops: DropFolder,
    location: str,
    sources: Mapping[str, DataFrame],
    *patient_line_consumers: Callable[[DataFrame], object],
) -> FileStageResult:
    """Run the visit and patient loads concurrently; a failure in one does not stop the other.

    The tables at `location` are synced with the extracts in `sources`, then file rows are appended.
    A rerun, including after a failure or crash, reads only files not yet marked as processed.
    """

    def try_load(
        name: str, load_fn: Callable[[], LoadResult]
    ) -> LoadResult | Exception:
        try:
            return load_fn()
        except Exception as error:
            logger.error("the %s load failed: %s", name, error)
            return error

    loads = {
        "visits": partial(load_visit_files, drops, location, sources),
        "patients": partial(
            load_patient_files, drops, location, sources, *patient_line_consumers
        ),
    }
    results = run_concurrently(
        drops.spark, *(partial(try_load, *item) for item in loads.items())
    )
    stage_result = FileStageResult(drops, dict(zip(loads, results)))
    logger.info("file stage statuses: %s", stage_result.statuses)
    return stage_result
