"""The two operational tables that the daily files are loaded into.

Each holds the latest extract of its source plus the rows loaded from files, which get higher ids.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from starward.functions.dates import month_id
from starward.operators.merge import differs, pair_rows, drop_unchanged_id_ranges
from starward.scratch import checkpoint
from starward.sources.frames import create_empty_df, union_by_name
from starward.sources.schemas import (
    DELIVERY_COLUMNS,
    LINE_COLUMNS,
    PATIENT_VALUE_COLUMNS,
    VISIT_VALUE_COLUMNS,
)
from starward.sources.stored import StoredTable, TableSpec

VISITS_TABLE = TableSpec(
    "visits",
    {"visit_id": "bigint", **VISIT_VALUE_COLUMNS, "month_id": "int"},
    partition_by="month_id",
    reject_columns={**LINE_COLUMNS, "reason": "string", "bad_value": "string"},
    row_id="visit_id",
)

# Patients loaded from a file record their source delivery so that it is never loaded twice.
# `reassigned_on` is the extract date on which the id was reassigned to a different person.
PATIENT_LINEAGE_COLUMNS = {**DELIVERY_COLUMNS, "reassigned_on": "date"}
PATIENTS_TABLE = TableSpec(
    "patients",
    {"patient_id": "bigint", **PATIENT_VALUE_COLUMNS, **PATIENT_LINEAGE_COLUMNS},
    reject_columns={**LINE_COLUMNS, "reason": "string"},
    row_id="patient_id",
)

_NO_EXTRACT = {"date": "", "last_id": 0, "checksum": 0}


def with_month(visits: DataFrame) -> DataFrame:
    """Add `month_id`, the partition column of the visits table."""
    return visits.withColumn("month_id", month_id("visit_at"))


def get_visits_on_matching_days(candidates: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the distinct values of the `visits` whose visit date appears in `candidates`."""
    visit_day = unix_date(to_date("visit_at"))
    candidate_days = candidates.agg(collect_set(visit_day)).first()[0]
    return (
        visits.filter(visit_day.isin(candidate_days))
        .select(*VISIT_VALUE_COLUMNS)
        .distinct()
    )


def adopt(table: StoredTable, extract: DataFrame) -> StoredTable:
    """Sync the visits or patients table with `extract`, retaining the rows loaded from files.

    File visits that duplicate an extract row are dropped, and file rows whose ids fall within the
    extract's id range get new ids. Only changes are written. An older or identical extract is a no-op.
    """
    id_col = table.spec.row_id
    stats_expr = struct(
        expr("coalesce(string(max(extract_date)), '') AS date"),
        zeroifnull(F.max(id_col)).alias("last_id"),
        zeroifnull(bit_xor(xxhash64(*extract.columns))).alias("checksum"),
    )
    is_visits = table.spec is VISITS_TABLE
    empty_lineage = create_empty_df(table.spark, PATIENT_LINEAGE_COLUMNS)
    extract_rows = (
        with_month(extract) if is_visits else union_by_name([extract, empty_lineage])
    )
    if not table.exists:
        # A full extract gives each task enough rows to write its own file per month partition.
        staged = table.stage(extract_rows, is_gathered=True, extract=stats_expr)
        new_stats = staged.metrics["extract"].asDict()
        table.replace(staged, last_id=new_stats["last_id"], extract=new_stats)
        return table

    old_stats = table.notes.get("extract", _NO_EXTRACT)
    new_stats = extract.agg(stats_expr).first()[0].asDict()
    if new_stats == old_stats or new_stats["date"] < old_stats["date"]:
        return table
    if is_visits:
        file_rows, last_id = _reassign_file_visit_ids(
            table, extract, old_stats["last_id"], new_stats["last_id"]
        )
    else:
        file_rows, last_id = _reassign_file_patient_ids(table, new_stats["last_id"])
    desired = union_by_name([extract_rows.select(*table.spec.columns), file_rows])
    compare_columns = [name for name in table.spec.columns if name != "reassigned_on"]
    stored, desired = drop_unchanged_id_ranges(
        table.read(), desired, id_col, compare_columns
    )
    changes = checkpoint(
        pair_rows(stored, desired, [id_col]).filter(differs(compare_columns))
    )
    new_row = col("new")
    if not is_visits:
        is_reassigned = isnotnull("old") & differs(list(DELIVERY_COLUMNS))
        reassigned_on = when(is_reassigned, to_date(lit(new_stats["date"])))
        new_row = new_row.withField(
            "reassigned_on", coalesce(reassigned_on, "old.reassigned_on")
        )
    staged = table.stage(
        changes.filter("new IS NOT NULL").select(new_row.alias("new")).select("new.*"),
        removing=changes.filter("old IS NOT NULL"),
    )
    table.append(staged, last_id=last_id, extract=new_stats)
    return table


def _reassign_file_visit_ids(
    table: StoredTable, extract: DataFrame, old_max_id: int, new_max_id: int
) -> tuple[DataFrame, int]:
    """Return the file visits not in the extract, with ids above `new_max_id`, and the last id used."""
    last_id = table.notes.get("last_id", 0)
    file_visits = table.read().filter(f"visit_id > {old_max_id}")
    unmatched = file_visits.join(
        get_visits_on_matching_days(file_visits, extract),
        list(VISIT_VALUE_COLUMNS),
        "anti",
    )
    # Shift ids that overlap the extract's id range past all ids in use, preserving their order.
    overlap_count = max(min(new_max_id, last_id) - old_max_id, 0)
    max_used_id = max(new_max_id, last_id)
    new_id = expr(
        f"if(visit_id <= {new_max_id}, visit_id + {max_used_id - old_max_id}L, visit_id)"
    )
    return unmatched.withColumn("visit_id", new_id), max_used_id + overlap_count


def _reassign_file_patient_ids(
    table: StoredTable, new_max_id: int
) -> tuple[DataFrame, int]:
    """Return the file patients with consecutive ids after `new_max_id`, and the last id used.

    Ids already in that range are unchanged.
    """
    file_patients = table.read().filter("file_name IS NOT NULL")
    patient_count = file_patients.count()
    new_id = expr(
        f"{new_max_id + 1}L + pmod(patient_id - {new_max_id + 1}L, {max(patient_count, 1)})"
    )
    return file_patients.withColumn("patient_id", new_id), new_max_id + patient_count


def with_stored_tables(
    spark: SparkSession, location: str, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return `sources` with the visit and patient extracts replaced by their stored tables, if any."""
    tables = [
        StoredTable(spark, location, spec) for spec in (VISITS_TABLE, PATIENTS_TABLE)
    ]
    return {
        **sources,
        **{table.spec.name: table.read() for table in tables if table.exists},
    }
