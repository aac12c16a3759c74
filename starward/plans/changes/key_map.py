"""A persisted map from patient ids to gapless surrogate keys that are never changed or reused."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, when, zeroifnull

from starward.operators.ordered import add_row_numbers
from starward.scratch import new_scratch_path
from starward.sources.extracts import Extracts
from starward.sources.frames import union_by_name
from starward.sources.stored import StoredTable, TableSpec

KEY_MAP = TableSpec(
    "patient_keys",
    {
        "patient_key": "bigint",
        "patient_id": "bigint",
        "assigned_on": "date",
        "retired_on": "date",
    },
)


def update_key_map(table: StoredTable, patients: DataFrame, run_date: date) -> None:
    """Retire keys of ids missing from `patients`; assign sequential keys to ids with no active key."""
    last_key = table.notes.get("last_key", 0)
    existing_keys = table.read()
    active_keys = existing_keys.filter("retired_on IS NULL")
    source_ids = patients.select("patient_id", lit(run_date).alias("seen_on"))
    new_ids = source_ids.join(active_keys, "patient_id", "left_anti")
    new_ids = new_ids.withColumnRenamed("seen_on", "assigned_on")
    retired_on = when(isnull("seen_on"), run_date)
    key_dfs = [
        existing_keys.filter("retired_on IS NOT NULL"),
        active_keys.join(source_ids, "patient_id", "left").withColumn(
            "retired_on", retired_on
        ),
        add_row_numbers(new_ids, ["patient_id"], "patient_key", after=last_key),
    ]
    staged_keys = table.stage(
        union_by_name(key_dfs), last_key=zeroifnull(F.max("patient_key"))
    )
    table.replace(staged_keys, last_key=staged_keys.metrics["last_key"])


def patient_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the key map from all extracts. A deleted patient who reappears gets a new key."""
    extracts = Extracts.open(spark, data_dir, "patients")
    table = StoredTable(spark, new_scratch_path(spark, "keys"), KEY_MAP)
    for run_date in extracts.runs:
        update_key_map(table, extracts.as_of("patients", run_date), run_date)
    return table.read()
