"""Change feeds that compare consecutive full extracts to derive each row's merge action."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, when

from starward.functions.dates import date_key
from starward.functions.text import all_matching_names
from starward.operators.history import pair_consecutive_extracts
from starward.operators.merge import differs, merge_action
from starward.plans.warehouse.model import VISITS
from starward.sources.extracts import Extracts
from starward.sources.schemas import PATIENT_VALUE_COLUMNS, id_column


def _pair_extracts(
    extracts: Extracts, table: str, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    is_after_first_extract = col("extract_date") > lit(
        min(extracts.dates(table), default=None)
    )
    return pair_consecutive_extracts(history, id_column(table), columns).filter(
        is_after_first_extract
    )


def detect_patient_changes(extracts: Extracts) -> DataFrame:
    """Return each patient's merge action and changed columns for every extract after the first.

    `<>` is not null-safe, so a change to or from null does not count as an update. Those columns
    are listed separately in `null_columns`, because a merge using `<>` would silently miss them.
    """
    columns = list(PATIENT_VALUE_COLUMNS)
    value_changes = {name: expr(f"old.{name} <> new.{name}") for name in columns}
    is_matched = "old IS NOT NULL AND new IS NOT NULL"
    null_changes = {
        name: expr(f"{is_matched} AND (old.{name} IS NULL) <> (new.{name} IS NULL)")
        for name in columns
    }
    return _pair_extracts(
        extracts, "patients", extracts.linked_history("patients"), columns
    ).select(
        "extract_date",
        "patient_id",
        merge_action(differs(columns, null_is_value=False)).alias("merge_action"),
        all_matching_names(value_changes).alias("changed_columns"),
        all_matching_names(null_changes).alias("null_columns"),
    )


def patient_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the patient merges: new, changed, unchanged and deleted patients per extract."""
    return detect_patient_changes(Extracts.open(spark, data_dir, "patients"))


def detect_visit_changes(extracts: Extracts) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive visit extracts.

    As in the fact table, visits match on their id and all four foreign keys. A change of clinic,
    patient, doctor or procedure therefore produces a delete and an insert.
    """
    foreign_keys = [dimension.id for dimension in VISITS.dimensions]
    value_columns = ["date_key", "charge"]
    history = extracts.linked_history("visits").withColumn(
        "date_key", date_key("visit_at")
    )
    is_matched = expr("old IS NOT NULL AND new IS NOT NULL") & ~differs(foreign_keys)
    actions = array(
        when(~is_matched & isnotnull("new"), "insert"),
        when(~is_matched & isnotnull("old"), "delete"),
        when(is_matched & differs(value_columns, null_is_value=False), "update"),
    )
    return (
        _pair_extracts(extracts, "visits", history, [*foreign_keys, *value_columns])
        .withColumn("merge_action", explode(actions))
        .filter("merge_action IS NOT NULL")
        .selectExpr(
            "extract_date",
            "visit_id",
            "merge_action",
            *(
                f"if(merge_action = 'delete', old.{name}, new.{name}) AS {name}"
                for name in foreign_keys
            ),
            *(
                f"if(merge_action = '{null_on_action}', NULL, {side}.{name}) AS {side}_{name}"
                for name in value_columns
                for side, null_on_action in (("old", "insert"), ("new", "delete"))
            ),
        )
    )


def visit_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for the visits table across all extracts."""
    return detect_visit_changes(Extracts.open(spark, data_dir, "visits"))
