"""Maintain patient history and a visits mirror from dated snapshots that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    lead,
    row_number,
    sort_array,
    struct,
)

from starward.plans.warehouse.model import PATIENTS
from starward.sources.frames import union_by_name
from starward.sources.schemas import VISIT_VALUE_COLUMNS
from starward.sources.stored import StoredTable, TableSpec
from starward.streaming.job import StreamJob, id_stripe, upsert

PATIENT_HISTORY = TableSpec(
    "patient_history",
    {
        "patient_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "is_current": "int",
        "last_seen": "date",
        **{attribute.name: attribute.kind for attribute in PATIENTS.attributes},
        "seen_on": "array<date>",
        "block": "int",
    },
    partition_by="block",
    row_id="patient_id",
)
VISIT_MIRROR = TableSpec(
    "visit_mirror",
    {
        "visit_id": "bigint",
        **VISIT_VALUE_COLUMNS,
        "first_seen": "date",
        "last_seen": "date",
        "block": "int",
    },
    partition_by="block",
    gather=False,
    row_id="visit_id",
)


class PatientHistory(StreamJob):
    """Maintains SCD Type 2 history of patient attributes.

    Incomplete rows are ignored, and a patient's absence from an extract does not close a version.
    Each version stores the dates it was seen on, at most one per extract, so a late-arriving row
    can be inserted in order, splitting a version or moving its start date.
    """

    source = "patients"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.history = StoredTable(spark, location, PATIENT_HISTORY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        complete_rows = PATIENTS.conform(batch_df).filter("is_complete")
        snapshots = complete_rows.select(
            "patient_id", "extract_date", *PATIENTS.attribute_names
        )
        upsert(self.history, batch_id, snapshots, _rebuild_versions)

    def result(self) -> DataFrame:
        return self.history.read().drop("seen_on", "block")


def _rebuild_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    stored_snapshots = stored.withColumn("extract_date", explode("seen_on")).select(
        *incoming.columns
    )
    date_window = Window.partitionBy("patient_id").orderBy("extract_date")
    version_window = Window.partitionBy("patient_id").orderBy("version")
    attributes = struct(*PATIENTS.attribute_names)
    return (
        union_by_name([stored_snapshots, incoming])
        .withColumn(
            "is_change", ~attributes.eqNullSafe(lag(attributes).over(date_window))
        )
        .withColumn("version", count_if("is_change").over(date_window))
        .groupBy("patient_id", "version", "block", *PATIENTS.attribute_names)
        .agg(
            F.min("extract_date").alias("start_date"),
            F.max("extract_date").alias("last_seen"),
            sort_array(collect_set("extract_date")).alias("seen_on"),
        )
        .withColumn("end_date", lead("start_date").over(version_window))
        .withColumn("is_current", isnull("end_date").cast("int"))
    )


class VisitMirror(StreamJob):
    """Maintains the latest snapshot of each visit, with its first and last extract dates."""

    source = "visits"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.mirror = StoredTable(spark, location, VISIT_MIRROR)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self.mirror, batch_id, batch_df, _merge_latest_images)

    def result(self) -> DataFrame:
        """Return the mirror, with `is_deleted` set for visits missing from the latest extract."""
        visits = self.mirror.read().drop("block")
        latest_extract_date = visits.select(F.max("last_seen")).scalar()
        return visits.withColumn("is_deleted", col("last_seen") < latest_extract_date)


def _merge_latest_images(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest record for each visit, preserving its earliest `first_seen`.

    A visit has at most one stored row and one snapshot per extract, which bounds the window size.
    The window's shuffle co-locates each stripe of ids, so the write needs no further shuffle.
    """
    snapshots = incoming.selectExpr(
        "*", "extract_date AS first_seen", "extract_date AS last_seen"
    )
    latest_first = Window.partitionBy("block", "stripe", "visit_id").orderBy(
        desc("last_seen")
    )
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    combined = union_by_name([stored, snapshots.drop("extract_date")]).withColumn(
        "stripe", id_stripe("visit_id")
    )
    ranked = combined.repartition("block", "stripe").withColumns(
        {
            "age": row_number().over(latest_first),
            "first_seen": F.min("first_seen").over(full_window),
        }
    )
    return ranked.filter("age = 1")
