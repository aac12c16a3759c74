"""Approximate visit analytics using sketches and stratified sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from starward.functions.dates import month_id
from starward.functions.money import MONEY_TYPE
from starward.operators.joins import splittable_join
from starward.scratch import checkpoint_and_measure, new_scratch_path
from starward.sources.extracts import read_latest_extract
from starward.sources.frames import union_by_name
from starward.sources.stored import StoredTable, TableSpec

PATIENT_SKETCHES = TableSpec(
    "patient_sketches",
    {
        "clinic_id": "bigint",
        "year_id": "int",
        "month_id": "int",
        "visit_count": "bigint",
        "patients": "binary",
    },
)
SKETCH_LEVELS = {
    "clinic_month": ["clinic_id", "year_id", "month_id"],
    "clinic_year": ["clinic_id", "year_id"],
    "month": ["year_id", "month_id"],
    "all": [],
}
# 2^14 registers: 16 kB per sketch at most, and a standard error of 0.8%.
_SKETCH_BITS = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Amounts below this with four decimal places round-trip through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11

# With this many counters, the error in an id's count is below 0.05% of the row count.
_MAX_TRACKED_IDS = 10_000
# Sketches are merged in groups. Each group emits the ids that have at least 0.05% of its rows.
_SKETCH_GROUPS, _IDS_PER_GROUP = 1024, 2000


def write_patient_sketches(visits: DataFrame, location: str) -> StoredTable:
    """Write a HyperLogLog sketch of patient ids for each clinic and month."""
    month_columns = [
        year("visit_at").alias("year_id"),
        month_id("visit_at").alias("month_id"),
    ]
    sketches = (
        visits.dropna(subset=["visit_at", "clinic_id", "patient_id"])
        .groupBy("clinic_id", *month_columns)
        .agg(
            count("*").alias("visit_count"),
            hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"),
        )
    )
    table = StoredTable(visits.sparkSession, location, PATIENT_SKETCHES)
    table.replace(table.stage(sketches))
    return table


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients at each of `SKETCH_LEVELS` by merging the sketches."""
    sketches_by_level = union_by_name(
        sketches.selectExpr(
            f"'{level}' AS group_level", *columns, "visit_count", "patients"
        )
        for level, columns in SKETCH_LEVELS.items()
    )
    return sketches_by_level.groupBy("group_level", *SKETCH_LEVELS["clinic_month"]).agg(
        F.sum("visit_count").alias("visit_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient counts per clinic and month, with rollups."""
    visits = read_latest_extract(spark, data_dir, "visits")
    return estimate_distinct_patients(
        write_patient_sketches(visits, new_scratch_path(spark, "sketches")).read()
    )


def estimate_charge_quantiles(visits: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate `QUANTILES` of charges per procedure.

    Each estimate is an actual billed charge. The sketch uses doubles, so if any estimate is too
    large to cast back without losing precision, a second pass looks up the original charges.
    """
    charges = visits.select("procedure_id", "charge").dropna()
    charge_double = col("charge").cast("double")
    estimates = percentile_approx(
        charge_double, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    summary, metrics = checkpoint_and_measure(
        charges.groupBy("procedure_id").agg(
            count("*").alias("charge_count"),
            F.min("charge").alias("min_charge"),
            F.max("charge").alias("max_charge"),
            estimates.alias("estimates"),
        ),
        magnitude=expr("max(greatest(array_max(estimates), -array_min(estimates)))"),
    )
    exact_columns = ["procedure_id", "charge_count", "min_charge", "max_charge"]
    quantiles = [
        (name, get("estimates", index)) for index, name in enumerate(QUANTILES)
    ]
    if (metrics["magnitude"] or 0) < _MAX_EXACT_DOUBLE_AMOUNT:
        return summary.select(
            *exact_columns,
            *(value.cast(MONEY_TYPE).alias(name) for name, value in quantiles),
        )
    original_charges = [
        F.min(when(charge_double == value, col("charge"))).alias(name)
        for name, value in quantiles
    ]
    return (
        splittable_join(charges, summary, ["procedure_id"])
        .groupBy(*exact_columns)
        .agg(*original_charges)
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate charge quantiles per procedure from the latest extract."""
    return estimate_charge_quantiles(read_latest_extract(spark, data_dir, "visits"))


def find_hot_keys(
    df: DataFrame, columns: list[str], min_share: float = 0.01
) -> DataFrame:
    """Find ids with at least `min_share` of the rows in one pass, using frequent-item sketches.

    Per-partition sketches are merged in groups and the counts summed by id, so no single task
    receives every sketch. The threshold is lowered by 25%, well beyond the sketch error, to avoid
    false negatives.
    """
    sketches = [
        expr(f"approx_top_k({name}, {_IDS_PER_GROUP}, {_MAX_TRACKED_IDS}) AS {name}")
        for name in columns
    ]
    grouped = df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS).groupBy(
        "_group"
    )
    top_ids_by_group, metrics = checkpoint_and_measure(
        grouped.agg(count("*").alias("_rows"), *sketches),
        total=zeroifnull(F.sum("_rows")),
    )
    return (
        top_ids_by_group.unpivot([], columns, "column_name", "top")
        .selectExpr("column_name", "inline(top) AS (id_value, row_estimate)")
        .groupBy("column_name", "id_value")
        .agg(F.sum("row_estimate").alias("row_estimate"))
        .withColumn("total_rows", lit(metrics["total"]).cast("bigint"))
        .filter(
            f"id_value IS NOT NULL AND row_estimate >= {0.75 * min_share}D * total_rows"
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which patients, doctors, clinics and procedures have at least 1% of all visits."""
    columns = ["patient_id", "doctor_id", "clinic_id", "procedure_id"]
    return find_hot_keys(read_latest_extract(spark, data_dir, "visits"), columns)


def sample_visits_for_audit(
    visits: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `size` visits per clinic and month, with their sampling weights.

    Visits are ranked by a hash of the seed and visit id, so the sample is independent of row order.
    Spark keeps only each task's first `size` rows per stratum before the shuffle, however large the
    stratum is.
    """
    stratum_keys = ["clinic_id", "month_id"]
    eligible_visits = visits.withColumn("month_id", month_id("visit_at")).dropna(
        subset=stratum_keys
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "visit_id"), "visit_id"
    )
    stratum_sizes = eligible_visits.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = f"stratum_size / least(stratum_size, {size}) AS sample_weight"
    return (
        eligible_visits.withColumn("draw", row_number().over(sample_window))
        .filter(f"draw <= {size}")
        .join(stratum_sizes, stratum_keys)
        .selectExpr("visit_id", *stratum_keys, "charge", "stratum_size", weight)
    )


def visit_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of visits to audit against the clinics' own records."""
    return sample_visits_for_audit(read_latest_extract(spark, data_dir, "visits"))
