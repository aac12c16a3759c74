"""Impute missing charges from the median charge of comparable visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from starward.functions.dates import month_id
from starward.operators.joins import broadcast_if_small
from starward.operators.median import assign_band, find_median_band
from starward.scratch import checkpoint_and_measure
from starward.sources.extracts import read_latest_extract

_FEATURE_COLUMNS = ("procedure_id", "clinic_id", "month_id")

# (grouping columns, minimum group size), ordered from most to least specific.
_GROUPING_LEVELS = (
    (("procedure_id", "clinic_id", "month_id"), 25),
    (("procedure_id", "month_id"), 7),
    (("procedure_id",), 1),
    (("clinic_id",), 25),
    ((), 1),
)
# Fallback used only when the training set is empty.
_NOMINAL_CHARGE = 1.0


def _compute_median_charges(training_df: DataFrame) -> DataFrame:
    """Compute the median charge per grouping level (`circle`) and group with enough visits.

    Medians are robust to discounts and 100x typos. They are estimated from histograms with exact
    sums, so they are accurate to within 1%, take one pass, and are independent of row order.
    """

    def build_group_struct(level: int, columns: tuple[str, ...], min_size: int) -> str:
        fields = ", ".join(
            name if name in columns else f"NULL AS {name}" for name in _FEATURE_COLUMNS
        )
        return f"struct({level} AS circle, {min_size} AS needed, {fields})"

    group_structs = ", ".join(
        build_group_struct(level, *rule) for level, rule in enumerate(_GROUPING_LEVELS)
    )
    group_keys = ["circle", "needed", *_FEATURE_COLUMNS]
    histograms = (
        training_df.groupBy(*_FEATURE_COLUMNS, assign_band("charge").alias("band"))
        .agg(count("*").alias("count"), F.sum("charge").alias("charges"))
        .selectExpr("band", "count", "charges", f"inline(array({group_structs}))")
        .groupBy(*group_keys, "band")
        .agg(F.sum("count").alias("count"), F.sum("charges").alias("charges"))
    )
    return (
        find_median_band(histograms, group_keys)
        .filter("group_size >= needed")
        .selectExpr("circle", *_FEATURE_COLUMNS, "double(charges / count) AS usual")
    )


def impute_charges(visits: DataFrame) -> DataFrame:
    """Predict a charge for each visit without one, and for every tenth charged visit as a test.

    Uses the median of the most specific group of comparable visits that is large enough. Grouping
    by month accounts for price changes. The test visits are held out of training.
    """
    role_sql = """CASE WHEN charge IS NULL THEN 'missing'
        WHEN charge > 0 THEN if(visit_id % 10 = 0, 'test', 'training') END"""
    dataset = visits.withColumns(
        {"month_id": month_id("visit_at"), "row_role": expr(role_sql)}
    )
    *specific_levels, global_level = range(len(_GROUPING_LEVELS))
    model, metrics = checkpoint_and_measure(
        _compute_median_charges(dataset.filter("row_role = 'training'")),
        size=count("*"),
        overall=expr(f"max(if(circle = {global_level}, usual, NULL))"),
    )
    scored = dataset.filter("row_role <> 'training'")
    for level in specific_levels:
        join_keys = list(_GROUPING_LEVELS[level][0])
        medians = model.filter(f"circle = {level}").selectExpr(
            *join_keys, f"usual AS usual_{level}"
        )
        medians = broadcast_if_small(medians, metrics["size"], row_bytes=64)
        scored = scored.join(medians, join_keys, "left")
    fallback = lit(metrics["overall"] or _NOMINAL_CHARGE)
    predicted = coalesce(*(f"usual_{level}" for level in specific_levels), fallback)
    return scored.select(
        "visit_id", "row_role", "charge", predicted.alias("predicted_charge")
    )


def missing_charge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing charges in the latest visits extract, since the fact table requires them."""
    return impute_charges(read_latest_extract(spark, data_dir, "visits"))
