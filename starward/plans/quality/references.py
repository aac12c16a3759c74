"""Referential integrity checks: orphaned foreign keys and rows deleted while still referenced."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lead, lit

from starward.operators.integrity import count_rows_by_id
from starward.plans.warehouse.model import DIMENSIONS
from starward.sources.extracts import Extracts
from starward.sources.frames import create_small_df, union_by_name
from starward.sources.schemas import REFERENCES, id_column

_TYPE1_DIMENSIONS = [
    dimension for dimension in DIMENSIONS if not dimension.keeps_history
]


def find_orphan_ids(extracts: Extracts) -> DataFrame:
    """Find orphaned foreign keys in the latest visits and roster, and when each id last existed."""
    referenced_ids = union_by_name(
        count_rows_by_id(
            extracts.latest(table),
            [id_column(target) for target in targets],
            F.min(id_column(table)).alias("first_row_id"),
        ).withColumn("table_name", lit(table))
        for table, targets in REFERENCES.items()
    )

    def get_id_history(table: str) -> DataFrame:
        latest_date = lit(max(extracts.dates(table), default=None)).cast("date")
        return extracts.history(table).select(
            lit(id_column(table)).alias("column_name"),
            col(id_column(table)).alias("id"),
            "extract_date",
            (col("extract_date") == latest_date).alias("is_present"),
        )

    known_ids = (
        union_by_name(get_id_history(dimension.source) for dimension in DIMENSIONS)
        .groupBy("column_name", "id")
        .agg(
            F.max("extract_date").alias("last_seen"),
            F.max("is_present").alias("is_present"),
        )
    )
    return (
        referenced_ids.join(known_ids, ["column_name", "id"], "left")
        .filter("is_present IS NOT TRUE")
        .select(
            "table_name", "column_name", "id", "row_count", "first_row_id", "last_seen"
        )
        .withColumnRenamed("id", "missing_id")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all seven foreign keys of the visits and roster tables for orphans."""
    return find_orphan_ids(Extracts.open(spark, data_dir))


def _find_deleted_ids(extracts: Extracts) -> DataFrame:
    id_history = union_by_name(
        extracts.linked_history(dimension.source).selectExpr(
            f"'{dimension.source}' AS table_name",
            f"'{dimension.id}' AS column_name",
            f"{dimension.id} AS id",
            "extract_date",
            "next_date",
        )
        for dimension in _TYPE1_DIMENSIONS
    )
    history_window = Window.partitionBy("table_name", "id").orderBy("extract_date")
    return (
        id_history.withColumn("seen_again", lead("extract_date").over(history_window))
        .filter("next_date IS NOT NULL AND NOT seen_again <=> next_date")
        .selectExpr(
            "table_name", "column_name", "id", "next_date AS gone_on", "seen_again"
        )
    )


def _count_prior_references(
    extracts: Extracts, table: str, references: DataFrame, count_column: str
) -> DataFrame:
    """Count `references` per id and run, using the latest extract of `table` before that run."""
    date_pairs = [
        (extracts.date_as_of(table, run - timedelta(days=1)), run)
        for run in extracts.runs
    ]
    schema = {"extract_date": "date", "gone_on": "date"}
    return (
        references.groupBy("extract_date", "column_name", "id")
        .agg(count("*").alias(count_column))
        .join(
            broadcast(create_small_df(references.sparkSession, date_pairs, schema)),
            "extract_date",
        )
        .drop("extract_date")
    )


def find_blocked_deletes(extracts: Extracts) -> DataFrame:
    """Find ids deleted between extracts, counting visits and shifts that used them just before.

    An SCD Type 1 sync deletes such a row and then its facts; a foreign key would block the delete.
    """

    def unpivot_references(table: str) -> DataFrame:
        foreign_keys = [
            dimension.id
            for dimension in _TYPE1_DIMENSIONS
            if dimension.source in REFERENCES[table]
        ]
        id_columns = ["extract_date", id_column(table)]
        return extracts.history(table).unpivot(
            id_columns, foreign_keys, "column_name", "id"
        )

    visit_counts = _count_prior_references(
        extracts, "visits", unpivot_references("visits"), "visit_count"
    )
    roster_references = unpivot_references("doctor_shifts").distinct()
    shift_counts = _count_prior_references(
        extracts, "doctor_shifts", roster_references, "shift_count"
    )
    join_keys = ["column_name", "id", "gone_on"]
    return (
        _find_deleted_ids(extracts)
        .join(visit_counts, join_keys, "left")
        .join(shift_counts, join_keys, "left")
        .fillna(0, ["visit_count", "shift_count"])
        .selectExpr(
            "table_name",
            "gone_on AS extract_date",
            "id AS source_id",
            "visit_count",
            "shift_count",
            "visit_count + shift_count > 0 AS is_blocked",
            "seen_again IS NOT NULL AS returns_later",
        )
    )


def blocked_dimension_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deleted clinics, doctors, procedures and shifts, and whether facts referenced them."""
    tables = [*(dimension.source for dimension in _TYPE1_DIMENSIONS), *REFERENCES]
    return find_blocked_deletes(Extracts.open(spark, data_dir, *tables))
