"""Land operational table extracts in storage and verify them with control totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, lit

from starward.functions.money import MONEY_TOTAL_TYPE, total
from starward.operators.integrity import IntegrityError
from starward.scratch import new_scratch_path
from starward.session import run_concurrently
from starward.sources.extracts import get_landed_table, table_path
from starward.sources.frames import union_by_name
from starward.sources.schemas import OPERATIONAL_SCHEMAS, check_schema, id_column
from starward.sources.stored import StoredTable


def land_extracts(table: StoredTable, source: DataFrame) -> None:
    """Write the extracts in `source` unchanged, overwriting only the matching date partitions.

    The source is read once. The write is committed only if the source has the declared schema and
    the staged copy, when read back, has the same row count and checksum.
    """
    check_schema(table.spec.name, source)
    row_hash = F.hash(*table.spec.columns)
    staged = table.stage(
        source.withColumn("row_hash", row_hash), checksum=F.sum("row_hash")
    )
    aggregates = (count("*"), F.sum(row_hash), collect_set("extract_date"))
    row_count, checksum, extract_dates = (
        table.read_draft(staged).agg(*aggregates).first()
    )
    if (row_count, checksum) != (
        staged.metrics["row_count"],
        staged.metrics["checksum"],
    ):
        raise IntegrityError(f"the copy of {table.spec.name} differs from its source")
    table.replace(staged, partitions=extract_dates)


def compute_control_totals(table: StoredTable) -> DataFrame:
    """Return each stored extract's row count, distinct id count, id range and total charges, if any."""
    table_name = table.spec.name
    id_col = id_column(table.spec.name)
    charge_total = (
        total() if "charge" in table.spec.columns else lit(None).cast(MONEY_TOTAL_TYPE)
    )
    return (
        table.read()
        .groupBy(lit(table_name).alias("table_name"), "extract_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(id_col).alias("id_count"),
            F.min(id_col).alias("min_id"),
            F.max(id_col).alias("max_id"),
            charge_total.alias("charge_total"),
        )
    )


def operational_tables_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every extract of the seven operational tables and return the copies' control totals."""
    location = new_scratch_path(spark, "landing")

    def land_table(name: str) -> DataFrame:
        table = get_landed_table(spark, location, name)
        land_extracts(table, spark.read.parquet(table_path(data_dir, name)))
        return compute_control_totals(table)

    return union_by_name(
        run_concurrently(
            spark, *(partial(land_table, name) for name in OPERATIONAL_SCHEMAS)
        )
    )
