"""Extract operational tables directly from their source database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starward.sources.schemas import OPERATIONAL_SCHEMAS, id_column


@dataclass(frozen=True)
class Database:
    """A JDBC source database.

    Attributes:
        options: Spark JDBC options; `url` is required.
        queries: Custom SELECT statements for tables whose name or columns differ in the source.
            Each must return the declared columns except extract_date. Times of day are expected
            as HH:mm:ss strings.
        connections: The maximum number of parallel JDBC connections per table.
    """

    options: Mapping[str, str] = field(repr=False)
    queries: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def extract(self, spark: SparkSession, table: str, extract_date: date) -> DataFrame:
        """Read the full table in parallel, partitioned by ID range, cast to its declared schema."""
        id_col = id_column(table)
        subquery = f"({self.queries.get(table, f'SELECT * FROM {table}')}) source_rows"
        bounds_query = (
            f"SELECT MIN({id_col}) AS low_id, MAX({id_col}) AS high_id FROM {subquery}"
        )
        min_id, max_id = self._read(spark, query=bounds_query).first()
        source_df = self._read(
            spark,
            dbtable=subquery,
            partitionColumn=id_col,
            lowerBound=int(min_id or 0),
            upperBound=int(max_id or 0) + 1,
            numPartitions=self.connections,
        )
        extract_df = source_df.withColumn("extract_date", lit(extract_date))
        columns = OPERATIONAL_SCHEMAS[table].items()
        return extract_df.select(
            [col(name).cast(dtype).alias(name) for name, dtype in columns]
        )

    def _read(self, spark: SparkSession, **options: str | int) -> DataFrame:
        jdbc_options = {
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            **self.options,
            **options,
        }
        return spark.read.load(format="jdbc", **jdbc_options)
