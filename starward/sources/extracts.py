"""Read input tables and the dated extracts of the operational tables."""

from collections.abc import Mapping
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starward.sources.frames import create_small_df, union_by_name
from starward.sources.schemas import OPERATIONAL_SCHEMAS, TABLE_SCHEMAS, to_ddl
from starward.sources.stored import StoredTable, TableSpec


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an externally supplied table, either a Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def get_landed_table(spark: SparkSession, data_dir: str, table: str) -> StoredTable:
    """Return an input's landing table, partitioned by extract_date for operational tables."""
    partition_by = "extract_date" if table in OPERATIONAL_SCHEMAS else None
    return StoredTable(
        spark,
        data_dir,
        TableSpec(table, TABLE_SCHEMAS[table], partition_by, gather=False),
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input with its declared schema from its landing table, or else from plain Parquet."""
    landed = get_landed_table(spark, data_dir, table)
    if landed.exists:
        return landed.read()
    columns = TABLE_SCHEMAS[table]
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(table_path(data_dir, table))
        .select(*columns)
    )


class Extracts:
    """Operational tables that each hold one full snapshot of their source per extract_date.

    Extract dates (at most one per day) come from `known_dates`, taken from partition names, or are
    collected in a single job over that column. Selecting an extract is then a literal filter that
    prunes partitions and row groups.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        known_dates: Mapping[str, list[date]] | None = None,
    ):
        self._tables = dict(tables)
        self._dates = dict(known_dates or {})
        to_scan = [name for name in tables if name not in self._dates]
        dfs = [
            tables[name].selectExpr(f"'{name}' AS name", "extract_date")
            for name in to_scan
        ]
        rows = union_by_name(dfs).distinct().collect() if dfs else []
        self._dates |= {
            name: sorted(day for tbl, day in rows if tbl == name) for name in to_scan
        }

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, *tables: str) -> "Extracts":
        """Open the named tables in `data_dir`, or all seven operational tables by default."""
        landed = {
            name: get_landed_table(spark, data_dir, name)
            for name in tables or OPERATIONAL_SCHEMAS
        }
        known_dates = {
            name: list(map(date.fromisoformat, table.partitions()))
            for name, table in landed.items()
            if table.exists
        }
        return cls(
            {name: read_table(spark, data_dir, name) for name in landed}, known_dates
        )

    @property
    def runs(self) -> list[date]:
        """The distinct extract dates across all tables, oldest first."""
        return sorted({day for dates in self._dates.values() for day in dates})

    def dates(self, table: str) -> list[date]:
        """Return the table's extract dates, oldest first."""
        return self._dates[table]

    def date_as_of(self, table: str, as_of_date: date) -> date | None:
        """Return the table's latest extract date on or before `as_of_date`, if any."""
        return max(
            (day for day in self._dates[table] if day <= as_of_date), default=None
        )

    def history(self, table: str) -> DataFrame:
        """Return the rows of all the table's extracts."""
        return self._tables[table]

    def as_of(self, table: str, as_of_date: date) -> DataFrame:
        """Return the table's latest extract on or before `as_of_date`, or an empty DataFrame."""
        latest = self.date_as_of(table, as_of_date)
        return self._tables[table].filter(
            f"extract_date = DATE '{latest}'" if latest else "false"
        )

    def latest(self, table: str) -> DataFrame:
        """Return the table's latest extract."""
        return self.as_of(table, date.max)

    def snapshot(self, as_of_date: date = date.max) -> dict[str, DataFrame]:
        """Return each table's latest extract on or before `as_of_date`."""
        return {name: self.as_of(name, as_of_date) for name in self._tables}

    def linked_history(self, table: str) -> DataFrame:
        """Return all extracts with `next_date`, the next extract's date (null for the latest)."""
        df = self._tables[table]
        dates = self._dates[table]
        columns = {"extract_date": "date", "next_date": "date"}
        lookup_df = create_small_df(
            df.sparkSession, list(zip_longest(dates, dates[1:])), columns
        )
        return df.join(broadcast(lookup_df), "extract_date")


def read_latest_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the latest extract of an operational table."""
    return Extracts.open(spark, data_dir, table).latest(table)
