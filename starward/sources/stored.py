"""Versioned Parquet tables with atomic commits, using the write-audit-publish pattern.

Spark writes every change to a new folder. A commit adds a small numbered manifest listing the
folders that make up the table, so readers see either the old snapshot or the new one, and a job
that fails midway affects neither. Files are never overwritten or deleted.

    dim_doctors/_versions/000002.json
    dim_doctors/write=v000002-5f0c1a7e/rejected=false/part-...parquet
    dim_doctors/write=v000002-5f0c1a7e/rejected=true/part-...parquet

A table with a `row_id` also supports merge-on-read updates: a write appends the changed rows and
records the ids whose earlier rows are deleted. Readers filter those out until `compact` drops them.
Deleted ids are stored as bitmasks, so they can still be broadcast when many rows have changed.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, isnotnull

from starward.functions.ids import bitmap_bit_mask, bitmap_word_index
from starward.operators.joins import broadcast_if_small
from starward.session import run_concurrently
from starward.sources.filesystem import Folder
from starward.sources.frames import create_empty_df
from starward.sources.schemas import Columns, to_ddl

# Extracts the version from a write's folder name, exposed as the partition column `write`.
_WRITE_VERSION_EXPR = "bigint(substring(substring_index(write, '-', 1), 2))"


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a stored table.

    Attributes:
        partition_by: A numeric or date column whose partitions can be read and replaced separately.
        gather: Rebalance rows by partition before writing, to avoid small files.
            Spark splits a partition that is too large for one task.
        reject_columns: The schema of the table's quarantine, if it has one.
        row_id: An integer key column that a write can use to delete earlier rows.
    """

    name: str
    columns: Columns
    partition_by: str | None = None
    gather: bool = True
    reject_columns: Columns | None = None
    row_id: str | None = None

    @property
    def folder_levels(self) -> list[str]:
        """The columns that a write is partitioned by on disk."""
        levels = ["rejected"] if self.reject_columns else []
        return [*levels, self.partition_by] if self.partition_by else levels


@dataclass(frozen=True)
class StagedWrite:
    """The output folders and metrics of an uncommitted write."""

    version: int
    folders: list[str]
    reject_folder: str | None
    removals: dict[str, int]
    metrics: dict[str, Any]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    rejects: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    # Maps each folder of deleted ids to its bitmask count.
    removals: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table under `location`, supporting a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{location}/{spec.name}")
        self._seen = _Version()

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The latest committed version number, which can be passed to `read` for time travel."""
        return self._current().number

    @property
    def notes(self) -> Mapping[str, Any]:
        """Small metadata values committed with the data, such as the last assigned key."""
        return self._current().notes

    def paths(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        return self._absolute(self._current().folders)

    def partitions(self) -> list[str]:
        """Return the sorted values of the non-empty partitions, parsed from the folder names."""
        return sorted({name.rpartition("=")[2] for name in self._current().folders})

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded and orphaned writes, which a retention job may expire."""
        manifest = self._current()
        used = {
            name.split("/")[0]
            for name in (*manifest.folders, *manifest.rejects.values())
        }
        in_progress_prefix = f"write=v{manifest.number + 1:06d}"
        writes = [
            parent + name
            for parent in ("", "removed/")
            for name in self._folder.names(parent)
            if name.startswith("write=") and name < in_progress_prefix
        ]
        return self._absolute(
            [name for name in writes if name not in {*used, *manifest.removals}]
        )

    def read(
        self, partitions: Collection | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or an earlier `version`, optionally limited to the given partitions.

        The DataFrame is a snapshot and is unaffected by later commits.
        """
        manifest = self._current() if version is None else self._load(version)
        folders = (
            manifest.folders
            if partitions is None
            else self._within(manifest.folders, partitions)
        )
        df = self._scan(folders)
        if folders and manifest.removals:
            df = self._without_removed(df, manifest.removals)
        return df.selectExpr(*self.spec.columns)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read the accepted rows of a staged write, whether or not it has been committed."""
        return self._scan(staged.folders).selectExpr(*self.spec.columns)

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their reject reasons."""
        columns = self.spec.reject_columns
        folders = list(self._current().rejects.values())
        if not folders:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(f"reject struct<{to_ddl(columns)}>")
        return reader.parquet(
            *self._absolute(folders), recursiveFileLookup=True
        ).select("reject.*")

    def stage(
        self,
        df: DataFrame,
        removing: DataFrame | None = None,
        *,
        is_gathered: bool = False,
        **metrics: Column,
    ) -> StagedWrite:
        """Write `df` without committing it, collecting metrics in the same pass.

        Rows with a non-null `reject` struct go to the quarantine instead of the table.
        Existing rows whose `row_id` is in `removing` are deleted on commit. The result reports
        `row_count` and `reject_count` in addition to `metrics`. Set `is_gathered` to skip the
        spec's rebalance shuffle when `df` is already partitioned to produce large files.
        """
        next_version = self.version + 1
        write_dir = f"write=v{next_version:06d}-{uuid4().hex[:8]}"
        jobs = [
            partial(
                self._write_rows,
                _prepare_for_write(df, self.spec, is_gathered),
                write_dir,
                metrics,
            )
        ]
        if removing is not None:
            jobs.append(partial(self._write_ids, removing, f"removed/{write_dir}"))
        write_metrics, *mask_counts = run_concurrently(self.spark, *jobs)
        reject_folder = (
            f"{write_dir}/rejected=true" if write_metrics["reject_count"] else None
        )
        removals = {f"removed/{write_dir}": count for count in mask_counts if count}
        return StagedWrite(
            next_version,
            self._accepted_folders(write_dir),
            reject_folder,
            removals,
            write_metrics,
        )

    def append(self, staged: StagedWrite, **notes: Any) -> None:
        """Commit a staged write, adding its rows to the table and its rejects to the quarantine."""
        self.replace(staged, partitions=(), **notes)

    def replace(
        self,
        staged: StagedWrite,
        *,
        partitions: Collection | None = None,
        load_name: str | None = None,
        **notes: Any,
    ) -> None:
        """Commit a staged write, overwriting the whole table or the given partitions.

        Its rejects replace those committed under the same `load_name`, so rerunning a load
        doesn't grow the quarantine. Raises `FileExistsError` if another writer has committed
        since staging began.
        """
        manifest = self._current()
        replaced = set(
            manifest.folders
            if partitions is None
            else self._within(manifest.folders, partitions)
        )
        retained = [name for name in manifest.folders if name not in replaced]
        rejects = {
            **manifest.rejects,
            load_name or f"v{staged.version}": staged.reject_folder,
        }
        self._publish(
            staged.version,
            folders=retained + staged.folders,
            rejects={name: folder for name, folder in rejects.items() if folder},
            notes={**manifest.notes, **notes},
            removals={**manifest.removals, **staged.removals} if retained else {},
        )

    def compact(self) -> None:
        """Rewrite the table as a single write if it spans several writes or has deletes."""
        manifest = self._current()
        if (
            manifest.removals
            or len({name.split("/")[0] for name in manifest.folders}) > 1
        ):
            self.replace(self.stage(self.read()))

    def reset(self) -> None:
        """Commit an empty version with no rows, quarantine or metadata."""
        self._publish(self.version + 1)

    def _write_rows(
        self, df: DataFrame, write_dir: str, metrics: Mapping[str, Column]
    ) -> dict:
        spec, observation = self.spec, Observation()
        observed = df.observe(
            observation,
            expr("count_if(NOT rejected) AS row_count"),
            expr("count_if(rejected) AS reject_count"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
        ]
        reject_cols = ["reject", "rejected"] if spec.reject_columns else []
        writer = observed.selectExpr(*cast_exprs, *reject_cols).write.partitionBy(
            spec.folder_levels
        )
        writer.parquet(f"{self._folder.path}/{write_dir}")
        return observation.get

    def _write_ids(self, df: DataFrame, folder: str) -> int:
        row_id = self.spec.row_id
        observation = Observation()
        masks = df.groupBy(bitmap_word_index(row_id).alias("word")).agg(
            expr(f"bigint(min({row_id})) AS removed_id"),
            bit_or(bitmap_bit_mask(row_id)).alias("removed_bits"),
        )
        observed = masks.drop("word").observe(observation, F.count("*").alias("masks"))
        observed.write.parquet(f"{self._folder.path}/{folder}")
        return observation.get["masks"]

    def _without_removed(self, df: DataFrame, removals: Mapping[str, int]) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self._folder.path}/removed")
        reader = reader.schema("removed_id bigint, removed_bits bigint")
        # Delete files written without bitmasks have one row per id.
        deletes = reader.parquet(*self._absolute(removals)).select(
            bitmap_word_index("removed_id").alias("removed_word"),
            coalesce("removed_bits", bitmap_bit_mask("removed_id")).alias(
                "removed_bits"
            ),
            expr(f"{_WRITE_VERSION_EXPR} AS removed_in"),
        )
        is_deleted = (
            (bitmap_word_index(self.spec.row_id) == col("removed_word"))
            & (bitmap_bit_mask(self.spec.row_id).bitwiseAND(col("removed_bits")) != 0)
            & expr(f"{_WRITE_VERSION_EXPR} < removed_in")
        )
        deletes = broadcast_if_small(deletes, sum(removals.values()), row_bytes=32)
        return df.join(deletes, is_deleted, "left_anti")

    def _accepted_folders(self, write_dir: str) -> list[str]:
        parent = (
            f"{write_dir}/rejected=false" if self.spec.reject_columns else write_dir
        )
        if not self.spec.partition_by:
            return [parent] if self._folder.has(parent) else []
        names = self._folder.names(parent)
        return [
            f"{parent}/{name}"
            for name in names
            if name.startswith(self.spec.partition_by)
        ]

    def _publish(self, number: int, **manifest_fields: Any) -> None:
        manifest = _Version(number, to_ddl(self.spec.columns), **manifest_fields)
        self._folder.create_text(
            _version_file(number), json.dumps(asdict(manifest), indent=1)
        )
        self._seen = manifest

    def _current(self) -> _Version:
        """Return the latest manifest. Versions are gapless, so galloping search avoids listing."""
        number, step = self._seen.number, 1
        while step:
            if self._folder.has(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._seen.number:
            self._seen = self._load(number)
        return self._seen

    def _load(self, number: int) -> _Version:
        if not number:
            return _Version()
        return _Version(**json.loads(self._folder.read_text(_version_file(number))))

    def _within(self, folders: Sequence[str], partitions: Collection) -> list[str]:
        partition_dirs = {f"{self.spec.partition_by}={value}" for value in partitions}
        return [name for name in folders if name.rsplit("/", 1)[-1] in partition_dirs]

    def _absolute(self, folders: Collection[str]) -> list[str]:
        return [f"{self._folder.path}/{name}" for name in folders]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.spec.columns)
        reader = self.spark.read.option("basePath", self._folder.path)
        return reader.schema(to_ddl(self.spec.columns)).parquet(
            *self._absolute(folders)
        )


def _prepare_for_write(df: DataFrame, spec: TableSpec, is_gathered: bool) -> DataFrame:
    """Add the `rejected` flag and, if needed, rebalance by the output partition columns."""
    if "reject" not in df.columns:
        null_reject = expr(f"CAST(NULL AS struct<{to_ddl(spec.reject_columns or {})}>)")
        df = df.withColumn("reject", null_reject)
    df = df.withColumn("rejected", isnotnull("reject"))
    needs_shuffle = spec.partition_by and spec.gather and not is_gathered
    return df.hint("rebalance", *spec.folder_levels) if needs_shuffle else df


def _version_file(number: int) -> str:
    return f"_versions/{number:06d}.json"


def as_rejects(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Wrap rows in a `reject` struct for the quarantine, ready to union with the accepted rows."""
    return df.selectExpr(f"struct({', '.join(spec.reject_columns)}) AS reject")
