"""Read the clinics' daily files from the drop folder as one row per text line.

    drops/harbor/20251203Visits.csv
    drops/harbor/20251203NewPatients.csv
    drops/harbor/20251206T021500/20251203Visits.csv

Each clinic has its own folder. A file's `received_at` is its modification time, unless it is in a
subfolder named with an arrival timestamp, which allows redelivery without overwriting the original.
Visit and patient files are identified by file name. If names are unreliable, each kind can use its
own root (`drops/visits/harbor/...` and `drops/patients/harbor/...`), where every file is read.
"""

import logging
import re
from dataclasses import dataclass, field
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    timestamp_add,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    url_decode,
    when,
)

from starward.functions.dates import file_date
from starward.operators.joins import broadcast_if_small
from starward.scratch import checkpoint, checkpoint_and_measure
from starward.session import run_concurrently
from starward.sources.filesystem import Folder
from starward.sources.frames import create_empty_df, union_by_name
from starward.sources.schemas import DELIVERY_COLUMNS, LINE_COLUMNS
from starward.sources.visit_lines import VISIT_LAYOUTS, Layouts

logger = logging.getLogger(__name__)

FILE_PATTERNS = {"visits": "*Visits*", "patients": "*NewPatients*"}
ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"

_GLOB_METACHAR = re.compile(r"[][{}*?\\]")
_BLOCK_KEY = ["file_path", "file_block_start", "file_modification_time"]
_TEXT_COLUMNS = ["value", *(f"_metadata.{name}" for name in _BLOCK_KEY)]


@dataclass(frozen=True)
class DropFolder:
    """A drop folder of UTF-8 files with CRLF or LF line endings. Byte-order marks are stripped.

    Attributes:
        layouts: The visit file layout of each clinic that is expected to deliver files.
        default_date: Date prefixed to file names that don't start with one, so they can be loaded.
    """

    spark: SparkSession
    path: str
    layouts: Layouts = field(default_factory=lambda: VISIT_LAYOUTS)
    default_date: date | None = None

    def files(self, kind: str) -> DataFrame:
        """List the `path` and delivery metadata of each 'visits' or 'patients' file.

        No files are opened. `is_stamped` is true for files in an arrival timestamp subfolder.
        """
        root, options = self._locate(kind)
        if not root.has():
            return create_empty_df(
                self.spark,
                {"path": "string", **DELIVERY_COLUMNS, "is_stamped": "boolean"},
            )
        listing_df = self.spark.read.load(root.path, "binaryFile", **options)
        files_df = listing_df.select(
            "path",
            col("modificationTime").alias("file_modification_time"),
            split(_relative_path("path", root.depth), "/").alias("names"),
        )
        metadata_cols = self._delivery() | {
            "is_stamped": isnotnull(_arrival_time_from_path())
        }
        return files_df.withColumns(metadata_cols).select("path", *metadata_cols)

    def lines(self, kind: str, ingested_df: DataFrame | None = None) -> DataFrame:
        """Read every line of the 'visits' or 'patients' files, including headers and empty lines.

        Deliveries listed in `ingested_df` are skipped without being opened. If a clinic has no
        file for a day on which others delivered, a warning is logged and no error is raised.
        """
        root, options = self._locate(kind)
        if not root.has():
            logger.warning("the drop folder %s is missing", root.path)
            return create_empty_df(self.spark, LINE_COLUMNS)
        list_files, new_df, paths = cache(partial(self.files, kind)), None, [root.path]
        if ingested_df is not None:
            new_df = checkpoint(
                list_files().join(ingested_df, list(DELIVERY_COLUMNS), "left_anti")
            )
            paths = [
                _GLOB_METACHAR.sub(r"\\\g<0>", path)
                for (path,) in new_df.select("path").collect()
            ]
        if not paths:
            return create_empty_df(self.spark, LINE_COLUMNS)
        text_df = (
            self.spark.read.options(**options).text(paths).selectExpr(*_TEXT_COLUMNS)
        )
        lines_df, _ = run_concurrently(
            self.spark,
            lambda: self.number_lines(kind, text_df),
            lambda: self._warn_about_missing(
                kind, list_files(), new_df or list_files()
            ),
        )
        return lines_df

    def text_stream(self, kind: str, **source_options: str | int) -> DataFrame:
        """Stream the files of one kind as raw text; pass each micro-batch to `number_lines`."""
        root, options = self._locate(kind)
        text_df = self.spark.readStream.options(**options, **source_options).text(
            root.path
        )
        return text_df.selectExpr(*_TEXT_COLUMNS)

    def number_lines(self, kind: str, text_df: DataFrame) -> DataFrame:
        """Add delivery metadata and a line number to each line without shuffling the lines.

        `text_df` must contain complete files. Large files are read in multiple blocks, so a line
        number is the position within the block plus the line count of the file's preceding blocks.
        These offsets come from a lookup table with one row per block.
        """
        indexed_df = checkpoint(
            text_df.withColumn("place", monotonically_increasing_id())
        )
        block_window = Window.partitionBy("file_path").orderBy("file_block_start")
        line_offset = F.sum("line_count").over(block_window) - col("line_count")
        blocks_df, metrics = checkpoint_and_measure(
            indexed_df.groupBy(*_BLOCK_KEY)
            .agg(F.min("place").alias("first_place"), count("*").alias("line_count"))
            .withColumn("names", _path_segments(self._locate(kind)[0].depth))
            .withColumns({**self._delivery(), "lines_before": line_offset}),
            count=count("*"),
        )
        blocks_df = broadcast_if_small(blocks_df, metrics["count"], row_bytes=512)
        return indexed_df.join(blocks_df, _BLOCK_KEY).selectExpr(
            "folder",
            "file_name",
            "received_at",
            "CAST(lines_before + place - first_place + 1 AS int) AS line_no",
            "if(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text",
        )

    def _locate(self, kind: str) -> tuple[Folder, dict]:
        options = {"lineSep": "\n", "recursiveFileLookup": True}
        kind_root = Folder(self.spark, f"{self.path}/{kind}")
        if kind_root.has():
            return kind_root, options
        return Folder(self.spark, self.path), {
            **options,
            "pathGlobFilter": FILE_PATTERNS[kind],
        }

    def _delivery(self) -> dict[str, Column]:
        file_name = element_at("names", -1)
        if self.default_date:
            prefixed_name = concat(lit(f"{self.default_date:%Y%m%d}"), file_name)
            file_name = when(isnull(file_date(file_name)), prefixed_name).otherwise(
                file_name
            )
        return {
            "folder": expr("if(size(names) > 1, names[0], '')"),
            "file_name": file_name,
            "received_at": coalesce(_arrival_time_from_path(), _modified_at()),
        }

    def _warn_about_missing(
        self, kind: str, files_df: DataFrame, new_df: DataFrame
    ) -> None:
        expected_folder = when(col("folder").isin(*self.layouts), col("folder"))
        daily_folders = (
            union_by_name([files_df, new_df.withColumn("is_new", lit(True))])
            .groupBy(file_date().alias("day"))
            .agg(
                collect_set(expected_folder).alias("folders"),
                F.max("is_new").alias("is_new"),
            )
            .filter("is_new AND day IS NOT NULL")
            .collect()
        )
        for folder in self.layouts:
            missing = sorted(
                f"{r.day:%Y%m%d}" for r in daily_folders if folder not in r.folders
            )
            if missing or not daily_folders:
                dates_text = ", ".join(missing) or "every day"
                logger.warning(
                    "the %s file of %s is missing for %s", kind, folder, dates_text
                )


def _relative_path(path_col: str, depth: int) -> Column:
    """Return a file's path relative to the drop folder, which is `depth` segments deep."""
    return regexp_replace(path_col, f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")


def _path_segments(depth: int) -> Column:
    encoded_path = replace(_relative_path("file_path", depth), lit("+"), lit("%2B"))
    return split(url_decode(encoded_path), "/")


def _arrival_time_from_path() -> Column:
    subfolder = expr("try_element_at(names, -2)")
    arrival_format = lit(ARRIVAL_FORMAT)
    matches_format = subfolder.rlike(r"\A[0-9]{8}T[0-9]{6}(\.[0-9]{6})?\z")
    is_valid_timestamp = matches_format & isnotnull(
        try_to_timestamp(subfolder, arrival_format)
    )
    return when(is_valid_timestamp, to_timestamp_ntz(subfolder, arrival_format))


def _modified_at() -> Column:
    # Compute from the epoch so the timestamp is independent of the session time zone.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros("file_modification_time"), epoch)
