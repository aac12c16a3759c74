"""Helpers for running Python in Spark tasks: size-bounded text batches and shared storage I/O."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from starward.scratch import get_scratch_root
from starward.sources.filesystem import Folder

_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHIPPING_LOCK = threading.Lock()


def _prepare_workers(spark: SparkSession) -> None:
    # By default a text batch is tens of megabytes, and a task holds several copies of it off-heap.
    # Lower the limit unless the session already sets one.
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers once, so they don't need it installed."""
    folder = Folder(spark, get_scratch_root(spark))
    name = f"{_PACKAGE_DIR.name}-tasks.zip"
    with _SHIPPING_LOCK:
        is_shipped = any(path.endswith(name) for path in spark.sparkContext.listFiles)
        # A package that isn't a directory came from an archive, which Spark already distributes.
        if is_shipped or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        folder.create_file(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(name, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, batch_bytes: int = 2 << 20
) -> Column:
    """Apply `func` to the sanitized `text` column in size-bounded batches of whole texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in split_by_size(pc.binary_length(texts).to_numpy(), batch_bytes):
                yield func(texts[chunk].cast(pa.string()))
        # The Python worker outlives the task, and later stages may need this memory for the JVM.
        pa.default_memory_pool().release_unused()

    return batch_udf(process_batches, return_type)(sanitize_text())


def batch_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once per row, even if a filter uses its result."""
    _prepare_workers(SparkSession.active())
    # Predicate pushdown would copy a deterministic UDF into the filter and evaluate it again.
    return arrow_udf(func, return_type).asNondeterministic()


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `func` with `mapInArrow` after preparing the workers to run this package."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices of similar total size, each over `limit` by at most its last item."""
    total = int(sizes.sum()) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) * -(-total // limit) // total
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def open_file(path: str) -> pa.NativeFile:
    """Open a file on shared storage for random access."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


def task_file_name(suffix: str) -> str:
    """Return a file name that is stable across task attempts and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` on success.

    A failed attempt leaves a hidden file behind, and a retry overwrites any earlier output.
    """
    filesystem, fs_path = _locate(folder)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/_{uuid4().hex}.pending"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{fs_path}/{name}")


def resolve_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an output folder, which must be missing or empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(folder.path)
    return folder.path


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
