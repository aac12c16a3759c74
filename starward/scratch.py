"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SETUP_LOCK = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may go without that setting; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(
                "spark.checkpoint.dir", None
            ) or _create_local_folder(sc.master)
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="starward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary tables scoped to a single job."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as Parquet, for compression and column pruning, and read it back."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute small aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint(observed_df), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach small aggregate metrics to `rows`, available once an action runs on the result."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in metrics.items())
    return rows.observe(observation, *metric_exprs), observation
