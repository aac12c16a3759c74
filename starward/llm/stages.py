"""Run corpus stages with persistent checkpoints, so that a failed run can resume."""

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starward.llm.queries import read_table
from starward.sources.filesystem import Folder

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_PLAN_FILE = "_plan.txt"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Apply `stages` to the `documents` table in `data_dir` and return the final output.

    Each stage's output is written as Parquet and moved to `<output_dir>/<number>_<stage>` only when
    complete. Completed stages are skipped, so use a new `output_dir` if the documents change.
    Raises `FileExistsError` if `output_dir` was used with a different `data_dir` or stage list.
    """
    folder = Folder(spark, output_dir)
    plan = "\n".join([str(data_dir), *dict(stages)])
    if not folder.has(_PLAN_FILE):
        folder.create_text(_PLAN_FILE, plan)
    elif folder.read_text(_PLAN_FILE) != plan:
        raise FileExistsError(f"{folder.path} holds the results of another run")

    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(stages, 1):
        output_name = f"{number}_{name}"
        temp_name = f"_pending/{name}-{uuid4().hex[:12]}"
        if folder.has(output_name):
            logger.info("the stage %s has its result already", name)
        else:
            stage(spark, docs, data_dir).write.parquet(f"{folder.path}/{temp_name}")
            folder.move(temp_name, output_name)
        docs = spark.read.parquet(f"{folder.path}/{output_name}")
    return docs
