"""Stream new-patient files and route their lines by email validity."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from starward.scratch import checkpoint_and_measure
from starward.session import run_concurrently
from starward.sources.frames import union_by_name
from starward.sources.patient_lines import email_fault, parse_patient_lines
from starward.sources.stored import StoredTable, TableSpec
from starward.streaming.job import StreamJob, is_batch_committed

logger = logging.getLogger(__name__)

_COLUMNS = {
    "line_id": "bigint",
    "output_name": "string",
    "reason": "string",
    "folder": "string",
    "email": "string",
    "line_text": "string",
}


class NewPatientSplit(StreamJob):
    """Appends every data line to the `valid` or `invalid` table, and logs each batch's counts."""

    source = "patient_lines"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.outputs = {
            name: StoredTable(spark, location, TableSpec(name, _COLUMNS))
            for name in ("valid", "invalid")
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        routed_lines, counts = checkpoint_and_measure(
            parse_patient_lines(batch_df)
            .withColumn("reason", email_fault())
            .withColumn("output_name", expr("if(reason IS NULL, 'valid', 'invalid')"))
            .select(*_COLUMNS),
            valid=expr("count_if(reason IS NULL)"),
            invalid=count("reason"),
        )

        def append_to_output(name: str) -> None:
            table = self.outputs[name]
            if not is_batch_committed(table, batch_id):
                staged = table.stage(routed_lines.filter(f"output_name = '{name}'"))
                table.append(staged, batch_id=batch_id)

        run_concurrently(
            self.spark, *(partial(append_to_output, name) for name in self.outputs)
        )
        logger.info(
            "batch %d: %d valid, %d invalid",
            batch_id,
            counts["valid"],
            counts["invalid"],
        )

    def result(self) -> DataFrame:
        return union_by_name(table.read() for table in self.outputs.values())
