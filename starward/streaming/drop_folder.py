"""Load the clinics' CSV files into the operational tables as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starward.plans.intake.patient_files import load_patients
from starward.plans.intake.visit_loads import load_visits
from starward.sources.drops import DropFolder
from starward.sources.stored import StoredTable
from starward.streaming.job import SOURCE_OPTIONS, start_stream


def watch_drop_folder(
    drop_folder: DropFolder,
    table: StoredTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load each new visit or patient file into `table` once, tracking progress in `checkpoint_dir`.

    Both loads are idempotent, so replaying a batch is safe.
    """
    table_name = table.spec.name

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lines = drop_folder.number_lines(table_name, batch_df)
        if table_name == "visits":
            load_visits(table, lines, drop_folder.layouts)
        else:
            load_patients(table, lines)

    return start_stream(
        drop_folder.text_stream(table_name, **SOURCE_OPTIONS),
        load_batch,
        checkpoint_dir,
        every,
    )
