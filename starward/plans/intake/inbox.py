"""Track processed files so that load cost scales with new data rather than the full history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, max_by, xxhash64

from starward.operators.joins import balanced_join
from starward.sources.drops import DropFolder
from starward.sources.schemas import DELIVERY_COLUMNS
from starward.sources.stored import StagedWrite, StoredTable, TableSpec

_FILE_KEY = ["folder", "file_name"]


class NewFiles:
    """Provides the `lines` of the files of one kind that have not yet been loaded into `location`.

    A file outside an arrival subfolder is reread if its modification time has changed. If its
    content is unchanged, it was only touched or copied, and its lines are skipped.
    """

    def __init__(self, drops: DropFolder, kind: str, location: str):
        spec = TableSpec(
            f"{kind}_deliveries", {**DELIVERY_COLUMNS, "content": "bigint"}
        )
        self._ledger = StoredTable(drops.spark, location, spec)
        processed = self._ledger.read() if self._ledger.exists else None
        self.lines = drops.lines(kind, processed)
        content_hash = bit_xor(xxhash64("line_no", "line_text")).alias("content")
        self._opened = self.lines.groupBy(*DELIVERY_COLUMNS).agg(content_hash)
        self._draft = None
        if processed is not None:
            self.lines = self._without_touched(
                processed, drops.files(kind).filter("is_stamped")
            )

    def stage_entries(self) -> StagedWrite:
        """Stage the ledger entries once, without committing. Can run concurrently with the load."""
        self._draft = self._draft or self._ledger.stage(self._opened)
        return self._draft

    def mark_taken(self) -> None:
        """Mark the files as processed.

        Call this last. A crash before this call causes a reload, so the load must be idempotent.
        """
        self._ledger.append(self.stage_entries())

    def _without_touched(
        self, processed: DataFrame, timestamped_files: DataFrame
    ) -> DataFrame:
        latest_hashes = processed.groupBy(*_FILE_KEY).agg(
            max_by("content", "received_at").alias("content")
        )
        staged_entries = self._ledger.read_draft(self.stage_entries())
        unchanged = staged_entries.join(latest_hashes, [*_FILE_KEY, "content"], "semi")
        touched = unchanged.join(timestamped_files, list(DELIVERY_COLUMNS), "anti")
        return balanced_join(
            self.lines, touched, list(DELIVERY_COLUMNS), "anti", spread_by=["line_no"]
        )
