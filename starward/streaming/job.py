"""Shared streaming utilities: the file source, checkpointing and exactly-once upserts."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set, count, expr
from pyspark.sql.streaming import StreamingQuery

from starward.operators.joins import fits_broadcast_limit
from starward.sources.schemas import TABLE_SCHEMAS, to_ddl
from starward.sources.stored import StoredTable

# By default Spark ignores files modified over a week before the newest one, which can skip copies.
SOURCE_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": 1000}

_IDS_PER_BLOCK = 1 << 22
_BLOCKS = 1024
_STRIPES = 64


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Run `process_batch` per micro-batch, at the interval `every` or, if unset, until caught up."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_dir)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files of the `source` table from an input folder.

    The job's tables and checkpoint are stored under `location`. Spark replays interrupted batches,
    so each table commits the batch id with its data and applies each batch exactly once.
    """

    source: str

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest batch."""

    def start(
        self, inbox: str, every: str | None = None, **options: str | int
    ) -> StreamingQuery:
        """Poll `inbox` at the interval `every`, e.g. '1 minute'. `options` go to the file source."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[self.source]))
        stream_df = reader.options(**{**SOURCE_OPTIONS, **options}).parquet(inbox)
        return start_stream(stream_df, self.apply, f"{self.location}/_progress", every)

    def catch_up(self, inbox: str, **options: str | int) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(inbox, **options).awaitTermination()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch has already been committed to the table."""
    return table.notes.get("batch_id", -1) >= batch_id


def id_block(id_column: str) -> Column:
    """Return the id's range partition (block), so a batch of recent ids affects few partitions."""
    return expr(f"CAST(pmod({id_column} DIV {_IDS_PER_BLOCK}, {_BLOCKS}) AS int)")


def id_stripe(id_column: str) -> Column:
    """Return the id's subrange (stripe) within its block. Each goes to one task and one file."""
    return expr(
        f"CAST(pmod({id_column} DIV {_IDS_PER_BLOCK // _STRIPES}, {_STRIPES}) AS int)"
    )


def upsert(
    table: StoredTable,
    batch_id: int,
    incoming: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Upsert `incoming`, replacing the stored rows for its ids with `merge(stored, incoming)`.

    Only the partitions containing those ids are read. If the ids fit the broadcast limit, only
    their rows are merged and written. Otherwise, filtering by id would shuffle the partitions, now
    and on every later read, so they are merged and overwritten in full: `merge` must preserve the
    rows of ids absent from `incoming`. `incoming` is evaluated more than once.
    """
    if is_batch_committed(table, batch_id):
        return
    row_id = table.spec.row_id
    incoming = incoming.withColumn("block", id_block(row_id))
    blocks, row_count = incoming.agg(collect_set("block"), count("*")).first()
    stored = table.read(blocks)
    if fits_broadcast_limit(row_count, row_bytes=32):
        stored = stored.join(broadcast(incoming.select(row_id)), row_id, "left_semi")
        table.append(
            table.stage(merge(stored, incoming), removing=stored), batch_id=batch_id
        )
    else:
        table.replace(
            table.stage(merge(stored, incoming)), partitions=blocks, batch_id=batch_id
        )
