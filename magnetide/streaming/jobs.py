"""Streaming jobs that write to stored tables with exactly-once semantics.

The streams use no watermark, because readings and catalog entries arrive weeks late and none may be
dropped. Their state therefore grows with the number of keys, which is why ``get_session`` keeps it in
RocksDB instead of on the heap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from magnetide.sources.store import Store, StoredTable

BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. Resumes from its checkpoint regardless of the trigger used."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new input at the given trigger interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def build_upsert_job(stream: DataFrame, table: StoredTable) -> StreamJob:
    """Build a job that upserts the changed rows from each micro-batch of an aggregated stream."""
    return _build_idempotent_job(stream, table, table.upsert)


def build_update_job(
    stream: DataFrame, table: StoredTable, process_batch: BatchWriter
) -> StreamJob:
    """Build a job that calls ``process_batch`` with each micro-batch's changed rows and tag.

    ``process_batch`` must finish by writing to ``table`` with that tag.

    The batch is staged to storage first, so ``process_batch`` can read it repeatedly without re-running
    the stateful operator, and adaptive query execution can plan its joins from the actual batch size.
    """
    staging = Store(table.spark, table.path)
    return _build_idempotent_job(
        stream,
        table,
        lambda batch_df, tag: process_batch(staging.keep("batch", batch_df), tag),
    )


def upsert_once(
    table: StoredTable, df: DataFrame, tag: str, *, remove: DataFrame | None = None
) -> None:
    """Upsert into an auxiliary table, unless an earlier attempt at the same batch already committed."""
    if table.tag() != tag:
        table.upsert(df, tag, remove=remove)


def get_time_bounds(batch_df: DataFrame) -> tuple[Column, Column]:
    """Return a batch's min and max ``datetime`` as literals, so that scans of stored tables can skip files."""
    bounds = batch_df.select(
        unix_micros(F.min("datetime")), unix_micros(F.max("datetime"))
    ).first()
    min_time, max_time = (
        timestamp_micros(lit(micros).cast("long")) for micros in bounds
    )
    return min_time, max_time


def _build_idempotent_job(
    stream: DataFrame, table: StoredTable, process_batch: BatchWriter
) -> StreamJob:
    """Build a job that skips the write for a micro-batch that was already committed.

    Spark replays an in-flight batch after a restart, and the table's tag shows whether it was committed.
    The checkpoint is stored in the table's directory, since batch IDs are meaningless without it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.tag() == tag:
            # Spark only commits the streaming state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, tag)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    return StreamJob(
        writer.foreachBatch(write_batch), lambda: table.read(missing_ok=True)
    )
