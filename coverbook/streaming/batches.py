"""Exactly-once micro-batch processing of new files in a directory.

The jobs must handle rows that arrive months late and retain keys that are inactive for years, so
they use no watermark and keep their state in warehouse tables rather than in executor memory.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from coverbook.runtime import scratch_scope
from coverbook.sources.feeds import SCHEMAS
from coverbook.sources.folders import INBOX_OPTIONS, read_json
from coverbook.sources.warehouse import Warehouse


class CheckpointMismatchError(RuntimeError):
    """A job's tables were written under another checkpoint, so it can't tell what is new."""


class MicroBatch(NamedTuple):
    """A micro-batch. After a failure, Spark replays the same rows with the same ``number``."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def label(self) -> str:
        """The idempotency key for this batch's writes."""
        return f"batch_{self.number}_{self.stream_id}"

    def log(
        self,
        warehouse: Warehouse,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Idempotently append ``df`` with this ``batch_no``; return rows from earlier batches."""
        tagged = df.withColumn("batch_no", lit(self.number).cast("bigint"))
        warehouse.append(table, tagged, label=self.label, partition_by=partition_by)
        return (
            warehouse.read(table)
            .filter(col("batch_no") < self.number)
            .select(*df.columns)
        )

    def check_origin(self, warehouse: Warehouse, table: str) -> None:
        """Raise if the table contains batches written under a different checkpoint."""
        labels = [
            name
            for name in warehouse.folder(table).labels()
            if name.startswith("batch_")
        ]
        if not all(label.endswith(self.stream_id) for label in labels):
            raise CheckpointMismatchError(
                f"{table} was loaded under another checkpoint. Restore it or use a new warehouse."
            )


def read_feed_stream(spark: SparkSession, feed: str, inbox: str) -> DataFrame:
    """Read the Parquet files in ``inbox`` as a stream, using the feed's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[feed]).options(**INBOX_OPTIONS).parquet(inbox)
    )


def start(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    load_batch: Callable[[Warehouse, MicroBatch], object],
    every: str | None,
    labelled_tables: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that calls ``load_batch`` per micro-batch, resuming from the job's checkpoint.

    ``every`` is a trigger interval such as "5 minutes"; with None the query processes the available
    data and stops. The checkpoint is stored in the warehouse, alongside the job's tables. The
    ``labelled_tables`` rely on it to avoid loading a file twice, so the job fails if it was
    replaced.
    """
    checkpoint = f"{warehouse.location}/_checkpoints/{job_name}"

    def process_batch(df: DataFrame, batch_id: int) -> None:
        stream_id = read_json(warehouse.spark, f"{checkpoint}/metadata")["id"]
        batch = MicroBatch(df, batch_id, stream_id.replace("-", ""))
        for table in labelled_tables:
            batch.check_origin(warehouse, table)
        with scratch_scope(warehouse.spark):
            load_batch(warehouse, batch)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)
