"""Streaming upserts into the customer history."""

from pyspark.sql.streaming import StreamingQuery

from coverbook.plans.dimensions import upsert_customers
from coverbook.sources.warehouse import Warehouse
from coverbook.streaming.batches import MicroBatch, read_feed_stream, start


def watch_customers(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the customer rows that arrive in ``inbox`` into ``dim_customer``.

    Late-arriving rows are merged chronologically and may split, shorten or replace stored versions.
    """
    stream = read_feed_stream(warehouse.spark, "customer_feed", inbox)
    return start(warehouse, "customers", stream, _upsert_batch, every)


def _upsert_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    upsert_customers(warehouse, batch.rows)
