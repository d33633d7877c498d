"""Streaming enrichment of transactions with point-in-time policy and customer attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coverbook.operators.joins import join_as_of
from coverbook.plans.views import with_txn_date
from coverbook.sources.warehouse import Warehouse
from coverbook.star import tables
from coverbook.streaming.batches import MicroBatch, read_feed_stream, start

ENRICHED_TABLE = "fact_enriched_txn"

_TRANSACTION_COLUMNS = (
    "row_id",
    "txn_id",
    "policy_id",
    "customer_id",
    "txn_date",
    "transaction_amt",
)
_DIMENSION_ATTRIBUTES = (
    (tables.POLICY, ("policy_type", "policy_status")),
    (tables.CUSTOMER, ("customer_segment", "marital_status")),
)


def watch_transactions(
    star: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Enrich every transaction row that arrives in ``inbox`` from the stored SCD dimensions."""
    stream = with_txn_date(read_feed_stream(star.spark, "txn_feed", inbox)).select(
        *_TRANSACTION_COLUMNS
    )
    return start(star, "enrichment", stream, append_enriched, every, [ENRICHED_TABLE])


def append_enriched(star: Warehouse, batch: MicroBatch) -> None:
    """Enrich the batch and append it idempotently. Dimensions are re-read for every batch."""
    star.append(
        ENRICHED_TABLE, _enrich_transactions(star, batch.rows), label=batch.label
    )


def _enrich_transactions(star: Warehouse, df: DataFrame) -> DataFrame:
    for table, attributes in _DIMENSION_ATTRIBUTES:
        versions = table.read(star).select(
            table.business_key, *attributes, *tables.VALIDITY_COLUMNS
        )
        df = join_as_of(df, versions, table.business_key, "txn_date")
    return df
