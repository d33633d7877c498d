"""Daily collection totals per region, handling duplicates, corrections and late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from coverbook.functions.dates import parse_date
from coverbook.functions.money import sum_or_zero
from coverbook.functions.text import normalize_code
from coverbook.operators.columns import union_all
from coverbook.operators.joins import IncrementalKeyFilter, build_key_range_filter
from coverbook.plans.views import (
    PAID_DATE,
    TRANSACTION_IDENTITY,
    with_transaction_identity,
)
from coverbook.runtime import run_concurrently
from coverbook.sources.feeds import FEED_ORDER
from coverbook.sources.warehouse import Warehouse, log_table_name
from coverbook.streaming.batches import MicroBatch, read_feed_stream, start

TOTALS_TABLE = "daily_collections"
LOG_TABLE = log_table_name(TOTALS_TABLE)

_GROUP_KEYS = ("paid_on", "region_code")
_AMOUNT_COLUMNS = ("collected", "late_fees")


def watch_collections(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Update the totals with the transaction rows that arrive in ``inbox``."""
    stream = build_collection_entries(
        read_feed_stream(warehouse.spark, "txn_feed", inbox)
    )
    return start(warehouse, "collections", stream, update_totals, every, [LOG_TABLE])


def build_collection_entries(transactions: DataFrame) -> DataFrame:
    """Return each transaction row's potential contribution to the totals."""
    return transactions.select(
        "txn_id",
        *FEED_ORDER,
        parse_date(PAID_DATE).alias("paid_on"),
        normalize_code("region_name").alias("region_code"),
        col("transaction_amt").alias("collected"),
        col("late_fee").alias("late_fees"),
    )


def update_totals(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Add a batch of collection entries to the totals and retract the entries they supersede."""
    clustered = batch.rows.repartitionByRange("txn_id", "row_id").sortWithinPartitions(
        "txn_id"
    )
    logged = batch.log(warehouse, LOG_TABLE, clustered)
    deltas = _summed(
        _compute_adjustments(batch.rows, find_matching_log_entries(logged, batch.rows))
    )
    stored_totals = warehouse.read_or_empty(TOTALS_TABLE, deltas.schema)
    totals = _summed(stored_totals.unionByName(deltas)).filter("transactions > 0")
    warehouse.replace(TOTALS_TABLE, totals, label=batch.label)


def find_matching_log_entries(logged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the log entries for the incoming transactions, using ID ranges for data skipping."""
    range_filter, key_filter = run_concurrently(
        logged.sparkSession,
        lambda: build_key_range_filter(incoming, "txn_id"),
        lambda: IncrementalKeyFilter(incoming.select("txn_id")),
    )
    return key_filter.affected(logged.filter(range_filter))


def _compute_adjustments(incoming: DataFrame, logged: DataFrame) -> DataFrame:
    """Return the new entry and the negated old entry for each transaction the batch changes."""
    entry = struct(*_GROUP_KEYS, *_AMOUNT_COLUMNS)
    sort_key = struct(*FEED_ORDER)
    return (
        with_transaction_identity(
            union_all([incoming, logged.withColumn("is_earlier", lit(True))])
        )
        .groupBy(*TRANSACTION_IDENTITY)
        .agg(
            max_by(entry, sort_key).alias("new"),
            max_by(entry, when(col("is_earlier"), sort_key)).alias("old"),
        )
        .filter("new IS DISTINCT FROM old")
        .selectExpr("stack(2, 1, new, -1, old) AS (transactions, entry)")
        .selectExpr("transactions", "entry.*")
        .filter("paid_on IS NOT NULL")
        .withColumns(
            {
                name: expr(f"if(transactions > 0, {name}, -{name})")
                for name in _AMOUNT_COLUMNS
            }
        )
    )


def _summed(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_KEYS).agg(
        F.sum("transactions").alias("transactions"),
        *[sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS],
    )
