"""Merge redelivered and corrected records into a table with one row per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, struct

from coverbook.functions.dates import month_key
from coverbook.operators.columns import union_all
from coverbook.operators.joins import IncrementalKeyFilter, filter_new_rows
from coverbook.plans.staging import staged_transactions
from coverbook.plans.views import (
    DUE_DATE,
    PAID_DATE,
    TRANSACTION_IDENTITY,
    with_transaction_identity,
)
from coverbook.runtime import materialize, scratch_scope
from coverbook.sources.feeds import FEED_ORDER
from coverbook.sources.warehouse import SET_ASIDE_COLUMN, Warehouse

MERGED_TABLE = "merged_transactions"
MERGED_COLUMNS = (
    "row_id",
    "batch_date",
    "txn_id",
    "customer_id",
    "policy_id",
    "installment_number",
    DUE_DATE,
    PAID_DATE,
    "transaction_amt",
    "late_fee",
    "payment_status",
)

_MONTH_COLUMN = "batch_month"


def merge_transactions(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Upsert transactions, keeping the latest record for each, and return the table.

    Runs are idempotent and may happen in any order: the ids of all merged rows are stored as hidden
    rows in the same write, so no delivery is counted twice. The table is partitioned by batch
    month, and a run writes only the transactions that it changes.
    """
    incoming = staged_transactions(transactions.select(*MERGED_COLUMNS))
    existing = warehouse.find(MERGED_TABLE, with_aside=True)
    if existing is None:
        return warehouse.replace(
            MERGED_TABLE, _merge_rows(incoming), partition_by=_MONTH_COLUMN
        ).drop(_MONTH_COLUMN)

    with scratch_scope(warehouse.spark):
        months = incoming.agg(collect_set(month_key("batch_date"))).first()[0]
        merged_ids = existing.filter(
            col(SET_ASIDE_COLUMN) & col(_MONTH_COLUMN).isin(months)
        )
        incoming = materialize(filter_new_rows(incoming, merged_ids, ["row_id"]))
        key_filter = IncrementalKeyFilter(incoming.select("txn_id"))
        matched = materialize(
            key_filter.affected(existing.filter(~col(SET_ASIDE_COLUMN)))
        )
        table = warehouse.update(
            MERGED_TABLE,
            matched,
            _merge_rows(incoming, matched),
            ["row_id", SET_ASIDE_COLUMN],
        )
    return table.drop(_MONTH_COLUMN)


def _merge_rows(incoming: DataFrame, *matched: DataFrame) -> DataFrame:
    candidates = incoming.selectExpr(
        "*", "1L AS deliveries", "batch_date AS first_batch_date"
    )
    merged_ids = incoming.selectExpr(*FEED_ORDER, f"true AS {SET_ASIDE_COLUMN}")
    merged = union_all([_newest(union_all([candidates, *matched])), merged_ids])
    return merged.withColumn(_MONTH_COLUMN, month_key("batch_date"))


def _newest(candidates: DataFrame) -> DataFrame:
    return (
        with_transaction_identity(candidates)
        .groupBy(*TRANSACTION_IDENTITY)
        .agg(
            max_by(struct(*MERGED_COLUMNS), struct(*FEED_ORDER)).alias("winner"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_batch_date").alias("first_batch_date"),
        )
        .selectExpr(
            "winner.*", "deliveries", "first_batch_date", f"false AS {SET_ASIDE_COLUMN}"
        )
    )
