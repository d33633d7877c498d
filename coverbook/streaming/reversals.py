"""Streaming matching of reversals to candidate payments, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    explode,
    expr,
    floor,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from coverbook.functions.dates import parse_date
from coverbook.operators.joins import (
    IncrementalKeyFilter,
    broadcast_if_small,
    lookup,
    anti_join,
)
from coverbook.plans.views import PAID_DATE
from coverbook.runtime import materialize
from coverbook.sources.warehouse import Warehouse, log_table_name
from coverbook.streaming.batches import MicroBatch, read_feed_stream, start

PAIRS_TABLE = "reversal_pairs"
LOG_TABLE = log_table_name(PAIRS_TABLE)
MAX_DAYS_APART = 60

_JOIN_KEYS = ("policy_id", "installment_number", "amount")


def watch_reversals(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Match the payments and reversals among the transaction rows that arrive in ``inbox``."""
    stream = extract_payments_and_reversals(
        read_feed_stream(warehouse.spark, "txn_feed", inbox)
    )
    return start(warehouse, "reversals", stream, emit_pairs, every, [LOG_TABLE])


def extract_payments_and_reversals(transactions: DataFrame) -> DataFrame:
    """Return payments and reversals with no nulls and a positive ``amount`` paid or reversed."""
    normalized = transactions.select(
        "txn_id",
        "policy_id",
        "installment_number",
        expr("if(is_reversal, -transaction_amt, transaction_amt) AS amount"),
        expr("nvl(is_reversal, false) AS is_reversal"),
        parse_date(PAID_DATE).alias("day"),
    )
    return (
        normalized.dropna()
        .filter("amount > 0")
        .withColumn("period", _period(col("day")))
    )


def emit_pairs(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Log a batch of payments and reversals for future matching, and append the new matched pairs.

    Every new pair includes at least one new row, so stored rows are never joined to each other.
    """
    incoming = materialize(batch.rows.distinct())
    clustered = incoming.repartitionByRange("period", "policy_id", "txn_id")
    logged = batch.log(warehouse, LOG_TABLE, clustered, partition_by="period")
    existing = materialize(find_match_candidates(logged, incoming))
    new = materialize(anti_join(incoming, existing, incoming.columns))
    pairs = _match_payments_to_reversals(new, new.union(existing)).union(
        _match_payments_to_reversals(existing, new)
    )
    warehouse.append(PAIRS_TABLE, pairs, label=batch.label)


def find_match_candidates(logged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the logged rows for the incoming policies, pruned to the same and adjacent periods."""
    periods = incoming.agg(collect_set("period")).first()[0]
    period_filter = col("period").isin(
        {period + offset for period in periods for offset in (-1, 0, 1)}
    )
    return (
        IncrementalKeyFilter(incoming.select("policy_id"))
        .affected(logged.filter(period_filter))
        .distinct()
    )


def _match_payments_to_reversals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the payments in ``left`` to the matching reversals in ``right``.

    Adding the period to the join keys avoids a Cartesian product within a high-volume policy.
    """
    payments = left.filter("NOT is_reversal").selectExpr(
        *_JOIN_KEYS, "period", "txn_id AS payment_txn_id", "day AS paid_on"
    )
    periods = sequence(_period(col("day") - MAX_DAYS_APART), "period")
    reversals = (
        right.filter("is_reversal")
        .withColumn("period", explode(periods))
        .selectExpr(
            *_JOIN_KEYS, "period", "txn_id AS reversal_txn_id", "day AS reversed_on"
        )
    )
    in_window = datediff("reversed_on", "paid_on").between(0, MAX_DAYS_APART)
    join_keys = [*_JOIN_KEYS, "period"]
    pairs = lookup(
        payments, broadcast_if_small(reversals), join_keys, how="inner", where=in_window
    )
    return pairs.select(
        "reversal_txn_id", "payment_txn_id", *_JOIN_KEYS, "paid_on", "reversed_on"
    )


def _period(date_col: Column) -> Column:
    return floor(unix_date(date_col) / (MAX_DAYS_APART + 1)).cast("int")
