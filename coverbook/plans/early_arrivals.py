"""Early-arriving facts: hold transactions until their policy and customer have arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit

from coverbook.operators.joins import broadcast_if_small, lookup, filter_new_rows
from coverbook.runtime import run_concurrently
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import (
    SET_ASIDE_COLUMN,
    OPEN_PARTITION,
    Warehouse,
    rejects_table_name,
)

RELEASED_TABLE = "released_transactions"
WAITING_TABLE = "waiting_transactions"

_WAITED_FOR_EXPR = """CASE
    WHEN policy_known_from <= batch_date AND customer_known_from <= batch_date THEN NULL
    WHEN customer_known_from <= batch_date THEN 'policy'
    WHEN policy_known_from <= batch_date THEN 'customer'
    ELSE 'both' END"""
_RELEASED_ON_EXPR = """CASE WHEN policy_known_from IS NOT NULL AND customer_known_from IS NOT NULL
    THEN greatest(batch_date, policy_known_from, customer_known_from) END"""


def release_transactions(feeds: Feeds, warehouse: Warehouse) -> None:
    """Load new transactions whose policy and customer ids are known, and hold the rest as pending.

    Pending rows from earlier runs are retried. Released and pending rows are stored in one write,
    so a crash can't lose or duplicate a row. Rows with a null id can never be released and are
    quarantined. Runs must follow batch order and are idempotent.
    """
    transactions = feeds.transactions
    has_ids = isnotnull("policy_id") & isnotnull("customer_id")
    rejects = transactions.filter(~has_ids).withColumn("reason", lit("missing id"))
    candidates, policies, customers, _ = run_concurrently(
        warehouse.spark,
        lambda: _union_new_and_pending(warehouse, transactions.filter(has_ids)),
        lambda: _update_known_ids(warehouse, feeds.policies, "policy"),
        lambda: _update_known_ids(warehouse, feeds.customers, "customer"),
        lambda: warehouse.append_unseen(
            rejects_table_name(RELEASED_TABLE), rejects, ["row_id"]
        ),
    )
    joined = lookup(lookup(candidates, policies, "policy_id"), customers, "customer_id")
    classified = joined.selectExpr(
        *candidates.columns,
        f"{_WAITED_FOR_EXPR} AS waited_for",
        f"{_RELEASED_ON_EXPR} AS released_on",
        f"nvl(year(released_on), {OPEN_PARTITION}) AS release_year",
        f"released_on IS NULL AS {SET_ASIDE_COLUMN}",
    )
    # Pending rows are stored as hidden rows in the same write; WAITING_TABLE is a copy for readers.
    warehouse.replace(
        RELEASED_TABLE, classified, partition_by="release_year", only=[OPEN_PARTITION]
    )
    warehouse.replace(
        WAITING_TABLE, warehouse.set_aside(RELEASED_TABLE).drop("release_year")
    )


def _union_new_and_pending(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    existing = warehouse.find(RELEASED_TABLE, with_aside=True)
    if existing is None:
        return incoming
    min_date = incoming.agg(F.min("batch_date")).first()[0]
    new_rows = filter_new_rows(
        incoming, existing.filter(col("batch_date") >= min_date), ["row_id"]
    )
    return new_rows.unionByName(
        existing.filter(SET_ASIDE_COLUMN).selectExpr(*incoming.columns)
    )


def _update_known_ids(warehouse: Warehouse, df: DataFrame, entity: str) -> DataFrame:
    """Update and return the table that records the first-seen date of each ``entity`` id."""
    table = f"known_{entity}_ids"
    key = f"{entity}_id"
    date_col = f"{entity}_known_from"
    incoming_ids = df.filter(isnotnull(key)).select(
        key, col("batch_date").alias(date_col)
    )
    all_ids = warehouse.read_or_empty(table, incoming_ids.schema).unionByName(
        incoming_ids
    )
    known_ids = warehouse.replace(
        table, all_ids.groupBy(key).agg(F.min(date_col).alias(date_col))
    )
    return broadcast_if_small(known_ids)


def read_held_transactions(warehouse: Warehouse) -> DataFrame:
    """Return every transaction ever held, with its hold reason and release date, if any."""
    transactions = warehouse.read(RELEASED_TABLE, with_aside=True)
    return transactions.filter("waited_for IS NOT NULL").select(
        "row_id",
        "txn_id",
        "policy_id",
        "customer_id",
        "batch_date",
        "waited_for",
        "released_on",
        datediff("released_on", "batch_date").alias("days_held"),
    )
