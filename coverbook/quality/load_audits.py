"""Audits that reconcile the rows a load received with their outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, when

from coverbook.functions.money import sum_or_zero
from coverbook.functions.text import day_number, source_region
from coverbook.operators.columns import union_all
from coverbook.operators.joins import lookup
from coverbook.plans.dimensions import CUSTOMER_HISTORY
from coverbook.plans.staging import parse_customers, staged_customers
from coverbook.plans.views import build_ledger, with_txn_date

CUSTOMER_OUTCOMES = ("rejected", "inserted", "changed", "unchanged")

_OUTCOME_EXPR = """CASE WHEN previous IS NULL THEN 'inserted'
    WHEN opens_version THEN 'changed' ELSE 'unchanged' END"""


def audit_customer_batches(customers: DataFrame) -> DataFrame:
    """Count customer upsert outcomes per daily batch, with the dimension's running row count."""
    compared = CUSTOMER_HISTORY.compared(parse_customers(customers))
    null_key_rows = staged_customers(customers.filter("customer_id IS NULL"))
    events = [
        customers.selectExpr("batch_date", "'received' AS outcome"),
        null_key_rows.selectExpr("batch_date", "'rejected' AS outcome"),
        compared.selectExpr("batch_date", f"{_OUTCOME_EXPR} AS outcome"),
    ]
    outcome_counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("received", *CUSTOMER_OUTCOMES)
    ]
    # Aggregation leaves one row per calendar day, so an unpartitioned window is safe.
    dim_rows = F.sum(col("inserted") + col("changed")).over(
        Window.orderBy("batch_date")
    )
    return (
        union_all(events)
        .groupBy("batch_date")
        .agg(*outcome_counts)
        .select(
            "batch_date",
            "received",
            expr(" - ".join(["received", *CUSTOMER_OUTCOMES])).alias("repeated"),
            *CUSTOMER_OUTCOMES,
            dim_rows.alias("dim_rows"),
        )
    )


def audit_transaction_files(
    transactions: DataFrame, policies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count rows superseded, loaded into the star schema's fact table or rejected, per source file."""
    dated_txns = with_txn_date(transactions).withColumn(
        "is_dated", isnotnull("txn_date")
    )
    ledger = build_ledger(dated_txns)
    for key, parent_df in (("policy_id", policies), ("customer_id", customers)):
        parent_keys = (
            parent_df.select(key).distinct().withColumn(f"known_{key}", lit(True))
        )
        ledger = lookup(ledger, parent_keys, key)
    outcome_expr = (
        "if(is_dated AND known_policy_id AND known_customer_id, 'loaded', 'rejected')"
    )
    events = union_all(
        df.selectExpr("source_file", "transaction_amt", f"{label_expr} AS outcome")
        for df, label_expr in ((transactions, "'received'"), (ledger, outcome_expr))
    )
    is_received, is_loaded, is_rejected = (
        col("outcome") == name for name in ("received", "loaded", "rejected")
    )
    return events.groupBy("source_file").agg(
        source_region("source_file").alias("source_region"),
        day_number("source_file").alias("day_number"),
        count_if(is_received).alias("received"),
        (count_if(is_received) - count_if(is_loaded) - count_if(is_rejected)).alias(
            "superseded"
        ),
        count_if(is_loaded).alias("loaded"),
        count_if(is_rejected).alias("rejected"),
        sum_or_zero(when(is_received, col("transaction_amt"))).alias("received_amt"),
        sum_or_zero(when(is_loaded, col("transaction_amt"))).alias("loaded_amt"),
    )
