"""The transaction fact table of the operational warehouse, using business keys."""

import logging

from pyspark.sql import DataFrame

from coverbook.operators.joins import broadcast_if_small, lookup
from coverbook.plans.dimensions import CUSTOMER_TABLE, POLICY_TABLE
from coverbook.plans.staging import staged_transactions
from coverbook.plans.steps import counted
from coverbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FACT_TABLE = "fact_policy_txn"
FACT_COLUMNS = (
    "customer_id",
    "policy_id",
    "policy_term",
    "policy_start_dt",
    "next_premium_dt",
    "actual_premium_paid_dt",
    "premium_amt",
    "premium_amt_paid_tilldate",
    "total_policy_amt",
    "region_name",
)


def build_transaction_fact(
    transactions: DataFrame,
    policies: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per transaction row, with the `FACT_COLUMNS` available in the inputs.

    Columns missing from the transactions come from the policy dimension or, for the region, from
    the current customer version. A dimension that adds no columns is not joined. Input with none
    of the fact columns keeps all of its own columns.
    """
    df = transactions
    if policies is not None:
        df = _fill_from_dimension(df, policies, "policy_id", nulls_match=True)
    if customers is not None:
        regions = customers.filter("is_current").select("customer_id", "region_name")
        df = _fill_from_dimension(df, regions, "customer_id", nulls_match=False)
    available_cols = [name for name in FACT_COLUMNS if name in df.columns]
    return staged_transactions(df.select(*available_cols) if available_cols else df)


def _fill_from_dimension(
    df: DataFrame, dimension: DataFrame, key: str, nulls_match: bool
) -> DataFrame:
    available_cols = [name for name in FACT_COLUMNS if name in dimension.columns]
    missing_cols = [name for name in available_cols if name not in df.columns]
    if not missing_cols or key not in available_cols or key in missing_cols:
        return df
    lookup_df = broadcast_if_small(dimension.select(key, *missing_cols))
    return lookup(df, lookup_df, key, nulls_match=nulls_match)


def load_fact(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Overwrite and return the fact table, using whichever dimension tables exist.

    The write is skipped if there are no transactions, so an empty batch can't truncate the table.
    """
    dimensions = warehouse.find(POLICY_TABLE), warehouse.find(CUSTOMER_TABLE)
    df = build_transaction_fact(transactions, *dimensions)
    if transactions.isEmpty():
        log.warning("There are no transactions; %s is not written", FACT_TABLE)
        return df
    with counted(df, FACT_TABLE) as facts:
        return warehouse.replace(FACT_TABLE, facts)
