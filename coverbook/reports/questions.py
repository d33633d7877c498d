"""Standard business queries against the operational warehouse tables.

These queries use every fact row, so duplicates and corrections are included and a policy's insured
amount counts once per transaction. The reports in `collections` and `portfolio` deduplicate
transactions and policies.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr

from coverbook.functions.money import total
from coverbook.operators.joins import broadcast_if_small, lookup, lookup_many
from coverbook.operators.picking import top_n_per_key
from coverbook.plans.dimensions import (
    ADDRESS_TABLE,
    CUSTOMER_TABLE,
    POLICY_TABLE,
    REGION_TABLE,
)
from coverbook.plans.facts import FACT_TABLE
from coverbook.sources.feeds import ADDRESS_COLUMNS
from coverbook.sources.warehouse import Warehouse

POLICY_DETAILS = ("policy_id", "policy_name", "policy_type")
CUSTOMER_DETAILS = ("customer_name", "country", "state_province", "city", "postal_code")


def policy_type_changes(fact: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Find customers whose two latest fact rows, by policy start date, differ in policy type."""
    order_by = [desc_nulls_last("policy_start_dt"), desc_nulls_last("policy_id")]
    with_customer_id = fact.filter("customer_id IS NOT NULL")
    latest_two = top_n_per_key(with_customer_id, ["customer_id"], order_by, 2, "place")
    policy_types = dim_policy.select("policy_id", "policy_type")
    pivot_exprs = [
        expr(f"max(if(place = {rank}, {name}, NULL)) AS {prefix}_{name}")
        for rank, prefix in enumerate(("current", "previous"), start=1)
        for name in policy_types.columns
    ]
    return (
        latest_two.select("customer_id", "place", "policy_id")
        .join(policy_types, "policy_id")
        .groupBy("customer_id")
        .agg(*pivot_exprs)
        .filter("current_policy_type <> previous_policy_type")
    )


def amount_by(fact: DataFrame, groups: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Sum the policy amount by the ``groups`` columns. Null keys form their own group."""
    return fact.groupBy(*groups).agg(
        total("total_policy_amt").alias("total_policy_amt")
    )


def amount_of_type(
    fact: DataFrame, dim_policy: DataFrame, policy_type: str = "Auto"
) -> DataFrame:
    """Return one row with the total policy amount for ``policy_type`` (exact match)."""
    # Pre-aggregate by policy so the join has no key skew and needs no additional shuffle.
    policy_totals = amount_by(fact, ["policy_id"])
    matching_policies = dim_policy.filter(col("policy_type") == policy_type)
    return amount_by(
        policy_totals.join(matching_policies, "policy_id", "left_semi"), []
    )


def amount_of_segment(
    fact: DataFrame,
    regions: Sequence[str] = ("East", "West"),
    term: str = "Quarterly",
    year: int = 2012,
) -> DataFrame:
    """Return one row with the total policy amount for the given regions, term and start year."""
    starts_in_year = col("policy_start_dt").between(
        date(year, 1, 1), date(year, 12, 31)
    )
    in_segment = (
        col("region_name").isin(*regions)
        & (col("policy_term") == term)
        & starts_in_year
    )
    return amount_by(fact.filter(in_segment), [])


def customers_with_several(
    dim_customer: DataFrame, attribute: str = "marital_status"
) -> DataFrame:
    """Find customers with multiple distinct non-null values of ``attribute`` across versions."""
    values = dim_customer.select("customer_id", attribute).dropna()
    has_changed = (F.min(attribute) != F.max(attribute)).alias("varies")
    return (
        values.groupBy("customer_id").agg(has_changed).filter("varies").drop("varies")
    )


def enriched(
    fact: DataFrame, dim_policy: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Join each fact row to its policy and customer, with one row per customer version."""
    enriched_df = _join_policy_details(fact, dim_policy)
    return lookup_many(enriched_df, dim_customer, "customer_id", CUSTOMER_DETAILS)


def enriched_current(
    fact: DataFrame,
    dim_policy: DataFrame,
    dim_customer: DataFrame,
    dim_address: DataFrame,
    dim_region: DataFrame,
) -> DataFrame:
    """Return each fact row once, with its policy, current customer, and address and region keys.

    The address join key combines the customer's address with the transaction's booking region.
    """
    current_customers = dim_customer.filter("is_current").select(
        "customer_id", *CUSTOMER_DETAILS
    )
    enriched_df = lookup(
        _join_policy_details(fact, dim_policy),
        broadcast_if_small(current_customers),
        "customer_id",
    )
    enriched_df = lookup(
        enriched_df,
        broadcast_if_small(dim_address),
        ADDRESS_COLUMNS[::-1],
        nulls_match=True,
    )
    return lookup(enriched_df, dim_region, "region_name", nulls_match=True)


def _join_policy_details(fact: DataFrame, dim_policy: DataFrame) -> DataFrame:
    return lookup(
        fact, broadcast_if_small(dim_policy.select(*POLICY_DETAILS)), "policy_id"
    )


# Maps each question name to its query function, followed by its input tables.
QUESTIONS = {
    "policy-type-changes": (policy_type_changes, FACT_TABLE, POLICY_TABLE),
    "amount-by-customer": (amount_by, FACT_TABLE),
    "amount-by-customer-region": (
        partial(amount_by, groups=("customer_id", "region_name")),
        FACT_TABLE,
    ),
    "auto-amount": (amount_of_type, FACT_TABLE, POLICY_TABLE),
    "east-west-quarterly-2012-amount": (amount_of_segment, FACT_TABLE),
    "marital-status-changes": (customers_with_several, CUSTOMER_TABLE),
    "enriched": (enriched, FACT_TABLE, POLICY_TABLE, CUSTOMER_TABLE),
    "enriched-current": (
        enriched_current,
        FACT_TABLE,
        POLICY_TABLE,
        CUSTOMER_TABLE,
        ADDRESS_TABLE,
        REGION_TABLE,
    ),
}


def answer_question(warehouse: Warehouse, question: str) -> DataFrame:
    """Run the named query from `QUESTIONS` against the warehouse tables."""
    query_fn, *tables = QUESTIONS[question]
    return query_fn(*map(warehouse.read, tables))
