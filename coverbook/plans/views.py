"""Business views over the feeds, shared by all loads, reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, min_by, struct

from coverbook.functions.dates import days_late, parse_dates
from coverbook.functions.text import normalize_code
from coverbook.operators.picking import first_per_key, latest_per_key
from coverbook.plans.staging import CUSTOMER_DATES, POLICY_DATES, staged_transactions
from coverbook.sources.feeds import FEED_ORDER

DUE_DATE = "next_premium_dt"
PAID_DATE = "actual_premium_paid_dt"
IS_ACTIVE = "policy_status = 'Active'"

# Months between two installments, by policy term.
TERM_MONTHS = {"Monthly": 1, "Quarterly": 3, "Half-Yearly": 6, "Yearly": 12}

TRANSACTION_IDENTITY = ("txn_id", "lone_row_id")


def with_transaction_identity(transactions: DataFrame) -> DataFrame:
    """Add ``lone_row_id`` so that rows with a null ``txn_id`` get a unique `TRANSACTION_IDENTITY`."""
    return transactions.withColumn(
        "lone_row_id", expr("if(txn_id IS NULL, row_id, NULL)")
    )


def build_ledger(transactions: DataFrame) -> DataFrame:
    """Return the latest record for each transaction, with parsed dates."""
    keyed_txns = with_transaction_identity(staged_transactions(transactions))
    return latest_per_key(keyed_txns, TRANSACTION_IDENTITY, FEED_ORDER).drop(
        "lone_row_id"
    )


def with_txn_date(transactions: DataFrame) -> DataFrame:
    """Parse dates and add ``txn_date``: the paid date, falling back to the due date."""
    return staged_transactions(transactions).withColumn(
        "txn_date", coalesce(PAID_DATE, DUE_DATE)
    )


def get_settled_payments(transactions: DataFrame) -> DataFrame:
    """Return settled ledger rows that have both a due and a paid date, with ``days_late``."""
    ledger = build_ledger(transactions).withColumn(
        "days_late", days_late(DUE_DATE, PAID_DATE)
    )
    return ledger.filter("payment_status = 'Settled' AND days_late IS NOT NULL")


def parse_policies(policies: DataFrame) -> DataFrame:
    """Parse policy start and end dates."""
    return parse_dates(policies, *POLICY_DATES)


def get_first_policies(policies: DataFrame) -> DataFrame:
    """Return the first record for each policy, with parsed dates. Null ids count as one policy."""
    return parse_policies(first_per_key(policies, ["policy_id"], FEED_ORDER))


def get_latest_policies(policies: DataFrame) -> DataFrame:
    """Return the latest record for each non-null ``policy_id``, with parsed dates."""
    policies_with_id = parse_policies(policies).filter("policy_id IS NOT NULL")
    return latest_per_key(policies_with_id, ["policy_id"], FEED_ORDER)


def get_issued_policies(policies: DataFrame, *columns: str) -> DataFrame:
    """Return each policy's start date and ``columns`` as issued, with ``days_to_lapse`` if lapsed.

    Policies whose first record has no parseable start date are excluded.
    """
    first_row = min_by(struct("policy_start_dt", *columns), struct(*FEED_ORDER))
    lapsed_on = expr("min(batch_date) FILTER (WHERE policy_status = 'Lapsed')")
    issued_policies = (
        parse_policies(policies)
        .filter("policy_id IS NOT NULL")
        .groupBy("policy_id")
        .agg(first_row.alias("issued"), lapsed_on.alias("lapsed_on"))
        .filter("issued.policy_start_dt IS NOT NULL")
    )
    return issued_policies.selectExpr(
        "policy_id",
        "issued.*",
        "datediff(lapsed_on, issued.policy_start_dt) AS days_to_lapse",
    )


def get_holdings(policies: DataFrame) -> DataFrame:
    """Return the `get_latest_policies` rows that have a customer and a type, with ``type_code``."""
    holdings = get_latest_policies(policies).filter(
        "customer_id IS NOT NULL AND policy_type IS NOT NULL"
    )
    return holdings.withColumn("type_code", normalize_code("policy_type"))


def get_dated_holdings(policies: DataFrame) -> DataFrame:
    """Return the `get_holdings` rows that have a start date."""
    return get_holdings(policies).filter("policy_start_dt IS NOT NULL")


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record for each non-null ``customer_id``, with a parsed birth date."""
    latest = latest_per_key(
        customers.filter("customer_id IS NOT NULL"), ["customer_id"], FEED_ORDER
    )
    return parse_dates(latest, *CUSTOMER_DATES)


def with_term_months(df: DataFrame) -> DataFrame:
    """Add ``term_months``, the months between installments; null for an unknown term."""
    when_clauses = " ".join(
        f"WHEN '{term}' THEN {months}" for term, months in TERM_MONTHS.items()
    )
    return df.withColumn("term_months", expr(f"CASE policy_term {when_clauses} END"))
