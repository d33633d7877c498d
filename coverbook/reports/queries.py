"""Report entry points. Each reads feeds from an input directory and needs no loaded warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans import dimensions
from coverbook.plans.facts import FACT_COLUMNS, build_transaction_fact
from coverbook.plans.staging import (
    parse_customers,
    staged_customers,
    staged_transactions,
)
from coverbook.plans.views import (
    get_dated_holdings,
    get_first_policies,
    get_latest_customers,
)
from coverbook.reports import (
    arrears,
    changes,
    collections,
    estimates,
    networks,
    portfolio,
    questions,
)
from coverbook.runtime import materialize, run_concurrently
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse
from coverbook.star.histories import ADDRESS_HISTORY, CUSTOMER_HISTORY, POLICY_HISTORY

# The default reporting period and the year end preceding its final year.
PERIOD_START = date(2010, 1, 1)
PERIOD_END = date(2014, 12, 31)
PRIOR_YEAR_END = date(2013, 12, 31)


def _build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_transaction_fact(Feeds(spark, data_dir).transactions)


def _build_dim_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_policies(Feeds(spark, data_dir).policies)


def _materialize_policies(feeds: Feeds) -> DataFrame:
    return materialize(
        get_first_policies(feeds.policies).select(*questions.POLICY_DETAILS)
    )


def policy_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose two latest transactions are on policies of different types."""
    return questions.policy_type_changes(
        _build_fact(spark, data_dir), _build_dim_policy(spark, data_dir)
    )


def newest_policy_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose two latest policies differ in type, regardless of transaction count.

    Uses the latest record of each policy, so corrections apply, and compares normalized type codes.
    """
    holdings = get_dated_holdings(Feeds(spark, data_dir).policies)
    columns = (
        "customer_id",
        "policy_id",
        "policy_start_dt",
        "type_code AS policy_type",
    )
    policies = materialize(holdings.selectExpr(*columns))
    return questions.policy_type_changes(policies, policies)


def amount_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the policy amount over each customer's transaction rows."""
    return questions.amount_by(_build_fact(spark, data_dir))


def amount_by_customer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the policy amount by customer and booking region."""
    return questions.amount_by(
        _build_fact(spark, data_dir), ["customer_id", "region_name"]
    )


def auto_policy_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the policy amount over the transactions of Auto policies."""
    amount = questions.amount_of_type(
        _build_fact(spark, data_dir), _build_dim_policy(spark, data_dir)
    )
    return amount.toDF("total_auto")


def east_west_quarterly_2012_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the policy amount of quarterly policies started in 2012 in the East and West regions."""
    amount = questions.amount_of_segment(_build_fact(spark, data_dir))
    return amount.toDF("total_east_west_quarterly_2012")


def marital_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have had more than one marital status."""
    return questions.customers_with_several(Feeds(spark, data_dir).customers)


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its policy and customer, with one row per customer version."""
    feeds = Feeds(spark, data_dir)

    def materialize_customer_versions() -> DataFrame:
        versions = dimensions.build_customer_dimension(feeds.customers)
        return materialize(
            versions.select("row_id", "customer_id", *questions.CUSTOMER_DETAILS)
        )

    dims = run_concurrently(
        spark, lambda: _materialize_policies(feeds), materialize_customer_versions
    )
    return questions.enriched(build_transaction_fact(feeds.transactions), *dims)


def enriched_transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transaction once, with its policy, current customer, address and region keys."""
    feeds = Feeds(spark, data_dir)
    # A customer's latest staged row has the same tracked attributes as the current version.
    current_customers = get_latest_customers(
        staged_customers(feeds.customers)
    ).selectExpr("customer_id", *questions.CUSTOMER_DETAILS, "true AS is_current")
    dims = run_concurrently(
        spark,
        lambda: _materialize_policies(feeds),
        lambda: materialize(current_customers),
        lambda: dimensions.build_address_dimension(feeds.customers),
        lambda: dimensions.build_region_dimension(feeds.customers),
    )
    fact = staged_transactions(feeds.transactions).select("row_id", *FACT_COLUMNS)
    return questions.enriched_current(fact, *dims)


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a tracked customer attribute, with old and new values."""
    customers = parse_customers(Feeds(spark, data_dir).customers)
    return changes.build_change_log(dimensions.CUSTOMER_HISTORY, customers)


def policy_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a policy's type, term, status or premium, with old and new values."""
    return changes.build_change_log(POLICY_HISTORY, Feeds(spark, data_dir).policies)


def customer_address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the customer and address histories into an address timeline for each customer."""
    feeds = Feeds(spark, data_dir)
    customer_versions = CUSTOMER_HISTORY.versions(parse_customers(feeds.customers))
    return changes.build_address_timeline(
        customer_versions, ADDRESS_HISTORY.versions(feeds.addresses)
    )


def region_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between regions by year."""
    return changes.compute_migration_flows(Feeds(spark, data_dir).customers)


def policy_book_as_of(
    spark: SparkSession, data_dir: str, day: date = PRIOR_YEAR_END
) -> DataFrame:
    """Return a point-in-time snapshot of active policies and their holders as of ``day``."""
    feeds = Feeds(spark, data_dir)
    return portfolio.get_policy_book_as_of(feeds.policies, feeds.customers, day)


def monthly_policies_in_force(
    spark: SparkSession,
    data_dir: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Build month-end snapshots of active policies and their yearly premium, by type."""
    return portfolio.summarize_in_force_by_month(
        Feeds(spark, data_dir).policies, first, last
    )


def policy_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type transitions between each customer's consecutive policies."""
    return portfolio.count_type_transitions(Feeds(spark, data_dir).policies)


def cohort_lapse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-year lapse rates by start quarter and policy type."""
    return portfolio.compute_lapse_rates(Feeds(spark, data_dir).policies)


def customer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with current attributes, policy holdings and payment totals."""
    feeds = Feeds(spark, data_dir)
    return portfolio.build_customer_portfolios(
        feeds.customers, feeds.policies, feeds.transactions
    )


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of policy types held by the same customer, with confidence and lift."""
    return portfolio.compute_type_cooccurrence(Feeds(spark, data_dir).policies)


def top_customers_by_region(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Rank the top ``n`` customers per region by insured amount."""
    return portfolio.get_top_customers(Feeds(spark, data_dir).transactions, n)


def collections_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum collected premium by the customer's segment at payment time and current segment."""
    feeds = Feeds(spark, data_dir)
    return collections.sum_by_historical_and_current_segment(
        feeds.transactions, feeds.customers
    )


def collections_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up star schema transactions by year, quarter, region and policy type."""
    feeds = Feeds(spark, data_dir)
    transactions = collections.get_loadable_transactions(feeds)
    return collections.rollup(transactions, feeds.regions, feeds.policy_types)


def monthly_collections_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum collected premium by region and month, with YTD totals and year-over-year growth."""
    return collections.compute_monthly_trend(Feeds(spark, data_dir).transactions)


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize premium payment delays by payment method and policy term."""
    return arrears.summarize_payment_lateness(Feeds(spark, data_dir).transactions)


def overdue_aging(
    spark: SparkSession, data_dir: str, day: date = PERIOD_END
) -> DataFrame:
    """Split each policy's overdue premium into aging buckets as of ``day``."""
    return arrears.build_aging_report(Feeds(spark, data_dir).transactions, day)


def paid_to_date_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose reported paid-to-date amount differs from their running payment total."""
    return arrears.find_paid_to_date_mismatches(Feeds(spark, data_dir).transactions)


def missing_installments(
    spark: SparkSession, data_dir: str, day: date = PERIOD_END
) -> DataFrame:
    """List installments due by ``day`` that have no matching transaction."""
    feeds = Feeds(spark, data_dir)
    return arrears.find_unbilled_installments(feeds.policies, feeds.transactions, day)


def late_payment_streaks(
    spark: SparkSession, data_dir: str, min_length: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive late payments per customer."""
    return arrears.find_late_streaks(Feeds(spark, data_dir).transactions, min_length)


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that belong to the same person."""
    return networks.resolve_customer_identities(Feeds(spark, data_dir).customers)


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by shared addresses, with active policy counts."""
    feeds = Feeds(spark, data_dir)
    return networks.find_shared_address_groups(feeds.customers, feeds.policies)


def policy_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each policy back through its renewals to the original policy."""
    return networks.build_renewal_chains(Feeds(spark, data_dir).policies)


def approx_paying_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct counts of paying customers and policies by year and region, with totals.

    Sketches are written to the warehouse at ``location``, or to a temporary warehouse by default.
    """
    sketches = estimates.build_payer_sketches(Feeds(spark, data_dir).transactions)
    stored_sketches = Warehouse.at(spark, location).replace("payer_sketches", sketches)
    return estimates.estimate_distinct_payers(stored_sketches)


def approx_premium_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the billed premium for each policy type and term."""
    feeds = Feeds(spark, data_dir)
    return estimates.estimate_premium_quantiles(
        feeds.transactions, feeds.policies, percents
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with about 1% or more of their region's transaction rows."""
    return estimates.find_heavy_hitters(Feeds(spark, data_dir).transactions)


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of transactions, stratified by region."""
    return estimates.sample_by_region(Feeds(spark, data_dir).transactions, one_in, seed)
