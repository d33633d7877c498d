"""Policy portfolio reports: in-force policies, customer holdings and trends over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    min_by,
    sort_array,
    trunc,
    when,
    zeroifnull,
)

from coverbook.functions.bits import pack_ranges, unpack_bits
from coverbook.functions.dates import month_number
from coverbook.functions.money import amount_or_zero, ratio, total, sum_or_zero
from coverbook.functions.text import normalize_code
from coverbook.operators.joins import lookup
from coverbook.operators.picking import latest_per_key, top_n_per_key
from coverbook.operators.sequences import OrderedGroups, next_non_null, previous
from coverbook.plans import views
from coverbook.sources.feeds import FEED_ORDER

LAPSE_DAYS = (90, 180, 365)


def get_policy_book_as_of(
    policies: DataFrame, customers: DataFrame, as_of_date: date
) -> DataFrame:
    """Return active policies and their holders, using batches up to ``as_of_date`` inclusive."""
    as_of_filter = col("batch_date") <= as_of_date
    active = views.get_latest_policies(policies.filter(as_of_filter)).filter(
        views.IS_ACTIVE
    )
    policyholders = views.get_latest_customers(customers.filter(as_of_filter)).select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "marital_status",
        "region_name",
    )
    book = active.select(
        "policy_id", "customer_id", "policy_type", "policy_term", "premium_amt"
    )
    return lookup(book, policyholders, "customer_id")


def summarize_in_force_by_month(
    policies: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate active policies, distinct holders and yearly premium by month end and type.

    A policy row is valid from its batch month until the month of the policy's next row. That range
    is encoded as a bitmask to avoid exploding each policy into one row per month.
    """
    num_months = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )
    month_index = greatest(
        month_number("batch_date") - month_number(lit(first_month)), lit(0)
    )
    versions = OrderedGroups("policy_id", FEED_ORDER, like=policies).scan(
        policies.withColumn("month", month_index),
        next_month=next_non_null(col("month")),
    )
    active_ranges = views.with_term_months(versions.filter(views.IS_ACTIVE)).select(
        normalize_code("policy_type").alias("type_code"),
        "customer_id",
        expr("premium_amt * int(12 / term_months) AS yearly_premium"),
        "month",
        least("next_month", lit(num_months)).alias("until"),
    )
    bitmasks = pack_ranges(active_ranges, "month", "until").withColumn(
        "span", col("bits")
    )

    # In a single pass, aggregate policies with the same range and OR each customer's bitmasks.
    range_keys = ["type_code", "block", "span"]
    customer_keys = ["type_code", "block", "customer_id"]
    is_range_group = isnotnull("span")
    aggregated = bitmasks.groupingSets(
        [range_keys, customer_keys], *range_keys, "customer_id"
    ).agg(
        bit_or("bits").alias("bits"),
        when(is_range_group, count("*")).alias("policies"),
        when(is_range_group, F.sum("yearly_premium")).alias("yearly_premium"),
    )
    measures = [
        F.sum("policies").alias("policies"),
        F.sum("customers").alias("customers"),
        sum_or_zero("yearly_premium").alias("yearly_premium"),
    ]
    bitmask_totals = (
        aggregated.withColumn("customers", isnotnull("customer_id").cast("bigint"))
        .groupBy("type_code", "block", "bits")
        .agg(*measures)
    )
    month_end = last_day(add_months(lit(first_month), "month")).alias("month_end")
    return (
        unpack_bits(bitmask_totals, "month")
        .groupBy(month_end, "type_code")
        .agg(*measures)
    )


def count_type_transitions(policies: DataFrame) -> DataFrame:
    """Count type transitions between each customer's consecutive policies, by start date."""
    order_by = ("policy_start_dt", "policy_id")
    customer_groups = OrderedGroups(
        "customer_id", order_by, like=views.parse_policies(policies)
    )
    lagged = customer_groups.scan(
        views.get_dated_holdings(policies), before=previous("type_code")
    )
    transition_counts = (
        lagged.filter("before IS NOT NULL")
        .selectExpr(
            "before.type_code AS from_type", "type_code AS to_type", "customer_id"
        )
        .groupBy("from_type", "to_type")
        .agg(
            count("*").alias("transitions"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    from_type_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return transition_counts.withColumn(
        "share", ratio(col("transitions"), from_type_total)
    )


def compute_lapse_rates(policies: DataFrame) -> DataFrame:
    """Compute lapses within each of `LAPSE_DAYS` and the lapse rate, by start quarter and type."""
    issued_policies = views.get_issued_policies(policies, "policy_type")
    lapse_counts = [
        count_if(col("days_to_lapse") <= days).alias(f"lapsed_{days}")
        for days in LAPSE_DAYS
    ]
    cohort = trunc("policy_start_dt", "quarter").alias("cohort")
    return (
        issued_policies.groupBy(
            cohort, normalize_code("policy_type").alias("type_code")
        )
        .agg(count("*").alias("policies"), *lapse_counts)
        .withColumn("lapse_rate", col(f"lapsed_{LAPSE_DAYS[-1]}") / col("policies"))
    )


def build_customer_portfolios(
    customers: DataFrame, policies: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per customer with current attributes, policy holdings and payment totals.

    Each input is reduced to one row per customer first, so the joins need no additional shuffle.
    """
    latest_customers = views.get_latest_customers(customers)
    policy_summary = (
        views.get_latest_policies(policies)
        .groupBy("customer_id")
        .agg(
            count("*").alias("policies"),
            count_if(expr(views.IS_ACTIVE)).alias("active_policies"),
            sort_array(collect_set(normalize_code("policy_type"))).alias("type_codes"),
        )
    )
    payment_summary = (
        views.build_ledger(transactions)
        .groupBy("customer_id")
        .agg(
            F.sum("transaction_amt").alias("collected"),
            F.sum("late_fee").alias("late_fees"),
            F.max(views.PAID_DATE).alias("last_paid"),
        )
    )
    joined = latest_customers.join(policy_summary, "customer_id", "left").join(
        payment_summary, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        "customer_name",
        "customer_segment",
        *[zeroifnull(name).alias(name) for name in ("policies", "active_policies")],
        coalesce("type_codes", array()).alias("type_codes"),
        *[amount_or_zero(name).alias(name) for name in ("collected", "late_fees")],
        "last_paid",
    )


def compute_type_cooccurrence(policies: DataFrame) -> DataFrame:
    """Compute the shared customer count, confidence and lift for each ordered pair of policy types.

    Customers are pre-aggregated by their set of types, so pairs are generated once per distinct
    set and the exploded row count doesn't grow with the number of customers.
    """
    baskets = (
        views.get_holdings(policies)
        .groupBy("customer_id")
        .agg(sort_array(collect_set("type_code")).alias("types"))
        .groupBy("types")
        .count()
    )
    # Null is a wildcard: (type, null) counts that type's holders, (null, null) counts all holders.
    pair_counts = (
        baskets.selectExpr("count", "array_append(types, string(NULL)) AS types")
        .selectExpr("count", "types", "explode(types) AS type_a")
        .selectExpr("count", "type_a", "explode(types) AS type_b")
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("both_count"))
    )
    window_a = Window.partitionBy("type_a")
    window_b = Window.partitionBy("type_b")
    marginals = pair_counts.withColumn(
        "with_a", F.max("both_count").over(window_a)
    ).withColumns(
        {
            "with_b": F.max("both_count").over(window_b),
            "everyone": F.max("with_a").over(window_b),
        }
    )
    return marginals.filter("type_a <> type_b").selectExpr(
        "type_a",
        "type_b",
        "both_count",
        "both_count / with_a AS confidence",
        "both_count / with_a * everyone / with_b AS lift",
    )


def get_top_customers(transactions: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` customers per region by insured amount, counting each policy once."""
    valid_transactions = transactions.dropna(
        subset=["policy_id", "customer_id", "region_name", "total_policy_amt"]
    )
    policies = latest_per_key(valid_transactions, ["policy_id"], FEED_ORDER)
    # The same aggregation yields each region's subtotal row (null customer_id), which ranks first.
    customer_keys = ["region_code", "customer_id"]
    totals = (
        policies.withColumn("region_code", normalize_code("region_name"))
        .groupingSets([customer_keys, ["region_code"]], *customer_keys)
        .agg(count("*").alias("policies"), total("total_policy_amt").alias("insured"))
    )
    order_by = [isnotnull("customer_id"), desc("insured"), "customer_id"]
    region_total = min_by("insured", "rank").over(Window.partitionBy("region_code"))
    ranked = top_n_per_key(totals, ["region_code"], order_by, n + 1, "rank").select(
        "region_code",
        (col("rank") - 1).alias("place"),
        "customer_id",
        "policies",
        "insured",
        ratio(col("insured"), region_total).alias("region_share"),
    )
    return ranked.filter("place > 0")
