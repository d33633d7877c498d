"""Reports on late, missing and unreconciled premium payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from coverbook.functions.bits import bit_mask, block_index, pack_ranges, unpack_bits
from coverbook.functions.dates import month_number
from coverbook.functions.money import TOTAL_TYPE, sum_or_zero
from coverbook.operators.sequences import OrderedGroups, sum_before
from coverbook.plans import views
from coverbook.plans.staging import staged_transactions
from coverbook.plans.views import DUE_DATE, PAID_DATE

# Aging buckets as (column name, min days overdue, max days overdue), with inclusive bounds.
AGE_BUCKETS = (
    ("owed_1_30", 1, 30),
    ("owed_31_60", 31, 60),
    ("owed_61_90", 61, 90),
    ("owed_over_90", 91, None),
)


def summarize_payment_lateness(transactions: DataFrame) -> DataFrame:
    """Summarize days late by payment method and term. Percentiles cover late payments only.

    The percentiles are exact, computed from a histogram with one row per ``days_late`` value.
    """
    group_cols = ("payment_method", "policy_term")
    histogram = (
        views.get_settled_payments(transactions)
        .groupBy(*group_cols, "days_late")
        .agg(count("*").alias("payments"), F.sum("late_fee").alias("late_fees"))
        .withColumn("late", expr("if(days_late > 0, payments, 0)"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "late_so_far": F.sum("late").over(group_window.orderBy("days_late")),
            "all_late": F.sum("late").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = f"late > 0 AND 100 * late_so_far >= {percent} * all_late"
        return expr(f"min(days_late) FILTER (WHERE {meets_threshold})")

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("payments").alias("payments"),
        F.sum("late").alias("late_payments"),
        expr("sum(days_late * payments) / sum(payments)").alias("mean_days_late"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        sum_or_zero("late_fees").alias("late_fees"),
    )


def build_aging_report(transactions: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize each policy's overdue installments on ``as_of_date``, split by `AGE_BUCKETS`.

    An installment's balance is its premium minus net payments, so a reversal reopens the balance.
    """
    installments = (
        views.build_ledger(transactions)
        .dropna(subset=["policy_id", "installment_number"])
        .groupBy("policy_id", "installment_number")
        .agg(
            F.min(DUE_DATE).alias("due"),
            (F.max("premium_amt") - sum_or_zero("transaction_amt")).alias("owed"),
        )
    )
    age = datediff(lit(as_of_date), "due")
    bucket_totals = [
        sum_or_zero(when(age.between(min_days, max_days or age), col("owed"))).alias(
            name
        )
        for name, min_days, max_days in AGE_BUCKETS
    ]
    return (
        installments.filter((col("owed") > 0) & (age > 0))
        .groupBy("policy_id")
        .agg(
            count("*").alias("installments"),
            F.min("due").alias("oldest_due"),
            *bucket_totals,
        )
    )


def find_paid_to_date_mismatches(transactions: DataFrame) -> DataFrame:
    """Find policies whose reported paid-to-date amount differs from the running payment total."""
    staged = staged_transactions(transactions).withColumn("lacks_id", isnull("txn_id"))
    order_cols = (PAID_DATE, "lacks_id", "txn_id", "row_id")
    amount = col("transaction_amt")
    running_totals = OrderedGroups("policy_id", order_cols, like=staged).scan(
        views.build_ledger(staged).filter(isnotnull(PAID_DATE)),
        paid_before=sum_before(amount),
    )
    reported = col("premium_amt_paid_tilldate").alias("reported")
    computed = (
        (col("paid_before") + zeroifnull(amount)).cast(TOTAL_TYPE).alias("computed")
    )
    details = struct(
        col("row_id").alias("first_row_id"),
        col(PAID_DATE).alias("paid_on"),
        reported,
        computed,
    )
    return (
        running_totals.groupBy("policy_id")
        .agg(
            count("*").alias("rows_checked"),
            count_if(reported != computed).alias("mismatches"),
            min_by(details, when(reported != computed, struct(*order_cols))).alias(
                "first"
            ),
        )
        .filter("mismatches > 0")
        .select("policy_id", "rows_checked", "mismatches", "first.*")
    )


def find_unbilled_installments(
    policies: DataFrame, transactions: DataFrame, as_of_date: date
) -> DataFrame:
    """Find installments due by ``as_of_date`` that have no transaction of any status.

    The schedule stops at the policy's end date, or the day before it lapsed or was cancelled.
    Scheduled and billed installments are compared as bitmaps; only the gaps are exploded to rows.
    """
    start_date = col("policy_start_dt")
    last_active_date = when(
        col("policy_status").isin("Lapsed", "Cancelled"), col("batch_date") - 1
    )
    cutoff_date = least(lit(as_of_date), "policy_end_dt", last_active_date)
    months = month_number(cutoff_date) - month_number(start_date)
    whole_months = months - (add_months(start_date, months) > cutoff_date).cast("int")
    schedules = views.with_term_months(views.get_latest_policies(policies)).select(
        "policy_id",
        "customer_id",
        "premium_amt",
        "policy_start_dt",
        "term_months",
        (floor(whole_months / col("term_months")) + 1).alias("expected"),
    )
    installment_index = "installment_number - 1"
    billed_bitmaps = (
        transactions.filter("installment_number >= 1")
        .groupBy("policy_id", block_index(installment_index).alias("block"))
        .agg(bit_or(bit_mask(installment_index)).alias("arrived"))
    )
    unbilled_bitmaps = (
        pack_ranges(schedules, "0", "expected")
        .join(billed_bitmaps, ["policy_id", "block"], "left")
        .withColumn("bits", expr("bits & ~zeroifnull(arrived)"))
    )
    return unpack_bits(unbilled_bitmaps, "step").selectExpr(
        "policy_id",
        "step + 1 AS installment_number",
        "add_months(policy_start_dt, step * term_months) AS due_on",
        "customer_id",
        "premium_amt",
    )


def find_late_streaks(transactions: DataFrame, min_length: int) -> DataFrame:
    """Find each customer's streaks of at least ``min_length`` late payments, ordered by due date.

    Uses gaps and islands: late payments in one streak share a count of preceding on-time payments.
    """
    order_cols = (DUE_DATE, "row_id")
    with_streak_ids = OrderedGroups(
        "customer_id", order_cols, like=staged_transactions(transactions)
    ).scan(
        views.get_settled_payments(transactions),
        run=sum_before(expr("int(days_late = 0)")),
    )
    return (
        with_streak_ids.filter("days_late > 0")
        .groupBy("customer_id", "run")
        .agg(
            min_by("row_id", struct(*order_cols)).alias("first_row_id"),
            F.min(DUE_DATE).alias("first_due"),
            F.max(DUE_DATE).alias("last_due"),
            count("*").alias("payments"),
            F.sum("days_late").alias("days_late"),
        )
        .filter(col("payments") >= min_length)
        .select(
            "first_row_id",
            "customer_id",
            "first_due",
            "last_due",
            "payments",
            "days_late",
        )
    )
