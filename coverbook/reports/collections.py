"""Premium collection reports. Transactions are deduplicated to their last delivered record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    grouping_id,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    quarter,
    sequence,
    struct,
    year,
)

from coverbook.functions.dates import month_number, month_start
from coverbook.functions.money import TOTAL_TYPE, amount_or_zero, ratio, sum_or_zero
from coverbook.functions.text import normalize_code
from coverbook.operators.joins import (
    join_as_of,
    drop_zero_length_versions,
    lookup,
    semi_join,
)
from coverbook.plans.views import PAID_DATE, build_ledger, with_txn_date
from coverbook.runtime import materialize
from coverbook.sources.feeds import FEED_ORDER, Feeds
from coverbook.star.histories import build_scd2_history
from coverbook.star.tables import VALIDITY_COLUMNS

ROLLUP_LEVELS = ("year", "quarter", "region_code", "policy_type_code")


def _build_attribute_history(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Build the star schema's SCD2 history for one attribute, ignoring changes to the others."""
    versions = build_scd2_history(key, attribute).versions(
        df.select(key, attribute, *FEED_ORDER)
    )
    return drop_zero_length_versions(versions).select(key, attribute, *VALIDITY_COLUMNS)


def sum_by_historical_and_current_segment(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum payments by year, customer segment as of the payment date, and current segment."""
    # A customer has at most one version of nonzero length per day, which bounds this window.
    latest_first_window = Window.partitionBy("customer_id").orderBy(
        desc("effective_from")
    )
    segments = _build_attribute_history(
        customers, "customer_id", "customer_segment"
    ).select(
        "customer_id",
        col("customer_segment").alias("segment_then"),
        first("customer_segment").over(latest_first_window).alias("segment_now"),
        *VALIDITY_COLUMNS,
    )
    payments = build_ledger(transactions).filter(isnotnull(PAID_DATE))
    return (
        join_as_of(payments, materialize(segments), "customer_id", PAID_DATE)
        .groupBy(year(PAID_DATE).alias("paid_year"), "segment_then", "segment_now")
        .agg(
            count("*").alias("transactions"),
            sum_or_zero("transaction_amt").alias("collected"),
        )
    )


def get_loadable_transactions(feeds: Feeds) -> DataFrame:
    """Return ledger rows eligible for the fact table, with ``policy_type`` as of ``txn_date``."""
    type_history = materialize(
        _build_attribute_history(feeds.policies, "policy_id", "policy_type")
    )
    ledger = build_ledger(with_txn_date(feeds.transactions))
    joined = join_as_of(
        ledger,
        type_history.withColumn("has_policy", lit(True)),
        "policy_id",
        "txn_date",
    )
    customer_ids = feeds.customers.select("customer_id").distinct()
    return semi_join(
        joined.filter("has_policy").drop("has_policy"), customer_ids, "customer_id"
    )


def rollup(
    transactions: DataFrame, regions: DataFrame, policy_types: DataFrame
) -> DataFrame:
    """Aggregate the output of `get_loadable_transactions` by `ROLLUP_LEVELS`, with all subtotals.

    ``depth`` is the number of levels a row is grouped by. Unknown regions and types become null.
    Transactions are pre-aggregated at the finest grain before the lookup joins and the rollup.
    """
    amounts = {
        "collected": "transaction_amt",
        "billed": "premium_amt",
        "late_fees": "late_fee",
    }
    base_totals = transactions.groupBy(
        year("txn_date").alias("year"),
        quarter("txn_date").alias("quarter"),
        "region_name",
        "policy_type",
    ).agg(
        count("*").alias("transactions"),
        count_if("is_reversal").alias("reversals"),
        *[F.sum(source_col).alias(name) for name, source_col in amounts.items()],
    )
    for name, reference_table, code_col in (
        ("region_name", regions, "region_code"),
        ("policy_type", policy_types, "policy_type_code"),
    ):
        valid_codes = reference_table.select(col(code_col).alias(name), code_col)
        base_totals = lookup(
            base_totals.withColumn(name, normalize_code(name)), valid_codes, name
        )
    totals = base_totals.rollup(*ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
        *[F.sum(name).alias(name) for name in ("transactions", "reversals")],
        *[sum_or_zero(name).alias(name) for name in amounts],
    )
    return totals.select("depth", *ROLLUP_LEVELS, "transactions", "reversals", *amounts)


def compute_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Return ``collected`` per ``region_code`` and `month_number`, for months with a payment."""
    return (
        build_ledger(transactions)
        .filter(isnotnull(PAID_DATE))
        .groupBy(
            normalize_code("region_name").alias("region_code"),
            month_number(PAID_DATE).alias("month"),
        )
        .agg(sum_or_zero("transaction_amt").alias("collected"))
    )


def fill_missing_months(
    totals: DataFrame, start_month: int | None, end_month: int | None
) -> DataFrame:
    """Zero-fill `compute_monthly_totals` per region from ``start_month`` through ``end_month``.

    ``first_month`` is the region's first month with a payment, even if it is outside that range.
    """
    totals_by_month = map_from_entries(collect_list(struct("month", "collected")))
    months = sequence(lit(start_month).cast("int"), lit(end_month).cast("int"))
    return (
        totals.groupBy("region_code")
        .agg(totals_by_month.alias("by_month"), F.min("month").alias("first_month"))
        .withColumn("month", explode(months))
        .withColumn("collected", amount_or_zero(expr("by_month[month]")))
        .drop("by_month")
    )


def compute_monthly_trend(transactions: DataFrame) -> DataFrame:
    """Return zero-filled monthly totals per region, with YTD totals and year-over-year growth."""
    totals = materialize(compute_monthly_totals(transactions))
    filled_totals = fill_missing_months(
        totals, *totals.agg(F.min("month"), F.max("month")).first()
    )
    region_window = Window.partitionBy("region_code").orderBy("month")
    ytd_window = Window.partitionBy("region_code", expr("month div 12")).orderBy(
        "month"
    )
    trend = filled_totals.select(
        "region_code",
        month_start(col("month")).alias("month_start"),
        "collected",
        F.sum("collected").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
        lag("collected", 12).over(region_window).alias("year_before"),
    )
    yoy_change = col("collected") - col("year_before")
    return trend.withColumn("growth", ratio(yoy_change, col("year_before")))
