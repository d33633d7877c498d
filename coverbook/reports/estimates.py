"""Approximate reports using samples and sketches. Sketch size is bounded at any data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from coverbook.functions.dates import parse_date
from coverbook.functions.text import normalize_code
from coverbook.operators.joins import lookup
from coverbook.plans.views import PAID_DATE, get_first_policies, build_ledger
from coverbook.runtime import materialize

# Sketch sizes. Typical errors are 0.8% for distinct counts and 0.15% for ranks; frequency error is
# below 0.1% of the region's row count.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 2_000
FREQUENT_ITEMS_TRACKED = 4_096

# Midpoint between the share at which a customer must be reported (1%) and must be excluded.
HEAVY_HITTER_SHARE = 0.0075

_SAMPLE_BUCKET_BITS = 14


def build_payer_sketches(transactions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of paying customers and policies per payment year and region."""
    year = F.year(parse_date(PAID_DATE)).alias("paid_year")
    key_cols = {"customers": "customer_id", "policies": "policy_id"}
    return (
        transactions.filter("region_name IS NOT NULL")
        .groupBy(year, normalize_code("region_name").alias("region_code"))
        .agg(
            *[
                hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(n)
                for n, key in key_cols.items()
            ]
        )
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `build_payer_sketches` over a cube of year and region.

    A null year or region marks the total across that dimension.
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("customers", "policies")
    ]
    return (
        sketches.filter("paid_year IS NOT NULL")
        .cube("paid_year", "region_code")
        .agg(*estimates)
    )


def estimate_premium_quantiles(
    transactions: DataFrame, policies: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the billed premium per policy type and term.

    The KLL sketch stores integer cents, so every estimate is an amount present in the data.
    """
    policy_types = get_first_policies(policies).select(
        "policy_id", normalize_code("policy_type").alias("type_code")
    )
    premiums = transactions.filter("premium_amt IS NOT NULL").selectExpr(
        "policy_id", "policy_term", "bigint(premium_amt * 100) AS cents"
    )
    sketch = kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE)
    quantile_cents = kll_sketch_get_quantile_bigint(
        sketch, lit([p / 100 for p in percentiles])
    )
    return (
        lookup(premiums, policy_types, "policy_id")
        .groupBy("type_code", "policy_term")
        .agg(count("*").alias("row_count"), quantile_cents.alias("cents"))
        .withColumn("percent", lit(list(percentiles)))
        .selectExpr(
            "type_code",
            "policy_term",
            "row_count",
            "inline(arrays_zip(percent, cents))",
        )
        .selectExpr(
            "type_code",
            "policy_term",
            "percent",
            "row_count",
            "CAST(cents * 0.01 AS decimal(18,2)) AS premium_amt",
        )
    )


def find_heavy_hitters(
    transactions: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find customers with an estimated ``min_share`` or more of their region's transaction rows."""
    top_k = min(int(1 / min_share) + 1, FREQUENT_ITEMS_TRACKED)
    top_k_expr = f"approx_top_k(customer_id, {top_k}, {FREQUENT_ITEMS_TRACKED})"
    return (
        transactions.filter("customer_id IS NOT NULL AND region_name IS NOT NULL")
        .groupBy(normalize_code("region_name").alias("region_code"))
        .agg(expr(top_k_expr).alias("top"), count("*").alias("region_rows"))
        .selectExpr(
            "region_code", "inline(top) AS (customer_id, estimated_rows)", "region_rows"
        )
        .filter(col("estimated_rows") >= min_share * col("region_rows"))
    )


def sample_by_region(transactions: DataFrame, one_in_n: int, seed: int) -> DataFrame:
    """Return a stratified random sample of ``ceil(count / one_in_n)`` ledger rows per region.

    Selects the rows with the lowest seeded hash of ``row_id``. A histogram of hash buckets finds
    the bucket where each region reaches its sample size, so only that bucket needs ranking.
    """
    output_cols = ("txn_id", "policy_id", "transaction_amt")
    row_hash = xxhash64(lit(seed), "row_id")
    bucketed = materialize(
        build_ledger(transactions).select(
            "row_id", normalize_code("region_name").alias("region_code"), *output_cols
        )
    ).withColumn("band", shiftright(row_hash, 64 - _SAMPLE_BUCKET_BITS))

    region_window = Window.partitionBy("region_code")
    preceding_count = F.sum("count").over(region_window.orderBy("band")) - col("count")
    cutoff_buckets = (
        bucketed.groupBy("region_code", "band")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(region_window))
        .withColumn(
            "places",
            expr(f"(stratum_rows + {one_in_n - 1}) div {one_in_n}") - preceding_count,
        )
        .filter("places BETWEEN 1 AND count")
        .selectExpr("region_code", "stratum_rows", "band AS last_band", "places")
    )
    candidates = lookup(
        bucketed,
        materialize(cutoff_buckets),
        "region_code",
        how="inner",
        nulls_match=True,
        where=expr("band <= last_band"),
    )
    rank = row_number().over(
        Window.partitionBy("band", "region_code").orderBy(row_hash, "row_id")
    )
    sampled = candidates.withColumn("place", rank).filter(
        "band < last_band OR place <= places"
    )
    return sampled.select("row_id", "region_code", "stratum_rows", *output_cols)
