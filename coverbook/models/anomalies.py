"""Unsupervised anomaly scoring of transactions for fraud and error review.

Each ledger row is assigned a level on five signals, where 0 is normal:

* ``amount``: deviation of the transaction amount from the policy's premium as of that date;
* ``sign``: a negative amount on a non-reversal, or a positive amount on a reversal;
* ``timing``: deviation of the delay between due and paid date from the payer's other delays;
* ``reversal``: whether the row is a reversal, weighted by the payer's reversal rate;
* ``party``: whether the payer is not the policyholder, or the payer or policy is unknown.

A signal's score is the surprisal of its level: the negative log of the fraction of rows at or
above that level. This makes scores comparable and additive across signals. Levels are unbounded
but grow logarithmically, so a signal has at most a few hundred distinct levels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    nvl,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from coverbook.operators.joins import join_as_of, lookup
from coverbook.plans.views import DUE_DATE, PAID_DATE, build_ledger, with_txn_date
from coverbook.runtime import materialize
from coverbook.star.histories import build_scd2_history
from coverbook.star.tables import VALIDITY_COLUMNS

# Each amount level is a 10% step. Timing levels start at twice the payer's standard deviation.
_SIGNAL_LEVELS = {
    "amount": """10 * abs(log1p(abs(transaction_amt))
        - log1p(abs(coalesce(policy_premium, premium_amt))))""",
    "sign": "int(if(is_reversal, transaction_amt > 0, transaction_amt < 0))",
    "timing": "greatest(4 * log2(spreads_off) - 3, 0)",
    "reversal": "if(is_reversal, 1 + 20 * reversals / (transactions + 10), 0)",
    "party": """CASE WHEN has_policy IS NULL THEN 3 WHEN is_customer IS NULL THEN 2
        WHEN customer_id <> holder_id THEN 1 END""",
}
SIGNALS = tuple(_SIGNAL_LEVELS)
_OUTPUT_COLUMNS = (
    "row_id",
    "txn_id",
    "policy_id",
    "customer_id",
    "txn_date",
    "transaction_amt",
)

# Pseudo-count for smoothing payer statistics, and a floor on the standard deviation in days.
_PRIOR_PAYMENTS = 3
_MIN_STDDEV_DAYS = 3


def score_transactions(
    transactions: DataFrame, policies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each ledger row with its per-signal scores, their sum and the top-scoring signal."""
    ledger = materialize(_with_policy(transactions, policies))
    payer_stats = materialize(_compute_payer_stats(ledger, customers))
    scored = (
        lookup(ledger, payer_stats, "customer_id")
        .withColumn("spreads_off", _delay_z_score(payer_stats))
        .selectExpr(
            *_OUTPUT_COLUMNS,
            *[
                f"int(nvl({rule}, 0)) AS {name}"
                for name, rule in _SIGNAL_LEVELS.items()
            ],
        )
    )
    surprisals = materialize(_compute_surprisal(scored))
    score_cols = [f"{name}_score" for name in SIGNALS]
    for name, score_col in zip(SIGNALS, score_cols):
        level_scores = surprisals.filter(col("signal") == name).select(
            "level", "surprise"
        )
        scored = scored.join(
            broadcast(level_scores.toDF(name, score_col)), name, "left"
        )
    reasons = [
        expr(f"struct({name}_score AS score, '{name}' AS name)") for name in SIGNALS
    ]
    top_reason = greatest(*reasons)
    return scored.select(
        *_OUTPUT_COLUMNS,
        *score_cols,
        expr(" + ".join(score_cols)).alias("anomaly_score"),
        when(top_reason["score"] > 0, top_reason["name"]).alias("main_reason"),
    )


def _with_policy(transactions: DataFrame, policies: DataFrame) -> DataFrame:
    versions = build_scd2_history("policy_id", "customer_id", "premium_amt").versions(
        policies
    )
    policy_terms = versions.selectExpr(
        "policy_id",
        "customer_id AS holder_id",
        "premium_amt AS policy_premium",
        "true AS has_policy",
        *VALIDITY_COLUMNS,
    )
    ledger = build_ledger(with_txn_date(transactions)).withColumn(
        "day", nvl("txn_date", "batch_date")
    )
    return join_as_of(ledger, materialize(policy_terms), "policy_id", "day").select(
        *_OUTPUT_COLUMNS,
        "premium_amt",
        "is_reversal",
        datediff(PAID_DATE, DUE_DATE).alias("delay"),
        "holder_id",
        "policy_premium",
        "has_policy",
    )


def _compute_payer_stats(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute per-payer counts and the power sums of the delays, ``delays0`` to ``delays2``."""
    payer_stats = ledger.groupBy("customer_id").agg(
        count("*").alias("transactions"),
        count_if("is_reversal").alias("reversals"),
        *[F.sum(F.pow("delay", power)).alias(f"delays{power}") for power in range(3)],
    )
    known_customers = (
        customers.select("customer_id").distinct().withColumn("is_customer", lit(True))
    )
    return payer_stats.join(known_customers, "customer_id", "left")


def _delay_z_score(payer_stats: DataFrame) -> Column:
    """Return the absolute z-score of a row's delay relative to the payer's other rows.

    Leave-one-out statistics stop an outlier from masking itself by skewing the mean and variance.
    Short histories are smoothed towards the global statistics, so a payer's only payment can be
    scored too.
    """
    totals = payer_stats.agg(
        *[zeroifnull(F.sum(f"delays{power}")) for power in range(3)]
    ).first()
    row_terms = [F.pow("delay", power) for power in range(3)]
    global_sums = [total - term for total, term in zip(totals, row_terms)]
    payer_sums = [
        zeroifnull(col(f"delays{power}") - row_terms[power]) for power in range(3)
    ]
    mean, mean_square = (
        (
            payer_sums[power]
            + _PRIOR_PAYMENTS * try_divide(global_sums[power], global_sums[0])
        )
        / (payer_sums[0] + _PRIOR_PAYMENTS)
        for power in (1, 2)
    )
    return F.abs(col("delay") - mean) / sqrt(
        mean_square - mean * mean + _MIN_STDDEV_DAYS**2
    )


def _compute_surprisal(levels: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed (``signal``, ``level``) pair as ``surprise``."""
    histogram = levels.unpivot([], list(SIGNALS), "signal", "level").groupBy(
        "signal", "level"
    )
    return histogram.count().selectExpr(
        "signal",
        "level",
        """ln(sum(count) OVER (PARTITION BY signal)
            / sum(count) OVER (PARTITION BY signal ORDER BY level DESC)) AS surprise""",
    )
