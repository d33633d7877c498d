"""Predict which premium payments will be late.

The features are the payment method, the policy term, the payer's segment as of the due date, and
the payer's late payment history before the cutoff.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coverbook.models.features import normalize_categories, with_customer_as_of
from coverbook.models.fitting import LABEL_COLUMN, fit_classifier, probability
from coverbook.operators.joins import lookup
from coverbook.plans.views import DUE_DATE, get_settled_payments
from coverbook.runtime import materialize

_CATEGORIES = ("payment_method", "policy_term", "customer_segment")

# The payer's log odds of paying late, computed leave-one-out for training rows. A prior of one late
# and four on-time payments limits the influence of short payment histories.
_LATE_LOG_ODDS = """round(ln(
    (zeroifnull(late) - int(is_training AND was_late) + 1)
    / (zeroifnull(punctual) - int(is_training AND NOT was_late) + 4)), 1)"""


def examples(transactions: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    """Return the features and label of each settled payment.

    ``is_training`` flags the payments due before ``cutoff``.
    """
    enriched = with_customer_as_of(
        get_settled_payments(transactions), DUE_DATE, customers, "customer_segment"
    )
    payments = materialize(
        enriched.select(
            "row_id",
            "customer_id",
            *normalize_categories(*_CATEGORIES),
            (col("days_late") > 0).alias("was_late"),
            (col(DUE_DATE) < cutoff).alias("is_training"),
        )
    )
    payer_stats = (
        payments.filter("is_training")
        .groupBy("customer_id")
        .agg(
            expr("count_if(was_late) AS late"),
            expr("count_if(NOT was_late) AS punctual"),
        )
    )
    return lookup(payments, payer_stats, "customer_id").withColumn(
        "record", expr(_LATE_LOG_ODDS)
    )


def train(payments: DataFrame) -> PipelineModel:
    """Fit the model on the training rows of `examples`."""
    train_df = payments.filter("is_training")
    return fit_classifier(
        train_df.selectExpr(*_CATEGORIES, "record", f"int(was_late) AS {LABEL_COLUMN}")
    )


def score(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """Return the late payment probability and label for the non-training rows of `examples`."""
    scored = model.transform(payments.filter("NOT is_training"))
    return scored.select("row_id", "was_late", probability().alias("late_probability"))
