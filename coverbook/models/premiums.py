"""Estimate a policy's expected premium, to validate prices and impute missing premiums.

The model is a multiplicative tariff: the premium is the insured amount times rating factors for
policy type, policy term and policyholder age. The factors are fitted on a log scale.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from coverbook.models.features import normalize_categories
from coverbook.models.fitting import LABEL_COLUMN, fit_regressor
from coverbook.operators.joins import lookup
from coverbook.plans.views import get_latest_customers, get_latest_policies
from coverbook.runtime import materialize

_CATEGORIES = ("policy_type", "policy_term")
# The effect of age varies by policy type, so the two are crossed into one categorical feature.
_AGE_GROUP = "concat(policy_type, '/', (year(policy_start_dt) - year(dob)) div 10)"


def build_training_examples(
    policies: DataFrame, customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build features for the policies with a start date and a positive ``insured`` amount."""
    insured_amounts = transactions.groupBy("policy_id").agg(
        F.max("total_policy_amt").alias("insured")
    )
    eligible_policies = (
        get_latest_policies(policies)
        .join(insured_amounts, "policy_id")
        .filter("insured > 0 AND policy_start_dt IS NOT NULL")
    )
    holders = get_latest_customers(customers).select("customer_id", "dob")
    examples = lookup(eligible_policies, holders, "customer_id").select(
        "policy_id",
        "insured",
        "premium_amt",
        "policy_start_dt",
        "dob",
        *normalize_categories(*_CATEGORIES),
    )
    return materialize(examples.withColumn("age_group", expr(_AGE_GROUP)).drop("dob"))


def train(policies: DataFrame, cutoff: date) -> PipelineModel:
    """Fit the model on the policies that started before ``cutoff`` and have a positive premium.

    ``policies`` is the output of `build_training_examples`.
    """
    train_df = policies.filter(
        (col("policy_start_dt") < cutoff) & (col("premium_amt") > 0)
    )
    log_rate = f"round(ln(premium_amt) - ln(insured), 2) AS {LABEL_COLUMN}"
    return fit_regressor(train_df.selectExpr(*_CATEGORIES, "age_group", log_rate))


def score(model: PipelineModel, policies: DataFrame, cutoff: date) -> DataFrame:
    """Return estimated and actual premiums for the policies that started on or after ``cutoff``.

    ``policies`` is the output of `build_training_examples`.
    """
    scored = model.transform(policies.filter(col("policy_start_dt") >= cutoff))
    return scored.selectExpr(
        "policy_id",
        "insured",
        "premium_amt",
        "insured * exp(prediction) AS estimated_premium",
    )
