"""Predict which new policies lapse within their first year.

The features are the policy's attributes at issue and the policyholder's segment as of that batch.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from coverbook.models.features import normalize_categories, with_customer_as_of
from coverbook.models.fitting import LABEL_COLUMN, fit_classifier, probability
from coverbook.plans.views import get_issued_policies
from coverbook.runtime import materialize

FIRST_YEAR_DAYS = 365

_CATEGORIES = ("policy_type", "policy_term", "customer_segment")
_COVER_YEARS = (
    "string(least(int(round(datediff(policy_end_dt, policy_start_dt) / 365)), 5))"
)


def build_examples(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each policy's features at issue, ``start_year`` and first-year ``lapsed`` label."""
    issued = get_issued_policies(
        policies,
        "batch_date",
        "customer_id",
        "policy_type",
        "policy_term",
        "policy_end_dt",
    )
    return materialize(
        with_customer_as_of(issued, "batch_date", customers, "customer_segment").select(
            "policy_id",
            *normalize_categories(*_CATEGORIES),
            expr(f"nvl2(policy_end_dt, {_COVER_YEARS}, NULL) AS cover_years"),
            F.year("policy_start_dt").alias("start_year"),
            expr(f"nvl(days_to_lapse <= {FIRST_YEAR_DAYS}, false) AS lapsed"),
        )
    )


def train(policies: DataFrame, before_year: int) -> PipelineModel:
    """Fit the model on the policies from `build_examples` that started before ``before_year``."""
    train_df = policies.filter(col("start_year") < before_year)
    label_expr = f"int(lapsed) AS {LABEL_COLUMN}"
    return fit_classifier(train_df.selectExpr(*_CATEGORIES, "cover_years", label_expr))


def score(model: PipelineModel, policies: DataFrame, year: int) -> DataFrame:
    """Return the lapse probability and label for `build_examples` rows that started in ``year``."""
    scored = model.transform(policies.filter(col("start_year") == year))
    return scored.select(
        "policy_id", "lapsed", probability().alias("lapse_probability")
    )
