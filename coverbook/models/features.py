"""Customer features shared by several models."""

from pyspark.sql import Column, DataFrame

from coverbook.functions.text import normalize_code
from coverbook.operators.history import Scd2Spec
from coverbook.operators.joins import join_as_of
from coverbook.plans.staging import parse_customers
from coverbook.runtime import materialize
from coverbook.sources.feeds import FEED_ORDER
from coverbook.star.tables import VALIDITY_COLUMNS


def with_customer_as_of(
    df: DataFrame, date_col: str, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Add the customer's ``attributes`` from the latest batch on or before ``date_col``.

    Unlike in the star schema, first versions are not backdated, as that would leak future data.
    """
    scd2_spec = Scd2Spec("customer_id", attributes, FEED_ORDER, VALIDITY_COLUMNS)
    versions = scd2_spec.versions(parse_customers(customers))
    customer_history = materialize(
        versions.select("customer_id", *attributes, *VALIDITY_COLUMNS)
    )
    return join_as_of(df, customer_history, "customer_id", date_col)


def normalize_categories(*names: str) -> list[Column]:
    """Normalize the columns, keeping their names, so case and spacing variants share a category."""
    return [normalize_code(name).alias(name) for name in names]
