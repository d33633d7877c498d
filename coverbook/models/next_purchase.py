"""Predict which policy type a customer is likely to buy next.

The model is a Markov chain over the order in which customers first bought each type. It ranks types
by transition count from the customer's latest type, and then by number of policyholders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    size,
    sort_array,
    struct,
)

from coverbook.operators.joins import lookup
from coverbook.plans.views import get_dated_holdings
from coverbook.runtime import materialize


def build_purchase_paths(policies: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's ``path``: types held before ``cutoff``, sorted by first start date."""
    return (
        get_dated_holdings(policies)
        .filter(col("policy_start_dt") < cutoff)
        .groupBy("customer_id", "type_code")
        .agg(F.min("policy_start_dt").alias("first_start"))
        .groupBy("customer_id")
        .agg(_collect_sorted_types(col("first_start")).alias("path"))
    )


def recommend(paths: DataFrame) -> DataFrame:
    """Return the top-ranked type not yet held by each customer in `build_purchase_paths`."""
    paths = materialize(paths)
    transitions = materialize(
        paths.selectExpr("path", "posexplode(path) AS (place, type_code)")
        .groupBy(expr("get(path, place - 1) AS newest"), "type_code")
        .count()
    )
    types_by_count = _collect_sorted_types(-col("count"))
    successors = transitions.groupBy("newest").agg(types_by_count.alias("successors"))
    holder_counts = transitions.groupBy("type_code").agg(F.sum("count").alias("count"))
    ranking = concat(
        coalesce("successors", array()), holder_counts.agg(types_by_count).scalar()
    )
    ranked = lookup(
        paths.withColumn("newest", element_at("path", -1)), successors, "newest"
    )
    return ranked.select(
        "customer_id",
        size("path").alias("types_held"),
        get(array_except(ranking, "path"), 0).alias("recommended_type"),
    ).filter("recommended_type IS NOT NULL")


def _collect_sorted_types(sort_key: Column) -> Column:
    """Collect a group's (already distinct) ``type_code`` values, sorted by ``sort_key``."""
    return sort_array(collect_list(struct(sort_key, "type_code")))["type_code"]
