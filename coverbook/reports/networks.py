"""Graph reports on transitively linked customers and policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, nullif, posexplode

from coverbook.functions.dates import parse_date
from coverbook.functions.text import normalize_code
from coverbook.operators.columns import union_all
from coverbook.operators.graphs import (
    connected_components,
    build_group_edges,
    relabel,
    find_roots,
)
from coverbook.operators.joins import lookup
from coverbook.plans.views import IS_ACTIVE, get_latest_policies
from coverbook.runtime import materialize


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster customer ids by person and return each id with its cluster's minimum id and size.

    Two ids are linked if any of their rows match on first name and birth date, plus either last
    name or address. Names are normalized before comparison; empty names never match.
    """
    valid_customers = customers.filter("customer_id IS NOT NULL")
    first_name, last_name = (
        nullif(normalize_code(name), lit("")) for name in ("first_name", "last_name")
    )
    match_keys = valid_customers.select(
        "customer_id",
        first_name.alias("first_name"),
        parse_date("dob").alias("dob"),
        posexplode(array(last_name, "address_id")).alias("kind", "detail"),
    )
    labels = connected_components(build_group_edges(match_keys, "customer_id"))
    cluster_sizes = labels.groupBy(col("component").alias("cluster_id")).count()
    ids = (
        valid_customers.select("customer_id")
        .distinct()
        .withColumn("cluster_id", col("customer_id"))
    )
    return lookup(
        relabel(ids, "cluster_id", labels), cluster_sizes, "cluster_id"
    ).selectExpr("customer_id", "cluster_id", "1 + zeroifnull(count) AS cluster_size")


def find_shared_address_groups(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Find groups of two or more customers connected by shared current or past addresses."""
    customer_addresses = customers.select("customer_id", "address_id").dropna()
    labels = connected_components(build_group_edges(customer_addresses, "customer_id"))
    # All customers at an address are in the same component, so any one can represent it.
    addresses = customer_addresses.groupBy("address_id").agg(
        F.min("customer_id").alias("group_id")
    )
    active_policies = get_latest_policies(policies).filter(IS_ACTIVE)
    counts_by_customer = (
        union_all(
            [
                addresses,
                active_policies.selectExpr("customer_id AS group_id", "policy_id"),
            ]
        )
        .groupBy("group_id")
        .agg(
            count("address_id").alias("addresses"), count("policy_id").alias("policies")
        )
    )
    # The labels omit each component's root node, so the member count below adds 1.
    members = labels.selectExpr("component AS group_id", "node AS member")
    return (
        union_all([members, relabel(counts_by_customer, "group_id", labels)])
        .groupBy("group_id")
        .agg(
            (count("member") + 1).alias("customers"),
            F.sum("addresses").alias("addresses"),
            F.sum("policies").alias("active_policies"),
        )
        .filter("customers > 1")
    )


def build_renewal_chains(policies: DataFrame) -> DataFrame:
    """Link each policy to the policy it renews and to the original policy in its renewal chain.

    A renewal has the same customer and type, and starts the day after the previous policy ends.
    """
    latest_policies = materialize(
        get_latest_policies(policies).select(
            "policy_id",
            "customer_id",
            normalize_code("policy_type").alias("type_code"),
            "policy_start_dt",
            "policy_end_dt",
        )
    )
    join_keys = ["customer_id", "type_code", "policy_start_dt"]
    predecessors = (
        latest_policies.filter("policy_start_dt <= policy_end_dt")
        .withColumn("policy_start_dt", col("policy_end_dt") + 1)
        .groupBy(*join_keys)
        .agg(F.min("policy_id").alias("parent"))
    )
    edges = lookup(latest_policies, predecessors, join_keys, how="inner").selectExpr(
        "policy_id AS node", "parent"
    )
    chains = find_roots(edges).withColumnRenamed("node", "policy_id")
    root_dates = latest_policies.selectExpr(
        "policy_id AS root", "policy_start_dt AS root_start"
    )
    return lookup(
        latest_policies, lookup(chains, root_dates, "root"), "policy_id"
    ).selectExpr(
        "policy_id",
        "parent AS renews_policy_id",
        "coalesce(root, policy_id) AS original_policy_id",
        "int(zeroifnull(steps)) AS renewals",
        "coalesce(root_start, policy_start_dt) AS covered_since",
    )
