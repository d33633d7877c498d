"""Tests for the query plan properties that let the jobs scale to large data."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from coverbook.operators.joins import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    lookup,
)
from coverbook.operators.picking import first_per_key
from coverbook.plans import dimensions, views
from coverbook.reports import queries, questions
from coverbook.runtime import materialize
from coverbook.sources.warehouse import Warehouse
from coverbook.star import histories, tables
from coverbook.star.fact import load_transactions
from coverbook.star.links import with_version_row_ids
from tests.building import feed
from tests.comparing import collect_sorted_rows


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def feeds(inputs):
    return inputs["sample"]


def test_filters_are_pushed_down_and_columns_pruned(feeds):
    fact = materialize(views.with_txn_date(feeds.transactions))
    plan = get_query_plan(questions.amount_of_segment(fact), "formatted")
    assert "GreaterThanOrEqual(policy_start_dt,2012-01-01)" in plan
    assert "In(region_name, [East,West])" in plan
    assert "payment_method" not in plan


def test_ledger_deduplicates_before_its_only_shuffle(feeds):
    post_shuffle, pre_shuffle = get_query_plan(
        views.build_ledger(feeds.transactions)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle
    assert "WindowGroupLimit" in post_shuffle


def test_customer_staging_and_versioning_share_one_shuffle(feeds):
    assert (
        get_query_plan(dimensions.build_customer_dimension(feeds.customers)).count(
            "Exchange"
        )
        == 1
    )


def test_type_changes_scan_policy_feed_once(feeds):
    plan = get_query_plan(
        queries.policy_type_changes(feeds.spark, feeds.folder), "formatted"
    )
    assert plan.count("policy_feed.parquet") == 1


@pytest.mark.parametrize(
    "report",
    [
        queries.policy_type_changes,
        queries.enriched_transactions,
        queries.cross_sell_pairs,
        queries.top_customers_by_region,
        queries.monthly_policies_in_force,
        queries.missing_installments,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(feeds, report):
    plan = get_query_plan(report(feeds.spark, feeds.folder))
    assert not [
        term
        for term in ("Python", "Cartesian", "Loop", "SinglePartition")
        if term in plan
    ]


def test_join_side_is_broadcast_only_when_measured_as_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for size, is_broadcast in ((1_000, True), (10_000_000, False)):
        joined = lookup(session.range(5), broadcast_if_small(session.range(size)), "id")
        assert ("Broadcast" in get_query_plan(joined)) == is_broadcast


def test_skew_join_applies_between_steps_sharing_join_key(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    facts = session.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id"
    )
    lookup_df = session.range(1_000).selectExpr("id AS key", "id AS value")
    joined = lookup(facts, first_per_key(lookup_df, ["key"], ["value"]), "key")
    totals = joined.groupBy("key").sum("id", "value")
    totals.collect()
    assert "skew=true" in get_query_plan(totals)


def test_adding_version_row_ids_does_not_shuffle_facts(feeds, tmp_path):
    session = feeds.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_SETTING, "1000")
    warehouse = Warehouse(session, str(tmp_path))
    versions = session.range(100).selectExpr(
        "id AS policy_sk", "if(id = 2, 500, id) AS row_id"
    )
    tables.POLICY.replace(warehouse, versions)
    facts = session.sql("VALUES 1, 2, 2, 777, NULL AS facts(policy_sk)")
    result = with_version_row_ids(facts, warehouse, tables.POLICY)
    assert "Exchange hashpartitioning" not in get_query_plan(result)
    assert collect_sorted_rows(result) == [
        (None, None),
        (1, 1),
        (2, 500),
        (2, 500),
        (777, None),
    ]


def test_initial_fact_load_shuffles_full_rows_once(feeds, tmp_path):
    session, plans = feeds.spark.newSession(), {}
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")

    class SpyWarehouse(Warehouse):
        def replace(self, table, df, **options):
            plans[table] = get_query_plan(df, "formatted")
            return super().replace(table, df, **options)

    warehouse = SpyWarehouse(session, str(tmp_path))
    day = "2012-01-01"
    histories.upsert_customers(
        warehouse, feed(session, "customer_feed", "customer_id", (10, day, 7))
    )
    histories.upsert_policies(
        warehouse, feed(session, "policy_feed", "policy_id", (20, day, "P"))
    )
    transactions = feed(
        session,
        "txn_feed",
        "txn_id policy_id customer_id next_premium_dt payment_method",
        (1, "2012-03-01", "corrected", "P", 7, "2012-02-01", "Card"),
        (2, day, "corrected", "P", 7, day, "Cash"),
        (3, day, None, "P", 7, day, "Cheque"),
        (4, day, "undated", "P", 7, None, "Cash"),
        (5, day, "unknown", "Q", 8, day, "Cash"),
    )
    fact = load_transactions(warehouse, transactions)
    assert collect_sorted_rows(
        fact, "row_id", "policy_sk", "customer_sk", "txn_month", "payment_method"
    ) == [
        (1, 20, 10, 201202, "Card"),
        (3, 20, 10, 201201, "Cheque"),
    ]
    assert collect_sorted_rows(warehouse.set_aside(tables.FACT.name), "row_id") == [
        (4,),
        (5,),
    ]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans[tables.FACT.name])
    assert sum("payment_method" in columns for columns in shuffle_inputs) == 1
