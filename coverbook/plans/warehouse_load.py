"""End-to-end load of the operational warehouse, from the input directory to the fact table.

Steps exchange data only through stored tables, so each can run independently. Writes are atomic and
steps are idempotent, so an interrupted load can simply be restarted. The restart skips any step
whose input and output have not changed since it last completed.

Customer history is loaded incrementally, and every other table is rebuilt from the raw tables.
Feeds filtered to a batch range overwrite only that range of the raw tables, preserving the rest.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from coverbook.functions.money import total
from coverbook.operators.columns import union_all
from coverbook.plans import dimensions, staging
from coverbook.plans.facts import FACT_TABLE, load_fact
from coverbook.plans.steps import CompletionMarker, step
from coverbook.runtime import run_concurrently
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse


def _run_stage_step(warehouse: Warehouse) -> None:
    actions = [partial(feed.stage, warehouse) for feed in staging.STAGED_FEEDS]
    run_concurrently(warehouse.spark, *actions)


def _dimensions(warehouse: Warehouse) -> None:
    customers = warehouse.read(staging.CUSTOMERS.table)
    policies = warehouse.read(staging.POLICIES.table)
    run_concurrently(
        warehouse.spark,
        lambda: dimensions.upsert_customers(warehouse, customers),
        lambda: dimensions.load_policies(warehouse, policies),
        lambda: dimensions.load_policy_types(warehouse, policies),
    )


def _run_transform_step(warehouse: Warehouse) -> None:
    customers = warehouse.read(staging.CUSTOMERS.table)
    run_concurrently(
        warehouse.spark,
        lambda: dimensions.load_addresses(warehouse, customers),
        lambda: dimensions.load_regions(warehouse, customers),
    )


def _run_fact_step(warehouse: Warehouse) -> None:
    load_fact(warehouse, warehouse.read(staging.TRANSACTIONS.table))


# Steps in execution order, mapped to the tables they write.
STEP_TABLES = {
    "ingest": [feed.raw_table for feed in staging.STAGED_FEEDS],
    "stage": [feed.table for feed in staging.STAGED_FEEDS],
    "dimensions": [
        dimensions.CUSTOMER_TABLE,
        dimensions.POLICY_TABLE,
        dimensions.POLICY_TYPE_TABLE,
    ],
    "transform": [dimensions.ADDRESS_TABLE, dimensions.REGION_TABLE],
    "fact": [FACT_TABLE],
}
STEPS = tuple(STEP_TABLES)

_FEED_NAMES = [feed.feed for feed in staging.STAGED_FEEDS]


def load_warehouse(
    feeds: Feeds,
    warehouse: Warehouse,
    steps: Sequence[str] = STEPS,
    *,
    force: bool = False,
) -> list[str]:
    """Run the given steps in pipeline order and return the names of those that were executed.

    ``force`` also runs the steps that are up to date. The first failure raises `StepFailed`.
    """
    unknown_steps = sorted(set(steps) - set(STEPS))
    if unknown_steps:
        raise ValueError(f"Unknown steps: {', '.join(unknown_steps)}")
    actions = (
        partial(staging.ingest_feeds, feeds),
        _run_stage_step,
        _dimensions,
        _run_transform_step,
        _run_fact_step,
    )
    tables, executed_steps = [], []
    for name, action in zip(STEPS, actions, strict=True):
        tables = [*tables, *STEP_TABLES[name]]
        if name not in steps:
            continue
        with step(name):
            fingerprint = feeds.fingerprint(*_FEED_NAMES) if name == "ingest" else ""
            marker = CompletionMarker(warehouse, name, tables, fingerprint)
            if force or not marker.exists():
                action(warehouse)
                marker.issue()
                executed_steps.append(name)
    return executed_steps


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and the number of the step that writes it."""
    counts = union_all(
        warehouse.row_counts(tables).withColumn("step_no", lit(step_no))
        for step_no, tables in enumerate(STEP_TABLES.values(), start=1)
    )
    return counts.select("table_name", "step_no", "row_count")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of counts and sums for detecting lost or duplicated records.

    The result is pinned to the current table versions, even if it is evaluated after a later load.
    """
    customers = warehouse.read_or_empty(dimensions.CUSTOMER_TABLE, "is_current boolean")
    policies = warehouse.read_or_empty(dimensions.POLICY_TABLE, "policy_id string")
    facts = warehouse.read_or_empty(FACT_TABLE, "total_policy_amt decimal(18,2)")
    flagged_dfs = [
        customers.select("is_current"),
        policies.selectExpr("true AS is_policy"),
        facts.selectExpr("true AS is_fact", "total_policy_amt"),
    ]
    return union_all(flagged_dfs).agg(
        count("is_current").alias("customer_versions"),
        count_if("is_current").alias("current_customers"),
        count("is_policy").alias("policies"),
        count("is_fact").alias("fact_rows"),
        total("total_policy_amt").alias("total_policy_amt"),
    )
