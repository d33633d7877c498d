"""Load and validate all star schema tables in dependency order.

The input may be the full history or only the batches since the last load. Every table load is
idempotent, so an interrupted run can simply be restarted. Use a separate warehouse location for
the star schema: three of its table names also exist in the operational warehouse.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coverbook.operators.columns import union_all
from coverbook.plans.steps import step
from coverbook.runtime import run_concurrently, scratch_scope
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import MissingTable, Warehouse
from coverbook.star import histories, tables
from coverbook.star.calendar import load_dates
from coverbook.star.constraints import reports_to_df, table_report, verify_constraints
from coverbook.star.fact import load_transactions
from coverbook.star.links import read_resolved_table
from coverbook.star.lookups import load_lookup
from coverbook.star.tables import StarTable


class FeedBatch(NamedTuple):
    """Input DataFrames for one run, for data that does not come from a `Feeds` folder."""

    customers: DataFrame
    addresses: DataFrame
    policies: DataFrame
    transactions: DataFrame
    regions: DataFrame
    policy_types: DataFrame


def load_star(
    feeds: Feeds | FeedBatch, warehouse: Warehouse, fiscal_first_month: int = 1
) -> DataFrame:
    """Load and validate all seven tables, and return a `TableReport` row for each.

    The first failing load or check raises `StepFailed`; downstream tables are not loaded.
    """
    spark, reports = warehouse.spark, {}

    def load_table(table: StarTable, loader: Callable[..., DataFrame], *inputs) -> None:
        with step(f"load {table.name}"):
            loader(warehouse, *inputs)
        with step(f"check {table.name}"):
            reports[table.name] = verify_constraints(warehouse, table)

    def load_customers() -> None:
        load_table(tables.REGION, load_lookup, tables.REGION, feeds.regions)
        load_table(tables.ADDRESS, histories.upsert_addresses, feeds.addresses)
        load_table(tables.CUSTOMER, histories.upsert_customers, feeds.customers)

    with scratch_scope(spark):
        run_concurrently(
            spark,
            load_customers,
            partial(
                load_table,
                tables.POLICY_TYPE,
                load_lookup,
                tables.POLICY_TYPE,
                feeds.policy_types,
            ),
            partial(
                load_table,
                tables.DATE,
                load_dates,
                feeds.transactions,
                fiscal_first_month,
            ),
        )
        load_table(tables.POLICY, histories.upsert_policies, feeds.policies)
        load_table(tables.FACT, load_transactions, feeds.transactions)
    return reports_to_df(spark, [reports[table.name] for table in tables.TABLES])


def load_policies_and_holders(feeds: Feeds, warehouse: Warehouse) -> None:
    """Load only the policy dimension, after the policy types and customers it references."""
    run_concurrently(
        warehouse.spark,
        lambda: load_lookup(warehouse, tables.POLICY_TYPE, feeds.policy_types),
        lambda: histories.upsert_customers(warehouse, feeds.customers),
    )
    histories.upsert_policies(warehouse, feeds.policies)


def compare_with_full_load(
    feeds: Feeds | FeedBatch, warehouse: Warehouse, fiscal_first_month: int = 1
) -> DataFrame:
    """Count, per table, the rows found only in the warehouse or only in a full load of ``feeds``.

    Foreign keys are compared by code or feed row ID, since surrogate keys depend on arrival order.
    """
    temp_warehouse = Warehouse.temporary(warehouse.spark)
    load_star(feeds, temp_warehouse, fiscal_first_month)

    def count_differences(table: StarTable) -> DataFrame:
        surrogate_keys = [name for name in table.schema.names if name.endswith("_sk")]
        stored = read_resolved_table(warehouse, table).drop("load_ts", *surrogate_keys)
        reloaded = read_resolved_table(temp_warehouse, table).select(*stored.columns)
        signed = stored.withColumn("sign", lit(1)).union(
            reloaded.withColumn("sign", lit(-1))
        )
        net_counts = signed.groupBy(*stored.columns).agg(F.sum("sign").alias("sign"))
        return net_counts.selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(sign > 0) AS only_stored",
            "count_if(sign < 0) AS only_in_full_load",
        )

    return union_all(map(count_differences, tables.TABLES))


def check_star(warehouse: Warehouse) -> DataFrame:
    """Return a `TableReport` row for each table as currently stored, without loading anything."""
    if not {table.name for table in tables.TABLES} & set(warehouse.tables()):
        raise MissingTable(f"No table of the star in {warehouse.location}")
    checks = [partial(table_report, warehouse, table) for table in tables.TABLES]
    return reports_to_df(warehouse.spark, run_concurrently(warehouse.spark, *checks))
