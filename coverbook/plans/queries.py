"""Entry points that run the warehouse jobs on an input directory.

Each one loads into a temporary warehouse and returns the stored result, for dry runs and
reconciliation. To load a persistent warehouse, call the job's module with your own `Warehouse`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverbook.operators.columns import union_all
from coverbook.plans import access, dimensions, staging
from coverbook.plans.corrections import merge_transactions
from coverbook.plans.dimensions import CUSTOMER_TABLE, POLICY_TABLE
from coverbook.plans.early_arrivals import read_held_transactions, release_transactions
from coverbook.plans.facts import FACT_TABLE, load_fact, build_transaction_fact
from coverbook.plans.warehouse_load import (
    STEPS,
    compute_control_totals,
    summarize_load,
    load_warehouse,
)
from coverbook.runtime import run_concurrently, scratch_folder
from coverbook.sources.csv_files import export_csv, read_export
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse

# Incremental jobs treat batches before this date as history and the rest as the increment.
CUTOVER = date(2014, 1, 1)

# Example query. Aggregating before each join avoids skew from high-volume customers.
PREMIUM_BY_TYPE_AND_SEGMENT = """
    WITH by_policy AS (
        SELECT policy_id, customer_id, count(*) AS transactions, sum(premium_amt) AS premium_amt
        FROM fact_policy_txn GROUP BY ALL),
    by_customer AS (
        SELECT f.customer_id, p.policy_type, sum(f.transactions) AS transactions,
            sum(f.premium_amt) AS premium_amt
        FROM by_policy f LEFT JOIN dim_policy p ON p.policy_id = f.policy_id GROUP BY ALL)
    SELECT f.policy_type, c.customer_segment, sum(f.transactions) AS transactions,
        count(f.customer_id) AS customers, CAST(sum(f.premium_amt) AS decimal(28,2)) AS premium_amt
    FROM by_customer f LEFT JOIN dim_customer c ON c.customer_id = f.customer_id AND c.is_current
    GROUP BY ALL
"""


def _stage_feed(
    spark: SparkSession, data_dir: str, feed: staging.StagedFeed
) -> DataFrame:
    return feed.stage(
        Warehouse.temporary(spark), Feeds(spark, data_dir).as_delivered(feed.feed)
    )


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers: parse birth dates and deduplicate within each batch."""
    return _stage_feed(spark, data_dir, staging.CUSTOMERS)


def stage_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage policies: parse start and end dates and deduplicate within each batch."""
    return _stage_feed(spark, data_dir, staging.POLICIES)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transactions: parse their dates and keep every row."""
    return _stage_feed(spark, data_dir, staging.TRANSACTIONS)


def upsert_customer_dim(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Load the customer history up to ``cutover``, then upsert the later batches into it."""
    warehouse = Warehouse.temporary(spark)
    for feeds in Feeds(spark, data_dir).split_at(cutover):
        dimensions.upsert_customers(warehouse, feeds.customers)
    return dimensions.read_customer_dimension(warehouse)


def build_policy_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the policy dimension from each policy's first row."""
    return dimensions.load_policies(
        Warehouse.temporary(spark), Feeds(spark, data_dir).policies
    )


def build_policy_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the policy type lookup from each type id's first row."""
    return dimensions.load_policy_types(
        Warehouse.temporary(spark), Feeds(spark, data_dir).policies
    )


def build_address_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the address dimension, with gapless surrogate keys in order of first appearance."""
    return dimensions.load_addresses(
        Warehouse.temporary(spark), Feeds(spark, data_dir).customers
    )


def build_region_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the region dimension, with gapless surrogate keys in order of first appearance."""
    return dimensions.load_regions(
        Warehouse.temporary(spark), Feeds(spark, data_dir).customers
    )


def _build_warehouse_with_dimensions(feeds: Feeds) -> Warehouse:
    warehouse = Warehouse.temporary(feeds.spark)
    run_concurrently(
        feeds.spark,
        lambda: warehouse.replace(
            POLICY_TABLE, dimensions.build_policy_dimension(feeds.policies)
        ),
        lambda: warehouse.replace(
            CUSTOMER_TABLE, dimensions.build_customer_dimension(feeds.customers)
        ),
    )
    return warehouse


def load_fact_with_dimensions(feeds: Feeds, transactions: DataFrame) -> DataFrame:
    """Load the policy and customer dimensions, then the fact table from ``transactions``."""
    warehouse = _build_warehouse_with_dimensions(feeds)
    return load_fact(warehouse, staging.staged_transactions(transactions))


def load_transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction fact table from the staged transactions and the stored dimensions."""
    feeds = Feeds(spark, data_dir)
    return load_fact_with_dimensions(feeds, feeds.as_delivered("txn_feed"))


def run_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five steps of the warehouse load and list the tables with their row counts."""
    warehouse = Warehouse.temporary(spark)
    load_warehouse(Feeds(spark, data_dir), warehouse)
    return summarize_load(warehouse)


def resume_warehouse_load(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Simulate failure recovery and return control totals for a first load, restart and rerun.

    The second load stops before writing the fact table. Each run relies only on persisted state.
    """
    feeds = Feeds(spark, data_dir)
    location = scratch_folder(spark)

    def run_full_load(run_label: str, source_feeds: Feeds) -> DataFrame:
        warehouse = Warehouse(spark, location)
        load_warehouse(source_feeds, warehouse)
        return compute_control_totals(warehouse).select(
            lit(run_label).alias("moment"), "*"
        )

    initial_totals = run_full_load("first_load", feeds.split_at(cutover)[0])
    load_warehouse(feeds, Warehouse(spark, location), STEPS[: STEPS.index("transform")])
    return union_all(
        [
            initial_totals,
            run_full_load("restarted", feeds),
            run_full_load("rerun", feeds),
        ]
    )


def merge_transaction_corrections(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Merge the recent transactions into a table, then backfill those before ``cutover``."""
    warehouse = Warehouse.temporary(spark)
    backfill, recent = Feeds(spark, data_dir).split_at(cutover)
    merge_transactions(warehouse, recent.transactions)
    return merge_transactions(warehouse, backfill.transactions)


def retry_early_transactions(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """List the transactions held for a late-arriving policy or customer across two runs."""
    warehouse = Warehouse.temporary(spark)
    for feeds in Feeds(spark, data_dir).split_at(cutover):
        release_transactions(feeds, warehouse)
    return read_held_transactions(warehouse)


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged policies as CSV and return them as read back from the files."""
    policies = staging.staged_policies(Feeds(spark, data_dir).policies)
    export_dir = scratch_folder(spark)
    export_csv(policies, export_dir)
    return read_export(spark, export_dir, policies.schema)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = PREMIUM_BY_TYPE_AND_SEGMENT
) -> DataFrame:
    """Run a SQL statement against the fact table and the policy and customer dimensions."""
    feeds = Feeds(spark, data_dir)
    views = {FACT_TABLE: build_transaction_fact(feeds.transactions)}
    return access.run_sql(_build_warehouse_with_dimensions(feeds), statement, views)


def preview_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "txn_feed",
    n: int = access.PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``n`` rows of an input table in feed order."""
    return access.preview(Feeds(spark, data_dir).read(table), n)
