"""Star schema load entry points that take an input directory.

Each one loads into a temporary warehouse and returns the stored table in readable form: lookup keys
are resolved to their codes, and SCD version keys to the IDs of their source feed rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverbook.cleaning.drops import Drops
from coverbook.cleaning.master import append_to_master
from coverbook.plans.queries import CUTOVER
from coverbook.runtime import run_concurrently
from coverbook.sources.feeds import ADDRESS_COLUMNS, Feeds
from coverbook.sources.warehouse import Warehouse
from coverbook.star import histories, tables
from coverbook.star.calendar import load_dates
from coverbook.star.fact import load_transactions
from coverbook.star.from_master import get_facts_with_lineage, load_star_from_master
from coverbook.star.links import read_resolved_table
from coverbook.star.load import load_policies_and_holders, load_star
from coverbook.star.lookups import load_lookup

_VERSION_COLUMNS = (*tables.VALIDITY_COLUMNS, "is_current", "row_hash")
_SOURCE_COLUMNS = ("source_region", "source_file")


def star_date_dim(
    spark: SparkSession, data_dir: str, fiscal_first_month: int = 1
) -> DataFrame:
    """Build the date dimension covering all dates referenced by the transactions."""
    transactions = Feeds(spark, data_dir).transactions
    return load_dates(
        Warehouse.temporary(spark), transactions, fiscal_first_month
    ).drop("load_ts")


def star_lookup_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the region and policy type lookups and return their union with surrogate keys."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    regions, policy_types = run_concurrently(
        spark,
        lambda: load_lookup(warehouse, tables.REGION, feeds.regions),
        lambda: load_lookup(warehouse, tables.POLICY_TYPE, feeds.policy_types),
    )
    regions = regions.select(
        lit("region"), "region_code", "region_name", "country", "region_sk"
    )
    policy_types = policy_types.select(
        lit("policy_type"),
        "policy_type_code",
        "policy_type_name",
        "policy_type_desc",
        "policy_type_sk",
    )
    return regions.union(policy_types).toDF(
        "dimension", "code", "name", "detail", "surrogate_key"
    )


def star_address_history(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Load the address history in two batches, split at ``cutover``."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_lookup(warehouse, tables.REGION, feeds.regions)
    for batch in feeds.split_at(cutover):
        histories.upsert_addresses(warehouse, batch.addresses)
    return read_resolved_table(warehouse, tables.ADDRESS).select(
        "address_sk",
        "row_id",
        "address_id",
        *ADDRESS_COLUMNS,
        "full_address",
        "region_code",
        *_VERSION_COLUMNS,
    )


def star_customer_history(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Load the customer history in two batches, split at ``cutover``, linked to the addresses."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    histories.upsert_addresses(warehouse, feeds.addresses)
    for batch in feeds.split_at(cutover):
        histories.upsert_customers(warehouse, batch.customers)
    return read_resolved_table(warehouse, tables.CUSTOMER).select(
        "customer_sk",
        "row_id",
        "customer_id",
        *histories.CUSTOMER_HISTORY.tracked,
        "address_row_id",
        *_VERSION_COLUMNS,
        *_SOURCE_COLUMNS,
    )


def star_policy_history(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Load the policy history in two batches, split at ``cutover``, linked to types and holders."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: load_lookup(warehouse, tables.POLICY_TYPE, feeds.policy_types),
        lambda: histories.upsert_customers(warehouse, feeds.customers),
    )
    for batch in feeds.split_at(cutover):
        histories.upsert_policies(warehouse, batch.policies)
    return read_resolved_table(warehouse, tables.POLICY).select(
        "policy_sk",
        "row_id",
        "policy_id",
        "policy_name",
        "policy_type",
        "policy_type_code",
        "policy_term",
        "policy_start_dt",
        "policy_end_dt",
        "policy_status",
        "customer_id",
        "customer_row_id",
        "premium_amt",
        *_VERSION_COLUMNS,
        *_SOURCE_COLUMNS,
    )


def star_fact_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the fact table, looking up policy and customer versions as of each transaction date."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.at(spark, location)
    run_concurrently(
        spark,
        lambda: load_policies_and_holders(feeds, warehouse),
        lambda: load_lookup(warehouse, tables.REGION, feeds.regions),
    )
    load_transactions(warehouse, feeds.transactions)
    return read_resolved_table(warehouse, tables.FACT).select(
        "fact_txn_sk",
        "row_id",
        "txn_id",
        "policy_row_id",
        "customer_row_id",
        "date_key",
        "region_code",
        "policy_type_code",
        "installment_number",
        "transaction_amt",
        "total_policy_amt",
        "premium_amt",
        "premium_amt_paid_tilldate",
        "late_fee",
        "days_late",
        "payment_status",
        "payment_method",
        "is_reversal",
        *_SOURCE_COLUMNS,
    )


def run_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the full star schema, and summarise its seven tables."""
    return load_star(Feeds(spark, data_dir), Warehouse.temporary(spark))


def master_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived daily files into master, then the star schema, and return the fact rows."""
    feeds = Feeds(spark, data_dir)
    star = Warehouse.temporary(spark)
    master = append_to_master(
        Drops.from_lines(feeds.drop_lines), Warehouse.temporary(spark)
    )
    load_star_from_master(master, feeds.regions, feeds.policy_types, star)
    return get_facts_with_lineage(star)
