"""Load customer history, policies and transactions directly from the flat daily drops.

Records are read before nulls are filled, so a fill value never becomes a key or triggers a change.
Versions are dated by their file's day number; files without one sort first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from coverbook.cleaning.drops import Drops
from coverbook.cleaning.master import quarantine_bad_input
from coverbook.functions.money import total
from coverbook.functions.text import day_number
from coverbook.operators.history import Scd2Spec
from coverbook.operators.picking import first_per_key
from coverbook.plans.dimensions import CUSTOMER_TABLE, POLICY_TABLE
from coverbook.plans.facts import FACT_COLUMNS, FACT_TABLE
from coverbook.plans.history_load import Scd2Table
from coverbook.plans.staging import CUSTOMER_ATTRIBUTES
from coverbook.runtime import materialize, run_concurrently
from coverbook.sources.warehouse import Warehouse

DROP_ORDER = ("day_number", "file_name", "line_no")
UNKNOWN_DAY = -1
CUSTOMER_HISTORY = Scd2Spec("customer_id", CUSTOMER_ATTRIBUTES, DROP_ORDER)
POLICY_COLUMNS = (
    "policy_id",
    "customer_id",
    "policy_name",
    "policy_type_id",
    "policy_type",
    "policy_type_desc",
    "policy_term",
    "policy_start_dt",
    "policy_end_dt",
    "premium_amt",
)


def load_drops(drops: Drops, warehouse: Warehouse) -> None:
    """Load valid files into the three tables and quarantine the rest. No file is loaded twice."""
    records = drops.records.withColumn("day_number", _day())
    transactions = records.select(*FACT_COLUMNS, "file_name", "line_no")
    run_concurrently(
        warehouse.spark,
        lambda: _upsert_by_day(warehouse, records, drops.good_files),
        lambda: _upsert_policies(warehouse, records),
        lambda: warehouse.append_unseen(FACT_TABLE, transactions, ["file_name"]),
        lambda: quarantine_bad_input(drops, warehouse),
    )


def _day() -> Column:
    return coalesce(day_number("file_name"), lit(UNKNOWN_DAY))


def _day_partition(day: Column) -> Column:
    return day - UNKNOWN_DAY


def _upsert_by_day(warehouse: Warehouse, records: DataFrame, files: DataFrame) -> None:
    dimension = Scd2Table(
        warehouse, CUSTOMER_TABLE, CUSTOMER_HISTORY, period=_day_partition
    )
    customers = materialize(
        records.select(*DROP_ORDER, "customer_id", *CUSTOMER_ATTRIBUTES)
    )
    for day in sorted(files.agg(collect_set(_day())).first()[0]) or [UNKNOWN_DAY]:
        dimension.upsert(customers.filter(col("day_number") == day))


def _upsert_policies(warehouse: Warehouse, records: DataFrame) -> None:
    incoming_df = records.filter("policy_id IS NOT NULL").select(
        *POLICY_COLUMNS, *DROP_ORDER
    )
    combined_df = warehouse.read_or_empty(POLICY_TABLE, incoming_df.schema).unionByName(
        incoming_df
    )
    warehouse.replace(
        POLICY_TABLE, first_per_key(combined_df, ["policy_id"], DROP_ORDER)
    )


def summarize_customers(warehouse: Warehouse) -> DataFrame:
    """Summarize the history, policies and transactions of each customer."""
    versions = warehouse.read(CUSTOMER_TABLE)
    current_df = versions.filter("is_current").select(
        "customer_id", "customer_name", "marital_status"
    )
    version_counts = versions.groupBy("customer_id").agg(count("*").alias("versions"))
    policy_counts = (
        warehouse.read(POLICY_TABLE)
        .groupBy("customer_id")
        .agg(count("*").alias("held"))
    )
    transaction_totals = (
        warehouse.read(FACT_TABLE)
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"), total("total_policy_amt").alias("insured")
        )
    )
    return (
        version_counts.join(current_df, "customer_id")
        .join(transaction_totals, "customer_id")
        .join(policy_counts, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "versions",
            "customer_name",
            "marital_status",
            "zeroifnull(held) AS policies",
            "transactions",
            "insured AS total_policy_amt",
        )
    )
