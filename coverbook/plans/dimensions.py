"""The dimensions of the operational warehouse: customer, policy, policy type, address, region."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from coverbook.operators.history import Scd2Spec
from coverbook.operators.numbering import number_rows
from coverbook.operators.picking import first_per_key
from coverbook.plans.history_load import CLOSED_IN, Scd2Table
from coverbook.plans.staging import CUSTOMER_ATTRIBUTES, drop_repeats, parse_customers
from coverbook.plans.views import get_first_policies
from coverbook.sources.feeds import ADDRESS_COLUMNS, FEED_ORDER
from coverbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUSTOMER_TABLE = "dim_customer"
POLICY_TABLE = "dim_policy"
POLICY_TYPE_TABLE = "dim_policy_type"
ADDRESS_TABLE = "dim_address"
REGION_TABLE = "dim_region"

CUSTOMER_HISTORY = Scd2Spec(
    "customer_id", CUSTOMER_ATTRIBUTES, FEED_ORDER, screen=drop_repeats
)
POLICY_TYPE_COLUMNS = ("policy_type_id", "policy_type", "policy_type_desc")


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 customer history from raw or staged rows."""
    return CUSTOMER_HISTORY.versions(parse_customers(customers))


def build_policy_dimension(policies: DataFrame) -> DataFrame:
    """Return the first row per policy; later rows neither update it nor fill its nulls."""
    return get_first_policies(policies).drop("batch_date", "source_file")


def build_policy_type_dimension(policies: DataFrame) -> DataFrame:
    """Return the first name and description seen for each ``policy_type_id``."""
    available_cols = [name for name in POLICY_TYPE_COLUMNS if name in policies.columns]
    return first_per_key(policies, ["policy_type_id"], FEED_ORDER).select(
        *available_cols
    )


def _assign_surrogate_keys(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    first_seen = rows.groupBy(*columns).agg(F.min(struct(*FEED_ORDER)).alias("first"))
    return number_rows(first_seen.select(*columns, "first.*"), FEED_ORDER, key).drop(
        *FEED_ORDER
    )


def build_address_dimension(customers: DataFrame) -> DataFrame:
    """Return distinct addresses, with ``address_key`` 1 to n in order of first appearance."""
    return _assign_surrogate_keys(customers, ADDRESS_COLUMNS, "address_key")


def build_region_dimension(customers: DataFrame) -> DataFrame:
    """Return distinct region names, with ``region_key`` 1 to n in order of first appearance."""
    return _assign_surrogate_keys(customers, ["region_name"], "region_key")


def upsert_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Upsert raw or staged rows into ``dim_customer``: expire changed versions, insert new ones."""
    dimension = Scd2Table(warehouse, CUSTOMER_TABLE, CUSTOMER_HISTORY)
    return dimension.upsert(parse_customers(customers))


def read_customer_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the versions in ``dim_customer``, without the load metadata columns."""
    return warehouse.read(CUSTOMER_TABLE).drop("batch_date", "source_file", CLOSED_IN)


def load_policies(warehouse: Warehouse, policies: DataFrame) -> DataFrame:
    """Rebuild and return ``dim_policy``. Empty input leaves the existing table unchanged."""
    dimension = build_policy_dimension(policies)
    if policies.isEmpty():
        log.warning("There are no staged policies; dim_policy is not written")
        return dimension
    return warehouse.replace(POLICY_TABLE, dimension)


def load_policy_types(warehouse: Warehouse, policies: DataFrame) -> DataFrame:
    """Rebuild and return ``dim_policy_type``. Skip the write if the input has no type ids."""
    if "policy_type_id" not in policies.columns or policies.isEmpty():
        log.warning(
            "There are no staged policy type ids; dim_policy_type is not written"
        )
        return policies.drop(*set(policies.columns) - set(POLICY_TYPE_COLUMNS)).limit(0)
    return warehouse.replace(POLICY_TYPE_TABLE, build_policy_type_dimension(policies))


def load_addresses(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Rebuild ``dim_address``."""
    return warehouse.replace(ADDRESS_TABLE, build_address_dimension(customers))


def load_regions(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Rebuild ``dim_region``."""
    return warehouse.replace(REGION_TABLE, build_region_dimension(customers))
