"""The star schema's SCD2 address, customer and policy dimensions.

A new version's surrogate key is the ``row_id`` of a feed row, usually the one that opened it.
This is unique and needs no counter shared between tasks. A stored version's key never changes,
even if a late-arriving row with the same values becomes its opening row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from coverbook.functions.dates import parse_dates
from coverbook.functions.text import row_hash, source_region
from coverbook.operators.history import Scd2Spec
from coverbook.plans.history_load import CLOSED_IN, Scd2Table
from coverbook.plans.staging import CUSTOMER_DATES, POLICY_DATES
from coverbook.runtime import materialize, scratch_scope
from coverbook.sources.feeds import ADDRESS_COLUMNS, FEED_ORDER
from coverbook.sources.warehouse import Warehouse
from coverbook.star import tables
from coverbook.star.links import ForeignKey, ForeignKeyResolver
from coverbook.star.tables import MIN_EFFECTIVE_DATE, VALIDITY_COLUMNS, StarTable


def build_scd2_history(key: str, *tracked_columns: str) -> Scd2Spec:
    """Build an SCD2 spec that is backdated so every key has a version on any date since 1900."""
    return Scd2Spec(
        key,
        tracked_columns,
        FEED_ORDER,
        VALIDITY_COLUMNS,
        backdate_to=MIN_EFFECTIVE_DATE,
    )


ADDRESS_HISTORY = build_scd2_history("address_id", *ADDRESS_COLUMNS)
CUSTOMER_HISTORY = build_scd2_history(
    "customer_id",
    "first_name",
    "last_name",
    "gender",
    "dob",
    "customer_segment",
    "marital_status",
    "address_id",
)
POLICY_HISTORY = build_scd2_history(
    "policy_id", "policy_type", "policy_term", "policy_status", "premium_amt"
)


def upsert_addresses(warehouse: Warehouse, addresses: DataFrame) -> DataFrame:
    """Upsert feed rows into ``dim_address_scd`` and resolve each version's region key."""
    full_address = concat_ws(", ", "city", "state_province", "postal_code", "country")
    foreign_keys = [ForeignKey(tables.REGION, "region_name")]
    return _upsert_history(
        warehouse,
        tables.ADDRESS,
        ADDRESS_HISTORY,
        addresses,
        foreign_keys,
        full_address=full_address,
    )


def upsert_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Upsert feed rows into ``dim_customer_scd`` and resolve address keys as of the batch date."""
    rows = parse_dates(customers, *CUSTOMER_DATES)
    foreign_keys = [ForeignKey(tables.ADDRESS, "batch_date")]
    return _upsert_history(
        warehouse, tables.CUSTOMER, CUSTOMER_HISTORY, rows, foreign_keys
    )


def upsert_policies(warehouse: Warehouse, policies: DataFrame) -> DataFrame:
    """Upsert feed rows into ``dim_policy_scd`` and resolve their policy type and customer keys."""
    rows = parse_dates(policies, *POLICY_DATES)
    foreign_keys = [
        ForeignKey(tables.POLICY_TYPE, "policy_type"),
        ForeignKey(tables.CUSTOMER, "batch_date"),
    ]
    return _upsert_history(warehouse, tables.POLICY, POLICY_HISTORY, rows, foreign_keys)


def _upsert_history(
    warehouse: Warehouse,
    table: StarTable,
    spec: Scd2Spec,
    rows: DataFrame,
    foreign_keys: list[ForeignKey],
    **derived_columns: Column,
) -> DataFrame:
    """Upsert ``rows`` and reprocess stored versions that have stale foreign keys."""
    derived_columns["row_hash"] = row_hash(*spec.tracked)
    derived_columns["source_region"] = source_region("source_file")
    resolver = ForeignKeyResolver(warehouse, table, *foreign_keys)
    key = table.primary_key

    def enrich_versions(versions: DataFrame) -> DataFrame:
        return table.conform(
            resolver.attach(versions).withColumns(derived_columns), "opens_version"
        )

    source_columns = [name for name in rows.columns if name in table.schema.names]
    incoming = rows.selectExpr(
        *source_columns, f"row_id AS {key}", "current_timestamp() AS load_ts"
    )
    recomputed_columns = (*derived_columns, *table.link_columns)
    dimension = Scd2Table(
        warehouse, table.name, spec, enrich_versions, recomputed_columns, surrogate=key
    )
    with scratch_scope(warehouse.spark):
        stored, stale_keys = warehouse.find(table.name), None
        if (
            stored is not None
            and (stale := resolver.outdated(lambda _: stored)) is not None
        ):
            stale_keys = materialize(stale.select(spec.key, CLOSED_IN))
        versions = dimension.upsert(incoming, redo=stale_keys)
    resolver.settle()
    return versions
