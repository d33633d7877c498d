"""Change history reports for customers, addresses and policies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, year

from coverbook.functions.text import normalize_code
from coverbook.operators.history import Scd2Spec
from coverbook.operators.joins import (
    drop_zero_length_versions,
    join_overlapping_versions,
)
from coverbook.runtime import materialize
from coverbook.sources.feeds import FEED_ORDER
from coverbook.star.tables import VALIDITY_COLUMNS

_LOCATION_COLUMNS = ("region_name", "state_province", "city", "postal_code")


def build_change_log(spec: Scd2Spec, df: DataFrame) -> DataFrame:
    """Return one row per attribute change between versions, with old and new values as strings."""
    changes = spec.changes(df).filter("previous IS NOT NULL")
    struct_exprs = ", ".join(
        f"struct('{name}', string(previous.{name}), string({name}))"
        for name in spec.tracked
    )
    unpivoted = changes.selectExpr(
        "row_id",
        spec.key,
        f"{spec.changed_on} AS changed_on",
        f"inline(array({struct_exprs})) AS (attribute, old_value, new_value)",
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value").select(
        "row_id", "attribute", spec.key, "changed_on", "old_value", "new_value"
    )


def build_address_timeline(
    customer_versions: DataFrame, address_versions: DataFrame
) -> DataFrame:
    """Build each customer's address history by splitting their SCD2 versions at address changes."""
    customers = drop_zero_length_versions(customer_versions).selectExpr(
        "customer_id", "row_id AS customer_row_id", "address_id", *VALIDITY_COLUMNS
    )
    addresses = address_versions.selectExpr(
        "address_id", "row_id AS address_row_id", *VALIDITY_COLUMNS, *_LOCATION_COLUMNS
    )
    return join_overlapping_versions(
        customers, materialize(addresses), "address_id"
    ).selectExpr(
        "customer_id",
        "effective_from AS valid_from",
        "effective_to AS valid_to",
        "customer_row_id",
        "address_row_id",
        "address_id",
        *_LOCATION_COLUMNS,
    )


def compute_migration_flows(customers: DataFrame) -> DataFrame:
    """Count moves and distinct customers by year, origin region and destination region."""
    customer_regions = customers.filter("region_name IS NOT NULL").select(
        "customer_id", *FEED_ORDER, normalize_code("region_name").alias("to_region")
    )
    moves = Scd2Spec("customer_id", ("to_region",), FEED_ORDER).changes(
        customer_regions
    )
    return (
        moves.filter("previous IS NOT NULL")
        .groupBy(
            year("batch_date").alias("move_year"),
            col("previous.to_region").alias("from_region"),
            "to_region",
        )
        .agg(
            count("*").alias("moves"), count_distinct("customer_id").alias("customers")
        )
    )
