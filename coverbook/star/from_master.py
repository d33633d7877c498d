"""Load the star schema from the flat master table, using its effective dates for SCD2 history.

Each master row holds an address, a customer, a policy and a transaction. It is staged as one row
in each of the four feeds, with ``effective_start_dt`` as the batch date, and passed to the standard
star load. Master has a single name per customer, which maps to ``last_name``; an address is
identified by a hash of its five columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, nullif
from pyspark.sql.types import StructType

from coverbook.cleaning.layout import DATE, MASTER_COLUMNS, TEXT
from coverbook.cleaning.tidying import FillValues
from coverbook.functions.text import day_number, row_hash
from coverbook.operators.columns import add_missing_columns
from coverbook.operators.joins import lookup, filter_new_rows
from coverbook.operators.numbering import number_rows
from coverbook.sources.feeds import ADDRESS_COLUMNS, SCHEMAS
from coverbook.sources.warehouse import Bookmark, Warehouse, rejects_table_name
from coverbook.star import tables
from coverbook.star.links import with_lookup_codes
from coverbook.star.load import FeedBatch, load_star

STAGED_TABLE = "stg_master"
REJECTS_TABLE = rejects_table_name(STAGED_TABLE)

_REJECT_REASON_SQL = """CASE
    WHEN nvl(actual_premium_paid_dt, next_premium_dt) IS NULL THEN 'no date'
    WHEN customer_id IS NULL THEN 'no customer_id'
    WHEN policy_id IS NULL THEN 'no policy_id'
    WHEN effective_start_dt IS NULL THEN 'no effective_start_dt' END"""
_FEEDS = ("customer_feed", "address_feed", "policy_feed", "txn_feed")


def load_star_from_master(
    master: DataFrame,
    regions: DataFrame,
    policy_types: DataFrame,
    warehouse: Warehouse,
    fill_values: FillValues = FillValues(),
) -> DataFrame:
    """Load new files from ``master`` into the star schema, validate it, and return table reports.

    The ``fill_values`` in master are converted back to null. Rows without a date, customer, policy
    or effective start are quarantined. Rows with the same effective start are ordered by day
    number, file and line, after those from earlier runs.
    """
    rows = add_missing_columns(master, StructType.fromDDL("line_no bigint"))
    _stage_new_files(warehouse, _replace_fill_values_with_null(rows, fill_values))
    bookmark = Bookmark(warehouse, STAGED_TABLE, "star")
    staged = bookmark.added()
    warehouse.append_unseen(
        REJECTS_TABLE, staged.filter("reason IS NOT NULL"), ["row_id"]
    )

    valid_rows = staged.filter("reason IS NULL").withColumns(
        {
            "batch_date": col("effective_start_dt"),
            "source_file": col("file_name"),
            "txn_id": concat("file_name", lit(":"), col("line_no").cast("string")),
            "last_name": col("customer_name"),
            "address_id": row_hash(*ADDRESS_COLUMNS),
        }
    )
    schemas = [StructType.fromDDL(SCHEMAS[feed]) for feed in _FEEDS]
    feeds = [
        add_missing_columns(valid_rows, schema).select(*schema.names)
        for schema in schemas
    ]
    reports = load_star(FeedBatch(*feeds, regions, policy_types), warehouse)
    bookmark.advance()
    return reports


def get_facts_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each stored fact with its source file and line and its dimension versions."""
    customers = tables.CUSTOMER.read(warehouse).selectExpr(
        "customer_sk", "effective_from AS customer_from", "marital_status", "address_sk"
    )
    cities = tables.ADDRESS.read(warehouse).select("address_sk", "city")
    policies = tables.POLICY.read(warehouse).selectExpr(
        "policy_sk", "effective_from AS policy_from", "policy_term"
    )
    customers_with_city = lookup(customers, cities, "address_sk")
    facts = lookup(tables.FACT.read(warehouse), customers_with_city, "customer_sk")
    facts = lookup(facts, policies, "policy_sk")
    return with_lookup_codes(
        facts, warehouse, tables.REGION, tables.POLICY_TYPE
    ).selectExpr(
        "source_file AS file_name",
        "bigint(substring_index(txn_id, ':', -1)) AS line_no",
        "customer_id",
        "policy_id",
        "date_key",
        "region_code",
        "total_policy_amt",
        "customer_from",
        "marital_status",
        "city",
        "policy_from",
        "policy_term",
        "policy_type_code",
    )


def _replace_fill_values_with_null(
    rows: DataFrame, fill_values: FillValues
) -> DataFrame:
    fill_by_type = {TEXT: fill_values.text, DATE: fill_values.day}
    sentinels = {
        name: fill_by_type[dtype]
        for name, dtype in MASTER_COLUMNS.items()
        if dtype in fill_by_type
    }
    sentinels["customer_id"] = fill_values.number
    return rows.withColumns(
        {name: nullif(name, lit(value)) for name, value in sentinels.items()}
    )


def _stage_new_files(warehouse: Warehouse, rows: DataFrame) -> None:
    """Stage rows from new files with a permanent ``row_id`` and a reject ``reason``, if any."""
    max_row_id = 0
    if (stored := warehouse.find(STAGED_TABLE)) is not None:
        rows = filter_new_rows(rows, stored, ["file_name"])
        max_row_id = stored.agg(F.max("row_id")).first()[0] or 0
    # The data columns break ties for files that were loaded without line numbers.
    sort_columns = ["day_number", "file_name", "line_no", *MASTER_COLUMNS]
    with_sort_keys = rows.withColumn("day_number", day_number("file_name")).select(
        *sort_columns
    )
    numbered = number_rows(with_sort_keys, sort_columns, "row_id", after=max_row_id)
    warehouse.append(
        STAGED_TABLE, numbered.withColumn("reason", expr(_REJECT_REASON_SQL))
    )
