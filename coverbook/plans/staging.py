"""Ingest the feeds into raw tables, then stage them with date parsing and deduplication."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverbook.functions.dates import parse_dates
from coverbook.operators.columns import normalize_names, union_all, add_missing_columns
from coverbook.operators.picking import first_per_key
from coverbook.runtime import run_concurrently
from coverbook.sources.feeds import ADDRESS_COLUMNS, LANDING_COLUMNS, SCHEMAS, Feeds
from coverbook.sources.warehouse import Warehouse

CUSTOMER_DATES = ("dob",)
POLICY_DATES = ("policy_start_dt", "policy_end_dt")
TRANSACTION_DATES = ("policy_start_dt", "next_premium_dt", "actual_premium_paid_dt")

CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "customer_segment",
    "marital_status",
    "gender",
    "dob",
    *ADDRESS_COLUMNS,
)


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate each batch on its business columns, keeping the lowest ``row_id``."""
    business_cols = [
        f"`{name}`" for name in rows.columns if name not in LANDING_COLUMNS
    ]
    return first_per_key(rows, [*business_cols, "batch_date"], ["row_id"])


def ensure_customer_columns(rows: DataFrame) -> DataFrame:
    """Add ``customer_id`` and the tracked attributes as null columns if they are missing."""
    feed_schema = StructType.fromDDL(SCHEMAS["customer_feed"])
    expected_fields = [
        feed_schema[name] for name in ("customer_id", *CUSTOMER_ATTRIBUTES)
    ]
    return add_missing_columns(rows, StructType(expected_fields))


def combine_customer_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union customer batches whose columns differ in presence, order, case or surrounding spaces.

    Known columns come first, in feed schema order, followed by unknown columns sorted by name.
    """
    combined = ensure_customer_columns(union_all(map(normalize_names, batches)))
    schema_cols = StructType.fromDDL(SCHEMAS["customer_feed"]).names
    known_cols = [name for name in schema_cols if name in combined.columns]
    return combined.select(
        *known_cols,
        *[f"`{name}`" for name in sorted(set(combined.columns) - set(known_cols))],
    )


def parse_customers(raw: DataFrame) -> DataFrame:
    """Add any missing tracked customer attributes and parse birth dates."""
    return parse_dates(ensure_customer_columns(raw), *CUSTOMER_DATES)


def staged_customers(raw: DataFrame) -> DataFrame:
    """Parse customer birth dates and deduplicate within each batch."""
    return drop_repeats(parse_customers(raw))


def staged_policies(raw: DataFrame) -> DataFrame:
    """Parse policy start and end dates and deduplicate within each batch."""
    return drop_repeats(parse_dates(raw, *POLICY_DATES))


def staged_transactions(raw: DataFrame) -> DataFrame:
    """Parse transaction dates, keeping all duplicates and corrections."""
    return parse_dates(raw, *TRANSACTION_DATES)


@dataclass(frozen=True)
class StagedFeed:
    """The pipeline that loads one feed into its raw table and then its staging table."""

    feed: str
    table: str
    transform: Callable[[DataFrame], DataFrame]

    @property
    def raw_table(self) -> str:
        """Name of the table that holds the unprocessed feed."""
        return f"{self.table}_raw"

    def ingest(self, feeds: Feeds, warehouse: Warehouse) -> DataFrame:
        """Overwrite the raw table with the feed, or only the feed's batch range if one is set."""
        rows = feeds.as_delivered(self.feed)
        if (
            feeds.is_narrowed
            and (existing := warehouse.find(self.raw_table)) is not None
        ):
            rows = union_all([rows, existing.filter(~feeds.in_range)])
        return warehouse.replace(self.raw_table, rows)

    def stage(self, warehouse: Warehouse, raw: DataFrame | None = None) -> DataFrame:
        """Rebuild the staging table from ``raw``, which defaults to the stored raw table."""
        raw = warehouse.read(self.raw_table) if raw is None else raw
        return warehouse.replace(self.table, self.transform(raw))


CUSTOMERS = StagedFeed("customer_feed", "stg_customers", staged_customers)
POLICIES = StagedFeed("policy_feed", "stg_policy", staged_policies)
TRANSACTIONS = StagedFeed("txn_feed", "stg_transactions", staged_transactions)
STAGED_FEEDS = (CUSTOMERS, POLICIES, TRANSACTIONS)


def ingest_feeds(feeds: Feeds, warehouse: Warehouse) -> None:
    """Overwrite the three raw tables with the CSV or Parquet feeds in the input directory."""
    actions = [partial(feed.ingest, feeds, warehouse) for feed in STAGED_FEEDS]
    run_concurrently(warehouse.spark, *actions)


def ingest_customer_batches(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw customer table with the feed, allowing for schema drift between files."""
    batches = feeds.as_delivered(CUSTOMERS.feed)
    return warehouse.replace(CUSTOMERS.raw_table, combine_customer_batches([batches]))
