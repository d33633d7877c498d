"""Feed quality checks: date formats, required values, key uniqueness and referential integrity."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, isnotnull, lit

from coverbook.functions.dates import detect_date_format, parse_date
from coverbook.functions.text import normalize_code
from coverbook.operators.columns import union_all
from coverbook.operators.sequences import OrderedGroups, max_before
from coverbook.plans.staging import CUSTOMER_DATES, POLICY_DATES, TRANSACTION_DATES
from coverbook.plans.views import with_txn_date
from coverbook.runtime import materialize
from coverbook.sources.feeds import LANDING_COLUMNS, Feeds

DATE_COLUMNS = {
    "customer_feed": CUSTOMER_DATES,
    "policy_feed": POLICY_DATES,
    "txn_feed": TRANSACTION_DATES,
}

# Columns required by the star schema. txn_date is the paid date, falling back to the due date.
REQUIRED_COLUMNS = {
    "customer_feed": ("customer_id",),
    "address_feed": ("address_id",),
    "policy_feed": ("policy_id",),
    "txn_feed": ("customer_id", "policy_id", "txn_date"),
}

# Each feed's id, followed by the columns within which it should be unique.
UNIQUE_KEYS = {
    "customer_feed": ("customer_id", "batch_date"),
    "address_feed": ("address_id", "batch_date"),
    "policy_feed": ("policy_id", "batch_date"),
    "txn_feed": ("txn_id",),
}


class ForeignKey(NamedTuple):
    """A column whose values, normalized to codes if ``by_code``, must exist in a parent table."""

    table: str
    column: str
    parent: str
    parent_column: str
    by_code: bool = False


FOREIGN_KEYS = (
    ForeignKey("txn_feed", "customer_id", "customer_feed", "customer_id"),
    ForeignKey("txn_feed", "policy_id", "policy_feed", "policy_id"),
    ForeignKey("txn_feed", "region_name", "region_list", "region_code", by_code=True),
    ForeignKey("policy_feed", "customer_id", "customer_feed", "customer_id"),
    ForeignKey(
        "policy_feed",
        "policy_type",
        "policy_type_list",
        "policy_type_code",
        by_code=True,
    ),
    ForeignKey("customer_feed", "address_id", "address_feed", "address_id"),
    ForeignKey(
        "address_feed", "region_name", "region_list", "region_code", by_code=True
    ),
)


def profile_date_formats(feeds: Feeds) -> DataFrame:
    """Count the values in each date column by format, including those that fail to parse.

    There are far fewer distinct strings than rows, so they are counted first and each parsed once.
    """
    value_counts = union_all(
        feeds.read(table)
        .unpivot([], list(columns), "column_name", "text")
        .groupBy(lit(table).alias("table_name"), "column_name", "text")
        .count()
        for table, columns in DATE_COLUMNS.items()
    )
    return (
        value_counts.withColumn("day", parse_date("text"))
        .groupBy(
            "table_name",
            "column_name",
            detect_date_format("text", "day").alias("date_form"),
        )
        .agg(
            F.sum("count").alias("value_count"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def find_missing_values(feeds: Feeds) -> DataFrame:
    """Return one row for each null value in the feeds' `REQUIRED_COLUMNS`."""
    return union_all(
        _find_missing_in_table(feeds, table, columns)
        for table, columns in REQUIRED_COLUMNS.items()
    )


def _find_missing_in_table(
    feeds: Feeds, table: str, columns: Sequence[str]
) -> DataFrame:
    df = (
        with_txn_date(feeds.read(table)) if "txn_date" in columns else feeds.read(table)
    )
    null_checks = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in columns)
    incomplete_rows = df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    return incomplete_rows.selectExpr(
        f"'{table}' AS table_name",
        "row_id",
        f"explode(array({null_checks})) AS column_name",
        "batch_date",
        "source_file",
    ).filter("column_name IS NOT NULL")


def find_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Find duplicate values of the `UNIQUE_KEYS`. More than one variant means the rows conflict."""
    return union_all(
        _find_duplicates_in_table(feeds, table, *key)
        for table, key in UNIQUE_KEYS.items()
    )


def _find_duplicates_in_table(
    feeds: Feeds, table: str, key: str, *scope_cols: str
) -> DataFrame:
    df = feeds.read(table).filter(isnotnull(key))
    business_cols = [name for name in df.columns if name not in LANDING_COLUMNS]
    # Shuffle hashes instead of full rows. The isnull flags distinguish nulls in different columns.
    hash_inputs = ", ".join(
        [*business_cols, *[f"isnull({name})" for name in business_cols]]
    )
    row_hashes = [expr(f"xxhash64({seed}, {hash_inputs})") for seed in (1, 2)]
    variants = df.groupBy(key, *scope_cols, *row_hashes).agg(
        count("*").alias("copies"), F.min("row_id").alias("row_id")
    )
    key_counts = variants.groupBy(key, *scope_cols).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variants"),
        F.min("row_id").alias("lowest_row_id"),
    )
    return key_counts.filter("row_count > 1").selectExpr(
        f"'{table}' AS table_name", f"string({key}) AS key_value", f"* EXCEPT ({key})"
    )


def find_orphan_keys(feeds: Feeds) -> DataFrame:
    """Find `FOREIGN_KEYS` values that have no parent row, with row counts and batch date ranges.

    Child rows are aggregated by value first, so a frequent value is joined only once.
    """
    return union_all(
        _find_orphans_for_key(feeds, foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _find_orphans_for_key(feeds: Feeds, foreign_key: ForeignKey) -> DataFrame:
    join_key = (
        normalize_code(foreign_key.column)
        if foreign_key.by_code
        else col(foreign_key.column)
    )
    child_keys = (
        feeds.read(foreign_key.table)
        .filter(isnotnull(foreign_key.column))
        .groupBy(join_key.alias("value"))
        .agg(
            count("*").alias("row_count"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
        )
    )
    parent_keys = (
        feeds.read(foreign_key.parent)
        .select(col(foreign_key.parent_column).alias("value"))
        .distinct()
    )
    return child_keys.join(parent_keys, "value", "left_anti").selectExpr(
        f"'{foreign_key.table}' AS table_name",
        f"'{foreign_key.column}' AS column_name",
        "string(value) AS missing_value",
        "* EXCEPT (value)",
    )


def find_late_files(feeds: Feeds) -> DataFrame:
    """Find files that arrived after a later batch of the same feed, with their delay in days.

    Late-arriving files rewrite stored history, so their delay bounds how far back it can change.
    """
    files = union_all(
        feeds.read(table)
        .groupBy(lit(table).alias("table_name"), "source_file", "batch_date")
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("row_count"))
        for table in UNIQUE_KEYS
    )
    files = materialize(files)
    with_high_watermark = OrderedGroups(
        "table_name", ["first_row_id"], like=files
    ).scan(files, newest_batch=max_before(col("batch_date")))
    delays = with_high_watermark.withColumn(
        "days_behind", datediff("newest_batch", "batch_date")
    )
    return delays.filter("days_behind > 0").drop("newest_batch")
