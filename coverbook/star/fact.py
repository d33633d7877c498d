"""Transaction fact table: one row per transaction, linked to dimension versions as of its date."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    current_timestamp,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    struct,
    when,
)

from coverbook.functions.dates import date_key, days_late, month_key
from coverbook.functions.text import source_region
from coverbook.operators.columns import union_all
from coverbook.operators.joins import (
    IncrementalKeyFilter,
    broadcast_if_small,
    fits_broadcast,
    semi_join,
    anti_join,
)
from coverbook.operators.picking import first_per_key
from coverbook.plans.views import (
    DUE_DATE,
    PAID_DATE,
    TRANSACTION_IDENTITY,
    with_transaction_identity,
    with_txn_date,
)
from coverbook.runtime import materialize, run_concurrently, scratch_scope
from coverbook.sources.feeds import FEED_ORDER
from coverbook.sources.warehouse import (
    SET_ASIDE_COLUMN,
    OPEN_PARTITION,
    Bookmark,
    Warehouse,
    rejects_table_name,
)
from coverbook.star import tables
from coverbook.star.links import ForeignKey, ForeignKeyResolver

REJECTS_TABLE = rejects_table_name(tables.FACT.name)

# Reason for rejecting a row. Rejected rows are quarantined in the open partition.
_REJECT_REASON_EXPR = """CASE
    WHEN txn_date IS NULL THEN 'no date'
    WHEN policy_id IS NULL THEN 'no policy_id'
    WHEN customer_id IS NULL THEN 'no customer_id'
    WHEN policy_sk IS NULL THEN 'unknown policy'
    WHEN customer_sk IS NULL THEN 'unknown customer' END"""
_DIMENSION_LINKS = (
    ForeignKey(tables.POLICY, "txn_date", more=("policy_type_sk",)),
    ForeignKey(tables.CUSTOMER, "txn_date"),
    ForeignKey(tables.REGION, "region_name"),
)
_VERSION_COLUMNS = [
    name for fk in _DIMENSION_LINKS if fk.parent.business_key for name in fk.columns
]
_ROW_LOCATOR_COLUMNS = ("txn_month", "row_id")

# Target rows per task in the initial load. Sorting this many takes about 250 MB of memory.
ROWS_PER_TASK = 250_000


def load_transactions(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Upsert feed rows into the fact table, quarantine unresolved rows, and return the table.

    New rows are deduplicated against stored and quarantined rows, so a correction replaces its
    transaction, reruns are idempotent, and a row is retried once its policy or customer arrives.
    An incremental load resolves and writes only new rows and those affected by a dimension change.
    """
    name = tables.FACT.name
    resolver = ForeignKeyResolver(warehouse, tables.FACT, *_DIMENSION_LINKS)
    incoming = _select_source_columns(transactions)
    with scratch_scope(warehouse.spark):
        if (stored := warehouse.find(name, with_aside=True)) is None:
            fact = warehouse.replace(
                name,
                _deduplicate_and_link_by_month(incoming, resolver),
                partition_by="txn_month",
            )
        else:
            affected = _find_affected_rows(stored, incoming, resolver)
            merged = _deduplicate_and_link(
                incoming.unionByName(affected.select(*incoming.columns)), resolver
            )
            fact = warehouse.update(name, affected, merged, ["row_id"])
    resolver.settle()

    rejects_bookmark = Bookmark(warehouse, name, REJECTS_TABLE)
    if not rejects_bookmark.is_current:
        rejected = warehouse.set_aside(name).selectExpr(
            *incoming.columns, f"{_REJECT_REASON_EXPR} AS reason"
        )
        warehouse.replace(REJECTS_TABLE, rejected)
        rejects_bookmark.advance()
    return fact


def _find_affected_rows(
    stored: DataFrame, incoming: DataFrame, resolver: ForeignKeyResolver
) -> DataFrame:
    """Return the stored rows that were redelivered or have stale foreign keys.

    The searches shuffle only key columns. Full rows are then read from the affected months.
    """

    def load_rows_since(start_date: date) -> DataFrame:
        return stored.filter(
            col("txn_month") >= 100 * start_date.year + start_date.month
        )

    txn_id_is_null = isnull("txn_id")
    matches = run_concurrently(
        stored.sparkSession,
        lambda: IncrementalKeyFilter(incoming.select("txn_id")).affected(stored),
        lambda: IncrementalKeyFilter(
            incoming.filter(txn_id_is_null).select("row_id")
        ).affected(stored.filter(txn_id_is_null)),
        lambda: resolver.outdated(load_rows_since),
    )
    locators = union_all(
        rows.select(*_ROW_LOCATOR_COLUMNS) for rows in matches if rows is not None
    )
    locators = materialize(locators.distinct())
    months, locators = run_concurrently(
        stored.sparkSession,
        lambda: locators.agg(collect_set("txn_month")).first()[0],
        lambda: broadcast_if_small(locators),
    )
    partition_rows = stored.filter(col("txn_month").isin(months))
    return materialize(
        semi_join(partition_rows, locators, _ROW_LOCATOR_COLUMNS, nulls_match=True)
    )


def _select_source_columns(transactions: DataFrame) -> DataFrame:
    """Select the fact columns that come from the transaction itself."""
    rows = with_txn_date(transactions).withColumns(
        {"days_late": days_late(DUE_DATE, PAID_DATE), "load_ts": current_timestamp()}
    )
    return rows.selectExpr(
        *[name for name in tables.FACT.schema.names if name in rows.columns]
    )


def _deduplicate_and_link(
    candidates: DataFrame, resolver: ForeignKeyResolver
) -> DataFrame:
    """Return the latest row per transaction, with resolved foreign keys and all fact columns."""
    return _add_derived_columns(resolver.attach(_newest(candidates)))


def _deduplicate_and_link_by_month(
    rows: DataFrame, resolver: ForeignKeyResolver
) -> DataFrame:
    """Like `_deduplicate_and_link`, but partition by month with a single shuffle of full rows.

    Deduplication and foreign key resolution use only key columns. The resolved keys are shuffled
    to their row's partition and sorted just before it; superseded rows have none and are dropped.
    """
    spark = rows.sparkSession
    (row_id_count, max_rows_per_id), duplicate_ids = run_concurrently(
        spark,
        rows.groupBy("row_id").count().agg(count("*"), F.max("count")).first,
        lambda: materialize(
            rows.groupBy("txn_id").count().filter("count > 1").drop("count")
        ),
    )
    if max_rows_per_id != 1:
        # Resolved keys are matched back by row_id, so use full rows if it is not unique.
        return _deduplicate_and_link(rows, resolver).hint("rebalance", "txn_month")

    if fits_broadcast(duplicate_ids):
        duplicates = semi_join(rows, broadcast(duplicate_ids), "txn_id")
        deduplicated = union_all(
            [anti_join(rows, broadcast(duplicate_ids), "txn_id"), _newest(duplicates)]
        )
    else:
        deduplicated = _newest(rows)
    month = month_key("txn_date").alias("txn_month")
    resolved = resolver.attach_versions(deduplicated)
    resolved_keys = resolved.select(
        month, "row_id", struct(*_VERSION_COLUMNS).alias("_links")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_id_count / ROWS_PER_TASK)
    )
    keys_first_window = Window.partitionBy(*_ROW_LOCATOR_COLUMNS).orderBy(
        isnull("_links")
    )
    enriched = (
        union_all([resolver.attach_lookups(rows).select("*", month), resolved_keys])
        .repartitionByRange(num_partitions, *_ROW_LOCATOR_COLUMNS)
        .withColumn("_links", lag("_links").over(keys_first_window))
        .filter(isnotnull("_links"))
        .select("*", "_links.*")
    )
    return _add_derived_columns(enriched).sortWithinPartitions(
        "txn_month", SET_ASIDE_COLUMN, "row_id"
    )


def _newest(candidates: DataFrame) -> DataFrame:
    newest_first = [*map(desc, FEED_ORDER), "load_ts"]
    return first_per_key(
        with_transaction_identity(candidates), TRANSACTION_IDENTITY, newest_first
    )


def _add_derived_columns(rows: DataFrame) -> DataFrame:
    enriched = rows.withColumn(
        SET_ASIDE_COLUMN, expr(f"{_REJECT_REASON_EXPR} IS NOT NULL")
    ).withColumns(
        {
            "fact_txn_sk": col("row_id"),
            "date_key": date_key("txn_date"),
            "txn_month": when(col(SET_ASIDE_COLUMN), OPEN_PARTITION).otherwise(
                month_key("txn_date")
            ),
            "source_region": source_region("source_file"),
        }
    )
    return tables.FACT.conform(enriched, SET_ASIDE_COLUMN)
