"""Archive of all staged transactions, appended in small batches and partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    zeroifnull,
)

from coverbook.functions.dates import month_key
from coverbook.functions.money import sum_or_zero
from coverbook.plans.views import with_txn_date
from coverbook.sources.warehouse import Warehouse

ARCHIVE_TABLE = "archived_transactions"

# Partition column: yyyyMM of the paid date, falling back to the due date; 0 if both are null.
MONTH_COLUMN = "txn_month"


def archive_transactions(
    warehouse: Warehouse, transactions: DataFrame, label: str
) -> None:
    """Stage and append a batch, once per ``label``. `Warehouse.compact` merges small files."""
    df = with_txn_date(transactions).withColumn(
        MONTH_COLUMN, zeroifnull(month_key("txn_date"))
    )
    warehouse.append(
        ARCHIVE_TABLE, df.drop("txn_date"), label=label, partition_by=MONTH_COLUMN
    )


def read_month(warehouse: Warehouse, day: date | None) -> DataFrame:
    """Read only the partition for the month of ``day``, or the undated partition if it is None."""
    month = 0 if day is None else 100 * day.year + day.month
    return warehouse.read(ARCHIVE_TABLE).filter(col(MONTH_COLUMN) == month)


def summarize_monthly_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the current control totals and file count of each monthly partition."""
    month_start = expr(
        f"if({MONTH_COLUMN} > 0, make_date({MONTH_COLUMN} div 100, {MONTH_COLUMN} % 100, 1), NULL)"
    )
    return (
        warehouse.read(ARCHIVE_TABLE)
        .withColumn("file", input_file_name())
        .groupBy(month_start.alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("policy_id").alias("policies"),
            sum_or_zero("transaction_amt").alias("transaction_amt"),
            count_distinct("file").alias("files"),
        )
    )
