"""Clean the daily drops into CSV files and load those into the flat master table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from coverbook.cleaning.drops import VALID_STATUS, Drops
from coverbook.cleaning.layout import MASTER_COLUMNS, MASTER_SCHEMA
from coverbook.cleaning.tidying import FillValues
from coverbook.functions.money import total
from coverbook.runtime import run_concurrently
from coverbook.sources.csv_files import export_csv, is_export, read_export
from coverbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MASTER_TABLE = "master"
BAD_FILES_TABLE = "rejected_drop_files"
MALFORMED_LINES_TABLE = "broken_drop_lines"

_BAD_FILES_TO_LOG = 20


def quarantine_bad_input(drops: Drops, warehouse: Warehouse) -> None:
    """Idempotently record bad files with their status and malformed lines with their location."""

    def append_new_rows(table: str, df: DataFrame) -> None:
        warehouse.append_unseen(table, df, df.columns)

    bad_files = drops.files.filter(col("verdict") != VALID_STATUS)
    run_concurrently(
        warehouse.spark,
        lambda: append_new_rows(BAD_FILES_TABLE, bad_files),
        lambda: append_new_rows(MALFORMED_LINES_TABLE, drops.broken_lines),
    )
    if log.isEnabledFor(logging.INFO):
        for file in bad_files.take(_BAD_FILES_TO_LOG):
            log.info(
                "Rejected %s (%s); see %s",
                file.file_name,
                file.verdict,
                BAD_FILES_TABLE,
            )


def clean_drops(drops: Drops, warehouse: Warehouse, export_folder: str) -> DataFrame:
    """Export the cleaned records as CSV, partitioned by input file, and return them.

    Invalid input is quarantined in the warehouse. The export overwrites the previous one. A valid
    file with no records is exported as a header-only file.
    """
    export_df = drops.cleaned.drop("line_no")
    empty_files = drops.files.filter(
        (col("verdict") == VALID_STATUS) & (col("records") == 0)
    )
    run_concurrently(
        warehouse.spark,
        lambda: export_csv(
            export_df,
            export_folder,
            partition_by=["file_name"],
            empty_partitions=empty_files,
        ),
        lambda: quarantine_bad_input(drops, warehouse),
    )
    return drops.cleaned


def append_to_master(drops: Drops, warehouse: Warehouse) -> DataFrame:
    """Append cleaned records from new files to the master table and quarantine invalid input.

    Each row includes its ``file_name``, so a single write stores both the data and the load state.
    """
    df = drops.cleaned.select(*MASTER_COLUMNS, "file_name", "line_no")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_unseen(MASTER_TABLE, df, ["file_name"]),
        lambda: quarantine_bad_input(drops, warehouse),
    )
    return warehouse.read(MASTER_TABLE)


def load_master(
    warehouse: Warehouse, folder: str, fill: FillValues = FillValues()
) -> DataFrame:
    """Append new 26-column CSV files to the master table and return the table.

    ``folder`` is either a `clean_drops` export or a folder of plain CSV files from any tool. For
    plain files, columns are mapped by position and nulls are filled; files with other layouts and
    malformed lines are quarantined.
    """
    spark = warehouse.spark
    if not is_export(spark, folder):
        drops = Drops.from_folder(spark, folder, MASTER_COLUMNS)
        return append_to_master(drops.filled_with(fill), warehouse)
    df = read_export(spark, folder, f"{MASTER_SCHEMA}, file_name string")
    # Exports contain no nulls, but CSV can't distinguish an empty string from null.
    warehouse.append_unseen(MASTER_TABLE, df.fillna(""), ["file_name"])
    return warehouse.read(MASTER_TABLE)


def compute_control_totals(master_df: DataFrame) -> DataFrame:
    """Compute counts, sums and date ranges by region and policy type for office reconciliation."""
    amount_cols = ("premium_amt", "total_policy_amt", "premium_amt_paid_tilldate")
    return master_df.groupBy("region_name", "policy_type").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        *[total(name).alias(name) for name in amount_cols],
        F.min("policy_start_dt").alias("first_start"),
        F.max("policy_start_dt").alias("last_start"),
    )
