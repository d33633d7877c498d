"""Streaming ingestion of daily drop files from a directory into the master table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from coverbook.cleaning.drops import Drops
from coverbook.cleaning.layout import MASTER_COLUMNS
from coverbook.cleaning.master import BAD_FILES_TABLE, MASTER_TABLE, append_to_master
from coverbook.functions.money import sum_or_zero
from coverbook.operators.columns import union_all
from coverbook.runtime import run_concurrently
from coverbook.sources.drop_files import scan_lines
from coverbook.sources.warehouse import Warehouse
from coverbook.streaming.batches import MicroBatch, start

ACCEPTED_FILES_TABLE = "accepted_drop_files"

_AMOUNT_COLUMNS = ("premium_amt", "total_policy_amt")


def watch_drops(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Clean and load the files in ``inbox``. Each file must be placed there atomically.

    Invalid files and malformed lines are quarantined and don't stop the stream. Files already in
    the master table, from a bulk load or a run whose checkpoint was lost, are not appended again.
    """

    def load_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        drops = Drops.from_scan(batch.rows, inbox)
        run_concurrently(
            warehouse.spark,
            lambda: append_to_master(drops, warehouse),
            lambda: warehouse.append_unseen(
                ACCEPTED_FILES_TABLE, drops.good_files, ["file_name"]
            ),
        )

    return start(
        warehouse,
        "drops",
        scan_lines(warehouse.spark, inbox, stream=True),
        load_batch,
        every,
    )


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return each processed file's acceptance status, and its row count and totals in master."""
    amounts_ddl = ", ".join(
        f"{name} {MASTER_COLUMNS[name]}" for name in _AMOUNT_COLUMNS
    )
    master = warehouse.read_or_empty(MASTER_TABLE, f"file_name string, {amounts_ddl}")
    file_statuses = [
        warehouse.read_or_empty(table, "file_name string").withColumn(
            "accepted", lit(accepted)
        )
        for table, accepted in ((ACCEPTED_FILES_TABLE, True), (BAD_FILES_TABLE, False))
    ]
    return (
        union_all([*file_statuses, master.select("file_name", *_AMOUNT_COLUMNS)])
        .groupBy("file_name")
        .agg(
            bool_or("accepted").alias("accepted"),
            count_if(isnull("accepted")).alias("rows_loaded"),
            *[sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS],
        )
    )
