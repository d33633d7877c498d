"""Incrementally load the customer history from a folder of plain CSV extracts."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from coverbook.operators.columns import add_missing_columns
from coverbook.operators.sequences import OrderedGroups, sum_before
from coverbook.plans.dimensions import (
    CUSTOMER_TABLE,
    read_customer_dimension,
    upsert_customers,
)
from coverbook.runtime import materialize, scratch_scope
from coverbook.sources.drop_files import relative_path
from coverbook.sources.extracts import read_extract
from coverbook.sources.feeds import SCHEMAS
from coverbook.sources.folders import escape_glob
from coverbook.sources.warehouse import Warehouse

# Manifest of loaded files, keyed by relative path, each with the last row id of its batch.
LOADED_EXTRACTS_TABLE = "loaded_customer_extracts"
_LOADED_EXTRACTS_SCHEMA = "file string, batch_date date, row_id bigint"


def load_customer_extracts(warehouse: Warehouse, folder: str) -> DataFrame:
    """Upsert the files in ``folder`` that are not yet loaded, and return the customer dimension.

    Each file has its own header and gets its batch date from `read_extract`; extra columns are
    kept. A file is added to the manifest only after its idempotent upsert, so a failed load is safe
    to rerun. Files in the manifest are never read again, even if they are modified.
    """
    spark = warehouse.spark
    schema = StructType.fromDDL(SCHEMAS["customer_feed"])
    manifest = warehouse.read_or_empty(LOADED_EXTRACTS_TABLE, _LOADED_EXTRACTS_SCHEMA)
    with scratch_scope(spark):
        all_files = spark.read.load(
            folder, format="binaryFile", recursiveFileLookup=True
        ).select(
            relative_path(spark, "_metadata.file_path", folder).alias("file"),
            col("_metadata.file_name").alias("source_file"),
            "_metadata.file_path",
        )
        new_files = materialize(all_files.join(manifest, "file", "left_anti"))
        # Safe to collect: the result is no larger than Spark's own file listing.
        paths = [escape_glob(unquote(file.file_path)) for file in new_files.collect()]
        if paths or warehouse.find(CUSTOMER_TABLE) is None:
            df = add_missing_columns(
                read_extract(spark, paths, schema, manifest), schema
            )
            upsert_customers(warehouse, df)
            max_row_ids = df.groupBy("source_file", "batch_date").agg(
                F.max("row_id").alias("row_id")
            )
            loaded_files = new_files.join(max_row_ids, "source_file", "left").select(
                *manifest.columns
            )
            warehouse.append(LOADED_EXTRACTS_TABLE, loaded_files)
    return read_customer_dimension(warehouse)


def add_version_numbers(versions: DataFrame) -> DataFrame:
    """Add ``version_no``, numbering each customer's versions chronologically from 1."""
    groups = OrderedGroups("customer_id", ["valid_from", "row_id"], like=versions)
    numbered = groups.scan(versions, earlier=sum_before(lit(1)))
    return numbered.withColumn("version_no", expr("int(earlier + 1)")).drop("earlier")
