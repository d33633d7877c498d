"""Read plain CSV extracts, which have a feed's business columns but not its landing columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    unix_seconds,
)
from pyspark.sql.types import StructType

from coverbook.operators.columns import create_empty_df
from coverbook.operators.numbering import number_rows
from coverbook.sources.csv_files import read_csv

# Maps source system header names to canonical column names.
HEADER_ALIASES = {
    "maritial_status": "marital_status",
    "region": "region_name",
    "state": "state_province",
}

_FILE_DATE_PATTERN = r"(?<![0-9A-Za-z])((?:19|20|21)\d\d-\d\d-\d\d)(?!\d)"
_IDS_PER_DAY = 2**44
_SECONDS_PER_DAY = 86_400


def read_extract(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    used_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Read CSV files as a table, adding any landing columns in ``schema`` that are missing.

    A file's ``batch_date`` is the yyyy-MM-dd in its name, falling back to its UTC modification
    date. Each date has its own ``row_id`` range, assigned by file modification time and then line
    order, so a new file doesn't affect the rows of earlier files.
    For incremental reads, ``used_ids_df`` holds the existing ``batch_date`` and ``row_id`` values,
    and numbering resumes after the highest ID for each date.
    """
    df = read_csv(spark, paths, schema, aliases=HEADER_ALIASES, metadata="_file")
    missing_columns = set(schema.names) - set(df.columns)
    if "source_file" in missing_columns:
        df = df.withColumn("source_file", col("_file.file_name"))
    if "batch_date" in missing_columns:
        df = df.withColumn("batch_date", _file_date())
    if "row_id" not in missing_columns:
        return df.drop("_file")

    split_keys = (
        "_file.file_modification_time",
        "_file.file_path",
        "_file.file_block_start",
    )
    indexed_df = df.withColumn(
        "_line", struct(*split_keys, monotonically_increasing_id())
    )
    numbered_df = number_rows(
        indexed_df.drop("_file"), ["batch_date", "_line"], "row_id"
    )
    used_ids_df = (
        create_empty_df(spark, "batch_date date, row_id bigint")
        if used_ids_df is None
        else used_ids_df
    )
    offset_expr = f"nvl(last, bigint(unix_date(batch_date)) * {_IDS_PER_DAY}) + 1 - first AS _shift"
    # One row per batch date, so this is small enough to broadcast.
    offsets_df = (
        numbered_df.groupBy("batch_date")
        .agg(F.min("row_id").alias("first"))
        .join(
            used_ids_df.groupBy("batch_date").agg(F.max("row_id").alias("last")),
            "batch_date",
            "left",
        )
        .selectExpr("batch_date", offset_expr)
    )
    joined_df = numbered_df.join(broadcast(offsets_df), "batch_date", "left")
    return joined_df.withColumn("row_id", expr("row_id + nvl(_shift, 0)")).drop(
        "_line", "_shift"
    )


def _file_date() -> Column:
    date_from_name = regexp_extract("_file.file_name", _FILE_DATE_PATTERN, 1).try_cast(
        "date"
    )
    modified_epoch_day = floor(
        unix_seconds("_file.file_modification_time") / _SECONDS_PER_DAY
    )
    return coalesce(date_from_name, date_from_unix_date(modified_epoch_day.cast("int")))
