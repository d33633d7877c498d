"""Read a folder of text files as numbered lines, keeping files splittable across tasks.

A file is identified by its path relative to the folder. A producer that writes a large file in
parallel may deliver it in chunks, each as ``file_name=<name>/first_line=<number>/<any name>``.
Spark ignores zero-byte files and files whose names start with a dot or an underscore.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from coverbook.runtime import materialize
from coverbook.sources.folders import INBOX_OPTIONS, hadoop_path

_CHUNK_PATH_PATTERN = r"(?:^|/)file_name=([^/]+)/first_line=(-?\d+)/[^/]+\z"
_STRIP_CR_EXPR = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"


def scan_lines(spark: SparkSession, folder: str, *, stream: bool = False) -> DataFrame:
    """Read each line under ``folder`` as ``line_text``, with its file path and split offset."""
    reader = spark.readStream if stream else spark.read
    raw_df = reader.options(**INBOX_OPTIONS, lineSep="\n").text(folder)
    return raw_df.selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        f"{_STRIP_CR_EXPR} AS line_text",
    )


def number_lines(lines_df: DataFrame, folder: str, flag_column: str) -> DataFrame:
    """Add ``file_name`` and ``line_no`` to a projection of `scan_lines`.

    Each line also gets ``file_<flag_column>``, the value of ``flag_column`` on line 1 of its file.

    Lines are numbered within each split and materialized so task retries can't change the result.
    Each split is then offset by the line counts of the preceding splits in its file.
    """
    indexed_df = materialize(lines_df.withColumn("_id", monotonically_increasing_id()))
    split_keys = ["_path", "_split"]
    file_name, first_line = _parse_file_name_and_first_line(
        lines_df.sparkSession, folder
    )
    splits_df = indexed_df.groupBy(*split_keys).agg(
        file_name.alias("file_name"),
        first_line.alias("first_line"),
        expr("count(*) AS lines"),
        expr("max(_id) AS last_id"),
        expr(f"min_by({flag_column}, _id) AS first_flag"),
    )
    offsets_df = splits_df.selectExpr(
        *split_keys,
        "file_name",
        f"""bool_or(first_flag AND first_line = 1 AND _split = 0)
            OVER (PARTITION BY file_name) AS file_{flag_column}""",
        """first_line - 1 - last_id
            + sum(lines) OVER (PARTITION BY file_name, _path ORDER BY _split) AS _shift""",
    )
    numbered_df = indexed_df.join(materialize(offsets_df), split_keys).withColumn(
        "line_no", expr("_id + _shift")
    )
    return numbered_df.drop(*split_keys, "_id", "_shift")


def relative_path(spark: SparkSession, path_column: str, folder: str) -> Column:
    """Convert the file URL in ``path_column`` to a path relative to ``folder``."""
    filesystem, path = hadoop_path(spark, folder)
    root_pattern = (
        rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{filesystem.makeQualified(path).depth()}}}/"
    )
    return _decode_path(regexp_replace(path_column, root_pattern, ""))


def _parse_file_name_and_first_line(
    spark: SparkSession, folder: str
) -> tuple[Column, Column]:
    """Parse the logical file name and starting line number from ``_path``."""
    path = relative_path(spark, "_path", folder)
    is_chunk = path.rlike(_CHUNK_PATH_PATTERN)
    return (
        when(
            is_chunk, _decode_path(regexp_extract(path, _CHUNK_PATH_PATTERN, 1))
        ).otherwise(path),
        when(
            is_chunk, regexp_extract(path, _CHUNK_PATH_PATTERN, 2).cast("bigint")
        ).otherwise(1),
    )


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))
