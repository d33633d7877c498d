"""Read and write RFC 4180 CSV: a header row, comma delimiters and quotes escaped by doubling."""

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import IntegralType, StringType, StructType

from coverbook.functions.text import MISSING_TOKENS
from coverbook.operators.columns import create_empty_df, normalize_names, union_all
from coverbook.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    find_paths,
    hadoop_path,
    escape_glob,
    read_json,
    write_json,
)

# Spark's defaults escape quotes with a backslash and trim values on write; both alter the data.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Exports are staged here before publishing and archived here once replaced.
_EXPORTS_DIR = "_exports"
_SUCCESS_MARKER = "_SUCCESS"

# Pack a line's index within its task into the high bits and a hash of its text into the low bits,
# so the minimum value per file identifies the header.
_HASH_MODULUS = 2**30
_LINE_INDEX_EXPR = f"monotonically_increasing_id() % {2**33}"
_INDEXED_HASH_EXPR = (
    f"{_LINE_INDEX_EXPR} * {_HASH_MODULUS} + pmod(hash(value), {_HASH_MODULUS})"
)
_HAS_UNBALANCED_QUOTES = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    *,
    aliases: Mapping[str, str] | None = None,
    metadata: str | None = None,
) -> DataFrame:
    """Read CSV files using each file's own header and cast columns to the types in ``schema``.

    Header names are trimmed, lowercased and mapped through ``aliases``. Columns missing from a file
    are null in its rows, and undeclared columns stay strings. `MISSING_TOKENS` become null.
    A malformed row or an invalid cast fails the job rather than loading bad data.
    ``metadata`` names an extra column that holds Spark's file metadata for each row.

    Large files are split across tasks unless they contain multiline values.
    """
    column_types = {field.name: field.dataType for field in schema}

    def build_cast_expr(name: str) -> str:
        data_type = column_types.get(name, StringType())
        value_expr = f"`{name}`"
        if name == metadata:
            return value_expr
        if isinstance(data_type, IntegralType):
            # Tools that store nullable IDs as floats write 1024 as 1024.0.
            integer_expr = f"left({value_expr}, length({value_expr}) - 2)"
            value_expr = (
                f"if(endswith({value_expr}, '.0'), {integer_expr}, {value_expr})"
            )
        nullable_expr = f"if(`{name}` IN {MISSING_TOKENS}, NULL, {value_expr})"
        return f"CAST({nullable_expr} AS {data_type.simpleString()}) AS `{name}`"

    def prepare_columns(raw_df: DataFrame) -> DataFrame:
        raw_df = raw_df.withColumn(metadata, col("_metadata")) if metadata else raw_df
        return normalize_names(raw_df, aliases)

    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    groups = _group_files_by_layout(spark, paths)
    dfs = [
        prepare_columns(reader.csv(files, multiLine=multiline))
        for multiline, files in groups
    ]
    raw_df = union_all(dfs or [prepare_columns(spark.read.text(paths)).drop("value")])
    return raw_df.selectExpr(*map(build_cast_expr, raw_df.columns))


def _group_files_by_layout(
    spark: SparkSession, paths: str | list[str]
) -> list[tuple[bool, list[str]]]:
    """Group files by header and by whether they contain multiline values.

    A single splittable scan detects both. It collects one row per file, so the result is comparable
    in size to Spark's own file listing.
    """
    lines_df = spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        f"if(_metadata.file_block_start = 0, {_INDEXED_HASH_EXPR}, NULL) AS line",
        f"{_HAS_UNBALANCED_QUOTES} AS open_quote",
    )
    files_df = lines_df.groupBy("path").agg(
        F.min("line") % _HASH_MODULUS, bool_or("open_quote")
    )
    groups = defaultdict(list)
    for path, header_hash, multiline in sorted(files_df.collect()):
        groups[header_hash, multiline].append(escape_glob(unquote(path)))
    return [(multiline, files) for (_, multiline), files in groups.items()]


def export_csv(
    df: DataFrame,
    folder: str,
    *,
    partition_by: Sequence[str] = (),
    empty_partitions: DataFrame | None = None,
) -> None:
    """Export ``df`` as CSV files in ``folder``, replacing the previous export.

    Files are written to a staging directory and then moved into place, so a failed job leaves the
    previous export intact. Its files are archived under ``_exports``, which readers ignore; nothing
    is deleted, and unrelated files are untouched. ``_SUCCESS`` is absent only during the move.

    Nulls and empty strings are both written as empty fields. Each of the ``empty_partitions`` gets
    a header-only file.
    """
    spark = df.sparkSession
    staging_dir = f"{_EXPORTS_DIR}/{uuid.uuid4().hex}"
    columns = [name for name in df.columns if name not in partition_by]
    options = {
        **CSV_OPTIONS,
        **SUCCESS_MARKER_OPTIONS,
        "lineSep": "\n",
        "emptyValue": "",
    }
    if len(columns) == 1:
        # A single unquoted empty field would be a blank line, which readers skip.
        options |= {"nullValue": '""', "emptyValue": '""'}
    df.write.options(**options).partitionBy(*partition_by).csv(
        f"{folder}/{staging_dir}"
    )
    if empty_partitions is not None:
        headers_df = empty_partitions.select(
            *partition_by, *[lit(c).alias(c) for c in columns]
        )
        writer = headers_df.write.options(**options).partitionBy(*partition_by)
        writer.csv(f"{folder}/{staging_dir}", mode="append", header=False)

    version, previous = _find_latest_export(spark, folder)
    if previous:
        _move_files(
            spark,
            [_SUCCESS_MARKER, *previous["entries"]],
            folder,
            f"{folder}/{previous['staging']}",
        )
    entries = [
        path.split("/")[-1]
        for path in find_paths(spark, f"{folder}/{staging_dir}/[^._]*")
    ]
    manifest = {
        "staging": staging_dir,
        "entries": entries,
        "schema": df.schema.jsonValue(),
    }
    write_json(spark, f"{folder}/{_EXPORTS_DIR}/{version + 1:09d}.json", manifest)
    _move_files(spark, [*entries, _SUCCESS_MARKER], f"{folder}/{staging_dir}", folder)


def is_export(spark: SparkSession, folder: str) -> bool:
    """Return whether `export_csv` has written to the folder."""
    return _find_latest_export(spark, folder)[1] is not None


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the export in ``folder``. ``schema`` defaults to that of the exported table."""
    _, manifest = _find_latest_export(spark, folder)
    if manifest is None or not find_paths(spark, f"{folder}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"No complete export in {folder}")
    schema = schema or StructType.fromJson(manifest["schema"])
    reader = spark.read.options(
        **CSV_OPTIONS, lineSep="\n", mode="FAILFAST", basePath=folder
    )
    groups = _group_files_by_layout(
        spark, [escape_glob(f"{folder}/{name}") for name in manifest["entries"]]
    )
    dfs = [
        reader.csv(files, schema, multiLine=multiline) for multiline, files in groups
    ]
    return union_all(dfs or [create_empty_df(spark, schema)])


def _find_latest_export(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    """Return the version and manifest of the latest export, even if only partially published."""
    path = max(find_paths(spark, f"{folder}/{_EXPORTS_DIR}/*.json"), default=None)
    if path is None:
        return 0, None
    return int(path.split("/")[-1].removesuffix(".json")), read_json(spark, path)


def _move_files(
    spark: SparkSession, names: Sequence[str], source: str, target: str
) -> None:
    for name in names:
        filesystem, source_path = hadoop_path(spark, f"{source}/{name}")
        _, target_path = hadoop_path(spark, f"{target}/{name}")
        if filesystem.exists(source_path) and not filesystem.rename(
            source_path, target_path
        ):
            raise OSError(f"Could not move {name} from {source} to {target}")
