"""Test data builders for feed rows and drop files."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from coverbook.cleaning.layout import FIELDS
from tests.messy import HEADER, make_arrow_table


def make_feed_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build feed rows from tuples of ``row_id``, ISO batch date, and the values of ``columns``."""
    return [
        {
            "row_id": row_id,
            "batch_date": date.fromisoformat(batch_date),
            "source_file": "test.csv",
        }
        | dict(zip(columns.split(), values, strict=True))
        for row_id, batch_date, *values in rows
    ]


def feed(spark: SparkSession, name: str, columns: str, *rows: tuple) -> DataFrame:
    """Build a feed DataFrame using `make_feed_rows`, with nulls in the unspecified columns."""
    return spark.createDataFrame(
        make_arrow_table(name, make_feed_rows(columns, *rows))
    ).coalesce(1)


def make_drop_line(**fields) -> str:
    """Build a drop file CSV line with the given fields, unescaped, and the others empty."""
    return ",".join(str(fields.get(name, "")) for name in FIELDS)


def write_drop(
    path: Path, *lines: str, header: str | None = HEADER, line_end: str = "\n"
) -> None:
    """Write a daily drop file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = lines if header is None else (header, *lines)
    path.write_bytes("".join(line + line_end for line in content).encode())
