"""Generic cleaning steps: strict column renaming, text concatenation and null filling."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import DatetimeType, FractionalType


class FillValues(NamedTuple):
    """Replacements for missing values in cleaned data, by column type."""

    text: str = "N/A"
    number: float = 0
    day: date = date(1900, 1, 1)


def standardize_table(
    df: DataFrame, names: Sequence[str] = (), fill: FillValues = FillValues()
) -> DataFrame:
    """Apply column ``names`` if given, cast whole-number columns to integers, and fill nulls."""
    renamed_df = rename_by_position(df, names) if names else df
    return fill_missing(downcast_whole_numbers(renamed_df), fill)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position. The number of names must match the column count."""
    if len(df.columns) != len(names):
        raise ValueError(f"Expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def concat_text_columns(
    df: DataFrame, cols: Sequence[str], output_col: str
) -> DataFrame:
    """Replace ``cols`` with their space-separated concatenation, at the position of the first.

    Nulls are skipped; if all values are null, the result is an empty string.
    """
    merged = concat_ws(" ", *[f"`{name}`" for name in cols])
    return (
        df.withColumn(cols[0], merged)
        .drop(*cols[1:])
        .withColumnRenamed(cols[0], output_col)
    )


def fill_missing(df: DataFrame, fill: FillValues = FillValues()) -> DataFrame:
    """Fill nulls in string, numeric and datetime columns. Other types keep their nulls."""
    text_fill, number_fill, date_fill = fill
    filled_df = df.fillna(text_fill).fillna(number_fill)
    date_fields = [
        field for field in df.schema if isinstance(field.dataType, DatetimeType)
    ]
    return filled_df.withColumns(
        {
            f.name: coalesce(f"`{f.name}`", lit(date_fill).cast(f.dataType.typeName()))
            for f in date_fields
        }
    )


def downcast_whole_numbers(df: DataFrame) -> DataFrame:
    """Cast fractional columns that contain only whole numbers, such as ids, to bigint.

    All columns are checked in a single pass. Columns with any fractional value are unchanged.
    """
    names = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    if not names:
        return df
    checks = [f"bool_and(`{name}` <=> try_cast(`{name}` AS bigint))" for name in names]
    is_whole = dict(zip(names, df.selectExpr(*checks).first(), strict=True))
    return df.withColumns(
        {n: col(f"`{n}`").cast("bigint") for n in names if is_whole[n]}
    )
