"""Helpers to align DataFrames affected by schema drift."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType


def normalize_names(
    rows: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim and lower-case column names and apply ``aliases``. Raise ValueError on a collision."""
    names = [name.strip().lower() for name in rows.columns]
    names = [(aliases or {}).get(name, name) for name in names]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Several columns mean the same: {', '.join(duplicates)}")
    return rows.toDF(*names)


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Trim and lower-case column names, coalescing columns that normalize to the same name."""
    variants_by_name = defaultdict(list)
    for name in rows.columns:
        variants_by_name[name.strip().lower()].append(f"`{name}`")
    if list(variants_by_name) == rows.columns:
        return rows
    return rows.select(
        *[
            coalesce(*variants).alias(name)
            for name, variants in variants_by_name.items()
        ]
    )


def add_missing_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``rows`` as typed nulls."""
    missing = [field for field in schema if field.name not in rows.columns]
    return rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return add_missing_columns(spark.range(1).select(), fields).limit(0)
