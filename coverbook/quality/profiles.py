"""Column statistics for warehouse tables, used to inspect the results of a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from coverbook.operators.columns import union_all
from coverbook.sources.warehouse import Warehouse


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total length for strings.

    All columns share one scan and one count by value. Partial aggregation means that a frequent
    value is shuffled only once per task.
    """
    cast_exprs = ", ".join(f"string(`{name}`)" for name in df.columns)
    value_counts = (
        df.selectExpr(f"posexplode(array({cast_exprs}))").groupBy("pos", "col").count()
    )
    stats = value_counts.groupBy("pos").agg(
        expr("sum(count) AS row_count"),
        expr("sum(count) FILTER (WHERE col IS NULL) AS null_count"),
        expr("count(col) AS distinct_count"),
        expr("sum(count * length(col)) AS total_chars"),
    )
    # Start from the column names so that an empty table still yields one row per column.
    columns = df.sparkSession.tvf.posexplode(lit(df.columns))
    is_string = col("col").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return columns.join(stats, "pos", "left").select(
        col("col").alias("column_name"),
        *[
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        when(is_string, zeroifnull("total_chars")).alias("total_chars"),
    )


def profile_tables(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Run `profile_columns` on each table and union the results, labeled by ``table_name``."""
    return union_all(
        profile_columns(warehouse.read(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in tables
    )
