"""Analyst access to a loaded warehouse: table previews and ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from coverbook.sources.extracts import HEADER_ALIASES
from coverbook.sources.feeds import FEED_ORDER
from coverbook.sources.warehouse import Warehouse

PREVIEW_ROWS = 200


class QueryError(ValueError):
    """Raised when a user's SQL statement is blank, is not a query, or fails analysis."""


def run_sql(
    warehouse: Warehouse,
    statement: str,
    views: Mapping[str, DataFrame] | None = None,
    *,
    source_names: bool = False,
) -> DataFrame:
    """Run a SQL query against the warehouse tables and any additional ``views``.

    Set ``source_names`` for statements written against the source systems: columns use their
    source header names, and ``is_current`` is 1 or 0.
    """
    query = statement.strip().rstrip("; \t\r\n")
    if not query:
        raise QueryError("The statement is blank.")
    referenced_tables = [
        table for table in warehouse.tables() if table.lower() in query.lower()
    ]
    views = {table: warehouse.read(table) for table in referenced_tables} | dict(
        views or {}
    )
    bindings = {
        f"table{index}": _restore_source_column_names(df) if source_names else df
        for index, df in enumerate(views.values())
    }
    # CTE names are scoped to the statement, so the session's own views are unaffected.
    ctes = ", ".join(
        f"`{name}` AS (FROM {{{param}}})" for name, param in zip(views, bindings)
    )
    if bindings:
        query = query.replace("{", "{{").replace("}", "}}")
    try:
        # Only a query parses inside parentheses, so the statement cannot modify a table.
        return warehouse.spark.sql(
            f"{'WITH' if bindings else ''} {ctes} ({query}\n)", **bindings
        )
    except AnalysisException as error:
        raise QueryError(f"The statement failed: {error}") from error


def _restore_source_column_names(df: DataFrame) -> DataFrame:
    if "is_current" in df.columns:
        df = df.withColumn("is_current", col("is_current").cast("int"))
    return df.withColumnsRenamed(
        {name: header for header, name in HEADER_ALIASES.items()}
    )


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows with a ``row_no``, in feed order or else in storage order.

    Scanning only ``batch_date`` finds the last batch needed, so the other columns are read only
    from files that contain that batch or earlier ones.
    """
    if not set(FEED_ORDER) <= set(df.columns):
        order_by = [monotonically_increasing_id()]
    else:
        order_by = list(FEED_ORDER)
        earliest_dates = df.select("batch_date").orderBy("batch_date").limit(n)
        cutoff_date = earliest_dates.agg(F.max("batch_date")).first()[0]
        df = df.filter(col("batch_date") <= cutoff_date).orderBy(*order_by)
    return df.limit(n).select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
