"""The conformed date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_format,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    trunc,
    weekday,
    year,
)

from coverbook.functions.dates import date_key, parse_dates
from coverbook.plans.staging import TRANSACTION_DATES
from coverbook.sources.warehouse import Warehouse
from coverbook.star import tables


def build_date_dimension(dates_df: DataFrame, fiscal_first_month: int = 1) -> DataFrame:
    """Build one row per day from the earliest to the latest ``calendar_date`` in ``dates_df``.

    A fiscal year is named after the calendar year in which it ends.
    """
    if not 1 <= fiscal_first_month <= 12:
        raise ValueError(f"Not a month: {fiscal_first_month}")
    date_column = "calendar_date"
    calendar_df = dates_df.agg(
        sequence(F.min(date_column), F.max(date_column)).alias("days")
    )
    return calendar_df.select(explode("days").alias(date_column)).select(
        date_key(date_column).alias("date_key"),
        date_column,
        dayofmonth(date_column).alias("day"),
        month(date_column).alias("month"),
        date_format(trunc(date_column, "month") + 14, "MMMM").alias("month_name"),
        quarter(date_column).alias("quarter"),
        year(date_column).alias("year"),
        (weekday(date_column) >= 5).alias("is_weekend"),
        year(add_months(date_column, (13 - fiscal_first_month) % 12)).alias(
            "fiscal_year"
        ),
    )


def load_dates(
    warehouse: Warehouse, transactions: DataFrame, fiscal_first_month: int = 1
) -> DataFrame:
    """Extend ``dim_date`` to cover every date referenced by the transactions."""
    raw_dates_df = transactions.select(
        explode(array(*TRANSACTION_DATES)).alias("calendar_date")
    )
    parsed_dates_df = parse_dates(raw_dates_df.distinct(), "calendar_date")
    dates_df = parsed_dates_df.union(
        tables.DATE.read(warehouse).select("calendar_date")
    )
    return tables.DATE.replace(
        warehouse, build_date_dimension(dates_df, fiscal_first_month)
    )
