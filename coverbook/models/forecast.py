"""Twelve-month forecast of premium collections by region.

A linear trend is fitted to each region's monthly history, with exponentially decaying weights that
favour recent months. The seasonal component is each calendar month's mean residual in prior years,
shrunk towards zero because only a few years of history are available.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when, zeroifnull

from coverbook.functions.dates import month_start
from coverbook.reports.collections import compute_monthly_totals, fill_missing_months
from coverbook.runtime import materialize

HALF_LIFE_MONTHS = 12
FORECAST_MONTHS = 12
_DAMPING_YEARS = 1


def forecast_collections(
    transactions: DataFrame,
    regions: DataFrame,
    cutoff: date,
    half_life: int = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return monthly forecasts and actuals for ``regions``, starting in the month of ``cutoff``."""
    cutoff_month = 12 * cutoff.year + cutoff.month - 1
    totals = materialize(
        compute_monthly_totals(transactions).join(regions, "region_code", "left_semi")
    )
    earliest_month = totals.agg(least(F.min("month"), lit(cutoff_month))).first()[0]
    months = fill_missing_months(
        totals, earliest_month, cutoff_month + FORECAST_MONTHS - 1
    )
    month = col("month")
    active_months = months.filter(
        (col("first_month") < cutoff_month) & (month >= col("first_month"))
    )

    observed = when(month < cutoff_month, col("collected").cast("double"))
    weight = when(month < cutoff_month, F.pow(0.5, (cutoff_month - month) / half_life))
    region_window = Window.partitionBy("region_code")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(region_window) / F.sum(weight).over(
            region_window
        )

    centred = col("centred")
    # The epsilon gives a zero slope for a region with only one month of history.
    slope = weighted_mean(centred * observed) / (
        weighted_mean(centred * centred) + 1e-3
    )
    fitted = active_months.withColumn("centred", month - weighted_mean(month))
    fitted = fitted.withColumn("trend", weighted_mean(observed) + slope * centred)

    season_window = Window.partitionBy("region_code", month % 12)
    residual_sum = zeroifnull(
        F.sum(weight * (observed - col("trend"))).over(season_window)
    )
    seasonality = residual_sum / (
        zeroifnull(F.sum(weight).over(season_window)) + _DAMPING_YEARS
    )
    return (
        fitted.withColumn("forecast", col("trend") + seasonality)
        .filter(month >= cutoff_month)
        .select(
            "region_code",
            month_start(month).alias("month_start"),
            col("collected").alias("actual"),
            "forecast",
        )
    )
