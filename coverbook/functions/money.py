"""Expressions for exact monetary totals and for ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

TOTAL_TYPE = "decimal(28,2)"


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, treating null as 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate to an exact sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate to an exact sum, or 0 if there are no non-null amounts."""
    return amount_or_zero(F.sum(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if ``denominator`` is 0. Decimal division would lose precision."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
