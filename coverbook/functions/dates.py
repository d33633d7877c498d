"""Date parsing for the source systems' formats, and calendar arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    expr,
    floor,
    isnull,
    lit,
    make_date,
    month,
    trim,
    when,
    year,
)

_YEAR = r"(?:19|20|21)\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO = rf"{_YEAR}-\d\d-\d\d"

# Accepted date formats. Years outside 1900 to 2199 are placeholders, not real dates.
DATE_PATTERNS = {
    "iso": _ISO,
    "iso_time": rf"{_ISO} {_TIME}",
    "month_first": rf"\d\d?/\d\d?/{_YEAR}",
    "day_first": rf"\d\d-\d\d-{_YEAR}",
}


def parse_date(column: str) -> Column:
    """Parse a string column as a date; null unless it is a valid date matching `DATE_PATTERNS`.

    Each value is rearranged to year-month-day and cast. Trying Spark's datetime patterns in turn
    would cost an exception per mismatch and depend on the session time zone. Plain ISO dates, by
    far the most common, also skip the regex: after a shape check, the cast validates the rest.
    """
    trimmed = f"trim({column})"
    return expr(rf"""try_cast(CASE
        WHEN substr({column}, 11) IN ('', ' 00:00:00') AND {column} >= '19' AND {column} < '22'
            AND substr({column}, 5, 1) = '-' AND substr({column}, 8, 1) = '-'
            AND substr({column}, 10, 1) >= '0' AND substr({column}, 10, 1) <= '9' THEN {column}
        WHEN NOT {column} RLIKE r'^ *(?:{"|".join(DATE_PATTERNS.values())}) *\z' THEN NULL
        WHEN contains({column}, '/')
            THEN concat(substr({trimmed}, -4), '-', replace(substring_index({trimmed}, '/', 2), '/', '-'))
        WHEN substr({trimmed}, 3, 1) = '-'
            THEN concat(substr({trimmed}, 7), substr({trimmed}, 3, 4), substr({trimmed}, 1, 2))
        ELSE {column} END AS DATE)""")


def parse_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Parse ``columns`` as dates, skipping any that are not string columns of ``df``."""
    string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return df.withColumns({name: parse_date(name) for name in string_cols})


def detect_date_format(raw_col: str, parsed_col: str) -> Column:
    """Return a date string's format: a key of `DATE_PATTERNS`, 'missing' or 'unreadable'."""
    date_format = when(isnull(raw_col), "missing").when(
        isnull(parsed_col), "unreadable"
    )
    for name, pattern in DATE_PATTERNS.items():
        date_format = date_format.when(trim(raw_col).rlike(rf"^{pattern}\z"), name)
    return date_format


def date_key(date_col: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_number(date_col: Column | str) -> Column:
    """Return the date's month index, where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def month_key(date_col: Column | str) -> Column:
    """Return the date's month as a YYYYMM integer."""
    return year(date_col) * 100 + month(date_col)


def days_late(due_col: str, paid_col: str) -> Column:
    """Return days from the due date to the paid date: 0 if paid on time, null if either is null."""
    delay = datediff(paid_col, due_col)
    return when(delay < 0, 0).otherwise(delay)
