"""DuckDB SQL equivalents of the shared column expressions.

Each package has a ``plain_sql`` module of reference queries, written for simplicity rather than
scale. The tests run those queries in DuckDB and compare the results with the Spark jobs.
"""

from string import ascii_lowercase, ascii_uppercase

_FILE_NAME = r"_US_([A-Za-z]+)_day([0-9]{1,9})\.csv$"
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d-\d\d-\d{4}": "%d-%m-%Y",
}


def parse_date(column: str) -> str:
    """Return SQL that parses ``column`` as a date, or yields null if it is invalid."""
    cases = " ".join(
        f"WHEN regexp_full_match({column}, ' *{pattern} *') THEN try_strptime({column}, '{fmt}')"
        for pattern, fmt in _DATE_FORMATS.items()
    )
    return f"list_filter([CASE {cases} END::DATE], lambda d: year(d) BETWEEN 1900 AND 2199)[1]"


def with_parsed_dates(table: str, *columns: str) -> str:
    """Return a query that selects from ``table`` with ``columns`` parsed as dates."""
    replacements = ", ".join(f"{parse_date(name)} AS {name}" for name in columns)
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def normalize_code(column: str) -> str:
    """Return SQL that trims ``column`` and uppercases its ASCII letters."""
    return f"translate(trim({column}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


def source_region(file_name: str) -> str:
    """Return SQL that extracts the region from a file name, or yields null."""
    return f"nullif(regexp_extract({file_name}, '{_FILE_NAME}', 1), '')"


def day_number(file_name: str) -> str:
    """Return SQL that extracts the day number from a file name, or yields null."""
    return f"nullif(regexp_extract({file_name}, '{_FILE_NAME}', 2), '')::INT"


def amount_or_zero(amount: str) -> str:
    """Return SQL that casts ``amount`` to the decimal type for totals, treating null as 0."""
    return f"coalesce({amount}, 0)::DECIMAL(28,2)"
