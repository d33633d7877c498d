"""Helpers for code normalization, missing-value tokens, file name parsing and change detection."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, translate, trim

# Strings that the source systems use for missing values in CSV files.
MISSING_TOKENS = ("", "N/A", "NA", "null", "NULL", "None", "NaN")

_FILE_NAME = r"_US_([A-Za-z]+)_day(\d{1,9})\.csv\z"


def normalize_code(name: Column | str) -> Column:
    """Trim a name and uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(name), ascii_lowercase, ascii_uppercase)


def _extract_file_name_part(file_name: str, group: int) -> Column:
    return nullif(regexp_extract(file_name, _FILE_NAME, group), lit(""))


def source_region(file_name: str) -> Column:
    """Extract the region from a suffix like ``_US_East_day3.csv``, or null if there is no match."""
    return _extract_file_name_part(file_name, 1)


def day_number(file_name: str) -> Column:
    """Extract the day from a suffix like ``_US_East_day3.csv``, or null if there is no match."""
    return _extract_file_name_part(file_name, 2).cast("int")


def row_hash(*columns: str) -> Column:
    """Return a 64-character SHA-256 digest of the column values.

    Each value is length-prefixed. Plain concatenation and Spark's built-in hashes would not detect
    a null or a character moving from one column to the next.
    """
    parts = [
        f"nvl(concat(octet_length(string({c})), ':', string({c})), '-')"
        for c in columns
    ]
    return expr(f"sha2(concat({', '.join(parts)}), 256)")
