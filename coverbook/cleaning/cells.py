"""Parse raw CSV lines into typed cells.

Spark's CSV parser is permissive, so a line with missing or extra fields would pass as a record.
Lines are therefore validated strictly first: a field is either fully enclosed in double quotes,
with embedded quotes doubled, or contains neither commas nor quotes.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_csv

from coverbook.cleaning.layout import DATE, ID, TEXT
from coverbook.functions.dates import parse_date
from coverbook.functions.text import MISSING_TOKENS

_FIELD = r'(?:(?:"[^"]*+")++|[^,"]*+)'
_ID = r"^ *\d{1,18}(?:\.0)? *\z"
_AMOUNT = r"^ *-?\d{1,13}(?:\.\d\d?)? *\z"


def count_fields(line_col: str, expected: int) -> Column:
    """Count a line's fields, with a fast path for ``expected``; null if empty or malformed."""
    return expr(rf"""CASE
        WHEN {line_col} RLIKE r'^{_FIELD}(?:,{_FIELD}){{{expected - 1}}}+\z' THEN {expected}
        WHEN {line_col} <> '' AND {line_col} RLIKE r'^{_FIELD}(?:,{_FIELD})*+\z'
            THEN length(regexp_replace({line_col}, '"[^"]*"|[^,"]+', '')) + 1 END""")


def split_record(line_col: str, names: Iterable[str]) -> Column:
    """Split a record into a struct of cells, named by position. Empty cells are null."""
    return from_csv(
        line_col, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )


def parse_cell(cell: str, dtype: str) -> Column:
    """Parse a cell as text, a date, an id or a decimal amount; null if missing or invalid."""
    if dtype == TEXT:
        return expr(f"if(trim({cell}) IN {MISSING_TOKENS}, NULL, {cell})")
    if dtype == DATE:
        return parse_date(cell)
    pattern, digits = (
        (_ID, f"substring_index({cell}, '.', 1)") if dtype == ID else (_AMOUNT, cell)
    )
    return expr(f"CAST(if({cell} RLIKE r'{pattern}', {digits}, NULL) AS {dtype})")
