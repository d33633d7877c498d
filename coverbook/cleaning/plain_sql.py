"""DuckDB reference SQL for parsing the daily drops, used to verify the Spark jobs."""

from coverbook.cleaning.layout import DATE, FIELDS, ID, MASTER_COLUMNS, TEXT
from coverbook.functions.plain_sql import (
    normalize_code,
    day_number,
    parse_date,
    source_region,
)

_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_FILL_VALUES = {TEXT: "'N/A'", DATE: "DATE '1900-01-01'"}


def parse_cell(cell: str, dtype: str) -> str:
    """Return SQL that parses a non-missing cell as ``dtype``, or yields null if it is invalid."""
    if dtype in (TEXT, DATE):
        return cell if dtype == TEXT else parse_date(cell)
    pattern = r"\d{1,18}(\.0)?" if dtype == ID else r"-?\d{1,13}(\.\d\d?)?"
    return f"if(regexp_full_match({cell}, ' *{pattern} *'), {cell}, NULL)::DECIMAL(38,2)::{dtype}"


# ``cells`` is null for an empty or malformed line; missing values become null elements.
LINES = f"""
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*')
        THEN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)
            .list_transform(lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
            .list_transform(lambda c:
                if(trim(c, ' ') IN ('', 'N/A', 'NA', 'null', 'NULL', 'None', 'NaN'), NULL, c))
        END AS cells
    FROM drop_lines"""

FILE_STATUSES = f"""
    SELECT file_name, {source_region("file_name")} AS source_region,
        {day_number("file_name")} AS day_number,
        (max(len(cells)) FILTER (line_no = 1))::INT AS header_fields,
        CASE WHEN header_fields IS NULL THEN 'no_header'
            WHEN header_fields <> 29 THEN 'column_count'
            WHEN bool_or(line_no = 1 AND list_transform(cells[2:5], lambda c: {normalize_code("c")}) = [
                'CUSTOMER TITLE', 'CUSTOMER FIRST NAME', 'CUSTOMER MIDDLE NAME',
                'CUSTOMER LAST NAME']) THEN 'good'
            ELSE 'name_columns' END AS verdict,
        count(*) FILTER (line_no <> 1 AND len(cells) = 29) AS records,
        count(*) FILTER (line_no <> 1 AND line_text <> '' AND len(cells) IS DISTINCT FROM 29)
            AS broken_lines,
        count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines
    FROM ({LINES}) GROUP BY file_name"""

RECORD_CELLS = f"""
    SELECT * FROM ({LINES})
    WHERE line_no <> 1 AND len(cells) = 29
        AND file_name IN (SELECT file_name FROM ({FILE_STATUSES}) WHERE verdict = 'good')"""

_TYPED_FIELDS = ", ".join(
    f"{parse_cell(f'cells[{index}]', dtype)} AS {name}"
    for index, (name, dtype) in enumerate(FIELDS.items(), 1)
)
RECORDS = f"""
    SELECT *, concat_ws(' ', title, first_name, middle_name, last_name) AS customer_name
    FROM (SELECT file_name, line_no, {_TYPED_FIELDS} FROM ({RECORD_CELLS}))"""

_FILLED_COLUMNS = ", ".join(
    f"coalesce({name}, {_FILL_VALUES.get(dtype, 0)})::{dtype} AS {name}"
    for name, dtype in MASTER_COLUMNS.items()
)
CLEANED_RECORDS = f"SELECT file_name, line_no, {_FILLED_COLUMNS} FROM ({RECORDS})"
