"""Reference DuckDB SQL for the data quality checks, used to validate the Spark jobs."""

from coverbook.cleaning.plain_sql import (
    CLEANED_RECORDS,
    RECORD_CELLS,
    RECORDS,
    parse_cell,
)
from coverbook.functions.plain_sql import (
    normalize_code,
    day_number,
    amount_or_zero,
    parse_date,
    source_region,
)
from coverbook.plans.plain_sql import (
    CUSTOMER_DIMENSION,
    LEDGER,
    STAGED_CUSTOMERS,
    STAGED_TRANSACTIONS,
)
from coverbook.star.plain_sql import TRANSACTION_FACT

COLUMN_PROFILE = f"""
    WITH cells AS (
        SELECT file_name, generate_subscripts(cells, 1)::INT AS field_no, unnest(cells) AS cell
        FROM ({RECORD_CELLS}))
    SELECT file_name, field_no, count(*) AS records,
        count(*) FILTER (cell IS NULL) AS missing_cells,
        count(cell) FILTER (
            field_no IN (1, 12) AND {parse_cell("cell", "bigint")} IS NULL
            OR field_no IN (9, 10, 11, 19, 20, 21, 22) AND {parse_date("cell")} IS NULL
            OR field_no IN (17, 28, 29) AND {parse_cell("cell", "decimal(18,2)")} IS NULL
        ) AS unreadable_cells,
        max(length(cell))::INT AS max_chars,
        bool_and({parse_cell("cell", "decimal(18,2)")} % 1 = 0) FILTER (field_no IN (17, 28, 29))
            AS all_whole
    FROM cells GROUP BY 1, 2"""

OVERLONG_VALUES = f"""
    SELECT file_name, line_no, column_name, length(text)::INT AS actual_chars,
        CASE WHEN column_name = 'policy_type_desc' THEN 300
            WHEN column_name IN ('customer_name', 'policy_name') THEN 200
            WHEN column_name = 'marital_status' THEN 50
            WHEN column_name IN ('gender', 'postal_code') THEN 20 ELSE 100 END AS max_chars
    FROM ({CLEANED_RECORDS}) UNPIVOT (text FOR column_name IN (
        policy_type_desc, customer_name, policy_name, customer_segment, policy_type, policy_id,
        policy_term, country, region_name, state_province, city, marital_status, gender,
        postal_code))
    WHERE actual_chars > max_chars"""

INVALID_PERIODS = f"""
    WITH periods AS (
        SELECT DISTINCT customer_id, effective_start_dt AS first, effective_end_dt AS last
        FROM ({RECORDS}) WHERE customer_id IS NOT NULL AND effective_start_dt IS NOT NULL),
    ordered AS (
        SELECT *, max(coalesce(last, DATE '9999-12-31')) OVER (
            PARTITION BY customer_id ORDER BY first, last NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
        FROM periods WHERE last IS NULL OR first <= last)
    SELECT customer_id, first AS effective_start_dt, last AS effective_end_dt,
        'reversed' AS problem, NULL::INT AS gap_days
    FROM periods WHERE last < first
    UNION ALL SELECT customer_id, first, last, 'overlap', NULL FROM ordered WHERE covered >= first
    UNION ALL SELECT customer_id, first, last, 'gap', (first - covered - 1)::INT FROM ordered
    WHERE first - covered > 1"""

DATE_FORMAT_PROFILE = f"""
    WITH texts(table_name, column_name, text) AS (
        SELECT 'customer_feed', 'dob', dob FROM customer_feed
        UNION ALL SELECT 'policy_feed', 'policy_start_dt', policy_start_dt FROM policy_feed
        UNION ALL SELECT 'policy_feed', 'policy_end_dt', policy_end_dt FROM policy_feed
        UNION ALL SELECT 'txn_feed', 'policy_start_dt', policy_start_dt FROM txn_feed
        UNION ALL SELECT 'txn_feed', 'next_premium_dt', next_premium_dt FROM txn_feed
        UNION ALL SELECT 'txn_feed', 'actual_premium_paid_dt', actual_premium_paid_dt FROM txn_feed)
    SELECT table_name, column_name,
        CASE WHEN text IS NULL THEN 'missing' WHEN day IS NULL THEN 'unreadable'
            WHEN text LIKE '%:%' THEN 'iso_time' WHEN text LIKE '%/%' THEN 'month_first'
            WHEN trim(text) LIKE '__-%' THEN 'day_first' ELSE 'iso' END AS date_form,
        count(*) AS value_count, min(day) AS earliest, max(day) AS latest
    FROM (SELECT *, {parse_date("text")} AS day FROM texts) GROUP BY 1, 2, 3"""

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, batch_date, source_file
        FROM {source} WHERE {expr} IS NULL"""
    for table, column, source, expr in (
        ("customer_feed", "customer_id", "customer_feed", "customer_id"),
        ("address_feed", "address_id", "address_feed", "address_id"),
        ("policy_feed", "policy_id", "policy_feed", "policy_id"),
        ("txn_feed", "customer_id", "txn_feed", "customer_id"),
        ("txn_feed", "policy_id", "txn_feed", "policy_id"),
        (
            "txn_feed",
            "txn_date",
            f"({STAGED_TRANSACTIONS})",
            "coalesce(actual_premium_paid_dt, next_premium_dt)",
        ),
    )
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, scope AS batch_date,
            sum(copies)::BIGINT AS row_count, count(*) AS variants, min(lowest) AS lowest_row_id
        FROM (
            SELECT * EXCLUDE (row_id, batch_date, source_file), {scope} AS scope,
                count(*) AS copies, min(row_id) AS lowest
            FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
        GROUP BY {key}, scope HAVING row_count > 1"""
    for table, key, scope in (
        ("customer_feed", "customer_id", "batch_date"),
        ("address_feed", "address_id", "batch_date"),
        ("policy_feed", "policy_id", "batch_date"),
        ("txn_feed", "txn_id", "NULL::DATE"),
    )
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, value::VARCHAR AS missing_value,
            count(*) AS row_count, min(batch_date) AS first_batch_date,
            max(batch_date) AS last_batch_date
        FROM (SELECT batch_date, {expr} AS value FROM {table}) child
        WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} WHERE {key} = child.value)
        GROUP BY value"""
    for table, column, expr, parent, key in (
        ("txn_feed", "customer_id", "customer_id", "customer_feed", "customer_id"),
        ("policy_feed", "customer_id", "customer_id", "customer_feed", "customer_id"),
        ("txn_feed", "policy_id", "policy_id", "policy_feed", "policy_id"),
        ("customer_feed", "address_id", "address_id", "address_feed", "address_id"),
        (
            "txn_feed",
            "region_name",
            normalize_code("region_name"),
            "region_list",
            "region_code",
        ),
        (
            "address_feed",
            "region_name",
            normalize_code("region_name"),
            "region_list",
            "region_code",
        ),
        (
            "policy_feed",
            "policy_type",
            normalize_code("policy_type"),
            "policy_type_list",
            "policy_type_code",
        ),
    )
)

LATE_FILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, source_file, batch_date, min(row_id) AS first_row_id,
            count(*) AS row_count, (min(newest) - batch_date)::INT AS days_behind
        FROM (SELECT *, max(batch_date) OVER (ORDER BY row_id) AS newest FROM {table})
        GROUP BY source_file, batch_date HAVING days_behind > 0"""
    for table in ("customer_feed", "address_feed", "policy_feed", "txn_feed")
)

CUSTOMER_BATCH_OUTCOMES = f"""
    WITH versions AS (
        SELECT row_id, rank() OVER (PARTITION BY customer_id ORDER BY valid_from, row_id) AS nth
        FROM ({CUSTOMER_DIMENSION})),
    judged AS (
        SELECT batch_date,
            CASE WHEN row_id NOT IN (SELECT row_id FROM ({STAGED_CUSTOMERS})) THEN 'repeated'
                WHEN customer_id IS NULL THEN 'rejected' WHEN nth = 1 THEN 'inserted'
                WHEN nth > 1 THEN 'changed' ELSE 'unchanged' END AS outcome
        FROM customer_feed LEFT JOIN versions USING (row_id))
    SELECT batch_date, count(*) AS received, count(*) FILTER (outcome = 'repeated') AS repeated,
        count(*) FILTER (outcome = 'rejected') AS rejected,
        count(*) FILTER (outcome = 'inserted') AS inserted,
        count(*) FILTER (outcome = 'changed') AS changed,
        count(*) FILTER (outcome = 'unchanged') AS unchanged,
        (sum(inserted + changed) OVER (ORDER BY batch_date))::BIGINT AS dim_rows
    FROM judged GROUP BY batch_date"""

TRANSACTION_FILE_TOTALS = f"""
    WITH judged AS (
        SELECT *, row_id IN (SELECT row_id FROM ({LEDGER})) AS stands,
            row_id IN (SELECT row_id FROM ({TRANSACTION_FACT})) AS in_fact
        FROM txn_feed)
    SELECT source_file, {source_region("source_file")} AS source_region,
        {day_number("source_file")} AS day_number, count(*) AS received,
        count(*) FILTER (NOT stands) AS superseded, count(*) FILTER (in_fact) AS loaded,
        count(*) FILTER (stands AND NOT in_fact) AS rejected,
        {amount_or_zero("sum(transaction_amt)")} AS received_amt,
        {amount_or_zero("sum(transaction_amt) FILTER (in_fact)")} AS loaded_amt
    FROM judged GROUP BY source_file"""
