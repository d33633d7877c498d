"""DuckDB reference queries for the star schema tables, used to validate the Spark jobs.

``row_hash`` is omitted: hashes only need to match if and only if the tracked values match.
"""

from coverbook.cleaning.plain_sql import RECORDS
from coverbook.functions.plain_sql import normalize_code, day_number, source_region
from coverbook.plans.plain_sql import (
    ADDRESS_COLUMNS,
    CUSTOMERS,
    LEDGER,
    POLICIES,
    STAGED_TRANSACTIONS,
    TRACKED_COLUMNS,
    version_starts_sql,
)

CUSTOMER_TRACKED_COLUMNS = (
    "first_name, last_name, gender, dob, customer_segment, marital_status, address_id"
)
POLICY_TRACKED_COLUMNS = "policy_type, policy_term, policy_status, premium_amt"


def _build_versions_sql(source: str, key: str, tracked_columns: str) -> str:
    return f"""
        SELECT *, if(row_number() OVER w = 1, DATE '1900-01-01', batch_date) AS effective_from,
            lead(batch_date) OVER w AS effective_to, lead(row_id) OVER w IS NULL AS is_current
        FROM ({version_starts_sql(source, key, tracked_columns)})
        WINDOW w AS (PARTITION BY {key} ORDER BY batch_date, row_id)"""


def build_as_of_condition(alias: str, as_of_date: str) -> str:
    """Build a SQL predicate that checks the SCD2 version ``alias`` is valid on ``as_of_date``."""
    end_date = f"coalesce({alias}.effective_to, DATE 'infinity')"
    return f"{alias}.effective_from <= {as_of_date} AND {as_of_date} < {end_date}"


ADDRESS_VERSIONS = _build_versions_sql("address_feed", "address_id", ADDRESS_COLUMNS)
CUSTOMER_VERSIONS = _build_versions_sql(
    f"({CUSTOMERS})", "customer_id", CUSTOMER_TRACKED_COLUMNS
)
POLICY_VERSIONS = _build_versions_sql(
    f"({POLICIES})", "policy_id", POLICY_TRACKED_COLUMNS
)

DATE_DIMENSION = f"""
    WITH mentioned AS (
        SELECT unnest([policy_start_dt, next_premium_dt, actual_premium_paid_dt]) AS d
        FROM ({STAGED_TRANSACTIONS})),
    days AS (
        SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM mentioned)
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, day(d)::INT AS day,
        month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
        year(d)::INT AS year, isodow(d) >= 6 AS is_weekend, year(d)::INT AS fiscal_year
    FROM days"""

LOOKUPS = """
    SELECT 'region' AS dimension, region_code AS code, region_name AS name,
        coalesce(country, 'United States') AS detail,
        row_number() OVER (ORDER BY region_code) AS surrogate_key
    FROM region_list
    UNION ALL
    SELECT 'policy_type', policy_type_code, policy_type_name, policy_type_desc,
        row_number() OVER (ORDER BY policy_type_code)
    FROM policy_type_list"""

ADDRESS_HISTORY = f"""
    SELECT row_id AS address_sk, row_id, address_id, a.country, a.region_name, state_province, city,
        postal_code, concat_ws(', ', city, state_province, postal_code, a.country) AS full_address,
        r.region_code, effective_from, effective_to, is_current
    FROM ({ADDRESS_VERSIONS}) a
    LEFT JOIN region_list r ON r.region_code = {normalize_code("a.region_name")}"""

CUSTOMER_HISTORY = f"""
    SELECT c.row_id AS customer_sk, c.row_id, customer_id, first_name, last_name, gender, dob,
        customer_segment, marital_status, c.address_id, a.row_id AS address_row_id,
        c.effective_from, c.effective_to, c.is_current,
        {source_region("c.source_file")} AS source_region, c.source_file
    FROM ({CUSTOMER_VERSIONS}) c
    LEFT JOIN ({ADDRESS_VERSIONS}) a
        ON a.address_id = c.address_id AND {build_as_of_condition("a", "c.batch_date")}"""

POLICY_HISTORY = f"""
    SELECT p.row_id AS policy_sk, p.row_id, policy_id, policy_name, policy_type, policy_type_code,
        policy_term, policy_start_dt, policy_end_dt, policy_status, p.customer_id,
        c.row_id AS customer_row_id, premium_amt, p.effective_from, p.effective_to, p.is_current,
        {source_region("p.source_file")} AS source_region, p.source_file
    FROM ({POLICY_VERSIONS}) p
    LEFT JOIN policy_type_list ON policy_type_code = {normalize_code("policy_type")}
    LEFT JOIN ({CUSTOMER_VERSIONS}) c
        ON c.customer_id = p.customer_id AND {build_as_of_condition("c", "p.batch_date")}"""

TRANSACTION_FACT = f"""
    SELECT t.row_id AS fact_txn_sk, t.row_id, txn_id, p.row_id AS policy_row_id,
        c.row_id AS customer_row_id, strftime(t.day, '%Y%m%d')::INT AS date_key, region_code,
        policy_type_code, installment_number, transaction_amt, total_policy_amt, t.premium_amt,
        premium_amt_paid_tilldate, late_fee, if(paid < due, 0, paid - due)::INT AS days_late,
        payment_status, payment_method, coalesce(is_reversal, false) AS is_reversal,
        {source_region("t.source_file")} AS source_region, t.source_file
    FROM (SELECT *, coalesce(paid, due) AS day FROM ({LEDGER})) t
    JOIN ({POLICY_VERSIONS}) p ON p.policy_id = t.policy_id AND {build_as_of_condition("p", "t.day")}
    JOIN ({CUSTOMER_VERSIONS}) c ON c.customer_id = t.customer_id AND {build_as_of_condition("c", "t.day")}
    LEFT JOIN region_list ON region_code = {normalize_code("t.region_name")}
    LEFT JOIN policy_type_list ON policy_type_code = {normalize_code("p.policy_type")}"""

LOADED_TABLES = f"""
    SELECT *, 0::BIGINT AS violations FROM (
        SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::BIGINT AS current_rows,
            0::BIGINT AS rejected_rows
        FROM ({DATE_DIMENSION})
        UNION ALL SELECT 'dim_region', count(*), NULL, 0 FROM region_list
        UNION ALL SELECT 'dim_policy_type', count(*), NULL, 0 FROM policy_type_list
        UNION ALL SELECT 'dim_address_scd', count(*), count(DISTINCT address_id),
            (SELECT count(*) FROM address_feed WHERE address_id IS NULL) FROM ({ADDRESS_VERSIONS})
        UNION ALL SELECT 'dim_customer_scd', count(*), count(DISTINCT customer_id),
            (SELECT count(*) FROM customer_feed WHERE customer_id IS NULL)
        FROM ({CUSTOMER_VERSIONS})
        UNION ALL SELECT 'dim_policy_scd', count(*), count(DISTINCT policy_id),
            (SELECT count(*) FROM policy_feed WHERE policy_id IS NULL) FROM ({POLICY_VERSIONS})
        UNION ALL SELECT 'fact_policy_txn', count(*), NULL,
            (SELECT count(*) FROM ({LEDGER})) - count(*) FROM ({TRANSACTION_FACT}))"""

FACTS_FROM_MASTER = f"""
    WITH dated AS (
        SELECT * REPLACE (nullif(dob, DATE '1900-01-01') AS dob,
                coalesce(premium_amt, 0) AS premium_amt,
                coalesce(total_policy_amt, 0) AS total_policy_amt),
            effective_start_dt AS batch_date,
            coalesce(nullif(actual_premium_paid_dt, DATE '1900-01-01'), next_premium_dt) AS day
        FROM ({RECORDS})),
    kept AS MATERIALIZED (
        SELECT *, row_number() OVER (
            ORDER BY {day_number("file_name")} NULLS FIRST, file_name, line_no) AS row_id
        FROM dated
        WHERE day <> DATE '1900-01-01' AND batch_date <> DATE '1900-01-01' AND customer_id <> 0
            AND policy_id IS NOT NULL)
    SELECT m.file_name, m.line_no, m.customer_id, m.policy_id,
        strftime(m.day, '%Y%m%d')::INT AS date_key, region_code, m.total_policy_amt,
        c.effective_from AS customer_from, c.marital_status, c.city,
        p.effective_from AS policy_from, p.policy_term, policy_type_code
    FROM kept m
    JOIN ({_build_versions_sql("kept", "customer_id", TRACKED_COLUMNS)}) c
        ON c.customer_id = m.customer_id AND {build_as_of_condition("c", "m.day")}
    JOIN ({_build_versions_sql("kept", "policy_id", "policy_type, policy_term, premium_amt")}) p
        ON p.policy_id = m.policy_id AND {build_as_of_condition("p", "m.day")}
    LEFT JOIN region_list ON region_code = {normalize_code("m.region_name")}
    LEFT JOIN policy_type_list ON policy_type_code = {normalize_code("p.policy_type")}"""
