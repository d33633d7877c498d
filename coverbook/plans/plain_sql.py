"""Reference DuckDB SQL for the warehouse loads, used to validate the output of the Spark jobs."""

from coverbook.functions.plain_sql import with_parsed_dates

ADDRESS_COLUMNS = "country, region_name, state_province, city, postal_code"
TRACKED_COLUMNS = (
    f"customer_name, customer_segment, marital_status, gender, dob, {ADDRESS_COLUMNS}"
)


def first_rows_sql(relation: str, key: str) -> str:
    """Build a query for the first row per ``key`` in feed order."""
    return f"""SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_date, row_id) = 1"""


def latest_rows_sql(relation: str, key: str) -> str:
    """Build a query for the latest row per non-null ``key`` in feed order."""
    return f"""SELECT * FROM {relation} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_date DESC, row_id DESC) = 1"""


def version_starts_sql(
    relation: str, key: str, tracked_cols: str, order_by: str = "batch_date, row_id"
) -> str:
    """Build a query for the first row per non-null key and each change to a tracked column."""
    change_conditions = [
        f"{name} IS DISTINCT FROM lag({name}) OVER w"
        for name in tracked_cols.split(", ")
    ]
    return f"""SELECT * FROM {relation} WHERE {key} IS NOT NULL
        WINDOW w AS (PARTITION BY {key} ORDER BY {order_by})
        QUALIFY row_number() OVER w = 1 OR {" OR ".join(change_conditions)}"""


CUSTOMERS = with_parsed_dates("customer_feed", "dob")
POLICIES = with_parsed_dates("policy_feed", "policy_start_dt", "policy_end_dt")
STAGED_TRANSACTIONS = with_parsed_dates(
    "txn_feed", "policy_start_dt", "next_premium_dt", "actual_premium_paid_dt"
)
LATEST_POLICIES = latest_rows_sql(f"({POLICIES})", "policy_id")

LEDGER = f"""
    SELECT *, next_premium_dt AS due, actual_premium_paid_dt AS paid FROM ({STAGED_TRANSACTIONS})
    QUALIFY txn_id IS NULL
        OR row_number() OVER (PARTITION BY txn_id ORDER BY batch_date DESC, row_id DESC) = 1"""

PAYMENTS = f"""
    SELECT *, greatest(paid - due, 0) AS days_late FROM ({LEDGER})
    WHERE payment_status = 'Settled' AND due IS NOT NULL AND paid IS NOT NULL"""

STAGED_CUSTOMERS = f"""
    SELECT * FROM ({CUSTOMERS})
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY batch_date, customer_id, first_name, last_name, address_id, {TRACKED_COLUMNS})"""

STAGED_POLICIES = f"""
    SELECT * FROM ({POLICIES})
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY batch_date, policy_id, customer_id, policy_name, policy_type_id, policy_type,
            policy_type_desc, policy_term, policy_start_dt, policy_end_dt, policy_status,
            premium_amt)"""

CUSTOMER_DIMENSION = f"""
    SELECT * EXCLUDE (batch_date, source_file), batch_date AS valid_from,
        lead(batch_date) OVER w AS valid_to, lead(row_id) OVER w IS NULL AS is_current
    FROM ({version_starts_sql(f"({STAGED_CUSTOMERS})", "customer_id", TRACKED_COLUMNS)})
    WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date, row_id)"""

POLICY_DIMENSION = f"""
    SELECT * EXCLUDE (batch_date, source_file) FROM ({first_rows_sql(f"({POLICIES})", "policy_id")})"""

POLICY_TYPE_DIMENSION = f"""
    SELECT policy_type_id, policy_type, policy_type_desc
    FROM ({first_rows_sql("policy_feed", "policy_type_id")})"""

ADDRESS_DIMENSION = f"""
    SELECT row_number() OVER (ORDER BY batch_date, row_id) AS address_key, {ADDRESS_COLUMNS}
    FROM ({first_rows_sql("customer_feed", ADDRESS_COLUMNS)})"""

REGION_DIMENSION = f"""
    SELECT row_number() OVER (ORDER BY batch_date, row_id) AS region_key, region_name
    FROM ({first_rows_sql("customer_feed", "region_name")})"""

FACT_COLUMNS = """customer_id, policy_id, policy_term, policy_start_dt, next_premium_dt,
    actual_premium_paid_dt, premium_amt, premium_amt_paid_tilldate, total_policy_amt, region_name"""
TRANSACTION_FACT = f"SELECT {FACT_COLUMNS} FROM ({STAGED_TRANSACTIONS})"

LOADED_TABLES = f"""
    SELECT 'stg_customers_raw' AS table_name, 1 AS step_no, count(*) AS row_count FROM customer_feed
    UNION ALL SELECT 'stg_policy_raw', 1, count(*) FROM policy_feed
    UNION ALL SELECT 'stg_transactions_raw', 1, count(*) FROM txn_feed
    UNION ALL SELECT 'stg_customers', 2, count(*) FROM ({STAGED_CUSTOMERS})
    UNION ALL SELECT 'stg_policy', 2, count(*) FROM ({STAGED_POLICIES})
    UNION ALL SELECT 'stg_transactions', 2, count(*) FROM txn_feed
    UNION ALL SELECT 'dim_customer', 3, count(*) FROM ({CUSTOMER_DIMENSION})
    UNION ALL SELECT 'dim_policy', 3, count(*) FROM ({POLICY_DIMENSION})
    UNION ALL SELECT 'dim_policy_type', 3, count(*) FROM ({POLICY_TYPE_DIMENSION})
    UNION ALL SELECT 'dim_address', 4, count(*) FROM ({ADDRESS_DIMENSION})
    UNION ALL SELECT 'dim_region', 4, count(*) FROM ({REGION_DIMENSION})
    UNION ALL SELECT 'fact_policy_txn', 5, count(*) FROM txn_feed"""

_CONTROL_TOTALS = f"""
    (SELECT count(*) FROM ({CUSTOMER_DIMENSION})) AS customer_versions,
    (SELECT count(DISTINCT customer_id) FROM customer_feed) AS current_customers,
    (SELECT count(*) FROM ({POLICY_DIMENSION})) AS policies,
    count(*) AS fact_rows, sum(total_policy_amt)::DECIMAL(28,2) AS total_policy_amt
    FROM txn_feed"""

RESTART_CONTROL_TOTALS = f"""
    (WITH customer_feed AS (SELECT * FROM customer_feed WHERE batch_date < DATE '2014-01-01'),
        policy_feed AS (SELECT * FROM policy_feed WHERE batch_date < DATE '2014-01-01'),
        txn_feed AS (SELECT * FROM txn_feed WHERE batch_date < DATE '2014-01-01')
    SELECT 'first_load' AS moment, {_CONTROL_TOTALS})
    UNION ALL SELECT unnest(['restarted', 'rerun']), {_CONTROL_TOTALS}"""

MERGED_TRANSACTIONS = f"""
    SELECT row_id, batch_date, txn_id, customer_id, policy_id, installment_number, next_premium_dt,
        actual_premium_paid_dt, transaction_amt, late_fee, payment_status,
        coalesce(copies, 1) AS deliveries, coalesce(first_seen, batch_date) AS first_batch_date
    FROM ({LEDGER})
    LEFT JOIN (
        SELECT txn_id, count(*) AS copies, min(batch_date) AS first_seen FROM txn_feed GROUP BY 1
    ) USING (txn_id)"""

HELD_TRANSACTIONS = """
    WITH p AS (SELECT policy_id, min(batch_date) AS since FROM policy_feed GROUP BY 1),
    c AS (SELECT customer_id, min(batch_date) AS since FROM customer_feed GROUP BY 1),
    judged AS (
        SELECT t.*, coalesce(p.since > batch_date, true) AS no_policy,
            coalesce(c.since > batch_date, true) AS no_customer,
            CASE WHEN p.since > c.since THEN p.since WHEN p.since <= c.since THEN c.since END
                AS released_on
        FROM txn_feed t LEFT JOIN p USING (policy_id) LEFT JOIN c USING (customer_id)
        WHERE t.policy_id IS NOT NULL AND t.customer_id IS NOT NULL)
    SELECT row_id, txn_id, policy_id, customer_id, batch_date,
        if(no_policy AND no_customer, 'both', if(no_policy, 'policy', 'customer')) AS waited_for,
        released_on, (released_on - batch_date)::INT AS days_held
    FROM judged WHERE no_policy OR no_customer"""

EXPORTED_POLICIES = f"""
    SELECT * REPLACE (
        nullif(source_file, '') AS source_file, nullif(policy_id, '') AS policy_id,
        nullif(policy_name, '') AS policy_name, nullif(policy_type, '') AS policy_type,
        nullif(policy_type_desc, '') AS policy_type_desc, nullif(policy_term, '') AS policy_term,
        nullif(policy_status, '') AS policy_status)
    FROM ({STAGED_POLICIES})"""

PREMIUM_BY_TYPE_AND_SEGMENT = f"""
    SELECT p.policy_type, c.customer_segment, count(*) AS transactions,
        count(DISTINCT f.customer_id) AS customers, sum(f.premium_amt)::DECIMAL(28,2) AS premium_amt
    FROM txn_feed f
    LEFT JOIN ({POLICY_DIMENSION}) p ON p.policy_id = f.policy_id
    LEFT JOIN ({CUSTOMER_DIMENSION}) c ON c.customer_id = f.customer_id AND c.is_current
    GROUP BY 1, 2"""

FIRST_TRANSACTIONS = """
    SELECT (row_number() OVER (ORDER BY batch_date, row_id))::INT AS row_no, * FROM txn_feed
    QUALIFY row_no <= 200"""
