"""DuckDB SQL reference implementations of the reports, used to validate the Spark jobs."""

from coverbook.functions.plain_sql import normalize_code, amount_or_zero
from coverbook.plans.plain_sql import (
    ADDRESS_DIMENSION,
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    FACT_COLUMNS,
    LATEST_POLICIES,
    LEDGER,
    PAYMENTS,
    POLICY_DIMENSION,
    REGION_DIMENSION,
    STAGED_TRANSACTIONS,
    TRACKED_COLUMNS,
    TRANSACTION_FACT,
    latest_rows_sql,
)
from coverbook.star import plain_sql as star

_TERM_MONTHS_EXPR = """CASE policy_term
    WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 WHEN 'Half-Yearly' THEN 6 WHEN 'Yearly' THEN 12
    END"""

HOLDINGS = f"""
    SELECT *, {normalize_code("policy_type")} AS type_code FROM ({LATEST_POLICIES})
    WHERE customer_id IS NOT NULL AND policy_type IS NOT NULL"""

POLICY_TYPE_CHANGES = f"""
    WITH ranked AS (
        SELECT t.customer_id, t.policy_id, policy_type, row_number() OVER (
            PARTITION BY t.customer_id
            ORDER BY t.policy_start_dt DESC NULLS LAST, t.policy_id DESC NULLS LAST) AS place
        FROM ({STAGED_TRANSACTIONS}) t LEFT JOIN ({POLICY_DIMENSION}) USING (policy_id))
    SELECT customer_id, a.policy_id AS current_policy_id, a.policy_type AS current_policy_type,
        b.policy_id AS previous_policy_id, b.policy_type AS previous_policy_type
    FROM ranked a JOIN ranked b USING (customer_id)
    WHERE a.place = 1 AND b.place = 2 AND a.policy_type <> b.policy_type"""

NEWEST_POLICY_TYPE_CHANGES = f"""
    SELECT customer_id, policy_id AS current_policy_id, type_code AS current_policy_type,
        lead(policy_id) OVER w AS previous_policy_id,
        lead(type_code) OVER w AS previous_policy_type
    FROM ({HOLDINGS}) WHERE policy_start_dt IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY policy_start_dt DESC NULLS LAST, policy_id DESC)
    QUALIFY row_number() OVER w = 1 AND current_policy_type <> previous_policy_type"""

AMOUNT_BY_CUSTOMER = """
    SELECT customer_id, sum(total_policy_amt)::DECIMAL(28,2) AS total_policy_amt
    FROM txn_feed GROUP BY 1"""

AMOUNT_BY_CUSTOMER_REGION = """
    SELECT customer_id, region_name, sum(total_policy_amt)::DECIMAL(28,2) AS total_policy_amt
    FROM txn_feed GROUP BY 1, 2"""

AUTO_POLICY_AMOUNT = f"""
    SELECT sum(total_policy_amt)::DECIMAL(28,2) AS total_auto FROM txn_feed
    WHERE policy_id IN (SELECT policy_id FROM ({POLICY_DIMENSION}) WHERE policy_type = 'Auto')"""

EAST_WEST_QUARTERLY_2012_AMOUNT = f"""
    SELECT sum(total_policy_amt)::DECIMAL(28,2) AS total_east_west_quarterly_2012
    FROM ({STAGED_TRANSACTIONS})
    WHERE region_name IN ('East', 'West') AND policy_term = 'Quarterly'
        AND year(policy_start_dt) = 2012"""

MARITAL_STATUS_CHANGES = f"""
    WITH versions AS ({CUSTOMER_DIMENSION})
    SELECT DISTINCT customer_id FROM versions a JOIN versions b USING (customer_id)
    WHERE a.marital_status <> b.marital_status"""

ENRICHED_TRANSACTIONS = f"""
    SELECT t.*, policy_name, policy_type, customer_name, country, state_province, city, postal_code
    FROM ({TRANSACTION_FACT}) t
    LEFT JOIN ({POLICY_DIMENSION}) USING (policy_id)
    LEFT JOIN ({CUSTOMER_DIMENSION}) c ON c.customer_id = t.customer_id"""

ENRICHED_WITH_CURRENT_CUSTOMER = f"""
    SELECT t.*, policy_name, policy_type, customer_name, c.country, c.state_province, c.city,
        c.postal_code, address_key, region_key
    FROM (SELECT row_id, {FACT_COLUMNS} FROM ({STAGED_TRANSACTIONS})) t
    LEFT JOIN ({POLICY_DIMENSION}) USING (policy_id)
    LEFT JOIN ({CUSTOMER_DIMENSION}) c ON c.customer_id = t.customer_id AND c.is_current
    LEFT JOIN ({ADDRESS_DIMENSION}) a ON a.country IS NOT DISTINCT FROM c.country
        AND a.region_name IS NOT DISTINCT FROM t.region_name
        AND a.state_province IS NOT DISTINCT FROM c.state_province
        AND a.city IS NOT DISTINCT FROM c.city AND a.postal_code IS NOT DISTINCT FROM c.postal_code
    LEFT JOIN ({REGION_DIMENSION}) r ON r.region_name IS NOT DISTINCT FROM t.region_name"""


def _change_log_sql(
    versions_sql: str, key_col: str, tracked_cols: str, date_col: str
) -> str:
    return f"WITH versions AS ({versions_sql}) " + " UNION ALL ".join(
        f"""SELECT row_id, '{name}' AS attribute, {key_col}, {date_col} AS changed_on,
                lag({name}::VARCHAR) OVER by_{name} AS old_value, {name}::VARCHAR AS new_value
            FROM versions WINDOW by_{name} AS (PARTITION BY {key_col} ORDER BY {date_col}, row_id)
            QUALIFY row_number() OVER by_{name} > 1 AND old_value IS DISTINCT FROM new_value"""
        for name in tracked_cols.split(", ")
    )


CUSTOMER_CHANGE_LOG = _change_log_sql(
    CUSTOMER_DIMENSION, "customer_id", TRACKED_COLUMNS, "valid_from"
)
POLICY_CHANGE_LOG = _change_log_sql(
    star.POLICY_VERSIONS, "policy_id", star.POLICY_TRACKED_COLUMNS, "batch_date"
)

ADDRESS_TIMELINE = f"""
    SELECT customer_id, greatest(c.effective_from, a.effective_from) AS valid_from,
        least(c.effective_to, a.effective_to) AS valid_to, c.row_id AS customer_row_id,
        a.row_id AS address_row_id, c.address_id, a.region_name, a.state_province, a.city,
        a.postal_code
    FROM ({star.CUSTOMER_VERSIONS}) c LEFT JOIN ({star.ADDRESS_VERSIONS}) a USING (address_id)
    WHERE valid_to IS NULL OR valid_from < valid_to"""

MIGRATION_FLOWS = f"""
    WITH steps AS (
        SELECT customer_id, year(batch_date)::INT AS move_year, {normalize_code("region_name")} AS to_region,
            lag(to_region) OVER (PARTITION BY customer_id ORDER BY batch_date, row_id)
                AS from_region
        FROM customer_feed WHERE customer_id IS NOT NULL AND region_name IS NOT NULL)
    SELECT move_year, from_region, to_region, count(*) AS moves,
        count(DISTINCT customer_id) AS customers
    FROM steps WHERE from_region <> to_region GROUP BY 1, 2, 3"""

POLICY_BOOK_END_OF_2013 = f"""
    WITH policies AS (SELECT * FROM policy_feed WHERE batch_date <= DATE '2013-12-31'),
    customers AS (SELECT * FROM customer_feed WHERE batch_date <= DATE '2013-12-31')
    SELECT policy_id, customer_id, policy_type, policy_term, premium_amt, customer_name,
        customer_segment, marital_status, region_name
    FROM ({latest_rows_sql("policies", "policy_id")})
    LEFT JOIN ({latest_rows_sql("customers", "customer_id")}) USING (customer_id)
    WHERE policy_status = 'Active'"""

POLICIES_IN_FORCE = f"""
    WITH months AS (
        SELECT last_day(month) AS month_end
        FROM generate_series(DATE '2010-01-01', DATE '2014-12-01', INTERVAL 1 MONTH) s(month)),
    states AS (
        SELECT * FROM months JOIN policy_feed ON batch_date <= month_end WHERE policy_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY month_end, policy_id ORDER BY batch_date DESC, row_id DESC) = 1)
    SELECT month_end, {normalize_code("policy_type")} AS type_code, count(*) AS policies,
        count(DISTINCT customer_id) AS customers,
        {amount_or_zero(f"sum(premium_amt::DECIMAL(28,2) * (12 // {_TERM_MONTHS_EXPR}))")} AS yearly_premium
    FROM states WHERE policy_status = 'Active' GROUP BY 1, 2"""

TYPE_TRANSITIONS = f"""
    WITH steps AS (
        SELECT customer_id, type_code AS to_type, lag(type_code) OVER (
            PARTITION BY customer_id ORDER BY policy_start_dt, policy_id) AS from_type
        FROM ({HOLDINGS}) WHERE policy_start_dt IS NOT NULL)
    SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
        count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
    FROM steps WHERE from_type IS NOT NULL GROUP BY 1, 2"""

LAPSE_RATES = f"""
    SELECT date_trunc('quarter', policy_start_dt)::DATE AS cohort,
        {normalize_code("policy_type")} AS type_code, count(*) AS policies,
        count(*) FILTER (lapsed_on <= policy_start_dt + 90) AS lapsed_90,
        count(*) FILTER (lapsed_on <= policy_start_dt + 180) AS lapsed_180,
        count(*) FILTER (lapsed_on <= policy_start_dt + 365) AS lapsed_365,
        lapsed_365 / policies AS lapse_rate
    FROM ({POLICY_DIMENSION})
    LEFT JOIN (
        SELECT policy_id, min(batch_date) AS lapsed_on FROM policy_feed
        WHERE policy_status = 'Lapsed' GROUP BY 1) USING (policy_id)
    WHERE policy_id IS NOT NULL AND policy_start_dt IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_PORTFOLIOS = f"""
    WITH held AS (
        SELECT customer_id, count(*) AS policies,
            count(*) FILTER (policy_status = 'Active') AS active,
            list_sort(list_distinct(list({normalize_code("policy_type")}))) AS types
        FROM ({LATEST_POLICIES}) GROUP BY 1),
    money AS (
        SELECT customer_id, sum(transaction_amt) AS moved, sum(late_fee) AS fees,
            max(paid) AS last_paid
        FROM ({LEDGER}) GROUP BY 1)
    SELECT customer_id, customer_name, customer_segment, coalesce(policies, 0) AS policies,
        coalesce(active, 0) AS active_policies, coalesce(types, []) AS type_codes,
        {amount_or_zero("moved")} AS collected, {amount_or_zero("fees")} AS late_fees, last_paid
    FROM ({latest_rows_sql("customer_feed", "customer_id")})
    LEFT JOIN held USING (customer_id) LEFT JOIN money USING (customer_id)"""

TYPES_HELD_TOGETHER = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY type_code) AS holders
        FROM (SELECT DISTINCT customer_id, type_code FROM ({HOLDINGS})))
    SELECT a.type_code AS type_a, b.type_code AS type_b, count(*) AS both_count,
        both_count / max(a.holders) AS confidence,
        confidence * (SELECT count(DISTINCT customer_id) FROM held) / max(b.holders) AS lift
    FROM held a JOIN held b USING (customer_id) WHERE a.type_code <> b.type_code GROUP BY 1, 2"""

LARGEST_CUSTOMERS = f"""
    WITH complete AS (
        SELECT * FROM txn_feed
        WHERE customer_id IS NOT NULL AND region_name IS NOT NULL AND total_policy_amt IS NOT NULL),
    sums AS (
        SELECT {normalize_code("region_name")} AS region_code, customer_id, count(*) AS policies,
            sum(total_policy_amt)::DECIMAL(28,2) AS insured
        FROM ({latest_rows_sql("complete", "policy_id")}) GROUP BY 1, 2)
    SELECT region_code,
        (rank() OVER (PARTITION BY region_code ORDER BY insured DESC, customer_id))::INT AS place,
        customer_id, policies, insured,
        insured / nullif(sum(insured) OVER (PARTITION BY region_code), 0) AS region_share
    FROM sums QUALIFY place <= 10"""

COLLECTIONS_BY_SEGMENT = f"""
    WITH versions AS ({star.CUSTOMER_VERSIONS})
    SELECT year(paid)::INT AS paid_year, past.customer_segment AS segment_then,
        present.customer_segment AS segment_now, count(*) AS transactions,
        {amount_or_zero("sum(transaction_amt)")} AS collected
    FROM ({LEDGER}) t
    LEFT JOIN versions past ON past.customer_id = t.customer_id AND {star.build_as_of_condition("past", "paid")}
    LEFT JOIN versions present ON present.customer_id = t.customer_id AND present.is_current
    WHERE paid IS NOT NULL GROUP BY 1, 2, 3"""

COLLECTIONS_ROLLUP = f"""
    SELECT (4 - bit_count(grouping(year, quarter, region_code, policy_type_code)))::INT AS depth,
        year, quarter, region_code, policy_type_code, count(*) AS transactions,
        count(*) FILTER (is_reversal) AS reversals, {amount_or_zero("sum(transaction_amt)")} AS collected,
        {amount_or_zero("sum(premium_amt)")} AS billed, {amount_or_zero("sum(late_fee)")} AS late_fees
    FROM (
        SELECT *, date_key // 10000 AS year, (date_key // 100 % 100 + 2) // 3 AS quarter
        FROM ({star.TRANSACTION_FACT}))
    GROUP BY ROLLUP (year, quarter, region_code, policy_type_code) HAVING count(*) > 0"""

MONTHLY_TOTALS = f"""
    SELECT {normalize_code("region_name")} AS region_code, date_trunc('month', paid)::DATE AS month_start,
        sum(transaction_amt) AS amount
    FROM ({LEDGER}) WHERE paid IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TREND = f"""
    WITH totals AS ({MONTHLY_TOTALS}),
    months AS (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
        FROM totals),
    filled AS (
        SELECT r.region_code, m.month_start, {amount_or_zero("amount")} AS collected
        FROM (SELECT DISTINCT region_code FROM totals) r CROSS JOIN months m
        LEFT JOIN totals t
            ON t.region_code IS NOT DISTINCT FROM r.region_code AND t.month_start = m.month_start)
    SELECT *, (sum(collected) OVER (
            PARTITION BY region_code, year(month_start) ORDER BY month_start))::DECIMAL(28,2)
            AS year_to_date,
        lag(collected, 12) OVER (PARTITION BY region_code ORDER BY month_start) AS year_before,
        (collected - year_before) / nullif(year_before, 0) AS growth
    FROM filled"""

PAYMENT_LATENESS = f"""
    WITH groups AS (
        SELECT payment_method, policy_term, count(*) AS payments,
            count(*) FILTER (days_late > 0) AS late_payments, avg(days_late) AS mean_days_late,
            list(days_late::INT ORDER BY days_late) FILTER (days_late > 0) AS delays,
            {amount_or_zero("sum(late_fee)")} AS late_fees
        FROM ({PAYMENTS}) GROUP BY 1, 2)
    SELECT payment_method, policy_term, payments, late_payments, mean_days_late,
        delays[(late_payments + 1) // 2] AS median_days,
        delays[(late_payments * 95 + 99) // 100] AS p95_days, late_fees
    FROM groups"""

OVERDUE_AGING = f"""
    WITH installments AS (
        SELECT policy_id, min(due) AS due_on, DATE '2014-12-31' - due_on AS age,
            max(premium_amt) - coalesce(sum(transaction_amt), 0) AS owed
        FROM ({LEDGER}) WHERE policy_id IS NOT NULL AND installment_number IS NOT NULL
        GROUP BY policy_id, installment_number)
    SELECT policy_id, count(*) AS installments, min(due_on) AS oldest_due,
        {amount_or_zero("sum(owed) FILTER (age <= 30)")} AS owed_1_30,
        {amount_or_zero("sum(owed) FILTER (age BETWEEN 31 AND 60)")} AS owed_31_60,
        {amount_or_zero("sum(owed) FILTER (age BETWEEN 61 AND 90)")} AS owed_61_90,
        {amount_or_zero("sum(owed) FILTER (age > 90)")} AS owed_over_90
    FROM installments WHERE owed > 0 AND age > 0 GROUP BY 1"""

PAID_TO_DATE_MISMATCHES = f"""
    WITH running AS (
        SELECT policy_id, row_id, paid, premium_amt_paid_tilldate AS reported,
            {amount_or_zero("sum(transaction_amt) OVER w")} AS computed, row_number() OVER w AS place,
            count(*) OVER (PARTITION BY policy_id) AS rows_checked
        FROM ({LEDGER}) WHERE policy_id IS NOT NULL AND paid IS NOT NULL
        WINDOW w AS (PARTITION BY policy_id ORDER BY paid, txn_id NULLS LAST, row_id))
    SELECT policy_id, rows_checked, count(*) OVER (PARTITION BY policy_id) AS mismatches,
        row_id AS first_row_id, paid AS paid_on, reported, computed
    FROM running WHERE reported <> computed
    QUALIFY place = min(place) OVER (PARTITION BY policy_id)"""

UNBILLED_INSTALLMENTS = f"""
    WITH numbered AS (
        SELECT *, {_TERM_MONTHS_EXPR} AS months, unnest(
            generate_series(0, date_diff('month', policy_start_dt, DATE '2014-12-31'))) AS step
        FROM ({LATEST_POLICIES}))
    SELECT policy_id, (step + 1)::INT AS installment_number,
        (policy_start_dt + to_months((step * months)::INT))::DATE AS due_on, customer_id,
        premium_amt
    FROM numbered n
    WHERE due_on <= DATE '2014-12-31' AND (policy_end_dt IS NULL OR due_on <= policy_end_dt)
        AND (coalesce(policy_status, '') NOT IN ('Lapsed', 'Cancelled') OR due_on < batch_date)
        AND NOT EXISTS (
            SELECT 1 FROM txn_feed t
            WHERE t.policy_id = n.policy_id AND t.installment_number = n.step + 1)"""

LATE_STREAKS = f"""
    WITH islands AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY due, row_id)
            - row_number() OVER (PARTITION BY customer_id, paid > due ORDER BY due, row_id) AS run
        FROM ({PAYMENTS}) WHERE customer_id IS NOT NULL)
    SELECT first(row_id ORDER BY due, row_id) AS first_row_id, customer_id, min(due) AS first_due,
        max(due) AS last_due, count(*) AS payments, sum(paid - due)::BIGINT AS days_late
    FROM islands WHERE paid > due GROUP BY customer_id, run HAVING count(*) >= 3"""

# Expects an edge table ``links`` of customer ids ``a`` and ``b``, each edge in both directions.
_COMPONENTS_CTE = """
    reach AS (
        SELECT DISTINCT customer_id, customer_id AS other FROM customer_feed
        WHERE customer_id IS NOT NULL
        UNION SELECT customer_id, b FROM reach JOIN links ON a = other),
    components AS (
        SELECT customer_id, min(other) AS smallest, count(*) AS size FROM reach GROUP BY 1)"""

SAME_PERSON_CLUSTERS = f"""
    WITH RECURSIVE people AS (
        SELECT DISTINCT customer_id, nullif({normalize_code("first_name")}, '') AS first_name, dob,
            nullif({normalize_code("last_name")}, '') AS last_name, address_id
        FROM ({CUSTOMERS}) WHERE customer_id IS NOT NULL),
    links AS (
        SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
        FROM people x JOIN people y USING (first_name, dob)
        WHERE x.last_name = y.last_name OR x.address_id = y.address_id),
    {_COMPONENTS_CTE}
    SELECT customer_id, smallest AS cluster_id, size AS cluster_size FROM components"""

ADDRESS_GROUPS = f"""
    WITH RECURSIVE ties AS (
        SELECT DISTINCT customer_id, address_id FROM customer_feed WHERE customer_id IS NOT NULL),
    links AS (
        SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
        FROM ties x JOIN ties y USING (address_id)),
    {_COMPONENTS_CTE}
    SELECT smallest AS group_id, size AS customers, count(DISTINCT address_id) AS addresses,
        count(DISTINCT policy_id) FILTER (policy_status = 'Active') AS active_policies
    FROM components JOIN ties USING (customer_id) LEFT JOIN ({LATEST_POLICIES}) USING (customer_id)
    WHERE size > 1 GROUP BY 1, 2"""

RENEWAL_CHAINS = f"""
    WITH RECURSIVE book AS (SELECT *, {normalize_code("policy_type")} AS type_code FROM ({LATEST_POLICIES})),
    linked AS (
        SELECT b.policy_id, b.policy_start_dt, min(a.policy_id) AS renews_policy_id
        FROM book b LEFT JOIN book a ON a.customer_id = b.customer_id AND a.type_code = b.type_code
            AND a.policy_start_dt < b.policy_start_dt AND b.policy_start_dt = a.policy_end_dt + 1
        GROUP BY 1, 2),
    chains AS (
        SELECT policy_id, renews_policy_id, policy_id AS original_policy_id, 0 AS renewals,
            policy_start_dt AS covered_since
        FROM linked WHERE renews_policy_id IS NULL
        UNION ALL
        SELECT l.policy_id, l.renews_policy_id, original_policy_id, renewals + 1, covered_since
        FROM linked l JOIN chains c ON c.policy_id = l.renews_policy_id)
    SELECT * FROM chains"""
