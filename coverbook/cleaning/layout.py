"""Strict schemas for the daily drops and the flat master table they are loaded into."""

TEXT = "string"
ID = "bigint"
DATE = "date"

# Record fields and their types, mapped by position because header names are unreliable.
FIELDS = {
    "customer_id": ID,
    "title": TEXT,
    "first_name": TEXT,
    "middle_name": TEXT,
    "last_name": TEXT,
    "customer_segment": TEXT,
    "marital_status": TEXT,
    "gender": TEXT,
    "dob": DATE,
    "effective_start_dt": DATE,
    "effective_end_dt": DATE,
    "policy_type_id": ID,
    "policy_type": TEXT,
    "policy_type_desc": TEXT,
    "policy_id": TEXT,
    "policy_name": TEXT,
    "premium_amt": "decimal(15,2)",
    "policy_term": TEXT,
    "policy_start_dt": DATE,
    "policy_end_dt": DATE,
    "next_premium_dt": DATE,
    "actual_premium_paid_dt": DATE,
    "country": TEXT,
    "region_name": TEXT,
    "state_province": TEXT,
    "city": TEXT,
    "postal_code": TEXT,
    "total_policy_amt": "decimal(18,2)",
    "premium_amt_paid_tilldate": "decimal(18,2)",
}

# Customer name fields and the headers a valid file must have for them (case-insensitive).
NAME_HEADERS = {
    "title": "Customer Title",
    "first_name": "Customer First Name",
    "middle_name": "Customer Middle Name",
    "last_name": "Customer Last Name",
}

# The 26 columns of a cleaned file, with the name fields merged into one column.
MASTER_COLUMNS = {
    "customer_name" if name in NAME_HEADERS else name: dtype
    for name, dtype in FIELDS.items()
}
MASTER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MASTER_COLUMNS.items())

# The declared widths of the master table's text columns, in characters.
MASTER_WIDTHS = {
    "customer_name": 200,
    "customer_segment": 100,
    "marital_status": 50,
    "gender": 20,
    "policy_type": 100,
    "policy_type_desc": 300,
    "policy_id": 100,
    "policy_name": 200,
    "policy_term": 100,
    "country": 100,
    "region_name": 100,
    "state_province": 100,
    "city": 100,
    "postal_code": 20,
}
