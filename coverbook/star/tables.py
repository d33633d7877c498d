"""Definitions of the seven star schema tables: columns, defaults and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from coverbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StarTable:
    """A table definition. Parquet enforces no constraints, so `constraints` checks them post-load.

    ``defaults`` are SQL expressions that replace nulls. ``foreign_keys`` lists the parent tables,
    each referenced by a column with the same name as its primary key. A table with a
    ``business_key`` keeps SCD Type 2 history.
    """

    name: str
    primary_key: str
    columns: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple["StarTable", ...] = ()
    business_key: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The declared columns, followed by the load timestamp that every table has."""
        return StructType.fromDDL(f"{self.columns}, load_ts timestamp")

    @property
    def link_columns(self) -> list[str]:
        """The foreign key columns that reference another table's surrogate key."""
        surrogate_keys = [name for name in self.schema.names if name.endswith("_sk")]
        return [name for name in surrogate_keys if name != self.primary_key]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first load."""
        return warehouse.read_or_empty(self.name, self.schema).selectExpr(
            *self.schema.names
        )

    def conform(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast ``rows`` to the declared schema, applying defaults and appending ``extra_exprs``."""
        defaults = {"load_ts": "current_timestamp()", **self.defaults}
        input_columns = rows.columns

        def build_column_expr(column: StructField) -> str:
            expr = column.name if column.name in input_columns else "NULL"
            if column.name in defaults:
                expr = f"coalesce({expr}, {defaults[column.name]})"
            return f"CAST({expr} AS {column.dataType.simpleString()}) AS {column.name}"

        return rows.selectExpr(*map(build_column_expr, self.schema), *extra_exprs)

    def replace(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the conformed ``rows``."""
        return warehouse.replace(self.name, self.conform(rows))


VALIDITY_COLUMNS = ("effective_from", "effective_to")
MIN_EFFECTIVE_DATE = date(1900, 1, 1)

# SCD version metadata: the source feed row, validity interval, and hash of the tracked columns.
_VERSION_COLUMNS_DDL = """row_id bigint, batch_date date, effective_from date, effective_to date,
    is_current boolean, row_hash string"""
_SOURCE_COLUMNS_DDL = "source_region string, source_file string"

DATE = StarTable(
    "dim_date",
    primary_key="date_key",
    columns="""date_key int, calendar_date date, day int, month int, month_name string,
        quarter int, year int, is_weekend boolean, fiscal_year int""",
    required=("calendar_date",),
)
REGION = StarTable(
    "dim_region",
    primary_key="region_sk",
    columns="region_sk bigint, region_code string, region_name string, country string",
    unique=("region_code",),
    defaults={"country": "'United States'"},
)
POLICY_TYPE = StarTable(
    "dim_policy_type",
    primary_key="policy_type_sk",
    columns="""policy_type_sk bigint, policy_type_code string, policy_type_name string,
        policy_type_desc string""",
    unique=("policy_type_code",),
)
ADDRESS = StarTable(
    "dim_address_scd",
    primary_key="address_sk",
    columns=f"""address_sk bigint, address_id string, country string, region_name string,
        state_province string, city string, postal_code string, full_address string,
        region_sk bigint, {_VERSION_COLUMNS_DDL}, {_SOURCE_COLUMNS_DDL}""",
    required=("address_id", "effective_from"),
    defaults={"is_current": "true"},
    foreign_keys=(REGION,),
    business_key="address_id",
)
CUSTOMER = StarTable(
    "dim_customer_scd",
    primary_key="customer_sk",
    columns=f"""customer_sk bigint, customer_id bigint, first_name string, last_name string,
        gender string, dob date, customer_segment string, marital_status string,
        address_id string, address_sk bigint, {_VERSION_COLUMNS_DDL}, {_SOURCE_COLUMNS_DDL}""",
    required=("customer_id", "effective_from"),
    foreign_keys=(ADDRESS,),
    business_key="customer_id",
)
POLICY = StarTable(
    "dim_policy_scd",
    primary_key="policy_sk",
    columns=f"""policy_sk bigint, policy_id string, policy_name string, policy_type string,
        policy_type_sk bigint, policy_term string, policy_start_dt date, policy_end_dt date,
        policy_status string, customer_id bigint, customer_sk bigint, premium_amt decimal(18,2),
        {_VERSION_COLUMNS_DDL}, {_SOURCE_COLUMNS_DDL}""",
    required=("policy_id", "effective_from"),
    defaults={"is_current": "true"},
    foreign_keys=(POLICY_TYPE, CUSTOMER),
    business_key="policy_id",
)
FACT = StarTable(
    "fact_policy_txn",
    primary_key="fact_txn_sk",
    # Store business keys alongside the surrogate keys so that foreign keys can be resolved again
    # when late-arriving dimension rows rewrite the history.
    columns=f"""fact_txn_sk bigint, row_id bigint, batch_date date, txn_id string,
        policy_id string, policy_sk bigint, customer_id bigint, customer_sk bigint,
        txn_date date, date_key int, region_name string, region_sk bigint, policy_type_sk bigint,
        installment_number int, transaction_amt decimal(18,2), total_policy_amt decimal(18,2),
        premium_amt decimal(18,2), premium_amt_paid_tilldate decimal(18,2), late_fee decimal(18,2),
        days_late int, payment_status string, payment_method string, is_reversal boolean,
        {_SOURCE_COLUMNS_DDL}, txn_month int""",
    required=("policy_sk", "customer_sk", "date_key"),
    defaults={"is_reversal": "false"},
    foreign_keys=(POLICY, CUSTOMER, DATE, REGION, POLICY_TYPE),
)

# Dependency order: parent tables come before the tables that reference them.
TABLES = (DATE, REGION, POLICY_TYPE, ADDRESS, CUSTOMER, POLICY, FACT)
