"""Warehouse input tables and their schemas.

Every feed row has lineage columns: ``row_id`` (unique, in arrival order), ``batch_date``
(the daily batch it belongs to, which may arrive late) and ``source_file``.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from coverbook.operators.columns import normalize_columns, add_missing_columns
from coverbook.sources.extracts import read_extract
from coverbook.sources.folders import find_paths

# The sort order that defines the "first" and "latest" row for a key.
FEED_ORDER = ("batch_date", "row_id")
LANDING_COLUMNS = ("row_id", "batch_date", "source_file")
ADDRESS_COLUMNS = ("country", "region_name", "state_province", "city", "postal_code")

_LANDING_DDL = "row_id bigint, batch_date date, source_file string"
_ADDRESS_DDL = ", ".join(f"{name} string" for name in ADDRESS_COLUMNS)

SCHEMAS = {
    "customer_feed": f"""{_LANDING_DDL}, customer_id bigint, customer_name string, first_name string,
        last_name string, customer_segment string, marital_status string, gender string,
        dob string, address_id string, {_ADDRESS_DDL}""",
    "address_feed": f"{_LANDING_DDL}, address_id string, {_ADDRESS_DDL}",
    "policy_feed": f"""{_LANDING_DDL}, policy_id string, customer_id bigint, policy_name string,
        policy_type_id bigint, policy_type string, policy_type_desc string, policy_term string,
        policy_start_dt string, policy_end_dt string, policy_status string,
        premium_amt decimal(18,2)""",
    "txn_feed": f"""{_LANDING_DDL}, txn_id string, customer_id bigint, policy_id string,
        policy_term string, policy_start_dt string, next_premium_dt string,
        actual_premium_paid_dt string, premium_amt decimal(18,2),
        premium_amt_paid_tilldate decimal(18,2), total_policy_amt decimal(18,2),
        region_name string, installment_number int, transaction_amt decimal(18,2),
        late_fee decimal(18,2), payment_status string, payment_method string,
        is_reversal boolean""",
    "region_list": "region_code string, region_name string, country string",
    "policy_type_list": "policy_type_code string, policy_type_name string, policy_type_desc string",
    "drop_lines": "file_name string, line_no bigint, line_text string",
}


@dataclass(frozen=True)
class Feeds:
    """An input folder that holds each table as ``<name>.parquet`` or ``<name>.csv``.

    ``since`` (inclusive) and ``before`` (exclusive) filter the feeds to a range of batch dates.
    """

    spark: SparkSession
    folder: str
    since: date | None = None
    before: date | None = None

    def split_at(self, cutoff_date: date) -> tuple["Feeds", "Feeds"]:
        """Split the feeds into batches before ``cutoff_date`` and batches on or after it."""
        return replace(self, before=cutoff_date), replace(self, since=cutoff_date)

    def read(self, name: str) -> DataFrame:
        """Read a table, matching declared columns in any order or case. Missing ones are null."""
        if self._is_csv(name):
            return add_missing_columns(
                self.as_delivered(name), StructType.fromDDL(SCHEMAS[name])
            )
        reader = self.spark.read.schema(SCHEMAS[name])
        return self._narrow(name, reader.parquet(self._path(name, "parquet")))

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files, including undeclared columns."""
        if self._is_csv(name):
            schema = StructType.fromDDL(SCHEMAS[name])
            df = read_extract(self.spark, self._path(name, "csv"), schema)
        else:
            raw_df = self.spark.read.parquet(
                self._path(name, "parquet"), mergeSchema=True
            )
            df = normalize_columns(raw_df)
        return self._narrow(name, df)

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint of the batch date range and the files of the named tables.

        Only file paths, sizes and modification times are read.
        """
        paths = [
            path
            for name in names
            for path in find_paths(self.spark, self._path(name, "*"))
        ]
        files_df = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        digest = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        return f"{digest} {self.since} {self.before}"

    def _path(self, name: str, suffix: str) -> str:
        return f"{self.folder}/{name}.{suffix}"

    def _is_csv(self, name: str) -> bool:
        return bool(find_paths(self.spark, self._path(name, "csv")))

    def _narrow(self, name: str, df: DataFrame) -> DataFrame:
        return (
            df.filter(self.in_range)
            if name.endswith("_feed") and self.is_narrowed
            else df
        )

    @property
    def is_narrowed(self) -> bool:
        """Whether a batch date filter is set."""
        return bool(self.since or self.before)

    @property
    def in_range(self) -> Column:
        """A predicate for rows whose ``batch_date`` is in the selected range."""
        batch_date = col("batch_date")
        always_true = lit(True)
        after_start = batch_date >= self.since if self.since else always_true
        return after_start & (batch_date < self.before if self.before else always_true)

    @property
    def customers(self) -> DataFrame:
        """Customer records, sent at sign-up, on change and sometimes resent unchanged."""
        return self.read("customer_feed")

    @property
    def addresses(self) -> DataFrame:
        """Registered addresses, resent when they are rezoned."""
        return self.read("address_feed")

    @property
    def policies(self) -> DataFrame:
        """Policy records, sent at issue, on change and when the policy ends."""
        return self.read("policy_feed")

    @property
    def transactions(self) -> DataFrame:
        """Premium transactions, including duplicates and corrections."""
        return self.read("txn_feed")

    @property
    def regions(self) -> DataFrame:
        """The valid business regions."""
        return self.read("region_list")

    @property
    def policy_types(self) -> DataFrame:
        """The valid policy categories."""
        return self.read("policy_type_list")

    @property
    def drop_lines(self) -> DataFrame:
        """The offices' daily CSV files, one row per line."""
        return self.read("drop_lines")
