"""Entry points that run the data quality checks on an input directory.

Checks that persist results write to the warehouse at ``location``, or a temporary one by default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from coverbook.cleaning.drops import Drops
from coverbook.quality import drop_checks, feed_checks, load_audits
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse


def _read_drops(spark: SparkSession, data_dir: str) -> Drops:
    return Drops.from_lines(Feeds(spark, data_dir).drop_lines)


def validate_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily file against the strict schema and count valid and malformed lines."""
    return _read_drops(spark, data_dir).files


def drop_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of each valid daily file: nulls, unparseable values and maximum length."""
    return drop_checks.profile_fields(Feeds(spark, data_dir).drop_lines)


def master_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned values that the master table's declared column widths would truncate."""
    return drop_checks.find_overlong_values(_read_drops(spark, data_dir).records)


def effective_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and reversed dates in the daily files' customer validity periods."""
    return drop_checks.find_invalid_periods(_read_drops(spark, data_dir).records)


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each feed date column by format, including unparseable values."""
    return feed_checks.profile_date_formats(Feeds(spark, data_dir))


def not_null_violations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the feed rows that are missing a value required by the star schema."""
    violations = feed_checks.find_missing_values(Feeds(spark, data_dir))
    return Warehouse.at(spark, location).replace("not_null_violations", violations)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting records."""
    return feed_checks.find_duplicate_keys(Feeds(spark, data_dir))


def orphan_references(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the foreign key values in the feeds that have no parent record."""
    violations = feed_checks.find_orphan_keys(Feeds(spark, data_dir))
    return Warehouse.at(spark, location).replace("orphans", violations)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed files that arrived after a newer batch, with their lag in days."""
    return feed_checks.find_late_files(Feeds(spark, data_dir))


def customer_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's new, changed, unchanged, duplicate and rejected customer rows."""
    return load_audits.audit_customer_batches(Feeds(spark, data_dir).customers)


def load_audit_by_file(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return control totals that reconcile each transaction file with the fact table."""
    feeds = Feeds(spark, data_dir)
    totals = load_audits.audit_transaction_files(
        feeds.transactions, feeds.policies, feeds.customers
    )
    audit = totals.withColumn("load_ts", current_timestamp())
    return Warehouse.at(spark, location).replace("load_audit", audit).drop("load_ts")
