"""Check that each job with an exact result matches the schema and rows of its reference SQL."""

import pytest

from coverbook.cleaning import plain_sql as cleaning_sql
from coverbook.plans import plain_sql as plans_sql
from coverbook.plans import queries as plans
from coverbook.quality import plain_sql as quality_sql
from coverbook.quality import queries as quality
from coverbook.reports import plain_sql as reports_sql
from coverbook.reports import queries as reports
from coverbook.star import plain_sql as star_sql
from coverbook.star import queries as star
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    plans.stage_customers: plans_sql.STAGED_CUSTOMERS,
    plans.stage_policies: plans_sql.STAGED_POLICIES,
    plans.stage_transactions: plans_sql.STAGED_TRANSACTIONS,
    plans.upsert_customer_dim: plans_sql.CUSTOMER_DIMENSION,
    plans.build_policy_dim: plans_sql.POLICY_DIMENSION,
    plans.build_policy_type_dim: plans_sql.POLICY_TYPE_DIMENSION,
    plans.build_address_dim: plans_sql.ADDRESS_DIMENSION,
    plans.build_region_dim: plans_sql.REGION_DIMENSION,
    plans.load_transaction_fact: plans_sql.TRANSACTION_FACT,
    plans.run_warehouse_load: plans_sql.LOADED_TABLES,
    plans.resume_warehouse_load: plans_sql.RESTART_CONTROL_TOTALS,
    plans.merge_transaction_corrections: plans_sql.MERGED_TRANSACTIONS,
    plans.retry_early_transactions: plans_sql.HELD_TRANSACTIONS,
    plans.export_table_csv: plans_sql.EXPORTED_POLICIES,
    plans.adhoc_sql: plans_sql.PREMIUM_BY_TYPE_AND_SEGMENT,
    plans.preview_table: plans_sql.FIRST_TRANSACTIONS,
    star.star_date_dim: star_sql.DATE_DIMENSION,
    star.star_lookup_dims: star_sql.LOOKUPS,
    star.star_address_history: star_sql.ADDRESS_HISTORY,
    star.star_customer_history: star_sql.CUSTOMER_HISTORY,
    star.star_policy_history: star_sql.POLICY_HISTORY,
    star.star_fact_load: star_sql.TRANSACTION_FACT,
    star.run_star_load: star_sql.LOADED_TABLES,
    star.master_to_star: star_sql.FACTS_FROM_MASTER,
    quality.validate_drop_files: cleaning_sql.FILE_STATUSES,
    quality.drop_column_profile: quality_sql.COLUMN_PROFILE,
    quality.master_length_violations: quality_sql.OVERLONG_VALUES,
    quality.effective_period_check: quality_sql.INVALID_PERIODS,
    quality.date_format_audit: quality_sql.DATE_FORMAT_PROFILE,
    quality.not_null_violations: quality_sql.MISSING_VALUES,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    quality.orphan_references: quality_sql.ORPHAN_KEYS,
    quality.late_file_report: quality_sql.LATE_FILES,
    quality.customer_batch_report: quality_sql.CUSTOMER_BATCH_OUTCOMES,
    quality.load_audit_by_file: quality_sql.TRANSACTION_FILE_TOTALS,
    reports.policy_type_changes: reports_sql.POLICY_TYPE_CHANGES,
    reports.newest_policy_type_changes: reports_sql.NEWEST_POLICY_TYPE_CHANGES,
    reports.amount_by_customer: reports_sql.AMOUNT_BY_CUSTOMER,
    reports.amount_by_customer_region: reports_sql.AMOUNT_BY_CUSTOMER_REGION,
    reports.auto_policy_amount: reports_sql.AUTO_POLICY_AMOUNT,
    reports.east_west_quarterly_2012_amount: reports_sql.EAST_WEST_QUARTERLY_2012_AMOUNT,
    reports.marital_status_changes: reports_sql.MARITAL_STATUS_CHANGES,
    reports.enriched_transactions: reports_sql.ENRICHED_TRANSACTIONS,
    reports.enriched_transactions_current: reports_sql.ENRICHED_WITH_CURRENT_CUSTOMER,
    reports.customer_change_log: reports_sql.CUSTOMER_CHANGE_LOG,
    reports.policy_change_log: reports_sql.POLICY_CHANGE_LOG,
    reports.customer_address_timeline: reports_sql.ADDRESS_TIMELINE,
    reports.region_migration_flows: reports_sql.MIGRATION_FLOWS,
    reports.policy_book_as_of: reports_sql.POLICY_BOOK_END_OF_2013,
    reports.monthly_policies_in_force: reports_sql.POLICIES_IN_FORCE,
    reports.policy_type_transitions: reports_sql.TYPE_TRANSITIONS,
    reports.cohort_lapse_rates: reports_sql.LAPSE_RATES,
    reports.customer_portfolio: reports_sql.CUSTOMER_PORTFOLIOS,
    reports.cross_sell_pairs: reports_sql.TYPES_HELD_TOGETHER,
    reports.top_customers_by_region: reports_sql.LARGEST_CUSTOMERS,
    reports.collections_as_was_and_as_is: reports_sql.COLLECTIONS_BY_SEGMENT,
    reports.collections_rollup: reports_sql.COLLECTIONS_ROLLUP,
    reports.monthly_collections_trend: reports_sql.MONTHLY_TREND,
    reports.payment_lateness: reports_sql.PAYMENT_LATENESS,
    reports.overdue_aging: reports_sql.OVERDUE_AGING,
    reports.paid_to_date_reconciliation: reports_sql.PAID_TO_DATE_MISMATCHES,
    reports.missing_installments: reports_sql.UNBILLED_INSTALLMENTS,
    reports.late_payment_streaks: reports_sql.LATE_STREAKS,
    reports.duplicate_customer_clusters: reports_sql.SAME_PERSON_CLUSTERS,
    reports.shared_address_groups: reports_sql.ADDRESS_GROUPS,
    reports.policy_renewal_chains: reports_sql.RENEWAL_CHAINS,
}


@pytest.mark.parametrize("kind", ["sample", "messy", "empty"])
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(side_by_side, inputs, job, kind):
    def check(job, kind):
        feeds = inputs[kind]
        result_df = job(feeds.spark, feeds.folder).drop("row_hash")
        assert_matches_sql(result_df, REFERENCE_SQL[job], feeds.folder)

    side_by_side(check)
