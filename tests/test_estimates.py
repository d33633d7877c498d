"""Check sketches and samples against exact results, within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from coverbook.functions.plain_sql import normalize_code, parse_date
from coverbook.plans.plain_sql import LEDGER, POLICY_DIMENSION
from coverbook.reports import estimates, queries
from coverbook.sources.feeds import Feeds
from tests.comparing import connect, collect_sorted_rows


@pytest.fixture(params=["large", "messy", "empty"])
def feeds(request, spark, inputs, sample_data) -> Feeds:
    return inputs.get(request.param) or Feeds(spark, str(sample_data / "sf0.1"))


def query_exact_results(feeds: Feeds, query: str, num_key_cols: int) -> dict:
    with connect(feeds.folder) as connection:
        return {
            row[:num_key_cols]: row[num_key_cols:]
            for row in connection.sql(query).fetchall()
        }


def test_distinct_payer_counts_are_within_five_percent(feeds):
    query = f"""
        SELECT year({parse_date("actual_premium_paid_dt")}) AS year, {normalize_code("region_name")} AS region,
            count(DISTINCT customer_id), count(DISTINCT policy_id)
        FROM txn_feed WHERE year IS NOT NULL AND region IS NOT NULL
        GROUP BY CUBE (year, region) HAVING count(*) > 0"""
    exact = query_exact_results(feeds, query, 2)
    rows = collect_sorted_rows(
        queries.approx_paying_customers(feeds.spark, feeds.folder)
    )
    assert len(rows) == len(exact)
    for row in rows:
        assert row[2:] == pytest.approx(exact[row[:2]], rel=0.05, abs=2)


def test_premium_percentiles_are_observed_values_within_one_percent_rank_error(feeds):
    query = f"""
        SELECT {normalize_code("policy_type")}, t.policy_term, list(t.premium_amt ORDER BY t.premium_amt)
        FROM txn_feed t LEFT JOIN ({POLICY_DIMENSION}) USING (policy_id)
        WHERE t.premium_amt IS NOT NULL GROUP BY 1, 2"""
    exact = query_exact_results(feeds, query, 2)
    rows = collect_sorted_rows(
        queries.approx_premium_quantiles(feeds.spark, feeds.folder)
    )
    assert len(rows) == 5 * len(exact)
    for type_code, term, percentile, count, amount in rows:
        (amounts,) = exact[type_code, term]
        assert count == len(amounts)
        assert amount in amounts
        assert bisect_left(amounts, amount) <= (percentile + 1) / 100 * count + 1
        assert bisect_right(amounts, amount) >= (percentile - 1) / 100 * count - 1


def test_heavy_hitters_include_all_frequent_and_no_infrequent_customers(feeds):
    query = f"""
        SELECT {normalize_code("region_name")} AS region, customer_id, count(*),
            sum(count(*)) OVER (PARTITION BY region)
        FROM txn_feed WHERE customer_id IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2"""
    exact = query_exact_results(feeds, query, 2)
    rows = collect_sorted_rows(
        queries.approx_heavy_customers(feeds.spark, feeds.folder)
    )
    heavy_hitters = {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for region, customer_id, estimate, region_row_count in rows:
        count, total = exact[region, customer_id]
        assert region_row_count == total
        assert count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total


def test_audit_sample_meets_stratum_quotas_and_is_uniform_and_deterministic(feeds):
    query = f"SELECT {normalize_code('region_name')}, list_sort(list(row_id)) FROM ({LEDGER}) GROUP BY 1"
    rows = collect_sorted_rows(queries.audit_sample(feeds.spark, feeds.folder))
    for (region,), (ids,) in query_exact_results(feeds, query, 1).items():
        sampled_ids = [
            row_id
            for row_id, *stratum, _, _, _ in rows
            if stratum == [region, len(ids)]
        ]
        assert (
            len(sampled_ids)
            == len(set(sampled_ids) & set(ids))
            == math.ceil(len(ids) / 100)
        )
        mean_relative_rank = (
            sum(bisect_left(ids, row_id) for row_id in sampled_ids)
            / len(sampled_ids)
            / len(ids)
        )
        assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sampled_ids))
    repartitioned_df = feeds.transactions.repartition(3)
    assert (
        collect_sorted_rows(estimates.sample_by_region(repartitioned_df, 100, seed=0))
        == rows
    )
