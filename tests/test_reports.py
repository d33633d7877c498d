"""Report tests on hand-written rows, for cases the reference SQL comparison does not cover."""

from datetime import date, timedelta

from coverbook.reports import plain_sql, queries
from tests.building import make_feed_rows
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.messy import write_tables
from tests.test_plans import get_query_plan


def test_type_changes_ignore_case_and_whitespace_but_include_corrections(
    spark, tmp_path
):
    policies = make_feed_rows(
        "customer_id policy_id policy_start_dt policy_type",
        (1, "2012-01-01", 1, "old", "2012-01-01", "Auto"),
        (2, "2013-01-01", 1, "respelled", "2013-01-01", "AUTO "),
        (3, "2012-01-01", 2, "older", "2012-01-01", "Auto"),
        (4, "2013-01-01", 2, "corrected", "2013-01-01", "Auto"),
        (5, "2013-02-01", 2, "corrected", "2013-01-01", "Home"),
    )
    result = queries.newest_policy_type_changes(
        spark, write_tables(tmp_path, policy_feed=policies)
    )
    assert collect_sorted_rows(result) == [(2, "corrected", "HOME", "older", "AUTO")]


def test_timeline_joins_by_period_when_address_has_many_versions(strained, tmp_path):
    def make_date(offset: int) -> str:
        return f"{date(2012, 1, 1) + timedelta(offset)}"

    addresses = [(n, make_date(2 * n), "crowded", f"city {n}") for n in range(150)] + [
        (150, make_date(9), "quiet", "")
    ]
    address_ids = ("crowded", "quiet", "crowded", None, "unknown")
    customers = [
        (n, make_date(7 * n % 400 - 40), n % 23, address_ids[n % 5]) for n in range(120)
    ]
    folder = write_tables(
        tmp_path,
        address_feed=make_feed_rows("address_id city", *addresses),
        customer_feed=make_feed_rows("customer_id address_id", *customers),
    )
    timeline = queries.customer_address_timeline(strained, folder)
    assert_matches_sql(timeline, plain_sql.ADDRESS_TIMELINE, folder)
    assert "_period" in next(
        line for line in get_query_plan(timeline).splitlines() if "Exchange" in line
    )
