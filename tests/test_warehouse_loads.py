"""Tests for operational warehouse loads: incremental runs, replays, failures and missing data."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from coverbook.plans import (
    access,
    archive,
    dimensions,
    plain_sql,
    staging,
    warehouse_load,
)
from coverbook.plans.corrections import merge_transactions
from coverbook.plans.early_arrivals import (
    RELEASED_TABLE,
    WAITING_TABLE,
    read_held_transactions,
    release_transactions,
)
from coverbook.plans.extract_load import load_customer_extracts
from coverbook.plans.facts import FACT_TABLE, load_fact, build_transaction_fact
from coverbook.plans.steps import StepFailed
from coverbook.quality.profiles import profile_columns
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse, rejects_table_name
from tests.building import feed, make_feed_rows
from tests.comparing import assert_matches_sql, collect_sorted_rows, count_rows_written
from tests.messy import write_tables


def statuses(spark, *rows):
    return feed(spark, "customer_feed", "customer_id marital_status", *rows)


def history(warehouse):
    columns = (
        "customer_id",
        "valid_from",
        "row_id",
        "marital_status",
        "valid_to",
        "is_current",
    )
    return collect_sorted_rows(dimensions.read_customer_dimension(warehouse), *columns)


def test_late_arriving_row_promotes_unchanged_record_to_new_version(spark, warehouse):
    on_time_df = statuses(
        spark, (1, "2012-01-01", 7, "Single"), (2, "2014-01-01", 7, "Single")
    )
    dimensions.upsert_customers(warehouse, on_time_df)
    assert history(warehouse) == [(7, date(2012, 1, 1), 1, "Single", None, True)]

    dimensions.upsert_customers(warehouse, statuses(spark, (3, "2013-01-01", 7, None)))
    assert history(warehouse) == [
        (7, date(2012, 1, 1), 1, "Single", date(2013, 1, 1), False),
        (7, date(2013, 1, 1), 3, None, date(2014, 1, 1), False),
        (7, date(2014, 1, 1), 2, "Single", None, True),
    ]


def test_upsert_writes_only_changed_versions(spark, warehouse):
    history_df = statuses(spark, (1, "2010-01-01", 7, "A"), (2, "2011-01-01", 7, "B"))
    other_customers_df = statuses(
        spark, *[(n, "2014-01-01", n, "A") for n in range(10, 500)]
    )
    before_df = dimensions.upsert_customers(
        warehouse, history_df.union(other_customers_df)
    )
    updates_df = statuses(spark, (3, "2014-01-01", 7, "C")).withColumn(
        "nickname", lit("Bo")
    )
    after_df = dimensions.upsert_customers(warehouse, updates_df)
    assert count_rows_written(before_df, after_df) == 2
    assert (
        count_rows_written(after_df, dimensions.upsert_customers(warehouse, updates_df))
        == 0
    )
    after_df = after_df.filter("customer_id = 7")
    assert collect_sorted_rows(after_df, "marital_status", "nickname") == [
        ("A", None),
        ("B", None),
        ("C", "Bo"),
    ]


@pytest.mark.parametrize("kind", ["sample", "messy"])
@pytest.mark.parametrize("table", ["customers", "transactions"])
def test_loads_handle_overlapping_and_out_of_order_batches(
    side_by_side, inputs, table, kind
):
    def check(table, kind):
        feeds = inputs[kind]
        warehouse = Warehouse.temporary(feeds.spark)
        late_filter = "year(batch_date) >= 2013 AND row_id % 2 = 0"
        for batch_filter in (
            "row_id % 5 = 0 AND year(batch_date) > 2011",
            f"NOT ({late_filter})",
            "false",
            late_filter,
        ):
            if table == "customers":
                dimensions.upsert_customers(
                    warehouse, feeds.customers.filter(batch_filter)
                )
                actual_df = dimensions.read_customer_dimension(warehouse)
            else:
                actual_df = merge_transactions(
                    warehouse, feeds.transactions.filter(batch_filter)
                )
        is_customer_table = table == "customers"
        expected_sql = (
            plain_sql.CUSTOMER_DIMENSION
            if is_customer_table
            else plain_sql.MERGED_TRANSACTIONS
        )
        assert_matches_sql(actual_df, expected_sql, feeds.folder)

    side_by_side(check)


def test_late_correction_rewrites_only_affected_transaction(spark, warehouse):
    def merge_rows(*rows):
        return merge_transactions(warehouse, feed(spark, "txn_feed", "txn_id", *rows))

    before_df = merge_rows(*[(n, f"{2010 + n % 5}-01-01", f"T{n}") for n in range(300)])
    after_df = merge_rows((300, "2014-12-01", "T0"))
    # Two rows are written: the transaction and a marker that its source row was merged.
    assert count_rows_written(before_df, after_df) == 2
    assert collect_sorted_rows(
        after_df.filter("txn_id = 'T0'"), "row_id", "deliveries"
    ) == [(300, 2)]
    assert (
        count_rows_written(
            after_df, merge_rows((300, "2014-12-01", "T0"), (1, "2011-01-01", "T1"))
        )
        == 0
    )


@pytest.mark.parametrize("through", ["feeds", "register"])
def test_incremental_extract_load_creates_one_version_per_change(
    spark, warehouse, tmp_path, through
):
    extracts_dir = tmp_path / "customer_feed.csv"
    extracts_dir.mkdir()

    def load_extracts():
        if through == "register":
            load_customer_extracts(warehouse, str(extracts_dir))
        else:
            dimensions.upsert_customers(
                warehouse, Feeds(spark, str(tmp_path)).customers
            )

    status_by_file = {
        "c_2011-01-20.csv": "Single",
        "b.csv": "Married",
        "a.csv": "Divorced",
    }
    for mtime_offset, (file_name, status) in enumerate(status_by_file.items()):
        (extracts_dir / file_name).write_text(
            f"Customer_Id,Maritial_Status\n7,{status}\n"
        )
        os.utime(extracts_dir / file_name, (0, 86_400 * 15_000 + mtime_offset))
        load_extracts()
    table_version = warehouse.folder(dimensions.CUSTOMER_TABLE).version()
    if through == "register":
        os.utime(extracts_dir / "b.csv")
    load_extracts()
    assert warehouse.folder(dimensions.CUSTOMER_TABLE).version() == table_version
    assert [(row[1].day, row[3]) for row in history(warehouse)] == [
        (20, "Single"),
        (26, "Married"),
        (26, "Divorced"),
    ]


def test_incremental_load_preserves_existing_facts_and_keys(
    spark, warehouse, messy_dir
):
    for batch_feeds in Feeds(spark, messy_dir).split_at(date(2012, 1, 1)):
        warehouse_load.load_warehouse(batch_feeds, warehouse)
    assert_matches_sql(
        warehouse_load.summarize_load(warehouse), plain_sql.LOADED_TABLES, messy_dir
    )
    addresses_df = warehouse.read(dimensions.ADDRESS_TABLE)
    assert_matches_sql(addresses_df, plain_sql.ADDRESS_DIMENSION, messy_dir)


def test_repeated_compaction_rewrites_only_partitions_with_new_rows(spark, warehouse):
    def archive_batch(label, *due_dates):
        rows = [
            (row_id, "2014-01-01", due_date)
            for row_id, due_date in enumerate(due_dates)
        ]
        archive.archive_transactions(
            warehouse, feed(spark, "txn_feed", "next_premium_dt", *rows), label
        )

    def compact_and_list_files():
        warehouse.compact(archive.ARCHIVE_TABLE)
        return set(warehouse.read(archive.ARCHIVE_TABLE).inputFiles())

    for label in ("first", "second"):
        archive_batch(label, "2012-01-31", "2012-02-01", None)
    files_before = compact_and_list_files()
    archive_batch("first", "2012-01-31")
    archive_batch("third", "2012-02-29")
    files_after = compact_and_list_files()
    assert (
        len(files_before) == len(files_after) == 3
        and compact_and_list_files() == files_after
    )
    assert ["txn_month=201202" in file for file in files_after - files_before] == [True]
    assert archive.read_month(warehouse, None).count() == 2
    assert archive.read_month(warehouse, date(2012, 2, 5)).count() == 3


def test_held_transactions_are_released_exactly_once(spark, warehouse, messy_dir):
    early_feeds, late_feeds = Feeds(spark, messy_dir).split_at(date(2011, 3, 1))
    for batch_feeds in (early_feeds, late_feeds, late_feeds):
        release_transactions(batch_feeds, warehouse)
    assert_matches_sql(
        read_held_transactions(warehouse), plain_sql.HELD_TRANSACTIONS, messy_dir
    )
    tables = (RELEASED_TABLE, WAITING_TABLE, rejects_table_name(RELEASED_TABLE))
    stored_row_ids = sorted(
        row
        for table in tables
        for row in collect_sorted_rows(warehouse.read(table), "row_id")
    )
    assert stored_row_ids == collect_sorted_rows(
        Feeds(spark, messy_dir).transactions, "row_id"
    )


def test_load_reports_failed_step_and_resumes_from_it(
    spark, warehouse, tmp_path, monkeypatch
):
    tables = {
        "customer_feed": make_feed_rows("customer_id city", (1, "2012-01-01", 7, "A")),
        "txn_feed": make_feed_rows("total_policy_amt", (1, "2012-01-01", Decimal(5))),
    }
    feeds = Feeds(spark, write_tables(tmp_path / "in", **tables))

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(dimensions, "load_regions", raise_disk_full)
        with pytest.raises(StepFailed, match="'transform' failed: disk full"):
            warehouse_load.load_warehouse(feeds, warehouse)
    assert collect_sorted_rows(warehouse_load.compute_control_totals(warehouse)) == [
        (1, 1, 0, 0, None)
    ]

    assert warehouse_load.load_warehouse(feeds, warehouse) == ["transform", "fact"]
    assert warehouse_load.load_warehouse(feeds, warehouse) == []
    forced_steps = warehouse_load.load_warehouse(
        feeds, warehouse, ["dimensions"], force=True
    )
    assert forced_steps == ["dimensions"]
    assert collect_sorted_rows(warehouse_load.compute_control_totals(warehouse)) == [
        (1, 1, 0, 1, 5)
    ]

    tables["customer_feed"] = make_feed_rows(
        "customer_id city", (2, "2012-01-02", 7, "B")
    )
    write_tables(Path(feeds.folder), **tables)
    assert warehouse_load.load_warehouse(feeds, warehouse) == list(warehouse_load.STEPS)
    assert collect_sorted_rows(warehouse_load.compute_control_totals(warehouse)) == [
        (2, 1, 0, 1, 5)
    ]


def test_empty_input_leaves_existing_tables_unchanged(spark, warehouse):
    policies_df = feed(
        spark, "policy_feed", "policy_id policy_type_id", (1, "2012-01-01", "P", 101)
    )
    transactions_df = feed(spark, "txn_feed", "policy_id", (1, "2012-01-01", "P"))
    for row_count in (1, 0):
        dimensions.load_policies(warehouse, policies_df.limit(row_count))
        dimensions.load_policy_types(warehouse, policies_df.limit(row_count))
        load_fact(warehouse, transactions_df.limit(row_count))
    dimensions.load_policy_types(warehouse, policies_df.drop("policy_type_id"))
    expected = [("dim_policy", 1), ("dim_policy_type", 1), (FACT_TABLE, 1)]
    assert collect_sorted_rows(warehouse.row_counts()) == expected


def test_fact_joins_only_missing_columns_from_dimensions(spark):
    transactions_df = spark.createDataFrame(
        [(7, "P", None), (None, None, "3/7/2012"), (8, "unknown", None)],
        "customer_id long, policy_id string, policy_start_dt string",
    )
    policies_df = spark.createDataFrame(
        [("P", "Monthly", date(2010, 1, 1)), (None, "Yearly", None)],
        "policy_id string, policy_term string, policy_start_dt date",
    )
    customers_df = spark.createDataFrame(
        [(7, "East", False), (7, "West", True)],
        ["customer_id", "region_name", "is_current"],
    )
    assert collect_sorted_rows(
        build_transaction_fact(transactions_df, policies_df, customers_df)
    ) == [
        (None, None, "Yearly", date(2012, 3, 7), None),
        (7, "P", "Monthly", None, "West"),
        (8, "unknown", None, None, None),
    ]
    assert build_transaction_fact(transactions_df).columns == transactions_df.columns
    assert build_transaction_fact(
        spark.range(1), policies_df, customers_df
    ).columns == ["id"]


def test_batches_with_schema_drift_are_unioned_by_name(spark):
    batches = [
        spark.sql("SELECT 1L AS `CUSTOMER_ID`, 'x' AS extra"),
        spark.sql("SELECT 'Rome' AS `city `, 2L AS ` customer_id`"),
    ]
    combined_df = staging.combine_customer_batches(batches)
    assert set(combined_df.columns) == {
        "customer_id",
        *staging.CUSTOMER_ATTRIBUTES,
        "extra",
    }
    assert collect_sorted_rows(combined_df, "customer_id", "city", "extra") == [
        (1, None, "x"),
        (2, "Rome", None),
    ]
    assert collect_sorted_rows(
        staging.combine_customer_batches(batches[::-1])
    ) == collect_sorted_rows(combined_df)


def test_run_sql_resolves_warehouse_tables_by_name(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    statement = (
        "WITH n AS (SELECT * FROM Numbers) SELECT sum(id) FROM n -- all of them\n;"
    )
    assert collect_sorted_rows(access.run_sql(warehouse, statement)) == [(6,)]
    assert not spark.catalog.tableExists("numbers")


def test_run_sql_preserves_existing_temp_views(spark, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    warehouse.replace("numbers", warehouse.spark.range(3))
    warehouse.spark.range(9).createTempView("numbers")
    result_df = access.run_sql(
        warehouse, "SELECT id, '{x}' FROM numbers ORDER BY id DESC"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (2, "{x}"),
        (1, "{x}"),
        (0, "{x}"),
    ]
    assert warehouse.spark.table("numbers").count() == 9


@pytest.mark.parametrize(
    "statement", [" \n", "SELECT * FROM absent", "DROP VIEW numbers", "SELEC"]
)
def test_run_sql_rejects_invalid_queries(warehouse, statement):
    with pytest.raises(access.QueryError):
        access.run_sql(warehouse, statement)


def test_preview_supports_tables_without_feed_order_columns(spark, warehouse):
    preview_df = access.preview(warehouse.replace("numbers", spark.range(100)), 3)
    assert collect_sorted_rows(preview_df, "row_no") == [(1,), (2,), (3,)]


def test_profile_counts_nulls_distinct_values_and_characters(spark):
    df = spark.createDataFrame(
        [(1, "é😀"), (1, "é😀"), (None, "")], "id int, text string"
    )
    assert collect_sorted_rows(profile_columns(df)) == [
        ("id", 3, 1, 1, None),
        ("text", 3, 0, 2, 4),
    ]
    assert collect_sorted_rows(profile_columns(df.limit(0))) == [
        ("id", 0, 0, 0, None),
        ("text", 0, 0, 0, 0),
    ]
