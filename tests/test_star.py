"""Star schema tests: incremental loads, stable surrogate keys and constraint checks."""

from datetime import date

import pytest

from coverbook.cleaning.drops import Drops
from coverbook.cleaning.master import append_to_master
from coverbook.operators.joins import MAX_PUSHDOWN_KEYS
from coverbook.plans.steps import StepFailed
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse
from coverbook.star import constraints, histories, queries, tables
from coverbook.star.calendar import build_date_dimension
from coverbook.star.fact import REJECTS_TABLE, load_transactions
from coverbook.star.from_master import get_facts_with_lineage, load_star_from_master
from coverbook.star.links import ForeignKeyResolver
from coverbook.star.load import check_star, compare_with_full_load, load_star
from coverbook.star.lookups import load_lookup
from tests.building import feed, make_drop_line, write_drop
from tests.comparing import (
    assert_policies_are_linked,
    collect_sorted_rows,
    count_rows_written,
)
from tests.messy import MessyDataGenerator, write_tables


def test_incremental_load_matches_full_load(spark, warehouse, messy_dir, tmp_path):
    def make_batch(name: str, start: float, stop: float) -> Feeds:
        batch_tables = MessyDataGenerator(1).tables()
        for table in [table for table in batch_tables if table.endswith("_feed")]:
            rows = sorted(batch_tables[table], key=lambda row: row["row_id"])
            batch_tables[table] = rows[int(start * len(rows)) : int(stop * len(rows))]
        return Feeds(spark, write_tables(tmp_path / name, **batch_tables))

    def collect_keys() -> set[tuple]:
        dimensions = (tables.ADDRESS, tables.CUSTOMER, tables.POLICY)
        stored = [
            (t, collect_sorted_rows(t.read(warehouse), t.business_key, t.primary_key))
            for t in dimensions
        ]
        return {(table.name, *row) for table, rows in stored for row in rows}

    load_star(make_batch("first", 0, 0.6), warehouse)
    initial_keys = collect_keys()
    assert collect_sorted_rows(
        load_star(make_batch("second", 0.5, 1), warehouse)
    ) == collect_sorted_rows(check_star(warehouse))
    assert initial_keys < collect_keys()
    differences = compare_with_full_load(Feeds(spark, messy_dir), warehouse)
    assert collect_sorted_rows(differences) == sorted(
        (table.name, 0, 0) for table in tables.TABLES
    )


def test_fact_load_retries_corrects_and_rekeys_only_affected_rows(
    spark, warehouse, monkeypatch
):
    def load_customers(*rows):
        batch = feed(spark, "customer_feed", "customer_id dob", *rows)
        histories.upsert_customers(warehouse, batch)

    def load_facts(*rows):
        columns = "txn_id policy_id customer_id next_premium_dt"
        fact = load_transactions(warehouse, feed(spark, "txn_feed", columns, *rows))
        return fact, collect_sorted_rows(
            fact, "txn_id", "fact_txn_sk", "customer_sk", "date_key"
        )

    policy = feed(spark, "policy_feed", "policy_id", (1, "2011-01-01", "P"))
    histories.upsert_policies(warehouse, policy)
    load_customers((10, "2011-01-01", 7, None))
    first, rows = load_facts(
        (1, "2011-05-01", "old", "P", 7, "2011-05-01"),
        (2, "2012-05-01", "early", "P", 8, "2012-05-01"),
        (3, "2013-05-01", "relinked", "P", 7, "2013-05-01"),
        (4, "2014-05-01", "corrected", "P", 7, "2014-05-01"),
    )
    assert [row[0] for row in rows] == ["corrected", "old", "relinked"]
    rejected = collect_sorted_rows(warehouse.read(REJECTS_TABLE), "txn_id", "reason")
    assert rejected == [("early", "unknown customer")]

    load_customers((11, "2013-02-01", 7, "1980-01-01"), (12, "2014-06-01", 8, None))
    second, rows = load_facts((5, "2014-06-01", "corrected", "P", 7, "2012-06-01"))
    assert rows == [
        ("corrected", 5, 10, 20120601),
        ("early", 2, 12, 20120501),
        ("old", 1, 10, 20110501),
        ("relinked", 3, 11, 20130501),
    ]
    assert warehouse.read(REJECTS_TABLE).isEmpty()
    assert count_rows_written(first, second) == 3

    monkeypatch.setattr(
        ForeignKeyResolver,
        "_overtaken",
        lambda *_: pytest.fail("No dimension has changed."),
    )
    replayed, _ = load_facts((1, "2011-05-01", "old", "P", 7, "2011-05-01"))
    assert count_rows_written(second, replayed) == 0
    corrected, rows = load_facts((6, "2014-07-01", "old", "P", 7, "2013-06-01"))
    assert ("old", 6, 11, 20130601) in rows and len(rows) == 4
    assert count_rows_written(second, corrected) == 1


def test_increment_too_large_to_broadcast_reprocesses_only_affected_rows(
    strained, tmp_path
):
    reprocessed, size = {}, MAX_PUSHDOWN_KEYS + 50

    class SpyWarehouse(Warehouse):
        def update(self, table, before, *args):
            reprocessed[table] = collect_sorted_rows(before, "row_id")
            return super().update(table, before, *args)

    def load_batch(day: str, first_row_id: int, first_key: int):
        policy_rows = [(first_row_id + n, day, str(first_key + n)) for n in range(size)]
        policies = feed(strained, "policy_feed", "policy_id", *policy_rows)
        histories.upsert_policies(warehouse, policies)
        payments = [(*row, row[-1], 7, day) for row in policy_rows]
        columns = "txn_id policy_id customer_id next_premium_dt"
        return load_transactions(
            warehouse, feed(strained, "txn_feed", columns, *payments)
        )

    warehouse = SpyWarehouse(strained, str(tmp_path))
    customer = feed(strained, "customer_feed", "customer_id", (1, "2011-01-01", 7))
    histories.upsert_customers(warehouse, customer)
    load_batch("2012-01-01", 1, 1)
    fact = load_batch("2012-02-01", size + 1, size)
    assert reprocessed == {tables.POLICY.name: [(size,)], tables.FACT.name: [(size,)]}
    assert collect_sorted_rows(fact, "row_id") == [
        (n,) for n in range(1, 2 * size + 1) if n != size
    ]


def test_surrogate_key_is_stable_when_late_arriving_duplicate_backdates_version(
    spark, warehouse
):
    def upsert(*rows):
        stored = histories.upsert_addresses(
            warehouse, feed(spark, "address_feed", "address_id city", *rows)
        )
        return collect_sorted_rows(stored, "batch_date", "city", "row_id", "address_sk")

    upsert((1, "2012-06-01", "A1", "Rome"), (2, "2014-06-01", "A1", "Oslo"))
    backdated = upsert((3, "2011-01-01", "A1", "Rome"), (4, "2013-01-01", "A1", "Oslo"))
    assert [row[1:] for row in backdated] == [("Rome", 3, 1), ("Oslo", 4, 2)]
    split = upsert((5, "2013-06-01", "A1", "Bern"))
    assert split[:2] == backdated
    assert [row[1:] for row in split[2:]] == [("Bern", 5, 5), ("Oslo", 2, 4)]


def test_fact_load_resolves_policy_history_foreign_keys_first(inputs, warehouse):
    feeds = inputs["sample"]
    queries.star_fact_load(feeds.spark, feeds.folder, warehouse.location)
    assert_policies_are_linked(warehouse, feeds.folder)


def test_star_loads_incrementally_from_master(inputs, spark, warehouse, tmp_path):
    master_warehouse = Warehouse.temporary(spark)
    feeds = inputs["sample"]

    def load_file(day: int, start_date: str, city: str):
        fields = {
            "customer_id": 1,
            "policy_id": "P",
            "effective_start_dt": start_date,
            "city": city,
        }
        lines = make_drop_line(**fields, next_premium_dt="2013-05-01"), make_drop_line(
            **fields
        )
        write_drop(tmp_path / "in" / f"a_US_East_day{day}.csv", *lines)
        master = append_to_master(
            Drops.from_folder(spark, str(tmp_path / "in")), master_warehouse
        )
        load_star_from_master(master, feeds.regions, feeds.policy_types, warehouse)
        return collect_sorted_rows(
            get_facts_with_lineage(warehouse), "line_no", "customer_from", "city"
        )

    assert load_file(0, "2012-01-01", "Rome") == [(2, date(1900, 1, 1), "Rome")]
    assert load_file(1, "2013-01-01", "Oslo") == [(2, date(2013, 1, 1), "Oslo")] * 2
    rejected = warehouse.read("stg_master_rejects")
    assert collect_sorted_rows(rejected, "line_no", "reason") == [(3, "no date")] * 2


def test_foreign_key_is_resolved_for_late_arriving_parent(spark, warehouse):
    customer_rows = [(1, "2010-01-01", 7, "never sent"), (2, "2011-01-01", 7, "late")]
    customers = feed(spark, "customer_feed", "customer_id address_id", *customer_rows)
    histories.upsert_customers(warehouse, customers)
    address = feed(spark, "address_feed", "address_id", (9, "2014-01-01", "late"))
    histories.upsert_addresses(warehouse, address)
    stored = histories.upsert_customers(warehouse, customers.limit(0))
    assert collect_sorted_rows(
        stored, "customer_sk", "effective_from", "address_sk"
    ) == [
        (1, date(1900, 1, 1), None),
        (2, date(2011, 1, 1), 9),
    ]


def test_upsert_is_idempotent_including_load_time(spark, warehouse):
    cities = [(row_id, "2012-01-01", "A1", city) for row_id, city in enumerate("ABA")]
    batch = feed(
        spark, "address_feed", "address_id city", *cities, (3, "2012-01-01", None, "C")
    )
    first = collect_sorted_rows(histories.upsert_addresses(warehouse, batch))
    assert len(first) == 3
    assert collect_sorted_rows(histories.upsert_addresses(warehouse, batch)) == first
    assert collect_sorted_rows(warehouse.read("dim_address_scd_rejects"), "reason") == [
        ("no address_id",)
    ]


def test_lookup_keys_are_stable_when_reference_data_changes(spark, warehouse):
    def load_regions(*rows):
        regions = spark.createDataFrame(rows, "region_code string, country string")
        stored = load_lookup(warehouse, tables.REGION, regions)
        return collect_sorted_rows(stored, "region_sk", "region_code", "country")

    assert load_regions(("WEST", None), ("EAST", "X")) == [
        (1, "EAST", "X"),
        (2, "WEST", "United States"),
    ]
    assert load_regions(("CAPE", "Z"), ("WEST", "Y")) == [
        (1, "EAST", "X"),
        (2, "WEST", "Y"),
        (3, "CAPE", "Z"),
    ]


def test_all_constraint_violation_types_are_detected(spark, warehouse):
    day = date(1900, 1, 1)
    df = spark.createDataFrame(
        [
            (1, "sound", None, day),
            (2, "twin", None, day),
            (2, "other twin", None, day),
            (None, "keyless", None, day),
            (3, "dangling and undated", 99, None),
            (4, "sound", None, day),
        ],
        "address_sk long, address_id string, region_sk long, effective_from date",
    )
    tables.ADDRESS.replace(warehouse, df)
    assert collect_sorted_rows(constraints.violations(warehouse, tables.ADDRESS)) == [
        (None, ["address_sk is null"]),
        (2, ["address_sk is repeated"]),
        (2, ["address_sk is repeated"]),
        (3, ["effective_from is null", "region_sk is not in dim_region"]),
        (4, ["second current version"]),
    ]
    assert constraints.table_report(warehouse, tables.ADDRESS).violations == 5


def test_new_rows_are_verified_against_existing_rows(spark, warehouse):
    df = spark.sql(
        "SELECT 1 AS address_sk, 'A1' AS address_id, DATE '1900-01-01' AS effective_from"
    )
    tables.ADDRESS.replace(warehouse, df)
    constraints.verify_constraints(warehouse, tables.ADDRESS)
    warehouse.append(tables.ADDRESS.name, tables.ADDRESS.conform(df))
    with pytest.raises(
        constraints.ConstraintError, match=r"address_sk is repeated \(2 rows\)"
    ):
        constraints.verify_constraints(warehouse, tables.ADDRESS)


def test_constraint_violation_aborts_load(spark, warehouse, tmp_path):
    feeds = Feeds(
        spark, write_tables(tmp_path / "in", region_list=[{"region_code": "EAST"}] * 2)
    )
    with pytest.raises(
        StepFailed, match=r"check dim_region.*region_code is repeated \(2 rows\)"
    ):
        load_star(feeds, warehouse)
    assert warehouse.find(tables.ADDRESS.name) is None


def test_fiscal_year_is_named_after_its_end_year(spark):
    days = spark.sql(
        "VALUES DATE '2012-03-31', DATE '2012-04-01' AS days(calendar_date)"
    )
    calendar = build_date_dimension(days, fiscal_first_month=4)
    assert collect_sorted_rows(calendar, "date_key", "fiscal_year") == [
        (20120331, 2012),
        (20120401, 2013),
    ]
