"""Tests for the streaming jobs. Each input batch is followed by a simulated crash and replay."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coverbook.cleaning.drops import Drops
from coverbook.cleaning.master import MASTER_TABLE, append_to_master
from coverbook.operators.joins import build_key_range_filter
from coverbook.plans.dimensions import read_customer_dimension
from coverbook.runtime import scratch_folder
from coverbook.sources.warehouse import Warehouse
from coverbook.star import histories
from coverbook.streaming import (
    collections,
    customers,
    drops,
    enrichment,
    reversals,
    statuses,
)
from coverbook.streaming.batches import MicroBatch
from tests.building import feed, make_feed_rows, make_drop_line, write_drop
from tests.comparing import collect_sorted_rows, count_rows_scanned, count_rows_written
from tests.messy import make_arrow_table


def run_and_replay_last_batch(
    warehouse: Warehouse, start_query, input_dir: Path
) -> None:
    """Run the job, delete its last checkpoint commit, and restart it to replay that batch."""
    query = start_query(warehouse, str(input_dir))
    query.awaitTermination()
    (commits_dir,) = Path(warehouse.location).glob("_checkpoints/*/commits")
    last_batch_id = query.lastProgress["batchId"]
    for file in commits_dir.iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()
    replay_query = start_query(warehouse, str(input_dir))
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0]["batchId"] == last_batch_id


def ingest_batches(
    warehouse: Warehouse,
    start_query,
    feed_name: str,
    columns: str,
    *batches: list[tuple],
) -> None:
    input_dir = Path(scratch_folder(warehouse.spark))
    for index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(feed_name, make_feed_rows(columns, *rows)),
            input_dir / f"{index}.parquet",
        )
        run_and_replay_last_batch(warehouse, start_query, input_dir)


def files_reach_master_once(warehouse):
    input_dir = Path(scratch_folder(warehouse.spark))
    # The malformed line and the invalid header are synthetic test data.
    write_drop(
        input_dir / "a.csv",
        make_drop_line(premium_amt=2),
        make_drop_line(premium_amt=2),
        "broken",
    )
    write_drop(input_dir / "bad.csv", make_drop_line(premium_amt=9), header="id,name")
    run_and_replay_last_batch(warehouse, drops.watch_drops, input_dir)
    write_drop(input_dir / "bare.csv")
    os.utime(input_dir / "bare.csv", (0, 1_000_000))
    run_and_replay_last_batch(warehouse, drops.watch_drops, input_dir)
    assert collect_sorted_rows(drops.summarize_loaded_files(warehouse)) == [
        ("a.csv", True, 2, 4, 0),
        ("bad.csv", False, 0, 0, 0),
        ("bare.csv", True, 0, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read("broken_drop_lines")) == [
        ("a.csv", 4, "broken")
    ]


def late_customers_find_their_place(warehouse):
    ingest_batches(
        warehouse,
        customers.watch_customers,
        "customer_feed",
        "customer_id city",
        [
            (1, "2013-01-01", 7, "A"),
            (2, "2013-01-01", 7, "B"),
            (3, "2013-01-01", None, "C"),
        ],
        [(4, "2013-01-01", 7, "A"), (5, "2012-01-01", 7, "A")],
    )
    assert collect_sorted_rows(
        read_customer_dimension(warehouse), "city", "row_id", "valid_to"
    ) == [
        ("A", 5, date(2013, 1, 1)),
        ("B", 2, None),
    ]
    assert collect_sorted_rows(warehouse.read("dim_customer_rejects"), "row_id") == [
        (3,)
    ]


def transactions_get_the_details_of_their_day(warehouse):
    policy_rows = [(1, "2012-01-01", "P", "Active"), (2, "2013-01-01", "P", "Lapsed")]
    policies_df = feed(
        warehouse.spark, "policy_feed", "policy_id policy_status", *policy_rows
    )
    histories.upsert_policies(warehouse, policies_df)
    ingest_batches(
        warehouse,
        enrichment.watch_transactions,
        "txn_feed",
        "policy_id next_premium_dt actual_premium_paid_dt",
        [
            (1, "2014-01-01", "P", "2012-12-31", "2013-01-01"),
            (2, "2014-01-01", "P", None, "soon"),
        ],
        [(3, "2014-01-01", "P", "2001-01-01", None)],
    )
    enriched_df = warehouse.read(enrichment.ENRICHED_TABLE)
    assert collect_sorted_rows(enriched_df, "row_id", "policy_status") == [
        (1, "Lapsed"),
        (2, None),
        (3, "Active"),
    ]


def corrections_take_back_what_was_collected(warehouse):
    ingest_batches(
        warehouse,
        collections.watch_collections,
        "txn_feed",
        "txn_id actual_premium_paid_dt region_name transaction_amt",
        [
            (1, "2012-02-01", "moved", "2012-01-01", "East", Decimal(1)),
            (2, "2012-02-01", "kept", "2012-01-02", "West", Decimal(10)),
            (3, "2012-02-01", "unpaid", "2012-01-02", "West", Decimal(100)),
            (4, "2012-02-01", None, "2012-01-03", None, None),
        ],
        [
            (5, "2012-02-02", "moved", "2012-01-02", " west", Decimal(2)),
            (6, "2012-01-15", "kept", "2012-01-01", "East", Decimal(20)),
            (7, "2012-02-02", "unpaid", None, "West", Decimal(100)),
            (8, "2012-02-02", None, "2012-01-03", None, None),
        ],
    )
    assert collect_sorted_rows(warehouse.read(collections.TOTALS_TABLE)) == [
        (date(2012, 1, 2), "WEST", 2, 12, 0),
        (date(2012, 1, 3), None, 2, 0, 0),
    ]


def a_status_is_remembered_from_the_start_of_its_run(warehouse):
    ingest_batches(
        warehouse,
        statuses.watch_statuses,
        "policy_feed",
        "policy_id policy_status",
        [(1, "2010-01-01", "P", "Active"), (2, "2010-06-01", "P", " active")],
        [
            (3, "2011-01-01", "P", None),
            (4, "2011-01-01", "P", "Lapsed"),
            (5, "2011-01-01", "P", ""),
        ],
    )
    assert collect_sorted_rows(warehouse.read(statuses.EVENTS_TABLE)) == [
        (4, "P", date(2011, 1, 1), "ACTIVE", "LAPSED", 365),
        (5, "P", date(2011, 1, 1), "LAPSED", "", 0),
    ]


def reversals_pair_whichever_side_comes_first(warehouse):
    def make_txn_row(row_id, txn_id, paid_date, amount):
        return (
            row_id,
            "2012-06-01",
            txn_id,
            "P",
            1,
            paid_date,
            Decimal(amount),
            amount < 0 or None,
        )

    ingest_batches(
        warehouse,
        reversals.watch_reversals,
        "txn_feed",
        "txn_id policy_id installment_number actual_premium_paid_dt transaction_amt is_reversal",
        [
            make_txn_row(1, "undo", "2012-03-01", -5),
            make_txn_row(2, "same day", "2012-03-01", 5),
        ],
        [
            make_txn_row(3, "same day", "2012-03-01", 5),
            make_txn_row(4, "60 days before", "2012-01-01", 5),
            make_txn_row(5, "61 days before", "2011-12-31", 5),
            make_txn_row(6, "day after", "2012-03-02", 5),
            make_txn_row(7, "other amount", "2012-03-01", 6),
        ],
    )
    pairs = collect_sorted_rows(
        warehouse.read(reversals.PAIRS_TABLE), "reversal_txn_id", "payment_txn_id"
    )
    assert pairs == [("undo", "60 days before"), ("undo", "same day")]


def simulate_checkpoint_loss(warehouse: Warehouse) -> None:
    Path(warehouse.location, "_checkpoints").rename(Path(warehouse.location, "_lost"))


def no_way_into_master_adds_a_file_twice(warehouse):
    input_dir = Path(scratch_folder(warehouse.spark))
    write_drop(input_dir / "a.csv", make_drop_line(customer_id=1))
    append_to_master(Drops.from_folder(warehouse.spark, str(input_dir)), warehouse)
    drops.watch_drops(warehouse, str(input_dir)).awaitTermination()
    simulate_checkpoint_loss(warehouse)
    write_drop(input_dir / "b.csv", make_drop_line(customer_id=2))
    drops.watch_drops(warehouse, str(input_dir)).awaitTermination()
    assert collect_sorted_rows(warehouse.read(MASTER_TABLE), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]


def totals_refuse_a_fresh_checkpoint(warehouse):
    ingest_args = (warehouse, collections.watch_collections, "txn_feed", "txn_id")
    ingest_batches(*ingest_args, [(1, "2012-01-01", "T")])
    simulate_checkpoint_loss(warehouse)
    with pytest.raises(Exception, match="loaded under another checkpoint"):
        ingest_batches(*ingest_args, [(2, "2012-01-01", "U")])


@pytest.mark.parametrize(
    "scenario",
    [
        files_reach_master_once,
        late_customers_find_their_place,
        transactions_get_the_details_of_their_day,
        corrections_take_back_what_was_collected,
        a_status_is_remembered_from_the_start_of_its_run,
        reversals_pair_whichever_side_comes_first,
        no_way_into_master_adds_a_file_twice,
        totals_refuse_a_fresh_checkpoint,
    ],
)
def test_crash_recovery(side_by_side, spark, scenario):
    side_by_side(lambda scenario: scenario(Warehouse.temporary(spark)))


def test_status_change_writes_state_only_for_affected_policy(spark, warehouse):
    def process_batch(batch_id, *rows):
        policies_df = feed(spark, "policy_feed", "policy_id policy_status", *rows)
        statuses.emit_changes(
            warehouse, MicroBatch(statuses.statuses(policies_df), batch_id, "test")
        )
        return warehouse.read(statuses.STATE_TABLE)

    before_df = process_batch(
        0, *[(n, "2012-01-01", f"P{n % 500}", f"S{n}") for n in range(1500)]
    )
    after_df = process_batch(1, (2000, "2013-01-01", "P7", "Lapsed"))
    assert (count_rows_written(before_df, after_df), after_df.count()) == (1, 500)


def test_log_scan_is_pruned_when_batch_mixes_late_correction_with_new_rows(
    spark, warehouse
):
    def make_entries(*row_ids):
        rows = [(row_id, "2012-01-01", f"T{row_id:06d}") for row_id in row_ids]
        return collections.build_collection_entries(
            feed(spark, "txn_feed", "txn_id", *rows)
        )

    for batch_id in range(4):
        batch = MicroBatch(
            make_entries(*range(1000 * batch_id, 1000 * batch_id + 1000)),
            batch_id,
            "test",
        )
        batch.log(warehouse, collections.LOG_TABLE, batch.rows)
    log_df = warehouse.read(collections.LOG_TABLE)
    incoming_df = make_entries(5, *range(4000, 5000))
    assert collect_sorted_rows(
        collections.find_matching_log_entries(log_df, incoming_df), "txn_id"
    ) == [("T000005",)]
    assert (
        count_rows_scanned(log_df.filter(build_key_range_filter(incoming_df, "txn_id")))
        == 1000
    )


def test_reversal_matching_reads_only_adjacent_periods(spark, warehouse):
    def make_payments(*months):
        columns = (
            "txn_id policy_id installment_number actual_premium_paid_dt transaction_amt"
        )
        rows = [
            (n, "2013-01-01", f"T{n}", "P", n, f"2012-{n:02d}-15", Decimal(5))
            for n in months
        ]
        return reversals.extract_payments_and_reversals(
            feed(spark, "txn_feed", columns, *rows)
        )

    reversals.emit_pairs(warehouse, MicroBatch(make_payments(*range(1, 13)), 0, "test"))
    candidates_df = reversals.find_match_candidates(
        warehouse.read(reversals.LOG_TABLE), make_payments(6)
    )
    candidate_months = {row.installment_number for row in candidates_df.collect()}
    assert {5, 6, 7} <= candidate_months < set(range(2, 11))
