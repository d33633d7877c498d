"""Test cleaning daily file drops and loading them into the master and warehouse tables."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from coverbook.cleaning import master, plain_sql, splitting, tidying
from coverbook.cleaning.drops import Drops
from coverbook.cleaning.layout import MASTER_COLUMNS
from coverbook.plans.history_load import Scd2Table
from coverbook.reports.questions import answer_question
from tests.building import make_drop_line, write_drop
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.messy import HEADER


@pytest.mark.parametrize("kind", ["sample", "messy"])
def test_cleaned_records_match_reference_sql(inputs, kind):
    cleaned_df = Drops.from_lines(inputs[kind].drop_lines).cleaned
    assert_matches_sql(cleaned_df, plain_sql.CLEANED_RECORDS, inputs[kind].folder)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [make_drop_line(customer_id=line_no) for line_no in range(2, 400)]
    write_drop(tmp_path / "50% a+b.csv", *lines)
    write_drop(tmp_path / "2014" / "windows.csv", *lines, line_end="\r\n")
    write_drop(tmp_path / "file_name=big.csv" / "first_line=1" / "a", *lines[:98])
    write_drop(
        tmp_path / "file_name=big.csv" / "first_line=100" / "a",
        *lines[98:],
        header=None,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    records_df = Drops.from_folder(session, str(tmp_path)).records
    assert collect_sorted_rows(records_df, "file_name", "line_no", "customer_id") == [
        (name, line_no, line_no)
        for name in ("2014/windows.csv", "50% a+b.csv", "big.csv")
        for line_no in range(2, 400)
    ]


def test_drops_are_exported_quarantined_and_loaded_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    export_dir = str(tmp_path / "export")
    valid_line = make_drop_line(
        customer_id="1024.0",
        title="Ms.",
        first_name="Ada",
        middle_name=" N/A",
        last_name='"Vex, ""Jr"""',
        dob="3/7/1980",
        premium_amt="10.5",
        postal_code="00123",
    )
    # The truncated line and invalid headers are synthetic test data.
    write_drop(
        landing_dir / "day0.csv",
        valid_line,
        "",
        '7,"cut',
        make_drop_line(premium_amt="tbd"),
    )
    write_drop(landing_dir / "bare.csv")
    write_drop(landing_dir / "wide.csv", header=f"{HEADER},extra")
    write_drop(
        landing_dir / "names.csv", valid_line, header=HEADER.replace("Title", "Rank")
    )

    def clean_and_load():
        master.clean_drops(
            Drops.from_folder(spark, str(landing_dir)), warehouse, export_dir
        )
        master_df = master.load_master(warehouse, export_dir)
        return collect_sorted_rows(
            master_df,
            "customer_id",
            "customer_name",
            "dob",
            "premium_amt",
            "postal_code",
        )

    default_row = (0, "", date(1900, 1, 1), 0, "N/A")
    customer_row = (
        1024,
        'Ms. Ada Vex, "Jr"',
        date(1980, 3, 7),
        Decimal("10.50"),
        "00123",
    )
    assert clean_and_load() == [default_row, customer_row]
    (exported_file,) = Path(export_dir).glob("file_name=day0.csv/*.csv")
    header, first_row, _ = csv.reader(exported_file.read_text().splitlines())
    assert header == list(MASTER_COLUMNS)
    (header_only_file,) = Path(export_dir).glob("file_name=bare.csv/*.csv")
    assert header_only_file.read_text() == ",".join(MASTER_COLUMNS) + "\n"
    assert first_row[:6] == [
        "1024",
        'Ms. Ada Vex, "Jr"',
        "N/A",
        "N/A",
        "N/A",
        "1980-03-07",
    ]

    write_drop(landing_dir / "day1.csv", valid_line, valid_line)
    assert clean_and_load() == [default_row, customer_row, customer_row, customer_row]
    assert collect_sorted_rows(warehouse.read(master.MALFORMED_LINES_TABLE)) == [
        ("day0.csv", 4, '7,"cut')
    ]
    assert collect_sorted_rows(
        warehouse.read(master.BAD_FILES_TABLE), "file_name", "verdict"
    ) == [
        ("names.csv", "name_columns"),
        ("wide.csv", "column_count"),
    ]


def test_late_arriving_drop_is_backfilled_into_history(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"

    def write_daily_drop(day: int, status: str) -> None:
        valid_line = make_drop_line(
            customer_id=1, marital_status=status, policy_id="P", total_policy_amt=5
        )
        write_drop(
            landing_dir / f"a_US_East_day{day}.csv",
            valid_line,
            make_drop_line(customer_id="tbd"),
        )

    write_daily_drop(2, "Single")
    write_daily_drop(10, "Single")
    write_daily_drop(999_999_999, "Widowed")
    splitting.load_drops(Drops.from_folder(spark, str(landing_dir)), warehouse)
    assert collect_sorted_rows(splitting.summarize_customers(warehouse)) == [
        (1, 2, "", "Widowed", 1, 3, 15)
    ]

    write_daily_drop(3, "Married")
    splitting.load_drops(Drops.from_folder(spark, str(landing_dir)), warehouse)
    assert collect_sorted_rows(splitting.summarize_customers(warehouse)) == [
        (1, 4, "", "Widowed", 1, 4, 20)
    ]
    assert warehouse.read("dim_customer_rejects").count() == 4
    assert collect_sorted_rows(
        answer_question(warehouse, "marital-status-changes")
    ) == [(1,)]


def test_load_drops_runs_one_upsert_per_day(spark, warehouse, tmp_path, monkeypatch):
    upserts = []
    for day in range(10):
        write_drop(
            tmp_path / "in" / f"a_US_East_day{day}.csv", make_drop_line(customer_id=1)
        )
    monkeypatch.setattr(
        Scd2Table,
        "upsert",
        lambda _, df: upserts.append(collect_sorted_rows(df, "day_number")),
    )
    splitting.load_drops(Drops.from_folder(spark, str(tmp_path / "in")), warehouse)
    assert upserts == [[(day,)] for day in range(10)]


def test_26_column_csv_files_load_idempotently_by_position(spark, warehouse, tmp_path):
    # The person, headers and truncated line are synthetic test data.
    line = '7.0,"Vex, Ada",,Single,F,3/7/1980' + "," * 20
    write_drop(tmp_path / "in" / "good.csv", line, "8,cut", header=",".join("x" * 26))
    write_drop(tmp_path / "in" / "narrow.csv", line, header=",".join("x" * 25))
    for _ in range(2):
        master_df = master.load_master(
            warehouse, str(tmp_path / "in"), tidying.FillValues("?", -1)
        )
    columns = (
        "file_name",
        "customer_id",
        "customer_name",
        "customer_segment",
        "dob",
        "premium_amt",
    )
    assert collect_sorted_rows(master_df, *columns) == [
        ("good.csv", 7, "Vex, Ada", "?", date(1980, 3, 7), -1)
    ]
    rejected_files = collect_sorted_rows(
        warehouse.read(master.BAD_FILES_TABLE), "file_name", "header_fields", "verdict"
    )
    assert rejected_files == [("narrow.csv", 25, "column_count")]
    assert collect_sorted_rows(warehouse.read(master.MALFORMED_LINES_TABLE)) == [
        ("good.csv", 3, "8,cut")
    ]


def test_rename_by_position_requires_matching_column_count(spark):
    df = spark.sql("SELECT 1 AS `Customer ID`, 2 AS whatever")
    assert tidying.rename_by_position(df, ["a", "b"]).columns == ["a", "b"]
    with pytest.raises(ValueError, match="Expected 3 columns, found 2"):
        tidying.rename_by_position(df, ["a", "b", "c"])


def test_concatenated_column_keeps_position_of_first_source_column(spark):
    df = spark.sql(
        "VALUES (1, 'Dr.', NULL, 'Vex', 2), (3, NULL, string(NULL), NULL, 4)"
    )
    concatenated_df = tidying.concat_text_columns(df, ["col2", "col3", "col4"], "name")
    assert concatenated_df.columns == ["col1", "name", "col5"]
    assert collect_sorted_rows(concatenated_df) == [(1, "Dr. Vex", 2), (3, "", 4)]


def test_nulls_are_filled_by_column_type(spark):
    df = spark.createDataFrame(
        [(None,) * 4], "a string, b decimal(5,2), c date, d boolean"
    )
    assert collect_sorted_rows(tidying.fill_missing(df)) == [
        ("N/A", 0, date(1900, 1, 1), None)
    ]
    filled_df = tidying.fill_missing(
        df, tidying.FillValues("Unknown", -1, date(2000, 1, 1))
    )
    assert collect_sorted_rows(filled_df) == [("Unknown", -1, date(2000, 1, 1), None)]
    assert filled_df.dtypes == df.dtypes


def test_only_whole_number_columns_are_downcast_to_integers(spark):
    df = spark.createDataFrame(
        [(1024.0, 10.5, 1e30), (None, 2.0, 1.0)], ["id", "cents", "huge"]
    )
    downcast_df = tidying.downcast_whole_numbers(df)
    assert [dtype for _, dtype in downcast_df.dtypes] == ["bigint", "double", "double"]
    assert collect_sorted_rows(downcast_df) == collect_sorted_rows(df)
