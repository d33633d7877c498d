"""Tests for warehouse tables, CSV files and scratch space."""

import csv
import os
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count_distinct, expr, spark_partition_id
from pyspark.sql.types import StructType

from coverbook import runtime
from coverbook.sources import warehouse as storage
from coverbook.sources.csv_files import export_csv, read_csv, read_export
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import (
    SET_ASIDE_COLUMN,
    Bookmark,
    MissingTable,
    Warehouse,
)
from tests.comparing import collect_sorted_rows, count_rows_written

EDGE_CASE_STRINGS = [
    " a ",
    "N/A",
    'say "hi"',
    '"',
    "a,b",
    "c\\",
    "#d",
    "é😀",
    "x\ny",
    "x\r\ny",
    "x\r",
]


def make_years_df(spark, marker: str, *years: int):
    return spark.createDataFrame(
        [(marker, year) for year in years], "mark string, year int"
    )


def test_table_can_be_replaced_by_rows_derived_from_it(spark, warehouse):
    before = warehouse.replace("numbers", spark.range(3))
    after = warehouse.replace("numbers", before.selectExpr("id * 2 AS doubled"))
    assert collect_sorted_rows(before) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(after, "doubled") == [(0,), (2,), (4,)]


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        write(warehouse, "numbers", failing_df, label="second")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]
    warehouse.append("numbers", spark.range(5, 6), label="second")
    warehouse.append("numbers", spark.range(5, 6), label="second")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (5,)]


def test_replace_overwrites_selected_partitions_and_appends_to_others(spark, warehouse):
    warehouse.replace(
        "facts", make_years_df(spark, "a", 2011, 2012, 2013, 2014), partition_by="year"
    )
    warehouse.replace("facts", make_years_df(spark, "b", 2011, 2012), only=[2012, 2014])
    expected = [("a", 2011), ("a", 2013), ("b", 2011), ("b", 2012)]
    assert collect_sorted_rows(warehouse.read("facts")) == expected

    warehouse.compact("facts")
    assert len(warehouse.folder("facts").snapshot().parts) == 1
    assert collect_sorted_rows(warehouse.read("facts")) == expected

    empty_df = make_years_df(spark, "c")
    remaining = warehouse.replace("facts", empty_df, only=[2012, 2013])
    assert collect_sorted_rows(remaining) == [("a", 2011), ("b", 2011)]
    assert collect_sorted_rows(warehouse.replace("facts", empty_df, only=[2011])) == []


def test_update_writes_only_changed_rows(spark, warehouse):
    df = spark.range(6).selectExpr("id", "'old' AS mark", "int(id % 2) AS half")
    first = warehouse.replace("facts", df, partition_by="half")
    bookmark = Bookmark(warehouse, "facts", "reader")
    bookmark.advance()
    warehouse.update("facts", first, first, ["id"])
    assert Bookmark(warehouse, "facts", "reader").is_current

    changed = first.filter("id < 2").withColumn("mark", expr("if(id = 0, 'new', mark)"))
    second = warehouse.update("facts", first.filter("id < 3"), changed, ["id"])
    assert collect_sorted_rows(second, "id", "mark") == [
        (0, "new"),
        *[(n, "old") for n in (1, 3, 4, 5)],
    ]
    assert count_rows_written(first, second) == 1
    bookmark = Bookmark(warehouse, "facts", "reader")
    assert collect_sorted_rows(bookmark.added()) == [(0, "new", 0)]
    assert collect_sorted_rows(bookmark.table_then()) == collect_sorted_rows(df)


@pytest.mark.parametrize("partition_by", ["half", None])
def test_retractions_are_compacted_into_affected_partitions_after_max_patches(
    spark, warehouse, monkeypatch, partition_by
):
    monkeypatch.setattr(storage, "MAX_PATCHES", 2)
    df = spark.range(4).selectExpr("id", "0 AS changes", "int(id % 2) AS half")
    initial = current = warehouse.replace("facts", df, partition_by=partition_by)
    for target_id in (0, 0, 2):
        before = current.filter(col("id") == target_id)
        after = before.withColumn("changes", col("changes") + 1)
        current = warehouse.update("facts", before, after, ["id"])
    assert collect_sorted_rows(current, "id", "changes") == [
        (0, 2),
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert not warehouse.folder("facts").snapshot().retractions
    untouched_files = {file for file in initial.inputFiles() if "half=1" in file}
    assert set(initial.inputFiles()) & set(current.inputFiles()) == untouched_files


def test_quarantined_rows_are_retained_but_not_read_by_default(spark, warehouse):
    warehouse.replace(
        "numbers", spark.range(3).selectExpr("id", f"id = 1 AS {SET_ASIDE_COLUMN}")
    )
    warehouse.compact("numbers")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (2,)]
    assert warehouse.read("numbers", with_aside=True).count() == 3
    assert collect_sorted_rows(warehouse.row_counts()) == [("numbers", 2)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.append("people", spark.sql("SELECT 1 AS id"))
    warehouse.append("people", spark.sql("SELECT 'Ada' AS name, 2 AS id"))
    assert collect_sorted_rows(warehouse.read("people")) == [(1, None), (2, "Ada")]
    with pytest.raises(ValueError, match="id:string"):
        warehouse.append("people", spark.sql("SELECT 'three' AS id"))


def test_only_missing_table_is_treated_as_empty(spark, warehouse):
    assert warehouse.find("numbers") is None
    with pytest.raises(MissingTable):
        warehouse.read("numbers")
    with pytest.raises(ValueError, match="Not a table name"):
        warehouse.find("../numbers")

    warehouse.replace("numbers", spark.range(3))
    for file in Path(warehouse.location).rglob("*.parquet"):
        file.write_text("made-up damage for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read_or_empty("numbers", "id bigint").collect()


def test_export_round_trips_through_spark_and_standard_csv_reader(spark, tmp_path):
    rows = [(text, date(1900, 1, 1), Decimal("-0.50")) for text in EDGE_CASE_STRINGS]
    rows += [(None, None, None)]
    df = spark.createDataFrame(rows, "text string, day date, amount decimal(18,2)")
    export_csv(df.limit(2), str(tmp_path))
    export_csv(df.coalesce(1), str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path))
    ) == collect_sorted_rows(df)

    (file,) = tmp_path.glob("*.csv")
    with file.open(newline="", encoding="utf-8") as stream:
        header, *records = csv.reader(stream)
    assert header == df.columns
    assert records == [[text, "1900-01-01", "-0.50"] for text in EDGE_CASE_STRINGS] + [
        ["", "", ""]
    ]


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("the owner's own file")
    export_csv(spark.range(7), str(tmp_path))
    export_csv(spark.range(10, 12), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        export_csv(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id)"),
            str(tmp_path),
        )
    assert collect_sorted_rows(spark.read.csv(str(tmp_path), header=True)) == [
        ("10",),
        ("11",),
    ]
    assert (tmp_path / "_notes.txt").exists()


def test_single_column_export_preserves_null_rows(spark, tmp_path):
    export_csv(spark.createDataFrame([(1,), (None,)], "id int"), str(tmp_path))
    assert collect_sorted_rows(read_export(spark, str(tmp_path))) == [(None,), (1,)]


def test_csv_columns_are_cast_by_name_and_otherwise_unchanged(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        ' Note , ID \n N/A,7.0\n"two\nlines",NULL\nNaN,3\n'
    )
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("id bigint, absent date"))
    assert df.dtypes == [("note", "string"), ("id", "bigint")]
    assert collect_sorted_rows(df) == [(None, 3), (" N/A", 7), ("two\nlines", None)]


@pytest.mark.parametrize("line", ["1,2,3", "one,2"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, line):
    (tmp_path / "in.csv").write_text(f"id,note\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|CAST_INVALID_INPUT"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id bigint")).collect()


def test_raw_extract_is_ingested_as_one_batch_in_file_order(spark, tmp_path):
    file = tmp_path / "customer_feed.csv"
    file.write_text(
        "Customer_Id, Maritial_Status,State\n9,Single,A\n3,Married,B\n9,Married,C\n"
    )
    os.utime(file, (0, 86_400 * 15_000 + 5))
    df = Feeds(spark, str(tmp_path)).customers
    columns = (
        "row_id",
        "batch_date",
        "source_file",
        "marital_status",
        "state_province",
    )
    assert [row[1:] for row in collect_sorted_rows(df, *columns)] == [
        (date(2011, 1, 26), "customer_feed.csv", status, state)
        for status, state in (("Single", "A"), ("Married", "B"), ("Married", "C"))
    ]
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "12")
    assert collect_sorted_rows(
        Feeds(split_session, str(tmp_path)).customers
    ) == collect_sorted_rows(df)


def test_large_csv_files_are_split_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    schema = StructType.fromDDL("id bigint")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    for name, note in (("plain.csv", '"a, ""b"""'), ("spanning.csv", '"a\nb"')):
        (tmp_path / name).write_text(
            "id,note\n" + "".join(f"{n},{note}\n" for n in range(1000))
        )
    df = read_csv(session, str(tmp_path), schema).withColumn(
        "task", spark_partition_id()
    )
    result = df.groupBy("note").agg(count_distinct("id"), count_distinct("task") > 1)
    assert collect_sorted_rows(result) == [
        ("a\nb", 1000, False),
        ('a, "b"', 1000, True),
    ]


def test_schema_drift_across_files_preserves_all_values(spark, tmp_path):
    csv_dir = tmp_path / "csv" / "customer_feed.csv"
    csv_dir.mkdir(parents=True)
    (csv_dir / "first [1] 100%.csv").write_text("customer_id,city\n1,Rome\n")
    (csv_dir / "second+.csv").write_text(
        " CITY ,gender,Customer_Id,extra\nOslo,F,2,x\n"
    )
    parquet_dir = str(tmp_path / "parquet" / "customer_feed.parquet")
    for columns in (
        "1L customer_id, 'Rome' city",
        "'Oslo' ` CITY `, 'F' gender, 2L Customer_Id, 'x' extra",
    ):
        spark.sql(f"SELECT {columns}").write.parquet(parquet_dir, mode="append")
    for folder in ("csv", "parquet"):
        df = Feeds(spark, str(tmp_path / folder)).as_delivered("customer_feed")
        result = collect_sorted_rows(df, "customer_id", "city", "gender", "extra")
        assert result == [(1, "Rome", None, None), (2, "Oslo", "F", "x")]


def test_scratch_space_is_shared_and_scope_deletes_only_its_own_dirs(spark):
    outer_dir = Path(runtime.scratch_folder(spark))
    with runtime.scratch_scope(spark):
        (scoped_dir,) = map(
            Path, runtime.run_concurrently(spark, lambda: runtime.scratch_folder(spark))
        )
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scoped_dir.exists()
    assert outer_dir.exists()
    assert not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
