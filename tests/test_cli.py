"""End-to-end CLI tests, from CSV input to query results."""

import csv
import logging

import pytest

from coverbook import cli
from tests.building import make_drop_line, write_drop

# All people and policies are synthetic test data.
EXTRACTS = {
    "customer_feed.csv": """Customer_Id ,Customer_Name,Maritial_Status,DOB,Region
1,Ada Vex,Single,3/7/1980,North
1,Ada Vex,Single,1980-03-07,North
1,Ada Vex,Married,1980-03-07,East
2,Bo Vex,Single,,South
""",
    "policy_feed.csv": """Policy_Id,Policy_Name,Policy_Type,Policy_Start_Dt,Policy_End_Dt
P1,"Saver, Online",Auto,2011-01-01,2012-01-01
P2,Gold,Home,2012-02-01,2013-02-01
P2,Gold,Life,2012-02-01,2013-02-01
""",
    "txn_feed.csv": """Customer_Id,Policy_Id,Policy_Term,Policy_Start_Dt,Total_Policy_Amt
1,P1,Quarterly,2011-01-01,100.50
1,P2,Quarterly,01-02-2012,20
2,P1,Quarterly,2012-01-01,3
2,P1,Quarterly,2012-01-01,3
""",
}


@pytest.fixture
def run(spark, caplog, tmp_path):
    """Provide a helper that runs a CLI command and returns its sorted result rows."""
    caplog.set_level(logging.INFO, "coverbook")

    def run_command(*args) -> list[list[str]]:
        cli.main([*map(str, args), "--csv", str(tmp_path / "results")])
        files = (args[-1] if args[0] == "export" else tmp_path / "results").glob(
            "*.csv"
        )
        lines = [line for file in files for line in file.read_text().splitlines()[1:]]
        return sorted(csv.reader(lines))

    return run_command


def test_loads_csv_extracts_and_runs_standard_queries(run, tmp_path, caplog):
    for name, content in EXTRACTS.items():
        (tmp_path / name).write_text(content)
    warehouse = tmp_path / "warehouse"
    assert ["stg_customers", "2", "3"] in run("load-warehouse", tmp_path, warehouse)
    assert "dim_customer holds 3 rows" in caplog.text
    assert "dim_policy_type is not written" in caplog.text

    assert run("ask", warehouse, "policy-type-changes") == [
        ["1", "P2", "Home", "P1", "Auto"]
    ]
    assert run("ask", warehouse, "amount-by-customer") == [
        ["1", "120.50"],
        ["2", "6.00"],
    ]
    assert run("ask", warehouse, "auto-amount") == [["106.50"]]
    assert run("ask", warehouse, "east-west-quarterly-2012-amount") == [["20.00"]]
    assert run("ask", warehouse, "marital-status-changes") == [["1"]]
    assert len(run("ask", warehouse, "enriched")) == 6
    assert len(run("ask", warehouse, "enriched-current")) == 4

    assert ["dim_region", "3"] in run("tables", warehouse)
    assert len(run("preview", warehouse, "fact_policy_txn", "--rows", 3)) == 3
    assert len(run("export", warehouse, "dim_policy", tmp_path / "export")) == 2
    assert run("sql", warehouse, "SELECT max(Policy_Name) FROM dim_policy") == [
        ["Saver, Online"]
    ]
    query = "SELECT Region FROM dim_customer WHERE is_current = 1"
    assert run("sql", warehouse, query, "--source-names") == [["East"], ["South"]]


def test_drops_are_loaded_into_master_table(run, tmp_path):
    write_drop(
        tmp_path / "in" / "a_US_East_day0.csv",
        make_drop_line(customer_id=1, premium_amt=7),
    )
    export_dir = tmp_path / "cleaned"
    warehouse = tmp_path / "warehouse"
    file_statuses = run("clean-drops", tmp_path / "in", export_dir, warehouse)
    assert file_statuses == [
        ["a_US_East_day0.csv", "East", "0", "29", "good", "1", "0", "0"]
    ]
    (totals,) = run("load-master", export_dir, warehouse)
    assert totals[:5] == ["N/A", "N/A", "1", "1", "7.00"]


def test_tidy_accepts_custom_column_names_and_fill_values(run, tmp_path):
    (tmp_path / "in.csv").write_text("A,B,C\n1024.0,x,2012-03-07\n,,\n")
    options = [
        "--names",
        "id",
        "note",
        "day",
        "--fill-text",
        "Unknown",
        "--fill-day",
        "2000-01-01",
    ]
    cleaned_rows = run("tidy", tmp_path / "in.csv", *options)
    assert cleaned_rows == [["0", "Unknown", "2000-01-01"], ["1024", "x", "2012-03-07"]]


def test_job_accepts_typed_parameters(run, inputs):
    folder = inputs["sample"].folder
    assert {
        rank for _, rank, *_ in run("run", "top_customers_by_region", folder, "n=1")
    } == {"1"}
    assert run("run", "policy_book_as_of", folder, "day=1999-01-01") == []


def test_user_errors_exit_with_message(run, tmp_path):
    with pytest.raises(SystemExit, match="No table absent"):
        run("preview", tmp_path, "absent")
    with pytest.raises(SystemExit, match="No table of the star"):
        run("check-star", tmp_path)
    with pytest.raises(SystemExit, match="Step 'stage' failed: No table stg_"):
        run("load-warehouse", tmp_path, tmp_path, "--steps", "stage")
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        run("run", "audit_sample", tmp_path, "size=3")
    with pytest.raises(SystemExit, match="Not a value for retrain: 'maybe'"):
        run("run", "policy_lapse_model", tmp_path, "retrain=maybe")
