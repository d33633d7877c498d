"""Load, check and query an insurance warehouse. Paths may be on any storage Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.cleaning import master, splitting
from coverbook.cleaning.drops import Drops
from coverbook.cleaning.tidying import FillValues, standardize_table
from coverbook.models import queries as model_jobs
from coverbook.plans import access, archive, corrections, early_arrivals, warehouse_load
from coverbook.plans.extract_load import load_customer_extracts
from coverbook.plans.steps import StepFailed
from coverbook.quality import queries as quality_jobs
from coverbook.quality.profiles import profile_columns
from coverbook.reports import queries as report_jobs
from coverbook.reports.questions import QUESTIONS, answer_question
from coverbook.session import build_session
from coverbook.sources.csv_files import CSV_OPTIONS, export_csv
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import MissingTable, Warehouse
from coverbook.star.from_master import load_star_from_master
from coverbook.star.load import check_star, compare_with_full_load, load_star
from coverbook.streaming import (
    collections,
    customers,
    drops,
    enrichment,
    reversals,
    statuses,
)

MAX_DISPLAY_ROWS = 40

# Report, quality check and model jobs. Each takes a SparkSession and an input folder.
JOBS = {
    name: job
    for module in (report_jobs, quality_jobs, model_jobs)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "drops": drops.watch_drops,
    "customers": customers.watch_customers,
    "transactions": enrichment.watch_transactions,
    "collections": collections.watch_collections,
    "statuses": statuses.watch_statuses,
    "reversals": reversals.watch_reversals,
}

# Maps each command parameter name to its argparse argument.
_ARGUMENTS = {
    "feeds": ("feeds", {"help": "folder with the feeds and lists, as Parquet or CSV"}),
    "folder": (
        "folder",
        {"help": "folder with the feeds and lists, as Parquet or CSV"},
    ),
    "warehouse": ("warehouse", {"help": "folder of the warehouse"}),
    "inbox": ("inbox", {"help": "folder in which the files arrive"}),
    "export": ("export", {"help": "folder of the CSV export"}),
    "cleaned": (
        "cleaned",
        {"help": "export of clean-drops, or any folder of 26-column CSV files"},
    ),
    "flat": ("flat", {"help": "folder of the warehouse that holds the master table"}),
    "label": (
        "label",
        {"help": "a word that names this delivery; it is loaded only once"},
    ),
    "names": (
        "--names",
        {"nargs": "+", "help": "new names for all columns, by position"},
    ),
    "table": ("table", {"help": "name of a stored table"}),
    "statement": ("statement", {"help": "a SQL query"}),
    "question": ("question", {"choices": QUESTIONS}),
    "stream": ("stream", {"choices": STREAMS}),
    "job": (
        "job",
        {"choices": JOBS, "metavar": "job", "help": "one of the jobs listed below"},
    ),
    "settings": (
        "settings",
        {"nargs": "*", "metavar": "name=value", "help": "job parameters"},
    ),
    "steps": ("--steps", {"nargs": "+", "choices": warehouse_load.STEPS}),
    "force": (
        "--force",
        {"action": "store_true", "help": "also run steps that are up to date"},
    ),
    "fiscal_first_month": ("--fiscal-first-month", {"type": int}),
    "source_names": (
        "--source-names",
        {"action": "store_true", "help": "use the source headers"},
    ),
    "every": (
        "--every",
        {"help": "keep watching at this interval, such as '5 minutes'"},
    ),
    "rows": ("--rows", {"type": int, "help": "number of rows"}),
}
# Parsers for job settings, keyed by the type of the default value. Other types stay strings.
_SETTING_TYPES = {
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    date: date.fromisoformat,
    int: int,
    tuple: lambda text: [int(number) for number in text.split(",")],
}


def _clean_drops(
    inbox: str, export: str, warehouse: Warehouse, fill: FillValues
) -> DataFrame:
    """Clean the daily drops into CSV files, quarantine bad input, and list each file's status."""
    daily_drops = Drops.from_folder(warehouse.spark, inbox).filled_with(fill)
    master.clean_drops(daily_drops, warehouse, export)
    return daily_drops.files


def _tidy(
    spark: SparkSession, inbox: str, fill: FillValues, names: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files that share a layout, infer the schema, rename columns and fill nulls."""
    options = {
        **CSV_OPTIONS,
        "inferSchema": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return standardize_table(spark.read.csv(inbox, **options), names, fill)


def _load_master(cleaned: str, warehouse: Warehouse, fill: FillValues) -> DataFrame:
    """Append new cleaned files to the master table and show its control totals."""
    return master.compute_control_totals(master.load_master(warehouse, cleaned, fill))


def _load_extracts(inbox: str, warehouse: Warehouse) -> DataFrame:
    """Upsert new plain CSV customer extracts into the customer history."""
    load_customer_extracts(warehouse, inbox)
    return warehouse.row_counts()


def _load_drops(inbox: str, warehouse: Warehouse) -> DataFrame:
    """Split the daily drops into customer history, policies and transactions."""
    splitting.load_drops(Drops.from_folder(warehouse.spark, inbox), warehouse)
    return warehouse.row_counts()


def _load_warehouse(
    feeds: Feeds,
    warehouse: Warehouse,
    steps: Sequence[str] = warehouse_load.STEPS,
    force: bool = False,
) -> DataFrame:
    """Ingest and stage the feeds, then load the dimension and fact tables."""
    warehouse_load.load_warehouse(feeds, warehouse, steps, force=force)
    return warehouse_load.summarize_load(warehouse)


def _load_star(
    feeds: Feeds, warehouse: Warehouse, fiscal_first_month: int = 1
) -> DataFrame:
    """Load the star schema and verify its constraints."""
    return load_star(feeds, warehouse, fiscal_first_month)


def _master_to_star(
    flat: str, folder: str, warehouse: Warehouse, fill: FillValues
) -> DataFrame:
    """Load the star schema from the master table's new files and verify its constraints."""
    lookups = Feeds(warehouse.spark, folder)
    master_df = Warehouse(warehouse.spark, flat).read(master.MASTER_TABLE)
    return load_star_from_master(
        master_df, lookups.regions, lookups.policy_types, warehouse, fill
    )


def _compare_star(
    feeds: Feeds, warehouse: Warehouse, fiscal_first_month: int = 1
) -> DataFrame:
    """Count the rows that differ between the stored star schema and a full load of the feeds."""
    return compare_with_full_load(feeds, warehouse, fiscal_first_month)


def _check_star(warehouse: Warehouse) -> DataFrame:
    """Count the rows and constraint violations in the stored star schema."""
    return check_star(warehouse)


def _merge_transactions(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Merge duplicates and corrections into the deduplicated transaction table."""
    corrections.merge_transactions(warehouse, feeds.transactions)
    return warehouse.row_counts([corrections.MERGED_TABLE])


def _archive_transactions(feeds: Feeds, warehouse: Warehouse, label: str) -> DataFrame:
    """Append all staged transaction rows to the archive table, partitioned by month."""
    archive.archive_transactions(warehouse, feeds.transactions, label)
    return warehouse.row_counts([archive.ARCHIVE_TABLE])


def _release_transactions(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Load transactions with a known policy and customer, and keep the rest pending."""
    early_arrivals.release_transactions(feeds, warehouse)
    return warehouse.row_counts(
        [early_arrivals.RELEASED_TABLE, early_arrivals.WAITING_TABLE]
    )


def _watch(
    stream: str, inbox: str, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Run a streaming job until all available input is processed, or keep polling for more."""
    STREAMS[stream](warehouse, inbox, every).awaitTermination()
    return warehouse.row_counts()


def _tables(warehouse: Warehouse) -> DataFrame:
    """List the tables with their row counts."""
    return warehouse.row_counts()


def _preview(
    warehouse: Warehouse, table: str, rows: int = access.PREVIEW_ROWS
) -> DataFrame:
    """Show the first rows of a table."""
    return access.preview(warehouse.read(table), rows)


def _profile(warehouse: Warehouse, table: str) -> DataFrame:
    """Count the nulls and the distinct values in each column of a table."""
    return profile_columns(warehouse.read(table))


def _compact(warehouse: Warehouse, table: str) -> DataFrame:
    """Compact a table's small files in partitions changed since the last compaction."""
    warehouse.compact(table)
    return warehouse.row_counts([table])


def _export(warehouse: Warehouse, table: str, export: str) -> None:
    """Export a whole table as CSV, overwriting the previous export in that folder."""
    export_csv(warehouse.read(table), export)


def _sql(warehouse: Warehouse, statement: str, source_names: bool = False) -> DataFrame:
    """Run a SQL query against the warehouse tables."""
    return access.run_sql(warehouse, statement, source_names=source_names)


def _ask(warehouse: Warehouse, question: str) -> DataFrame:
    """Answer one of the standard questions from the loaded warehouse."""
    return answer_question(warehouse, question)


def _run(
    spark: SparkSession, job: str, folder: str, settings: Sequence[str] = ()
) -> DataFrame:
    """Run a report, quality check or model directly on the feeds folder."""
    parameters = inspect.signature(JOBS[job]).parameters
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise SystemExit(f"{job} has no parameter {name!r}")
        try:
            kwargs[name] = _SETTING_TYPES.get(type(parameters[name].default), str)(
                raw_value
            )
        except ValueError as error:
            raise SystemExit(f"Not a value for {name}: {raw_value!r}") from error
    return JOBS[job](spark, folder, **kwargs)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "clean-drops": _clean_drops,
    "tidy": _tidy,
    "load-master": _load_master,
    "load-extracts": _load_extracts,
    "load-drops": _load_drops,
    "load-warehouse": _load_warehouse,
    "load-star": _load_star,
    "master-to-star": _master_to_star,
    "compare-star": _compare_star,
    "check-star": _check_star,
    "merge-transactions": _merge_transactions,
    "archive-transactions": _archive_transactions,
    "release-transactions": _release_transactions,
    "watch": _watch,
    "tables": _tables,
    "preview": _preview,
    "profile": _profile,
    "compact": _compact,
    "export": _export,
    "sql": _sql,
    "ask": _ask,
    "run": _run,
}


def _job_help(name: str, job: Callable) -> str:
    settings = list(inspect.signature(job).parameters.values())[2:]
    defaults = "".join(f" [{setting.name}={setting.default}]" for setting in settings)
    return f"  {name}{defaults}\n      {job.__doc__.splitlines()[0]}"


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per `COMMANDS` entry and arguments for its parameters."""
    parser = argparse.ArgumentParser(prog="coverbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parameters = inspect.signature(command).parameters
        for parameter in parameters.values():
            if parameter.name not in ("spark", "fill"):
                flag, options = _ARGUMENTS[parameter.name]
                sub.add_argument(flag, default=parameter.default, **options)
        if "feeds" in parameters:
            sub.add_argument(
                "--since", type=date.fromisoformat, help="first batch date to take"
            )
            sub.add_argument(
                "--before", type=date.fromisoformat, help="first batch date to leave"
            )
        if "fill" in parameters:
            for field, default in FillValues()._asdict().items():
                converter = _SETTING_TYPES.get(type(default), str)
                help_text = f"for gaps; default {default}"
                sub.add_argument(
                    f"--fill-{field}", type=converter, default=default, help=help_text
                )
        if "job" in parameters:
            sub.formatter_class = argparse.RawDescriptionHelpFormatter
            sub.epilog = "\n".join(["jobs:", *map(_job_help, JOBS, JOBS.values())])
        sub.add_argument(
            "--csv", metavar="FOLDER", help="export the whole result as CSV"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a message on a failed step, missing table or invalid query."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverbook").setLevel(logging.INFO)
    spark = args["spark"] = build_session()
    if "warehouse" in args:
        args["warehouse"] = Warehouse(spark, args["warehouse"])
    if "feeds" in args:
        args["feeds"] = Feeds(spark, args["feeds"], args["since"], args["before"])
    if "fill_text" in args:
        args["fill"] = FillValues(
            *[args[f"fill_{field}"] for field in FillValues._fields]
        )

    command = COMMANDS[args["command"]]
    try:
        result = command(
            **{name: args[name] for name in inspect.signature(command).parameters}
        )
    except (StepFailed, MissingTable, access.QueryError) as error:
        raise SystemExit(str(error)) from error
    if result is not None and args["csv"]:
        export_csv(result, args["csv"])
    elif result is not None:
        result.show(args.get("rows", MAX_DISPLAY_ROWS), truncate=60)
