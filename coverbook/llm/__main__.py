"""Run one corpus operator with its production settings, and write its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coverbook.llm import queries
from coverbook.runtime import scratch_scope
from coverbook.session import build_session

JOBS = (
    queries.quality_rules,
    queries.toxicity_scores,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.mix_sources,
    queries.best_fit_packing,
    queries.token_id_files,
    queries.shard_documents,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m coverbook.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument("data", help="the folder that holds documents.parquet")
        subparser.add_argument("out", help="a new folder for the result")
        parameters = inspect.signature(job).parameters
        if "location" in parameters:
            subparser.add_argument("location", help="a new folder for the token files")
        if "tokenizer_dir" in parameters:
            subparser.add_argument(
                "--tokenizer-dir", help="by default, what TOKENIZER_DIR names"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified by ``argv``, which defaults to the command-line arguments."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, output_dir = map(options.pop, ("job", "data", "out"))
    spark = spark or build_session()
    with scratch_scope(spark):
        job(spark, data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
