"""Pipeline that turns raw documents into packed training sequences.

Run with ``python corpus_pipeline.py DATA OUT`` or ``spark-submit``. Each stage reads the previous
stage's full output from Parquet, so losing an executor only requires recomputing part of one stage.

The filtering stages return a subset of the input rows and preserve all columns, regardless of name.
Null text is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from coverbook.llm.documents import read_documents
from coverbook.llm.exact_dedup import drop_exact_duplicates
from coverbook.llm.mixing import sample
from coverbook.llm.packing import pack_documents
from coverbook.llm.quality import drop_low_quality
from coverbook.llm.queries import build_smoothed_mix, load_sequence_encoding
from coverbook.llm.simhash import drop_near_duplicates
from coverbook.runtime import scratch_folder, scratch_scope
from coverbook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive, or atypical of their language (if set)."""
    return drop_low_quality(docs)


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by SimHash (Hamming distance <= 3); keep one row per cluster with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 40% of the corpus by word count, smoothing source, language and topic proportions.

    Null is treated as its own category.
    """
    return sample(docs, build_smoothed_mix())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, with their ids, into sequences of at most 2048 tokens."""
    return pack_documents(docs, load_sequence_encoding(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", dedup_exactly),
    ("simhash_near_dedup", dedup_nearly),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes its output to a subdirectory of ``location`` named after the stage.
    ``location`` should be a new directory and defaults to a scratch directory.
    """
    location = location or scratch_folder(spark)
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, df, sf_dir).write.parquet(f"{location}/{name}")
        df = spark.read.parquet(f"{location}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
