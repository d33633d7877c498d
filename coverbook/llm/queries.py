"""Entry points that run the corpus operators on an input directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2, size, translate

from coverbook.llm.chunk_dedup import remove_repeated_chunks
from coverbook.llm.documents import read_documents, text
from coverbook.llm.exact_dedup import find_exact_duplicates
from coverbook.llm.mixing import (
    Marginal,
    MixConfig,
    calibrate_sampling,
    vocabulary_topic,
)
from coverbook.llm.packing import pack_documents
from coverbook.llm.quality import evaluate_quality
from coverbook.llm.sharding import ShardTree, build_shard_manifest
from coverbook.llm.simhash import find_near_duplicates
from coverbook.llm.suffix_dedup import remove_repeated_strings
from coverbook.llm.token_files import read_token_files, write_token_files
from coverbook.llm.tokenizing import Encoding, resolve_tokenizer_path
from coverbook.llm.toxicity import fit_toxicity, score_toxicity
from coverbook.runtime import scratch_folder

SHARDS = ShardTree.regular(regions=2, racks_per_region=3, shards_per_rack=4)
ROW_OVERHEAD_BYTES = 8

FOLDS = 4
HELD_OUT_FOLD = 2
TOXICITY_THRESHOLD = 0.3

MIX_FRACTION = 0.4
MIX_EXPONENT = 0.5
TOPICS = 8

TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 0

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_smoothed_mix() -> MixConfig:
    """Build a mix weighting sources, languages and topics by the square root of token count."""
    columns = {"source": "source", "lang": "lang", "topic": vocabulary_topic(TOPICS)}
    marginals = {
        name: Marginal.tempered(column, MIX_EXPONENT)
        for name, column in columns.items()
    }
    return MixConfig(marginals, MIX_FRACTION)


def load_sequence_encoding(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoding:
    """Load the tokenizer with the end token id used for training sequences."""
    return Encoding.load(
        spark, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_END_ID
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its shard after adding a 25th."""
    expanded_tree = SHARDS.grown("region0", "rack0")
    return build_shard_manifest(read_documents(spark, sf_dir), SHARDS).select(
        "doc_id",
        (col("n_bytes") + ROW_OVERHEAD_BYTES).alias("size"),
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.shard_of(col("doc_id")).alias("grown_shard"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and hash each document's remaining content."""
    return remove_repeated_strings(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(read_documents(spark, sf_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, training only on labels outside the held-out fold."""
    docs = read_documents(spark, sf_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    train_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~is_held_out)
    return score_toxicity(docs, fit_toxicity(docs, train_labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and flag for a smoothed mix of 40% of words."""
    return calibrate_sampling(read_documents(spark, sf_dir), build_smoothed_mix())


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans of previously seen chunks and return each document's remaining text."""
    return remove_repeated_chunks(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        "text",
    )


def token_id_files(
    spark: SparkSession,
    sf_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents as Simple-8b files, read them back and checksum them."""
    location = location or scratch_folder(spark)
    encoding = Encoding.load(
        spark, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), FILE_END_ID
    )
    write_token_files(read_documents(spark, sf_dir), location, encoding)
    stored_df = read_token_files(spark, location)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    normalized_text = translate(text(), _UPPER_CASE, _UPPER_CASE.lower())
    return find_exact_duplicates(
        read_documents(spark, sf_dir), text_sha256=sha2(normalized_text, 256)
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics and check each document against typical prose in its language."""
    return evaluate_quality(read_documents(spark, sf_dir))


def best_fit_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence of at most 2048 tokens."""
    encoding = load_sequence_encoding(spark, tokenizer_dir)
    return pack_documents(read_documents(spark, sf_dir), encoding, with_ids=False)
