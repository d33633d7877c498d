"""Helpers for the documents table, and the input contract shared by all corpus operators.

A document has a ``doc_id`` and a ``text``. Unless an operator specifies otherwise:

- Null text is treated as empty. Texts of any length are processed in full.
- Ids may be null or duplicated. Every row gets a result; rows that share an id are distinguished by
  text hash. When only one row can be kept, non-null ids take precedence over null ids.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored or passed through, regardless of name. An output column overwrites any
  input column with the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from coverbook.operators.joins import broadcast_if_small, semi_join, anti_join
from coverbook.operators.picking import first_per_key
from coverbook.runtime import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def doc_id() -> Column:
    """Return the document id as a long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes; never null."""
    return text().cast("binary").alias("text")


def words() -> Column:
    """Split the document text into an ordered array of words."""
    return regexp_extract_all(text(), lit(WORD_PATTERN), 0).alias("words")


def identity(*also: str) -> list[Column]:
    """Return `IDENTITY_COLUMNS`, the key for joining filter decisions back to their rows."""
    return [doc_id(), xxhash64(text(), *also).alias("text_hash")]


def hash_to_uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def nest_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, *outputs: str) -> DataFrame:
    """Restore the columns nested by `nest_row` and append ``outputs``, replacing same-named ones."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in outputs
    ]
    return df.select(
        *[col("row").getField(name).alias(name) for name in names], *outputs
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept`` in ``decisions``, with all their columns.

    ``decisions`` has one row per row of ``docs``, including its `identity` columns. If duplicate
    rows have conflicting decisions, as after deduplication, one of them is kept. The texts are not
    shuffled if the set of rows to drop is small enough to broadcast.
    """
    dropped_keys = materialize(
        decisions.groupBy(*IDENTITY_COLUMNS)
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    nested_docs = nest_row(docs, *identity(*also))
    filtered = anti_join(
        nested_docs,
        broadcast_if_small(dropped_keys),
        IDENTITY_COLUMNS,
        nulls_match=True,
    )
    duplicate_keys = dropped_keys.filter("one_stays")
    if not duplicate_keys.isEmpty():
        duplicates = semi_join(
            nested_docs,
            broadcast_if_small(duplicate_keys),
            IDENTITY_COLUMNS,
            nulls_match=True,
        )
        filtered = filtered.unionByName(
            first_per_key(duplicates, IDENTITY_COLUMNS, [col("row").cast("string")])
        )
    return unnest_row(filtered)
