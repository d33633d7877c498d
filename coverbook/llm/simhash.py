"""Near-duplicate detection using SimHash (Charikar, 2002).

Texts are hashed to 64-bit fingerprints map-side, so only fingerprints are shuffled. All documents
with the same fingerprint collapse into one graph node. Multi-index hashing links nodes within a
small Hamming distance, and each connected component is a cluster of near-duplicates.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh64_intdigest

from coverbook.llm.documents import (
    IDENTITY_COLUMNS,
    identity,
    filter_kept_documents,
    text_bytes,
)
from coverbook.llm.hamming import link_fingerprints
from coverbook.llm.tasks import Columns, batch_to_columns, map_slices, iter_text_chunks
from coverbook.operators.graphs import connected_components, relabel
from coverbook.operators.joins import lookup
from coverbook.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, `fingerprint` as a signed long, ``component_id`` and ``kept`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest id in the row's connected component, and is null only if all ids in the component are
    null. Exactly one row with that id is kept, even if the id is duplicated. Null and empty texts
    have fingerprint 0 and are linked like any other. Other columns are ignored; empty input
    produces empty output.
    """
    return _flag_near_duplicates(docs, shingle_words, max_distance).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, one per cluster, with all input columns."""
    return filter_kept_documents(
        docs, _flag_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    A shingle is a space-joined word n-gram with ASCII letters lowercased; every occurrence counts.
    A text with fewer than ``shingle_words`` words is one shingle, and one with no words has none.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    words = []
    for chunk in iter_text_chunks(text):
        if chunk_words := chunk.lower().split():
            words = words[max(0, len(words) - width + 1) :] + chunk_words
            yield map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    if 0 < len(words) < width:
        yield iter([b" ".join(words)])


def _fingerprint_texts(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    fingerprints = [
        fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
    ]
    return batch_to_columns(batch) | {"fingerprint": fingerprints}


def _flag_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    fingerprints = map_slices(
        docs.select(*identity(), text_bytes()),
        _fingerprint_texts,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
        shingle_words=shingle_words,
    )
    fingerprints = materialize(
        fingerprints.withColumn("repeat", monotonically_increasing_id())
    )
    nodes = materialize(fingerprints.select("fingerprint").distinct())
    component_labels = connected_components(link_fingerprints(nodes, max_distance))
    clustered_df = relabel(
        fingerprints.withColumn("group", col("fingerprint")), "group", component_labels
    )

    sort_key = struct(isnull("doc_id").alias("anonymous"), *IDENTITY_COLUMNS, "repeat")
    duplicate_clusters = (
        clustered_df.groupBy("group")
        .agg(count("*").alias("size"), F.min(sort_key).alias("keeper"))
        .filter("size > 1")
    )
    canonical_row = coalesce("keeper", sort_key)
    return lookup(clustered_df, materialize(duplicate_clusters), "group").select(
        *IDENTITY_COLUMNS,
        "fingerprint",
        canonical_row["doc_id"].alias("component_id"),
        (canonical_row["repeat"] == col("repeat")).alias("kept"),
    )
