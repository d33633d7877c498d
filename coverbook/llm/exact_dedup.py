"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of bytes s consists of its length and the sum of s[i] * r^i modulo a prime, for a
few bases r. Since H(ab) = H(a) + r^len(a) * H(b), the chunks of a large document can be hashed in
separate tasks, shifted by their byte offsets, and summed.

Matching fingerprints only identify candidate duplicates. Their chunks are grouped by offset and
compared byte for byte; each task first reduces its copies of a chunk to their minimum and maximum.
On a hash collision, the texts are fingerprinted again with more bases. The result is therefore
exact, and unique texts are shuffled only if the candidate set is too large to broadcast.
"""

import random
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    zip_with,
)
from pyspark.sql.types import StructType

from coverbook.llm.arrays import expand_counts, flatten_bytes, split_bytes, split_lists
from coverbook.llm.documents import (
    IDENTITY_COLUMNS,
    identity,
    filter_kept_documents,
    text_bytes,
)
from coverbook.llm.tasks import Columns, batch_to_columns, map_slices
from coverbook.operators.joins import broadcast_if_small, lookup
from coverbook.runtime import materialize

_FINGERPRINT_COLUMNS = ("n_bytes", "sums")
_MAX_ATTEMPTS = 5

_IDENTITY_BYTE_MAP = np.arange(256, dtype=np.uint8)
_LOWERCASE_BYTE_MAP = np.frombuffer(_IDENTITY_BYTE_MAP.tobytes().lower(), np.uint8)


@dataclass(frozen=True)
class FingerprintConfig:
    """Normalization, chunking and hashing settings. ``prime`` must be between 2^8 and 2^31."""

    fold_case: bool = True
    chunk_bytes: int = 1 << 16
    bases: int = 4
    prime: int = 2**31 - 1

    def normalised(self, data: np.ndarray) -> np.ndarray:
        """Return the bytes to compare, lowercasing ASCII letters if ``fold_case`` is set."""
        return _LOWERCASE_BYTE_MAP[data] if self.fold_case else data

    def sums(self, chunk: np.ndarray, offset: int) -> np.ndarray:
        """Return the per-base fingerprint contribution of a chunk that starts at ``offset``."""
        powers = _compute_base_powers(self.prime, self.bases, self.chunk_bytes)
        sums = powers[:, : len(chunk)] @ chunk.astype(np.int64) % self.prime
        if not offset:
            return sums
        return (
            sums
            * [pow(int(base), offset, self.prime) for base in powers[:, 1]]
            % self.prime
        )


@lru_cache(maxsize=2)
def _compute_base_powers(prime: int, count: int, length: int) -> np.ndarray:
    """Compute at least ``length`` modular powers, from r^0, for ``count`` seeded random bases r."""
    bases = np.array(random.Random(count).sample(range(2, prime), count))[:, None]
    powers = np.hstack([np.ones_like(bases), bases])
    while powers.shape[1] < length:
        powers = np.hstack([powers, powers * (powers[:, -1:] * bases % prime) % prime])
    return powers


def find_exact_duplicates(
    docs: DataFrame,
    method: FingerprintConfig = FingerprintConfig(),
    **passthrough: Column,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``passthrough`` columns per row.

    Texts are compared byte for byte, by default after lowercasing A-Z. In each duplicate group, the
    row with the largest id is kept; null ids rank lowest. If several rows share that id, only one
    is kept, and ``group_size`` counts them all. Null texts equal empty texts, and texts of any
    length are compared in full. Other columns are ignored. Empty input produces empty output.
    """
    return _flag_duplicates(docs, method, passthrough).drop("text_hash")


def drop_exact_duplicates(
    docs: DataFrame, method: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return one row per distinct text, as chosen by `find_exact_duplicates`, with all columns."""
    return filter_kept_documents(docs, _flag_duplicates(docs, method, {}))


def _flag_duplicates(
    docs: DataFrame, method: FingerprintConfig, passthrough: dict[str, Column]
) -> DataFrame:
    aliases = {name: f"carried{index}" for index, name in enumerate(passthrough)}
    aliased_columns = [
        passthrough[name].alias(alias) for name, alias in aliases.items()
    ]
    texts = docs.select(*identity(), text_bytes(), *aliased_columns)
    sort_key = struct(*IDENTITY_COLUMNS, "repeat")
    for _ in range(_MAX_ATTEMPTS):
        fingerprints = _compute_fingerprints(texts, method)
        groups = materialize(
            fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.count("*").alias("group_size"), F.max(sort_key).alias("keeper"))
            .filter("group_size > 1")
        )
        members = lookup(fingerprints, groups, _FINGERPRINT_COLUMNS)
        if groups.isEmpty() or _groups_are_equal(texts, members, method):
            canonical = coalesce("keeper", sort_key)
            return members.select(
                *IDENTITY_COLUMNS,
                canonical["doc_id"].alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                (canonical["repeat"] == col("repeat")).alias("kept"),
                *[col(alias).alias(name) for name, alias in aliases.items()],
            )
        method = replace(method, bases=2 * method.bases)
    raise RuntimeError(
        "Different texts keep getting the same fingerprint. Use a larger prime."
    )


def _compute_fingerprints(texts: DataFrame, method: FingerprintConfig) -> DataFrame:
    """Replace each row's text with its fingerprint and add a unique row id, ``repeat``.

    The first chunk, which is usually the entire text, is hashed without a shuffle.
    """
    first_chunks = texts.withColumns({"n_bytes": F.length("text"), "offset": lit(0)})
    head_hashes = _with_chunk_hashes(first_chunks, method).drop("offset")
    head_hashes = materialize(
        head_hashes.withColumn("repeat", monotonically_increasing_id())
    )
    if head_hashes.filter(col("n_bytes") > method.chunk_bytes).isEmpty():
        return head_hashes

    long_texts = texts.filter(F.length("text") > method.chunk_bytes).select(
        *IDENTITY_COLUMNS, "text"
    )
    # The shuffle that deduplicates the chunks of duplicate rows also distributes each text's chunks
    # across the cluster.
    chunks = _explode_chunks(long_texts, method).filter("offset > 0").distinct()
    totals = array(*[F.sum(col("sums")[base]) for base in range(method.bases)])
    tail_hashes = (
        _with_chunk_hashes(chunks, method)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(totals.alias("tail"))
    )
    combined_sums = zip_with(
        "sums", "tail", lambda head, tail: (head + tail) % method.prime
    )
    joined = lookup(
        head_hashes, materialize(tail_hashes), IDENTITY_COLUMNS, nulls_match=True
    )
    return joined.withColumn("sums", coalesce(combined_sums, "sums")).drop("tail")


def _groups_are_equal(
    texts: DataFrame, members: DataFrame, method: FingerprintConfig
) -> bool:
    """Check that all texts in each group match by comparing the min and max chunk per offset."""
    group_id = col("keeper.repeat").alias("group")
    candidates = materialize(
        members.filter("group_size > 1").select(*IDENTITY_COLUMNS, group_id).distinct()
    )
    candidate_texts = lookup(
        texts,
        broadcast_if_small(candidates),
        IDENTITY_COLUMNS,
        how="inner",
        nulls_match=True,
    )
    mismatches = (
        _explode_chunks(candidate_texts.select("group", "text"), method)
        .groupBy("group", "offset")
        .agg((F.min("text") != F.max("text")).alias("differs"))
        .filter("differs")
    )
    return mismatches.count() == 0


def _explode_chunks(texts: DataFrame, method: FingerprintConfig) -> DataFrame:
    """Explode ``text`` into one row per normalized chunk, with the chunk's ``offset``."""
    schema = StructType([*texts.schema, *StructType.fromDDL("offset int")])
    return map_slices(texts, _cut_chunks, schema, method=method)


def _cut_chunks(batch: pa.RecordBatch, method: FingerprintConfig) -> Columns:
    data, bounds = flatten_bytes(batch["text"])
    rows, chunk_indices = expand_counts(-(-np.diff(bounds) // method.chunk_bytes))
    offsets = chunk_indices * method.chunk_bytes
    chunks = split_bytes(
        method.normalised(data), np.append(bounds[rows] + offsets, len(data))
    )
    return batch_to_columns(batch.drop_columns("text").take(rows)) | {
        "text": chunks,
        "offset": offsets,
    }


def _with_chunk_hashes(chunks: DataFrame, method: FingerprintConfig) -> DataFrame:
    """Replace each ``text`` with the hash ``sums`` of its first chunk, shifted by ``offset``."""
    schema = StructType(
        [*chunks.drop("text").schema, *StructType.fromDDL("sums array<bigint>")]
    )
    return map_slices(chunks, _hash_chunks, schema, method=method)


def _hash_chunks(batch: pa.RecordBatch, method: FingerprintConfig) -> Columns:
    data, bounds = flatten_bytes(batch["text"])
    stops = np.minimum(bounds[1:], bounds[:-1] + method.chunk_bytes)
    sums = [
        method.sums(method.normalised(data[start:stop]), offset)
        for start, stop, offset in zip(
            bounds.tolist(), stops.tolist(), batch["offset"].to_pylist()
        )
    ]
    sums_array = split_lists(
        np.concatenate(sums), method.bases * np.arange(len(bounds))
    )
    return batch_to_columns(batch) | {"sums": sums_array}
