"""Passage deduplication using content-defined chunking with a gear rolling hash.

For each byte, the gear hash shifts left and adds that byte's random table value (Xia et al., 2014),
so it depends only on the last few bytes. Chunk boundaries are placed at strict local minima of the
hash. They move with the content, so an insertion affects only the surrounding chunks. Unlike
bitmask-based boundaries, they are also never very close together and rarely far apart.

Chunks are small so that little is missed at the ends of a passage, but small chunks can repeat by
chance. Each chunk's digest therefore also covers enough subsequent chunks to reach ``min_bytes``,
which ensures that all removed text belongs to a duplicate of at least that length.

Only digests and positions are shuffled to find first occurrences. The texts are shuffled once, for
span removal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from xxhash import xxh3_128_digest, xxh32_intdigest

from coverbook.llm.arrays import (
    BoundedCounter,
    expand_counts,
    flatten_bytes,
    find_item_indices,
    run_starts,
    sliding_min,
    sorted_distinct,
)
from coverbook.llm.spans import (
    SOURCE_KEY,
    SOURCE_SCHEMA,
    materialize_and_free_shuffle,
    pack_spans,
    remove_spans,
    prepare_source_texts,
    merge_ranges,
)
from coverbook.llm.tasks import (
    SLICE_BYTES,
    Columns,
    batch_to_columns,
    map_batches,
    iter_slices,
)

# Random value per byte. The hash is 16 bits wide, so a byte stops contributing after 16 shifts.
GEAR = np.array(
    [xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
GEAR_WINDOW = 16

_DIGEST_SCHEMA = (
    f"{SOURCE_SCHEMA}, span bigint, high bigint, low bigint, repeated boolean"
)
_MAX_BUFFERED_DIGESTS = 1 << 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A boundary has the minimum hash within ``radius`` bytes, so chunks average twice that length.
    Where the content yields none, as in short-period text, one is forced every ``max_bytes``.
    """

    radius: int = 12
    max_bytes: int = 120

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return chunk start offsets in the concatenated texts, followed by the final end offset.

        Each text is chunked independently, and only at UTF-8 character boundaries.
        """
        hashes, radius = gear_hashes(data), self.radius
        window_min = sliding_min(hashes, radius)
        neighbor_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
        cuts = radius + np.flatnonzero(
            hashes[radius : radius + len(neighbor_min)] < neighbor_min
        )
        rows = find_item_indices(cuts, bounds)
        in_bounds = (cuts - radius - GEAR_WINDOW + 1 >= bounds[rows]) & (
            cuts + radius < bounds[rows + 1]
        )
        cuts = np.union1d(cuts[in_bounds], bounds)
        chunk_indices, split_indices = expand_counts(
            -(-np.diff(cuts) // self.max_bytes)
        )
        cuts = cuts[chunk_indices] + split_indices * self.max_bytes
        text_starts = bounds[find_item_indices(cuts, bounds)]
        for _ in range(3):
            cuts -= (data[cuts] & 0xC0 == 0x80) & (cuts > text_starts)
        return np.append(cuts[run_starts(cuts)], len(data))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the gear hash after each byte in a few passes, doubling the window each time."""
    hashes, window = GEAR[data], 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def remove_repeated_chunks(
    docs: DataFrame, min_bytes: int = 128, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove each chunk sequence of at least ``min_bytes`` whose digest occurred earlier.

    Occurrences are ordered by document id, then by position. Returns, for each row, ``doc_id``,
    ``n_bytes``, ``n_removed``, the removed UTF-8 byte ``spans`` and the remaining ``text``. A few
    dozen bytes may remain at each end of a duplicate passage.

    Nothing is removed from null, empty or short texts, and null is returned as empty. Long texts
    are searched in full. Null ids sort last, and rows that share an id are ordered by text hash.
    Duplicate rows count as the same document: none precedes another, and all get the same result.
    Other columns are ignored. Empty input produces empty output.
    """
    if min(min_bytes, chunking.radius, chunking.max_bytes) < 1:
        raise ValueError("All sizes must be positive.")
    texts = prepare_source_texts(docs)
    rank = expr(
        "rank() OVER (PARTITION BY high, low ORDER BY seniority, variant, span)"
    )
    duplicate_spans = (
        map_batches(
            texts,
            _digest_chunks,
            _DIGEST_SCHEMA,
            min_bytes=min_bytes,
            chunking=chunking,
        )
        .withColumn("place", rank)
        .filter("repeated OR place > 1")
        .select(*SOURCE_KEY, "span")
    )
    cleaned = remove_spans(texts, materialize_and_free_shuffle(duplicate_spans))
    return cleaned.withColumn("text", col("kept").cast("string")).drop("kept")


def _digest_chunks(
    batches: Iterator[pa.RecordBatch], min_bytes: int, chunking: ChunkingConfig
) -> Iterator[Columns]:
    """Yield candidate first occurrences of each digest, and known duplicates flagged ``repeated``.

    Digests that recur across slices are buffered and reduced to their earliest occurrence, as in a
    partial aggregation, so even a hot digest emits only about two rows per task.
    """
    digest_counts, buffered = BoundedCounter(), []
    for batch in iter_slices(batches, SLICE_BYTES):
        candidates, duplicates = _digest_slice(batch, min_bytes, chunking)
        is_seen = digest_counts.add(candidates["high"].to_numpy()) > 0
        earliest, later = _split_earliest(
            pa.concat_batches([*buffered, candidates.filter(is_seen)])
        )
        yield from (
            candidates.filter(~is_seen),
            _salt_duplicates(duplicates),
            _salt_duplicates(later),
        )
        buffered = [earliest]
        if earliest.num_rows > _MAX_BUFFERED_DIGESTS:
            yield buffered.pop()
    yield from buffered


def _digest_slice(
    batch: pa.RecordBatch, min_bytes: int, chunking: ChunkingConfig
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each digest's first occurrence in the slice, and the merged duplicate spans."""
    batch = sorted_distinct(batch, SOURCE_KEY)
    source_keys = batch.select(SOURCE_KEY)
    data, bounds = flatten_bytes(batch["text"])
    cuts = chunking.cuts(data, bounds)
    starts = cuts[:-1][
        cuts[:-1] + min_bytes <= bounds[find_item_indices(cuts[:-1], bounds) + 1]
    ]
    stops = cuts[np.searchsorted(cuts, starts + min_bytes)]
    content = memoryview(data)
    digests = [
        xxh3_128_digest(content[a:b]) for a, b in zip(starts.tolist(), stops.tolist())
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T

    order = np.argsort(high, kind="stable")
    is_first = np.zeros(len(order), bool)
    is_first[order] = run_starts(high[order], low[order])
    rows = find_item_indices(starts, bounds)
    starts, stops = starts - bounds[rows], stops - bounds[rows]
    first_occurrences = batch_to_columns(source_keys.take(rows[is_first])) | {
        "span": pack_spans(starts, stops)[is_first],
        "high": high[is_first],
        "low": low[is_first],
        "repeated": np.zeros(np.count_nonzero(is_first), bool),
    }
    rows, starts, stops = merge_ranges(
        rows[~is_first], starts[~is_first], stops[~is_first]
    )
    duplicates = batch_to_columns(source_keys.take(rows)) | {
        "span": pack_spans(starts, stops)
    }
    return pa.record_batch(first_occurrences), pa.record_batch(duplicates)


def _split_earliest(digests: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split rows into the earliest occurrence of each digest and all later occurrences."""
    digests = sorted_distinct(digests, ("high", "low", *SOURCE_KEY, "span"))
    is_earliest = run_starts(digests["high"].to_numpy(), digests["low"].to_numpy())
    return digests.filter(is_earliest), digests.filter(~is_earliest)


def _salt_duplicates(duplicates: pa.RecordBatch) -> Columns:
    """Flag spans as ``repeated`` and salt them with synthetic digests to avoid shuffle skew."""
    return batch_to_columns(duplicates) | {
        "high": np.bitwise_xor(*[duplicates[name].to_numpy() for name in SOURCE_KEY]),
        "low": duplicates["span"],
        "repeated": np.ones(duplicates.num_rows, bool),
    }
