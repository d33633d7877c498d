"""Exact substring deduplication using a suffix array built one bucket at a time.

Suffixes that share their first n bytes must be co-located, but shuffling every suffix would move
many times the size of the corpus. Instead, suffixes are bucketed by *anchor* (a minimizer): the
minimum hash of the short substrings in their first n bytes. Consecutive suffixes usually share an
anchor, and each such *run* is shuffled as a single *piece* of text.

1. Count runs by anchor, without their text. Drop runs that have nothing to be compared with.
2. Shuffle the remaining runs' pieces by bucket. Tasks read them block by block and sort their
   suffixes with a difference cover (see `suffix_sort`). Among adjacent suffix array entries that
   share n bytes, all but the earliest are marked as duplicates.
3. Remove the marked spans from the texts.

Hashes are only used for partitioning. Equality is always checked by comparing bytes.

To reduce skew, identical pieces are deduplicated before each shuffle, keeping the earliest. A
skewed anchor (flagged ``crowded``), such as that of a line in a third of all documents, is never
sent to a single task. Its pieces are partitioned by content, and those that remain after
deduplication go through a second pass with one bucket per n-byte substring.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from coverbook.llm.arrays import (
    BoundedCounter,
    sizes_to_bounds,
    expand_counts,
    flatten_bytes,
    find_item_indices,
    slice_by_size,
    run_starts,
    sliding_min,
    sorted_distinct,
    split_bytes,
    sliding_windows,
)
from coverbook.llm.spans import (
    SOURCE_KEY,
    SOURCE_SCHEMA,
    materialize_and_free_shuffle,
    pack_spans,
    remove_spans,
    prepare_source_texts,
    merge_ranges,
    unpack_spans,
)
from coverbook.llm.suffix_sort import find_repeated_prefixes
from coverbook.llm.tasks import (
    SLICE_BYTES,
    Columns,
    batch_to_columns,
    map_batches,
    iter_slices,
)
from coverbook.operators.joins import broadcast_if_small, lookup
from coverbook.runtime import materialize

MIN_BYTES = 100

# An anchor is skewed if its run count exceeds the average per task, clamped to these bounds.
BUCKET_RUNS = (1 << 10, 1 << 15)

_RUN_SUFFIXES = 256
_HASHED_BYTES = 1 << 16
_DEDUP_BUFFER_BYTES = 16 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOCATION_COLUMNS = (*SOURCE_KEY, "span")
_RUN_SCHEMA = f"{SOURCE_SCHEMA}, span bigint, key bigint, nth bigint, shared boolean"
# A row with null text marks its span for removal.
_PIECE_SCHEMA = (
    f"{SOURCE_SCHEMA}, span bigint, bucket bigint, crowded boolean, text binary"
)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_runs: tuple[int, int] = BUCKET_RUNS,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are taken from the input's UTF-8 bytes, may overlap, and never cross documents.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and
    the ``kept`` bytes, in which a removal may have split a multi-byte character.

    Nothing is removed from null, empty or short texts; long texts are searched in full. Null ids
    sort last, and rows with the same id are ordered by a hash of their text. Exact duplicate rows
    count as one document: none is earlier, and all get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    if min_bytes < 16:
        raise ValueError("Repeated strings must have at least 16 bytes.")
    texts = prepare_source_texts(docs)
    runs = _find_candidate_runs(texts, min_bytes)
    run_struct = struct("span", "bucket", isnotnull("crowd").alias("crowded"))
    per_text = (
        lookup(runs, _find_skewed_buckets(runs, bucket_runs), "bucket")
        .groupBy(*SOURCE_KEY)
        .agg(collect_set(run_struct).alias("runs"))
    )
    pieces = map_batches(
        lookup(texts, per_text, SOURCE_KEY, how="inner"), _cut_pieces, _PIECE_SCHEMA
    )
    marked = _sort_by_bucket(pieces, min_bytes)

    skewed_pieces = marked.filter("text IS NOT NULL")
    if not skewed_pieces.isEmpty():
        suffixes = map_batches(
            skewed_pieces, _single_suffixes, _PIECE_SCHEMA, length=min_bytes
        )
        second_pass = _sort_by_bucket(
            suffixes.withColumn("bucket", xxhash64("text")), min_bytes
        )
        marked = marked.filter("text IS NULL").unionByName(second_pass)
    return remove_spans(texts, marked)


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the location and ``bucket`` of each run that may contain a repeated substring."""
    return materialize_and_free_shuffle(
        map_batches(texts, _find_runs, _RUN_SCHEMA, length=length)
        .withColumn("company", expr("count(*) OVER (PARTITION BY key)"))
        .filter("shared OR company > 1")
        .selectExpr(*_LOCATION_COLUMNS, "key ^ nth AS bucket")
    )


def _find_skewed_buckets(runs: DataFrame, bucket_runs: tuple[int, int]) -> DataFrame:
    num_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = int(np.clip(runs.count() // num_partitions, *bucket_runs))
    bucket_sizes = runs.groupBy("bucket").agg(count("*").alias("crowd"))
    return broadcast_if_small(
        materialize(bucket_sizes.filter(col("crowd") > skew_threshold))
    )


def _sort_by_bucket(pieces: DataFrame, length: int) -> DataFrame:
    """Return the spans to remove, plus the distinct skewed pieces that still need sorting."""
    bucket = (
        when(isnull("text"), xxhash64(*_LOCATION_COLUMNS))
        .when(col("crowded"), xxhash64("text"))
        .otherwise(col("bucket"))
    )
    bucketed = pieces.withColumn("bucket", bucket)
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    marked = map_batches(partitioned, _sort_blocks, _PIECE_SCHEMA, length=length)
    return materialize_and_free_shuffle(marked.select(*_LOCATION_COLUMNS, "text"))


def _find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    """Yield each run's location and a shuffle ``key`` for matching runs with the same anchor.

    When a task sees an anchor more than once, the runs are known to be ``shared``. The nth run gets
    the salted key ``anchor ^ nth``, so a task emits at most two rows per key even for a hot anchor.
    """
    anchor_counter = BoundedCounter()
    for batch in iter_slices(batches, SLICE_BYTES):
        data, bounds = flatten_bytes(batch["text"])
        anchor_starts, anchors, recurrences = _find_anchor_changes(data, length)
        suffix_stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        split_points = np.union1d(anchor_starts, np.concatenate([bounds, suffix_stops]))
        in_bounds = (
            split_points[:-1]
            < suffix_stops[find_item_indices(split_points[:-1], bounds)]
        )
        starts = split_points[:-1][in_bounds]
        stops = split_points[1:][in_bounds]
        # Periodic text has the same anchor throughout, so split runs to bound their length.
        run_indices, chunk_indices = expand_counts(-((starts - stops) // _RUN_SUFFIXES))
        starts = starts[run_indices] + chunk_indices * _RUN_SUFFIXES
        stops = np.minimum(stops[run_indices], starts + _RUN_SUFFIXES)

        keys = anchors[find_item_indices(starts, anchor_starts)].view(np.int64)
        order = np.argsort(keys)
        starts = starts[order]
        stops = stops[order]
        keys = keys[order]
        group_sizes = np.diff(np.flatnonzero(run_starts(keys)), append=len(keys))
        group_ids, salts = expand_counts(group_sizes)
        prior_counts = anchor_counter.add(keys)
        # A single earlier run was emitted before its anchor was known to repeat, so reuse its key.
        salts += np.maximum(prior_counts - 1, 0)
        recurs = np.searchsorted(recurrences, starts) < np.searchsorted(
            recurrences, stops - 1
        )
        rows = find_item_indices(starts, bounds)
        yield batch_to_columns(batch.select(SOURCE_KEY).take(rows)) | {
            "span": pack_spans(
                starts - bounds[rows], stops - bounds[rows] + length - 1
            ),
            "key": keys ^ salts,
            "nth": salts,
            "shared": (prior_counts + group_sizes[group_ids] > 1) | recurs,
        }


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and the *recurrences*.

    A recurrence is where the anchor's substring leaves the sliding window but the anchor stays the
    same. Two suffixes in a run can share ``length`` bytes only if a recurrence lies between them.
    """
    width = 1 << (length // 2).bit_length() - 1
    results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for offset in range(0, len(data) - length + 1, _HASHED_BYTES):
        hashes = _hash_substrings(data[offset : offset + _HASHED_BYTES + length], width)
        anchors = sliding_min(hashes, length - width + 1)
        changes = run_starts(anchors)
        recurrences = np.flatnonzero(
            ~changes[1:] & (hashes[: len(anchors)] == anchors)[:-1]
        )
        # Chunks overlap by one suffix, which the previous chunk has already processed.
        changes[0] = offset == 0
        results.append(
            (offset + np.flatnonzero(changes), anchors[changes], offset + recurrences)
        )
    return tuple(map(np.concatenate, zip(*results)))


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes. ``width`` must be a power of two and at least 8."""
    hashes = sliding_windows(data, "<u8") * _MULTIPLIER
    hashed_width = 8
    while hashed_width < width:
        mixed = (hashes ^ hashes >> np.uint64(29)) * _MULTIPLIER
        hashes = mixed[:-hashed_width] + hashes[hashed_width:]
        hashed_width *= 2
    return hashes


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        data, bounds = flatten_bytes(batch["text"])
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        parent_rows = batch["runs"].value_parent_indices().to_numpy()
        starts, stops = unpack_spans(runs["span"].to_numpy()) + bounds[parent_rows]
        for chunk in slice_by_size(
            sizes_to_bounds(stops - starts), _DEDUP_BUFFER_BYTES
        ):
            ranges = zip(starts[chunk].tolist(), stops[chunk].tolist())
            texts = pa.array(
                [data[start:stop].tobytes() for start, stop in ranges], pa.binary()
            )
            source_keys = batch_to_columns(
                batch.select(SOURCE_KEY).take(parent_rows[chunk])
            )
            pieces = source_keys | batch_to_columns(runs[chunk]) | {"text": texts}
            yield from _deduplicate_pieces(pa.record_batch(pieces))


def _single_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Explode pieces into one ``length``-byte piece per suffix and deduplicate them locally."""
    for batch in iter_slices(batches, _DEDUP_BUFFER_BYTES // length):
        data, bounds = flatten_bytes(batch["text"])
        rows, offsets = expand_counts(np.diff(bounds) - length + 1)
        starts = unpack_spans(batch["span"].to_numpy())[0][rows] + offsets
        substrings = sliding_windows(data, f"V{length}")[bounds[rows] + offsets].view(
            np.uint8
        )
        pieces = batch_to_columns(batch.select(SOURCE_KEY).take(rows)) | {
            "span": pack_spans(starts, starts + length),
            "bucket": pa.nulls(len(rows), pa.int64()),
            "crowded": np.zeros(len(rows), bool),
            "text": split_bytes(substrings, length * np.arange(len(rows) + 1)),
        }
        yield from _deduplicate_pieces(pa.record_batch(pieces))


def _deduplicate_pieces(pieces: pa.RecordBatch) -> tuple[pa.RecordBatch, Columns]:
    """Return each piece's first occurrence, sorted by location, and removal rows for the rest."""
    pieces = sorted_distinct(pieces, _LOCATION_COLUMNS)
    codes = pieces["text"].dictionary_encode().indices.to_numpy()
    is_first = run_starts(np.maximum.accumulate(codes))
    return pieces.filter(is_first), _to_removal_rows(
        pieces.drop_columns("text").filter(~is_first)
    )


def _to_removal_rows(locations: pa.RecordBatch) -> dict[str, pa.Array]:
    return batch_to_columns(locations) | {"text": pa.nulls(len(locations), pa.binary())}


def _sort_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    """Suffix-sort each batch, buffering its last bucket, which may continue in the next batch."""
    buffered = []
    for batch in batches:
        has_text = batch["text"].is_valid()
        yield batch.filter(pc.invert(has_text))
        pieces, duplicates = _deduplicate_pieces(
            pa.concat_batches([*buffered, batch.filter(has_text)])
        )
        yield duplicates
        in_last_bucket = pc.equal(pieces["bucket"], batch["bucket"][-1])
        yield from _sort_block(pieces.filter(pc.invert(in_last_bucket)), length)
        buffered = [pieces.filter(in_last_bucket)]
    for pieces in buffered:
        yield from _sort_block(pieces, length)


def _sort_block(pieces: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield the spans to remove from complete buckets, passing skewed pieces through unchanged.

    ``pieces`` must be sorted by location, since their texts are concatenated in that order.
    """
    yield pieces.filter(pieces["crowded"])
    pieces = pieces.filter(pc.invert(pieces["crowded"]))
    suffix_counts = pc.binary_length(pieces["text"]).to_numpy() - length + 1
    _, bucket_indices = np.unique(pieces["bucket"].to_numpy(), return_inverse=True)
    pieces = pieces.filter(
        np.bincount(bucket_indices, suffix_counts)[bucket_indices] > 1
    )

    data, bounds = flatten_bytes(pieces["text"])
    rows, offsets = expand_counts(np.diff(bounds) - length + 1)
    is_duplicate = find_repeated_prefixes(data, bounds[rows] + offsets, length)
    starts = (unpack_spans(pieces["span"].to_numpy())[0][rows] + offsets)[is_duplicate]
    rows, starts, stops = merge_ranges(rows[is_duplicate], starts, starts + length)
    yield _to_removal_rows(pieces.drop_columns("text").take(rows)) | {
        "span": pack_spans(starts, stops)
    }
