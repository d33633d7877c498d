"""Span encoding and removal, shared by the two passage deduplication operators.

A text is identified by its `SOURCE_KEY` columns, whose sort order defines which text is earlier. A
*span* is a byte range within a text, packed into one long with the start in the upper 32 bits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit, sort_array, xxhash64

from coverbook.llm.arrays import (
    sizes_to_bounds,
    expand_counts,
    flatten_bytes,
    flatten_lists,
    run_starts,
    split_bytes,
    split_lists,
)
from coverbook.llm.documents import doc_id, text_bytes
from coverbook.llm.tasks import Columns, map_slices
from coverbook.operators.joins import lookup
from coverbook.runtime import materialize

SOURCE_KEY = ("seniority", "variant")
SOURCE_SCHEMA = "seniority bigint, variant bigint"

_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, stop: bigint>>, kept binary"
)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_source_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the `SOURCE_KEY` columns and ``text`` as UTF-8 bytes.

    ``seniority`` is the id, with nulls sorted last. ``variant`` is a hash of the text if any ids
    are duplicated, and otherwise a constant, which compresses away in a shuffle.
    """
    sort_key = coalesce(doc_id(), lit(2**63 - 1)).alias("seniority")
    ids_are_unique = docs.groupBy(sort_key).count().filter("count > 1").isEmpty()
    tiebreaker = lit(0).cast("long") if ids_are_unique else xxhash64(text_bytes())
    return docs.select(doc_id(), sort_key, tiebreaker.alias("variant"), text_bytes())


def pack_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Pack each half-open range ``[start, stop)`` into one long."""
    return starts << 32 | stops


def unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack spans into start and stop offsets. This is the inverse of `pack_spans`."""
    return spans >> 32, spans & 0xFFFFFFFF


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per group. Input must be sorted by group and start."""
    _, max_stops = unpack_spans(np.maximum.accumulate(pack_spans(group_ids, stops)))
    is_start = run_starts(group_ids)
    is_start[1:] |= starts[1:] > max_stops[:-1]
    return group_ids[is_start], starts[is_start], max_stops[np.roll(is_start, -1)]


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files so they don't accumulate on disk."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each ``span`` from its text. Overlapping and duplicate spans are allowed.

    Returns one row per row of ``texts``: ``doc_id``, ``n_bytes``, ``n_removed``, the removed
    ``spans`` (merged and sorted, with ``start`` and exclusive ``stop``) and the ``kept`` bytes.
    """
    per_text = spans.groupBy(*SOURCE_KEY).agg(
        sort_array(collect_set("span")).alias("spans")
    )
    return map_slices(lookup(texts, per_text, SOURCE_KEY), _cut_out, _RESULT_SCHEMA)


def _cut_out(batch: pa.RecordBatch) -> Columns:
    data, bounds = flatten_bytes(batch["text"])
    spans, span_bounds = flatten_lists(batch["spans"])
    rows, starts, stops = merge_ranges(
        expand_counts(np.diff(span_bounds))[0], *unpack_spans(spans)
    )
    span_offsets = np.stack([starts, stops], axis=1) + bounds[rows, None]
    run_lengths = np.diff(span_offsets.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    cumulative_removed = sizes_to_bounds(stops - starts)[span_bounds]
    ranges = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(bounds),
        "n_removed": np.diff(cumulative_removed),
        "spans": split_lists(ranges, span_bounds),
        "kept": split_bytes(data[keep_mask], bounds - cumulative_removed),
    }
