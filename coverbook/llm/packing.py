"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The whole corpus is treated as one bin packing problem. The number of distinct piece lengths is
bounded by the sequence capacity, so the problem is solved on the length histogram (see
`bin_packing`). Pieces are then numbered in length order and assigned to sequences by row number.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from coverbook.llm.arrays import sizes_to_bounds, expand_counts, split_bytes
from coverbook.llm.bin_packing import BinPattern, pack_best_fit, fix_dominant_sets
from coverbook.llm.documents import IDENTITY_COLUMNS, identity
from coverbook.llm.tasks import Columns, batch_to_columns, map_slices
from coverbook.llm.tokenizing import TOKENIZER_SLICE_BYTES, Encoding, valid_utf8_text
from coverbook.operators.numbering import number_rows
from coverbook.runtime import materialize

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id bigint, text_hash bigint, piece int, start bigint, length bigint, ids binary"
_ALLOCATION_COLUMNS = (
    "length",
    "first_number",
    "stop_number",
    "first_sequence",
    "per_sequence",
    "first_offset",
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = SEQUENCE_TOKENS,
    *,
    with_ids: bool = True
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Each row has ``sequence_id`` and ``offset`` (both contiguous from 0), ``doc_id``, ``piece``
    (zero-based), ``start`` within the document, ``length`` and ``ids_crc32``. If ``with_ids`` is
    set, it also has the token ``ids`` as little-endian uint32. A document longer than ``capacity``
    is split into full-length pieces, except for the first, which may be shorter.

    A null or empty text encodes to just the end token. Every row is packed, including duplicates
    and rows with null ids. Pieces of equal length are assigned in id order, nulls first. Other
    columns are ignored; empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    pieces = map_slices(
        docs.select(*identity(), valid_utf8_text()),
        _cut_pieces,
        _PIECE_SCHEMA,
        slice_bytes=TOKENIZER_SLICE_BYTES,
        encoding=encoding,
        capacity=capacity,
    ).withColumns({"ids_crc32": crc32("ids"), "repeat": monotonically_increasing_id()})
    pieces = materialize(pieces if with_ids else pieces.drop("ids"))
    packed_df = assign_pieces_to_sequences(
        pieces.drop("ids"), capacity, [*IDENTITY_COLUMNS, "piece", "repeat"]
    )
    if with_ids:
        packed_df = packed_df.join(pieces.select("repeat", "ids"), "repeat")
    return packed_df.drop("text_hash", "repeat")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, tiebreak_cols: list[str]
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``tiebreak_cols`` orders rows of equal length, which spreads frequent lengths across tasks to
    avoid skew.
    """
    length_counts = np.zeros(capacity + 1, np.int64)
    # Safe to collect: one row per distinct length.
    for length, count in pieces.groupBy("length").count().collect():
        length_counts[length] = count
    fixed_patterns, remaining_counts = fix_dominant_sets(length_counts, capacity)
    allocations = np.array(
        list(
            _allocate_to_patterns(
                fixed_patterns + pack_best_fit(remaining_counts, capacity),
                length_counts,
            )
        ),
        np.int64,
    )
    # Each length adds at most a few patterns, so this table's size is also bounded by the capacity.
    allocation_table = pa.table(
        list(allocations.reshape(-1, len(_ALLOCATION_COLUMNS)).T),
        names=_ALLOCATION_COLUMNS,
    )
    return (
        number_rows(pieces, ["length", *tiebreak_cols], "number", after=-1)
        .join(
            broadcast(pieces.sparkSession.createDataFrame(allocation_table)), "length"
        )
        .filter("first_number <= number AND number < stop_number")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (number - first_number) div per_sequence AS sequence_id",
            "first_offset + (number - first_number) % per_sequence * length AS offset",
        )
    )


def _allocate_to_patterns(
    patterns: list[BinPattern], length_counts: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Assign each length's row number ranges to patterns, yielding `_ALLOCATION_COLUMNS` rows."""
    next_row_number = sizes_to_bounds(length_counts).tolist()
    sequence_id = 0
    for contents, num_bins in patterns:
        offset = 0
        for length, pieces_per_bin in contents:
            first_row_number = next_row_number[length]
            next_row_number[length] += num_bins * pieces_per_bin
            yield length, first_row_number, next_row_number[
                length
            ], sequence_id, pieces_per_bin, offset
            offset += length * pieces_per_bin
        sequence_id += num_bins


def _cut_pieces(batch: pa.RecordBatch, encoding: Encoding, capacity: int) -> Columns:
    token_ids, doc_bounds = encoding.encode(batch["text"])
    doc_lengths = np.diff(doc_bounds)
    row_indices, piece_indices = expand_counts(-(-doc_lengths // capacity))
    unused_capacity = -doc_lengths[row_indices] % capacity
    starts = np.maximum(piece_indices * capacity - unused_capacity, 0)
    piece_bounds = np.append(doc_bounds[row_indices] + starts, len(token_ids))
    return batch_to_columns(batch.select(IDENTITY_COLUMNS).take(row_indices)) | {
        "piece": piece_indices,
        "start": starts,
        "length": np.diff(piece_bounds),
        "ids": split_bytes(
            token_ids.astype(_TOKEN_ID_DTYPE).view(np.uint8),
            piece_bounds * _TOKEN_ID_DTYPE.itemsize,
        ),
    }
