"""Token files: a single Simple-8b encoded stream of token ids, ordered by document id.

The stream is split into *segments* at document boundaries. A segment holds its encoded words
(little-endian), their block offsets, and the ids and lengths of its documents. Segments are stored
as rows of uncompressed Parquet files, so tasks can commit them on any storage and be retried::

    <location>/segments/   one file per range partition of document ids, called a *part*
    <location>/parts/      the start offset of each part in the stream; written last

The texts are sorted with a single shuffle. Each task then tokenizes, encodes and writes its part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from coverbook.llm import simple8b
from coverbook.llm.arrays import sizes_to_bounds, slice_by_size, split_bytes
from coverbook.llm.documents import IDENTITY_COLUMNS, identity
from coverbook.llm.tasks import Columns, map_batches, iter_slices
from coverbook.llm.tokenizing import TOKENIZER_SLICE_BYTES, Encoding, valid_utf8_text

SEGMENT_TOKENS = 1 << 18

_SEGMENT_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, "
    "lengths array<bigint>, block_offsets array<bigint>, words binary"
)
_PART_SCHEMA = "part int, part_start bigint"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Segments are large rows, so keep row groups small and check their size after every row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    location: str,
    encoding: Encoding,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Write each text's token ids, followed by the end-of-document id, to a new ``location``.

    A null or empty text produces only the end-of-document id, and a text longer than a segment gets
    its own segment. Null document ids sort first, rows with the same id are ordered by a hash of
    their text, and duplicate rows are all written. Other columns are ignored, and empty input
    produces an empty stream.
    """
    spark = docs.sparkSession
    ordered = docs.select(*identity(), valid_utf8_text()).repartitionByRange(
        *IDENTITY_COLUMNS
    )
    ordered = ordered.sortWithinPartitions(*IDENTITY_COLUMNS).withColumn(
        "part", spark_partition_id()
    )
    segments = map_batches(
        ordered, _code_segments, _SEGMENT_SCHEMA, encoding=encoding, size=segment_tokens
    )
    segments.write.options(**_FILE_OPTIONS).parquet(f"{location}/segments")

    # There is only one row per write task, so the unpartitioned window stays small.
    sizes = (
        _read_segments(spark, location)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{location}/parts"
    )


def read_token_files(
    spark: SparkSession, location: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. Only documents that begin
    in the stream range ``[start, stop)`` are returned, and only their blocks are decoded.
    """
    parts = broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{location}/parts"))
    segments = (
        _read_segments(spark, location)
        .join(parts, "part")
        .withColumn("start", col("part_start") + col("start_in_part"))
        .filter((col("start") < stop) & (col("start") + col("n_tokens") > start))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(segments, _decode_segments, schema, wanted=(start, stop))


def _read_segments(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{location}/segments")


def _code_segments(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, size: int
) -> Iterator[Columns]:
    tokens_written = 0
    for batch in iter_slices(batches, TOKENIZER_SLICE_BYTES):
        ids, bounds = encoding.encode(batch["text"])
        for row_slice in slice_by_size(bounds, size):
            tokens = ids[bounds[row_slice.start] : bounds[row_slice.stop]]
            packed = simple8b.encode(tokens)
            yield {
                "part": batch["part"][:1],
                "start_in_part": [tokens_written],
                "n_tokens": [len(tokens)],
                "doc_ids": [batch["doc_id"][row_slice].to_pylist()],
                "lengths": [np.diff(bounds)[row_slice]],
                "block_offsets": [packed.offsets],
                "words": [packed.words.astype("<u8").tobytes()],
            }
            tokens_written += len(tokens)


def _decode_segments(
    batches: Iterator[pa.RecordBatch], wanted: tuple[int, int]
) -> Iterator[Columns]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        segment_start = segment["start"].as_py()
        bounds = sizes_to_bounds(segment["lengths"].values.to_numpy())
        first_doc, stop_doc = np.searchsorted(segment_start + bounds[:-1], wanted)
        bounds = bounds[first_doc : stop_doc + 1]
        packed = simple8b.PackedValues(
            np.frombuffer(segment["words"].as_buffer(), "<u8"),
            segment["block_offsets"].values.to_numpy(),
        )
        first_block = bounds[0] // simple8b.BLOCK_VALUES
        ids = simple8b.decode(
            packed, first_block, -(-bounds[-1] // simple8b.BLOCK_VALUES)
        )
        offsets = bounds - first_block * simple8b.BLOCK_VALUES
        yield {
            "doc_id": segment["doc_ids"].values[first_doc:stop_doc],
            "start": segment_start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": split_bytes(
                ids.astype(_TOKEN_ID_DTYPE).view(np.uint8),
                offsets * _TOKEN_ID_DTYPE.itemsize,
            ),
        }
