"""Running vectorised Python inside Spark tasks, on a bounded amount of text at a time."""

import io
import re
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from contextvars import Context
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import coverbook
from coverbook.llm.arrays import flatten_bytes, slice_by_size
from coverbook.runtime import scratch_folder
from coverbook.sources.folders import hadoop_path

SLICE_BYTES = 1 << 20

# Columns by name, as Arrow or NumPy arrays or as lists.
Columns = Mapping[str, object] | pa.RecordBatch

_SPACE = re.compile(rb"\s")
_contexts_with_package = weakref.WeakSet()


def map_batches(
    rows: DataFrame,
    function: Callable[..., Iterable[Columns]],
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Replace each partition by what ``function(batches, **options)`` yields."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(
            (batch for batch in batches if batch.num_rows), **options
        ):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The worker process outlives the task, and would sit on the memory of its largest batch.
        pa.default_memory_pool().release_unused()

    run.__name__ = function.__name__
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame,
    function: Callable[..., Columns],
    schema: StructType | str,
    *,
    slice_bytes: int = SLICE_BYTES,
    **options,
) -> DataFrame:
    """Replace each of the `slices` of a partition by ``function(slice, **options)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (function(part, **options) for part in iter_slices(batches, slice_bytes))

    run.__name__ = function.__name__
    return map_batches(rows, run, schema)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``slice_bytes`` of ``text``, or of one row."""
    for batch in batches:
        _, bounds = flatten_bytes(batch["text"])
        yield from (batch[part] for part in slice_by_size(bounds, slice_bytes))


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a slice, cut between words, so that few words are held at once."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + SLICE_BYTES)
        stop = space.end() if space else len(text)
        yield text[start:stop]
        start = stop


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The columns of a batch by name."""
    return dict(zip(batch.column_names, batch.columns))


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once, unless it came in an archive that they have too."""
    package = Path(coverbook.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    # Executors that join later fetch the archive too, so it lies outside of any scratch scope.
    location = (
        f"{Context().run(scratch_folder, spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    )
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(content.getvalue())
    spark.sparkContext.addPyFile(filesystem.makeQualified(path).toUri().toString())
    _contexts_with_package.add(spark.sparkContext)
