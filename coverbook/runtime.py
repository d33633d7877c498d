"""Runtime utilities for multi-step jobs: shared scratch storage and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from coverbook.sources.folders import hadoop_path

# Codec for warehouse tables and scratch files. Unlike Snappy, zstd also compresses ids and hashes.
COMPRESSION = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coverbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Make a new folder below ``spark.checkpoint.dir``.

    It lasts until the enclosing `scratch_scope` ends, or else until the application does.
    """
    scope_dir = _scope.get()
    scratch_dir = (
        f"{scope_dir or _get_checkpoint_dir(spark)}/coverbook-{uuid.uuid4().hex}"
    )
    filesystem, path = hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    if scope_dir is None:
        filesystem.deleteOnExit(path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit to limit disk usage in long-running jobs."""
    scope_dir = scratch_folder(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, path = hadoop_path(spark, scope_dir)
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage once and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so no write is left running.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(action))
            for action in actions
        ]
    return [future.result() for future in futures]
