"""Named Parquet tables under one location, with atomic replace, append and update."""

import json
import logging
import re
from collections.abc import Collection, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod
from pyspark.sql.types import StructType

from coverbook.operators.columns import create_empty_df, union_all
from coverbook.operators.joins import (
    fits_broadcast,
    semi_join,
    anti_join,
    filter_new_rows,
)
from coverbook.runtime import COMPRESSION, materialize, run_concurrently, scratch_folder
from coverbook.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    LoadFolder,
    Snapshot,
    create_marker,
    find_paths,
)

log = logging.getLogger(__name__)

# Rows where this column is true are committed in the same write as the table but hidden from normal
# reads. They hold the internal state of the job that loads the table.
SET_ASIDE_COLUMN = "set_aside"

# The partition for rows that are not final yet. It sorts after all period partitions.
OPEN_PARTITION = 2**31 - 1

# After this many merge-on-read patches, the next delete rewrites the affected partitions.
MAX_PATCHES = 64
ROWS_PER_FILE = 2_000_000

_LISTING_CACHE_SIZE = 32
_RETRACTED = "_retracted"
_COMPACTED_LOAD_PATTERN = re.compile(r"load=\d+-compact")
_LOAD_NUMBER_EXPR = "int(substring_index(load, '-', 1))"


class MissingTable(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


def log_table_name(table: str) -> str:
    """Return the name of the log table, which holds every row accepted into ``table``."""
    return f"{table}_log"


def rejects_table_name(table: str) -> str:
    """Return the name of the table of rows rejected from ``table``, each with a ``reason``."""
    return f"{table}_rejects"


class Warehouse:
    """A folder of tables. Readers see only committed writes; see `LoadFolder`.

    A write may carry a ``label`` as an idempotency key. It is skipped if the table already has a
    load with that label, so a step can be safely retried after a crash.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        # Committed loads are immutable, so file listings of recently read snapshots can be cached.
        self._listed = lru_cache(maxsize=_LISTING_CACHE_SIZE)(self._list)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, scratch_folder(spark))

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Warehouse":
        """Return the warehouse at ``location``, or a temporary one if ``location`` is None."""
        return cls.temporary(spark) if location is None else cls(spark, location)

    def folder(self, table: str) -> LoadFolder:
        """Return the folder that holds a table's loads."""
        if not re.fullmatch(r"[A-Za-z]\w*", table):
            raise ValueError(f"Not a table name: {table!r}")
        return LoadFolder(self.spark, f"{self.location}/{table}")

    def tables(self) -> list[str]:
        """Return all table names, sorted."""
        markers = find_paths(self.spark, f"{self.location}/[A-Za-z]*/load=*/_SUCCESS")
        return sorted({marker.split("/")[-3] for marker in markers})

    def row_counts(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for ``tables`` (default: all); 0 if missing."""
        count_dfs = [create_empty_df(self.spark, "table_name string, row_count bigint")]
        for table in self.tables() if tables is None else tables:
            df = self.read_or_empty(table, StructType())
            count_dfs.append(
                df.selectExpr(f"'{table}' AS table_name", "count(*) AS row_count")
            )
        return union_all(count_dfs)

    def find(
        self,
        table: str,
        *,
        with_aside: bool = False,
        version: int | None = None,
        after: int = 0,
    ) -> DataFrame | None:
        """Read the table, or return None if it was never written. An unreadable table raises.

        ``version`` reads the table as of that load. ``after`` keeps only rows from later loads.
        """
        folder = self.folder(table)
        snapshot = folder.snapshot(version)
        if snapshot is None:
            return None
        df = self._scan(folder.location, snapshot.parts, snapshot.schema)
        if after:
            df = df.filter(f"{_LOAD_NUMBER_EXPR} > {after}")
        if snapshot.retractions:
            # `update` writes tombstones only after checking they are small enough to broadcast.
            tombstones_df = broadcast(self._retracted(folder, snapshot))
            is_older = expr(f"{_LOAD_NUMBER_EXPR} < _retracted_by")
            df = anti_join(
                df, tombstones_df, snapshot.identity, nulls_match=True, where=is_older
            )
        if SET_ASIDE_COLUMN in snapshot.schema.names and not with_aside:
            return df.filter(f"NOT {SET_ASIDE_COLUMN}").drop("load", SET_ASIDE_COLUMN)
        return df.drop("load")

    def read(self, table: str, *, with_aside: bool = False) -> DataFrame:
        """Read the table, raising `MissingTable` if it does not exist."""
        df = self.find(table, with_aside=with_aside)
        if df is None:
            raise MissingTable(f"No table {table} in {self.location}")
        return df

    def set_aside(self, table: str) -> DataFrame:
        """Return the rows stored with the table but flagged by `SET_ASIDE_COLUMN`."""
        return (
            self.read(table, with_aside=True)
            .filter(SET_ASIDE_COLUMN)
            .drop(SET_ASIDE_COLUMN)
        )

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it was never written."""
        df = self.find(table)
        return create_empty_df(self.spark, schema) if df is None else df

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        label: str | None = None,
        partition_by: str | None = None,
        only: Collection[int] | None = None,
    ) -> DataFrame:
        """Replace the table with ``rows``, which may derive from it, and return the stored table.

        For a table partitioned by an integer, such as a month, ``only`` limits the overwrite to the
        given partitions. Other partitions are appended to rather than rewritten.
        """
        folder = self.folder(table)
        kind = "full"
        retained = Snapshot(StructType(), partition_by)
        if only is not None and (snapshot := folder.snapshot()):
            kind = "part"
            retained = _exclude_partitions(folder, snapshot, only)
        self._write(folder, kind, rows, retained, label)
        return self.read(table)

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        label: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append ``rows`` to the table, creating it if needed. Columns are matched by name."""
        folder = self.folder(table)
        retained = folder.snapshot() or Snapshot(StructType(), partition_by)
        self._write(folder, "add", rows, retained, label)

    def append_unseen(
        self, table: str, rows: DataFrame, identity: Sequence[str]
    ) -> None:
        """Append only the ``rows`` whose ``identity`` key is not already in the table."""
        existing_df = self.find(table)
        self.append(
            table,
            (
                rows
                if existing_df is None
                else filter_new_rows(rows, existing_df, identity)
            ),
        )

    def update(
        self,
        table: str,
        before: DataFrame,
        after: DataFrame,
        identity: Sequence[str],
        *,
        label: str | None = None,
    ) -> DataFrame:
        """Replace the stored rows ``before`` with ``after`` and return the updated table.

        Only the diff is written, if there is one. Deletes are recorded as tombstones on the unique
        ``identity`` key and applied at read time (merge-on-read). Once there are too many
        tombstones to broadcast, the affected partitions are rewritten instead.
        """
        folder = self.folder(table)
        snapshot = folder.snapshot()
        snapshot = snapshot._replace(
            identity=[*identity, *filter(None, [snapshot.partition_by])]
        )
        diff_df = materialize(_compute_signed_diff(before, after, identity))
        inserts_df = diff_df.filter("_sign > 0").drop("_sign")
        tombstones_df = deletes_df = diff_df.filter("_sign < 0").select(
            *snapshot.identity
        )
        if snapshot.retractions:
            tombstones_df = deletes_df.union(
                self._retracted(folder, snapshot).select(*snapshot.identity)
            )
        (insert_count, delete_count), can_broadcast = run_concurrently(
            self.spark,
            diff_df.selectExpr("count_if(_sign > 0)", "count_if(_sign < 0)").first,
            lambda: fits_broadcast(tombstones_df),
        )
        if delete_count and can_broadcast and len(snapshot.retractions) < MAX_PATCHES:
            self._write(folder, "patch", inserts_df, snapshot, label, deletes_df)
        elif delete_count:
            df, retained = self._take_out(
                table, snapshot, _collect_partition_values(tombstones_df, snapshot)
            )
            unchanged_df = anti_join(
                df, deletes_df, snapshot.identity, nulls_match=True
            )
            self._write(
                folder, "part", union_all([unchanged_df, inserts_df]), retained, label
            )
        elif insert_count:
            self._write(folder, "add", inserts_df, snapshot, label)
        log.info("%s: %d rows written, %d retracted", table, insert_count, delete_count)
        return self.read(table)

    def compact(self, table: str, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge small files and purge deleted rows in partitions changed since the last compaction.

        Each partition gets at most ``ceil(row count / rows_per_file)`` files.
        """
        folder = self.folder(table)
        snapshot = folder.snapshot()
        if snapshot is None:
            raise MissingTable(f"No table {table} in {self.location}")
        parts = (
            folder.partitions(snapshot)
            if snapshot.partition_by
            else dict.fromkeys(snapshot.parts, 0)
        )
        changed_partitions = {
            value
            for part, value in parts.items()
            if not _COMPACTED_LOAD_PATTERN.match(part)
        }
        if snapshot.retractions:
            changed_partitions |= _collect_partition_values(
                self._retracted(folder, snapshot), snapshot
            )
        if not changed_partitions:
            return
        df, retained = self._take_out(table, snapshot, changed_partitions)
        df = df.selectExpr(
            "*", f"{snapshot.partition_by or 0} AS _part", "xxhash64(*) AS _hash"
        )
        # One row per partition, so this is small enough to broadcast.
        file_counts_df = df.groupBy("_part").agg(
            ceil(count("*") / rows_per_file).alias("_files")
        )
        joined_df = df.join(broadcast(file_counts_df), "_part")
        repartitioned_df = joined_df.repartition("_part", pmod("_hash", "_files"))
        self._write(
            folder,
            "compact",
            repartitioned_df.drop("_part", "_hash", "_files"),
            retained,
        )

    def _take_out(
        self, table: str, snapshot: Snapshot, partitions: Collection[int]
    ) -> tuple[DataFrame, Snapshot]:
        """Return the rows in ``partitions`` and a snapshot of the rest of the table.

        Tombstones are cleared, so ``partitions`` must include every partition that has any.
        """
        df = self.read(table, with_aside=True)
        retained = snapshot._replace(retractions=())
        if snapshot.partition_by is None:
            return df, retained._replace(parts=())
        selected_df = df.filter(col(snapshot.partition_by).isin(*partitions))
        return selected_df, _exclude_partitions(
            self.folder(table), retained, partitions
        )

    def _scan(
        self, base_path: str, parts: Sequence[str], schema: StructType
    ) -> DataFrame:
        read_schema = StructType(schema.fields.copy()).add("load", "string")
        return self._listed(base_path, tuple(parts), read_schema.json())

    def _list(self, base_path: str, parts: tuple[str, ...], schema: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema)))
        return reader.option("basePath", base_path).parquet(
            *[f"{base_path}/{part}" for part in parts]
        )

    def _retracted(self, folder: LoadFolder, snapshot: Snapshot) -> DataFrame:
        key_schema = StructType([snapshot.schema[name] for name in snapshot.identity])
        df = self._scan(
            f"{folder.location}/{_RETRACTED}", snapshot.retractions, key_schema
        )
        return df.selectExpr(
            *snapshot.identity, f"{_LOAD_NUMBER_EXPR} AS _retracted_by"
        )

    def _write(
        self,
        folder: LoadFolder,
        kind: str,
        rows: DataFrame,
        kept: Snapshot,
        label: str | None = None,
        tombstones_df: DataFrame | None = None,
    ) -> None:
        def save(load_name: str) -> None:
            if tombstones_df is not None:
                tombstones_df.write.parquet(
                    f"{folder.location}/{_RETRACTED}/{load_name}"
                )
            partition_columns = [
                name
                for name in (kept.partition_by, SET_ASIDE_COLUMN)
                if name in rows.columns
            ]
            writer = rows.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
                partition_columns
            )
            writer.parquet(
                f"{folder.location}/{load_name}", mode="append", compression=COMPRESSION
            )

        if not label or not folder.has_label(label):
            schema = _merge_schemas(kept.schema, rows.schema)
            folder.write(kind, label, kept._replace(schema=schema), save)


class Bookmark:
    """Tracks the last table version a consumer has processed and the latest version available.

    A consumer advances its bookmark after its own write, giving at-least-once processing: a crash
    in between repeats work but never skips any.
    """

    def __init__(self, warehouse: Warehouse, table: str, consumer: str):
        self._warehouse, self._table = warehouse, table
        folder = warehouse.folder(table)
        self._location = f"{folder.location}/_read_by/{consumer}"
        markers = find_paths(warehouse.spark, f"{self._location}/[0-9]*")
        self.version = max(
            (int(path.rpartition("/")[2]) for path in markers), default=0
        )
        self._latest = folder.version()

    @property
    def is_current(self) -> bool:
        """Whether the consumer has processed every load."""
        return self.version == self._latest

    def added(self) -> DataFrame:
        """Return the stored rows written after the bookmarked version."""
        return self._warehouse.find(self._table, after=self.version)

    def table_then(self) -> DataFrame | None:
        """Return the table as of the bookmark, or None if it is unset or that load was removed."""
        return self._warehouse.find(self._table, version=self.version)

    def advance(self) -> None:
        """Advance the stored bookmark to the version that was latest when it was opened."""
        if not self.is_current:
            create_marker(self._warehouse.spark, f"{self._location}/{self._latest}")


def _compute_signed_diff(
    before: DataFrame, after: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Return rows only in ``after`` with ``_sign`` 1, and rows only in ``before`` with -1.

    Rows with a new ``identity`` key can't cancel out, so they skip the comparison shuffle when the
    existing keys are small enough to broadcast.
    """
    existing_keys_df = before.select(*identity)
    after = after.withColumn("_sign", lit(1))
    new_row_dfs = []
    if fits_broadcast(existing_keys_df):
        new_row_dfs.append(
            anti_join(after, broadcast(existing_keys_df), identity, nulls_match=True)
        )
        after = semi_join(
            after, broadcast(existing_keys_df), identity, nulls_match=True
        )
    signed_df = union_all([after, before.withColumn("_sign", lit(-1))])
    columns = [f"`{name}`" for name in signed_df.columns if name != "_sign"]
    net_df = signed_df.groupBy(*columns).agg(F.sum("_sign").alias("_sign"))
    return union_all([net_df.filter("_sign <> 0"), *new_row_dfs])


def _collect_partition_values(rows: DataFrame, snapshot: Snapshot) -> set[int]:
    return {
        row[0]
        for row in rows.selectExpr(snapshot.partition_by or "0").distinct().collect()
    }


def _exclude_partitions(
    folder: LoadFolder, snapshot: Snapshot, partitions: Collection[int]
) -> Snapshot:
    if snapshot.partition_by is None:
        raise ValueError("Only a partitioned table can be replaced in part.")
    parts = [
        part
        for part, value in folder.partitions(snapshot).items()
        if value not in partitions
    ]
    return snapshot._replace(parts=parts)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raises ValueError if a column's type changes."""
    for field in incoming:
        if (
            field.name in existing.names
            and existing[field.name].simpleString() != field.simpleString()
        ):
            raise ValueError(
                f"Cannot add {field.simpleString()} to a table that holds "
                f"{existing[field.name].simpleString()}"
            )
    return StructType(
        [*existing, *[field for field in incoming if field.name not in existing.names]]
    )
