"""Resolve foreign keys between star schema tables by looking up their surrogate keys."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from coverbook.functions.text import normalize_code
from coverbook.operators.columns import union_all
from coverbook.operators.joins import (
    join_as_of,
    broadcast_if_small,
    drop_zero_length_versions,
    lookup,
    semi_join,
    prune_by_keys,
    anti_join,
)
from coverbook.runtime import materialize, run_concurrently
from coverbook.sources.warehouse import Bookmark, Warehouse
from coverbook.star.tables import MIN_EFFECTIVE_DATE, VALIDITY_COLUMNS, StarTable

# Returns a table's stored rows on or after a date, plus any with unresolved foreign keys.
RowsSinceLoader = Callable[[date], DataFrame]


@dataclass(frozen=True)
class ForeignKey:
    """A reference to ``parent``. ``more`` lists extra parent columns to copy along with its key.

    Column ``by`` holds the name to look up by code or, for an SCD2 parent, the as-of date.
    """

    parent: StarTable
    by: str
    more: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns added when this foreign key is resolved."""
        return (self.parent.primary_key, *self.more)

    def versions(self, stored: DataFrame) -> DataFrame:
        """Drop zero-length parent versions and select the columns needed for the as-of join."""
        return drop_zero_length_versions(stored).select(
            self.parent.business_key, *self.columns, *VALIDITY_COLUMNS
        )


class ForeignKeyResolver:
    """Resolves a table's foreign keys during a single load."""

    def __init__(
        self, warehouse: Warehouse, table: StarTable, *foreign_keys: ForeignKey
    ):
        self._warehouse = warehouse
        self._is_increment = warehouse.folder(table.name).version() > 0
        self._links = [
            (fk, Bookmark(warehouse, fk.parent.name, table.name)) for fk in foreign_keys
        ]

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the columns of all foreign keys; null where no parent row matches."""
        return self.attach_lookups(self.attach_versions(rows))

    def attach_lookups(self, rows: DataFrame) -> DataFrame:
        """Add the foreign key columns for lookup tables, joining on the normalized code."""
        for fk, _ in self._links:
            if fk.parent.business_key is None:
                (code,), parents = fk.parent.unique, fk.parent.read(self._warehouse)
                with_code = rows.withColumn(code, normalize_code(fk.by))
                rows = lookup(with_code, parents.select(code, *fk.columns), code).drop(
                    code
                )
        return rows

    def attach_versions(self, rows: DataFrame) -> DataFrame:
        """Add the foreign key columns for SCD2 dimensions, using as-of joins.

        An incremental load prunes each dimension to the incoming keys to avoid a full shuffle.
        """
        resolved = rows = materialize(rows) if self._is_increment else rows
        for fk, _ in self._links:
            if (key := fk.parent.business_key) is not None:
                parents = fk.parent.read(self._warehouse)
                if self._is_increment:
                    parents = prune_by_keys(parents, rows.select(key))
                resolved = join_as_of(resolved, fk.versions(parents), key, fk.by)
        return resolved

    def outdated(self, load_rows_since: RowsSinceLoader) -> DataFrame | None:
        """Return the stored rows with stale foreign keys, or None if no parent table has changed.

        A key becomes stale when a parent arrives after the rows that reference it, or when a
        late-arriving file rewrites the parent's history. A row may appear once per foreign key.
        """
        changed = [
            (fk, bookmark) for fk, bookmark in self._links if not bookmark.is_current
        ]
        if not changed:
            return None
        searches = [
            partial(self._overtaken, fk, bookmark, load_rows_since)
            for fk, bookmark in changed
        ]
        return union_all(run_concurrently(self._warehouse.spark, *searches))

    def settle(self) -> None:
        """Advance the bookmarks to mark the foreign keys as current as of the start of the load."""
        for _, bookmark in self._links:
            bookmark.advance()

    def _overtaken(
        self, fk: ForeignKey, bookmark: Bookmark, load_rows_since: RowsSinceLoader
    ) -> DataFrame:
        key = fk.parent.business_key
        is_unresolved = isnull(fk.parent.primary_key)
        if key is None:
            # A code's surrogate key never changes, so only unresolved rows can be affected.
            return load_rows_since(MIN_EFFECTIVE_DATE).filter(
                is_unresolved & isnotnull(fk.by)
            )

        changed = fk.versions(bookmark.added())
        start_date = MIN_EFFECTIVE_DATE
        if (previous := bookmark.table_then()) is not None:
            previous = prune_by_keys(fk.versions(previous), changed.select(key))
            intervals = previous.select(*fk.columns, *VALIDITY_COLUMNS).toDF(
                *fk.columns, "_from", "_to"
            )
            is_contained = expr(
                "_from <= effective_from AND (_to IS NULL OR effective_to <= _to)"
            )
            changed = anti_join(
                changed, intervals, fk.columns, nulls_match=True, where=is_contained
            )
            changed = materialize(changed)
            existing_key_changes = semi_join(
                changed, previous.select(key).distinct(), key
            )
            start_date = (
                existing_key_changes.agg(F.min("effective_from")).first()[0] or date.max
            )

        candidates = load_rows_since(start_date).filter(
            is_unresolved | (col(fk.by) >= start_date)
        )
        candidates = prune_by_keys(candidates, changed.select(key))
        renames = {name: f"_new_{name}" for name in fk.columns}
        old_keys = struct(*renames)
        new_keys = struct(
            *[col(temp_name).alias(name) for name, temp_name in renames.items()]
        )
        resolved = join_as_of(
            candidates, changed.withColumnsRenamed(renames), key, fk.by
        )
        is_matched = isnotnull(renames[fk.parent.primary_key])
        return resolved.filter(is_matched & (old_keys != new_keys)).drop(
            *renames.values()
        )


def with_lookup_codes(
    rows: DataFrame, warehouse: Warehouse, *lookups: StarTable
) -> DataFrame:
    """Add the code column of each lookup table, joining on its surrogate key."""
    for table in lookups:
        codes = table.read(warehouse).select(table.primary_key, *table.unique)
        rows = lookup(rows, codes, table.primary_key)
    return rows


def with_version_row_ids(
    rows: DataFrame, warehouse: Warehouse, *scd2_tables: StarTable
) -> DataFrame:
    """Add ``<entity>_row_id``, the ID of the feed row that opened each referenced version.

    Each distinct surrogate key is looked up in its dimension. Most equal the opening ``row_id``,
    so only the mismatches are joined back. This avoids a shuffle as long as they can be broadcast.
    """
    result = rows
    for table in scd2_tables:
        key = table.primary_key
        opening_row_ids = table.read(warehouse).selectExpr(key, "row_id AS _opener")
        referenced = lookup(rows.select(key).distinct(), opening_row_ids, key)
        mismatches = referenced.filter(f"NOT (_opener <=> {key})").withColumn(
            "_differs", lit(True)
        )
        result = (
            lookup(result, broadcast_if_small(materialize(mismatches)), key)
            .withColumn(
                key.replace("_sk", "_row_id"), expr(f"if(_differs, _opener, {key})")
            )
            .drop("_opener", "_differs")
        )
    return result


def read_resolved_table(warehouse: Warehouse, table: StarTable) -> DataFrame:
    """Read a table, adding the lookup code or opening feed row ID for each foreign key."""
    lookups = [parent for parent in table.foreign_keys if parent.unique]
    scd2_tables = [parent for parent in table.foreign_keys if parent.business_key]
    with_codes = with_lookup_codes(table.read(warehouse), warehouse, *lookups)
    return with_version_row_ids(with_codes, warehouse, *scd2_tables)
