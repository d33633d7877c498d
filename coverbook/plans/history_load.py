"""Upsert rows into an SCD Type 2 dimension table, handling out-of-order arrivals.

The versions alone are not enough to apply a late-arriving row: if A is resent unchanged on day 3
and B arrives later, dated day 2, the day 3 row becomes a new version. Unchanged rows are therefore
stored with the versions, in the same write, but hidden from the table's readers.

The table is partitioned by the period in which a version ended. An upsert reads only the affected
keys, from the period of its earliest row onward, and writes only the rows that change.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, year

from coverbook.operators.columns import union_all
from coverbook.operators.history import Scd2Spec
from coverbook.operators.joins import IncrementalKeyFilter
from coverbook.plans.steps import counted
from coverbook.runtime import materialize, run_concurrently, scratch_scope
from coverbook.sources.warehouse import (
    SET_ASIDE_COLUMN,
    OPEN_PARTITION,
    Warehouse,
    rejects_table_name,
)

# Partition column. Current versions are stored in the open partition.
CLOSED_IN = "closed_in"


def _identity(versions: DataFrame) -> DataFrame:
    return versions


@dataclass(frozen=True)
class Scd2Table:
    """An SCD Type 2 dimension table in the warehouse.

    ``describe`` adds the ``derived`` columns, such as foreign keys and hashes, before writing.
    ``period`` maps a change date to its partition value. ``surrogate`` names a column of unique
    surrogate keys supplied by the input; a version's key never changes once it is written.
    """

    warehouse: Warehouse
    name: str
    history: Scd2Spec
    describe: Callable[[DataFrame], DataFrame] = _identity
    derived: tuple[str, ...] = ()
    period: Callable[[Column], Column] = year
    surrogate: str | None = None

    def upsert(
        self, incoming: DataFrame, *, redo: DataFrame | None = None
    ) -> DataFrame:
        """Expire the versions changed by ``incoming``, insert the new ones and return the table.

        Rows with a null key are quarantined. The upsert is idempotent, so it is safe to retry.
        ``redo`` gives the key and partition of versions whose derived columns need recomputing.
        """
        key = self.history.key
        spark = self.warehouse.spark
        rejects = incoming.filter(isnull(key)).withColumn("reason", lit(f"no {key}"))
        with scratch_scope(spark):
            merged, _ = run_concurrently(
                spark,
                lambda: self._merge(incoming, redo),
                lambda: self.warehouse.append_unseen(
                    rejects_table_name(self.name), rejects, self.history.order
                ),
            )
        return merged

    def _merge(self, incoming: DataFrame, redo: DataFrame | None) -> DataFrame:
        existing = self.warehouse.find(self.name, with_aside=True)
        if existing is None:
            with counted(
                self._rebuilt(incoming), self.name, f"NOT {SET_ASIDE_COLUMN}"
            ) as versions:
                return self.warehouse.replace(
                    self.name, versions, partition_by=CLOSED_IN
                )

        key = self.history.key
        period = self.period(col(self.history.changed_on))
        affected_keys = incoming.select(key, period.alias(CLOSED_IN))
        affected_keys = (
            affected_keys if redo is None else affected_keys.unionByName(redo)
        )
        min_period, key_filter = run_concurrently(
            self.warehouse.spark,
            lambda: affected_keys.agg(F.min(CLOSED_IN)).first()[0],
            lambda: IncrementalKeyFilter(affected_keys.select(key)),
        )
        if min_period is None:
            return self.warehouse.read(self.name)

        before = materialize(
            key_filter.affected(existing.filter(col(CLOSED_IN) >= min_period))
        )
        after = self._rebuilt(
            union_all([self._as_observed(before), incoming]), self.surrogate
        )
        return self.warehouse.update(self.name, before, after, self.history.order)

    def _as_observed(self, existing: DataFrame) -> DataFrame:
        """Convert stored rows back to input rows, keeping the start date if it may be backdated."""
        start_col, end_col = self.history.interval
        if self.surrogate:
            existing = existing.withColumn("published", ~col(SET_ASIDE_COLUMN))
        df = existing.drop(
            end_col, "is_current", CLOSED_IN, SET_ASIDE_COLUMN, *self.derived
        )
        return df if self.history.backdate_to else df.drop(start_col)

    def _rebuilt(self, df: DataFrame, surrogate_key: str | None = None) -> DataFrame:
        audit_cols = ["load_ts"] if "load_ts" in df.columns else []
        timeline = self.describe(self.history.timeline(df, audit_cols, surrogate_key))
        end_date = expr(
            f"if(opens_version, {self.history.interval[1]}, {self.history.changed_on})"
        )
        partition = coalesce(self.period(end_date), lit(OPEN_PARTITION)).cast("int")
        result = timeline.withColumns(
            {CLOSED_IN: partition, SET_ASIDE_COLUMN: expr("NOT opens_version")}
        )
        return result.drop("opens_version")
