"""Build slowly changing dimension (SCD) Type 2 versions from successive records of a key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from coverbook.operators.sequences import (
    OrderedGroups,
    next_non_null,
    max_before,
    previous,
)


@dataclass(frozen=True)
class Scd2Spec:
    """Change tracking rules for an SCD Type 2 dimension.

    With rows sorted by ``order``, a row opens a version if it is the first for its ``key`` or
    differs from the previous row in a ``tracked`` column, using null-safe equality. Rows with a
    null key are dropped.

    ``interval`` names the columns for a version's start and exclusive end. ``backdate_to`` sets the
    start date of every first version, so that older facts still match one. ``screen`` filters out
    rows that should be ignored, such as duplicates, before change detection.
    """

    key: str
    tracked: tuple[str, ...]
    order: tuple[str, ...]
    interval: tuple[str, str] = ("valid_from", "valid_to")
    backdate_to: date | None = None
    screen: Callable[[DataFrame], DataFrame] | None = None

    @property
    def changed_on(self) -> str:
        """The change date column, which is the first column of ``order`` and is never null."""
        return self.order[0]

    def compared(self, df: DataFrame) -> DataFrame:
        """Return the eligible rows with their ``previous`` tracked values and ``opens_version``.

        ``previous`` is a struct, and is null on a key's first row.
        """
        return self._compared(OrderedGroups(self.key, self.order, like=df), df)

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the rows that open a version, with the superseded values in ``previous``."""
        return _filter_version_starts(self.compared(df))

    def timeline(
        self,
        df: DataFrame,
        tiebreakers: Sequence[str] = (),
        surrogate_key: str | None = None,
    ) -> DataFrame:
        """Return the eligible rows with ``opens_version`` and, where true, the validity interval.

        Rows that tie on ``order`` are deduplicated, keeping the lowest by ``tiebreakers``.
        ``df`` may extend a stored history: a key's first row keeps any existing start date.

        ``surrogate_key`` names a column of unique keys, with those of stored versions flagged as
        ``published``. If a late-arriving row with the same tracked values becomes the start of such
        a version, it swaps keys with the row that previously opened it. This keeps the version's
        key stable and all keys unique.
        """
        groups = OrderedGroups(self.key, (*self.order, *tiebreakers), like=df)
        is_tie = " AND ".join(f"{name} <=> previous.{name}" for name in self.order)
        compared = self._compared(groups, df).filter(f"NOT ({is_tie})")
        start_col, end_col = self.interval
        start = col(self.changed_on)
        if self.backdate_to:
            stored_start = start_col if start_col in df.columns else lit(None)
            first_start = coalesce(stored_start, lit(self.backdate_to))
            start = when(isnull("previous"), first_start).otherwise(start)
        with_start = compared.withColumn(start_col, start).drop("previous")
        next_start = next_non_null(expr(f"if(opens_version, {self.changed_on}, NULL)"))
        if surrogate_key is None:
            with_end = groups.scan(with_start, **{end_col: next_start})
            return with_end.withColumn("is_current", isnull(end_col))

        key_struct = struct(
            *self.order, "opens_version", col(surrogate_key).alias("key")
        )
        neighbours = {
            "next_holder": next_non_null(
                when(expr("opens_version OR published"), key_struct)
            ),
            "opener": max_before(when(col("opens_version"), key_struct)),
        }
        swapped_key = expr(f"""CASE
            WHEN opens_version AND NOT next_holder.opens_version THEN next_holder.key
            WHEN published AND NOT opens_version THEN opener.key
            ELSE {surrogate_key} END""")
        with_end = groups.scan(with_start, **{end_col: next_start}, **neighbours)
        with_keys = with_end.withColumns(
            {"is_current": isnull(end_col), surrogate_key: swapped_key}
        )
        return with_keys.drop(*neighbours)

    def versions(self, df: DataFrame) -> DataFrame:
        """Return the rows that open a version, with the validity interval and ``is_current``.

        Multiple changes on the same day produce versions with an empty interval.
        """
        return _filter_version_starts(self.timeline(df))

    def _compared(self, groups: OrderedGroups, df: DataFrame) -> DataFrame:
        # Repartition first to avoid shuffling the copy of the tracked values in ``previous``.
        df = groups.gather(df)
        if self.screen:
            df = self.screen(df)
        is_unchanged = " AND ".join(
            f"{name} <=> previous.{name}" for name in self.tracked
        )
        with_previous = groups.scan(df, previous=previous(*self.tracked, *self.order))
        return with_previous.withColumn(
            "opens_version", expr(f"previous IS NULL OR NOT ({is_unchanged})")
        )


def _filter_version_starts(compared: DataFrame) -> DataFrame:
    return compared.filter("opens_version").drop("opens_version")
