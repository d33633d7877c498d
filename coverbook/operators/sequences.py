"""Skew-tolerant window functions (lag, running sum, ...) that split hot keys.

A plain window sorts all rows of a key in one task. `OrderedGroups` samples the data, splits each
key that is too large for one task into contiguous ranges (*slices*), and runs the window per slice.
Values that carry over between slices are computed from one partial aggregate per slice and joined
back. Sampling only affects how the work is divided; the result is exact for any slice boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    from_json,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from coverbook.runtime import materialize

# Session config: keys with fewer rows than this are never split.
MIN_SLICE_ROWS_SETTING = "spark.coverbook.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Caps the sample, the boundary list and the broadcast partial aggregates for any input size.
MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowAggregate:
    """A window function that can be computed per slice and then merged across slices.

    The fields after ``value`` are SQL templates. ``over`` is the window expression, applied to both
    rows and partial aggregates. ``summary`` aggregates a slice's values, given their positions.
    ``combined`` merges the result within a slice with the value carried over from other slices.
    """

    value: Column
    over: str
    summary: str
    combined: str = "coalesce({own}, {inherited})"


def previous(*columns: str) -> WindowAggregate:
    """Get the previous row's ``columns`` as a struct; null for the key's first row."""
    return WindowAggregate(
        struct(*columns), "lag({value}) OVER ({window})", "max_by({value}, {position})"
    )


def next_non_null(value: Column) -> WindowAggregate:
    """Get the first non-null ``value`` in the key's following rows; null if there is none."""
    return WindowAggregate(
        value,
        "lead({value}) IGNORE NULLS OVER ({window})",
        "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
    )


def sum_before(value: Column) -> WindowAggregate:
    """Sum ``value`` over the key's preceding rows; 0 if there are no non-null values."""
    return WindowAggregate(
        value,
        f"zeroifnull(sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME}))",
        "sum({value})",
        "{own} + zeroifnull({inherited})",
    )


def max_before(value: Column) -> WindowAggregate:
    """Get the maximum ``value`` over the key's preceding rows; null if there is none."""
    return WindowAggregate(
        value,
        f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "max({value})",
        "greatest({own}, {inherited})",
    )


class OrderedGroups:
    """A window partitioned by ``key`` and sorted by ``order_by`` (ascending, nulls first).

    ``like`` is eagerly counted and sampled to detect hot keys. It only needs a distribution similar
    to that of the rows to be scanned, so pass a DataFrame from before any shuffle where possible.
    """

    def __init__(self, key: str, order_by: Sequence[str], *, like: DataFrame):
        self.key = key
        self.order = tuple(order_by)
        self._hot_keys: list = []
        self._slice: Column | None = None
        self._find_cuts(like.select(key, *order_by))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Drop rows with a null key and, if there are no hot keys, repartition by key.

        Other per-key transformations can then share a shuffle with the `scan` that follows them.
        """
        rows = rows.filter(isnotnull(self.key))
        return rows if self._hot_keys else rows.repartition(self.key)

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate. Rows with a null key are dropped."""
        rows = rows.filter(isnotnull(self.key))
        values = {f"_{name}": agg.value for name, agg in aggregates.items()}
        order_by = ", ".join(self.order)
        if not self._hot_keys:
            return _apply_window_aggregates(
                rows.withColumns(values), aggregates, self.key, order_by
            )

        sliced = materialize(rows.withColumn("_slice", self._slice)).withColumns(values)
        partials = (
            sliced.filter(col(self.key).isin(self._hot_keys))
            .groupBy(self.key, "_slice")
            .agg(
                *[
                    _partial_aggregate(name, agg, order_by)
                    for name, agg in aggregates.items()
                ]
            )
        )
        aliases = {name: f"_inherited_{name}" for name in aggregates}
        carryover = _apply_window_aggregates(
            partials, aggregates, self.key, "_slice"
        ).withColumnsRenamed(aliases)
        combined = {
            name: expr(agg.combined.format(own=name, inherited=aliases[name]))
            for name, agg in aggregates.items()
        }
        return (
            _apply_window_aggregates(
                sliced, aggregates, f"{self.key}, _slice", order_by
            )
            .join(broadcast(carryover), [self.key, "_slice"], "left")
            .withColumns(combined)
            .selectExpr(*[f"`{name}`" for name in rows.columns], *aggregates)
        )

    def _find_cuts(self, sort_keys: DataFrame) -> None:
        """Find slice boundaries: sample about ``step`` rows per slice and split at every step."""
        conf = sort_keys.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(_SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
        min_slice_rows = int(
            conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        total_rows = sort_keys.count()
        rows_per_slice = max(min_slice_rows, math.ceil(total_rows / num_slices))
        if total_rows <= rows_per_slice:
            return

        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sort_key = struct(self.key, *self.order)
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(*self.order)
        )
        self._hot_keys, num_boundaries, boundaries = (
            sort_keys.sample(step / rows_per_slice, seed=0)
            .filter(isnotnull(self.key))
            .withColumn("_nth", row_number)
            .filter(col("_nth") % step == 0)
            .agg(collect_set(self.key), count("*"), to_json(collect_list(sort_key)))
            .first()
        )
        if self._hot_keys:
            boundaries = sort_array(
                from_json(lit(boundaries), ArrayType(sort_keys.schema))
            )
            is_hot = col(self.key).isin(self._hot_keys)
            self._slice = when(
                is_hot, _bisect_right(boundaries, num_boundaries, sort_key)
            ).otherwise(0)


def _apply_window_aggregates(
    rows: DataFrame,
    aggregates: dict[str, WindowAggregate],
    partition_by: str,
    order_by: str,
) -> DataFrame:
    """Replace each aggregate's input column ``_<name>`` with its result column ``<name>``."""
    window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    window_exprs = [
        f"{agg.over.format(value=f'_{name}', window=window)} AS {name}"
        for name, agg in aggregates.items()
    ]
    return rows.selectExpr("*", *window_exprs).drop(
        *[f"_{name}" for name in aggregates]
    )


def _partial_aggregate(name: str, agg: WindowAggregate, order_by: str) -> Column:
    agg_expr = agg.summary.format(value=f"_{name}", position=f"struct({order_by})")
    return expr(agg_expr).alias(f"_{name}")


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    strides = lit([2**bit for bit in reversed(range(length.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        can_advance = try_element_at(sorted_array, index + stride) <= value
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance)
