"""Equi-joins and point-in-time joins between large tables and dimensions.

Spark broadcasts a join side that it estimates to be small. Otherwise adaptive query execution (AQE)
splits skewed partitions, but only if both sides come directly from a shuffle and nothing downstream
reuses the join's partitioning. Deduplicating a dimension on the join key breaks the first
condition, and grouping the result by that key breaks the second. These joins use null-safe
equality, which makes Spark partition on derived expressions, so both conditions always hold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from coverbook.runtime import materialize, run_concurrently

# Session config: the maximum measured in-memory size of a broadcast join side.
BROADCAST_BYTES_SETTING = "spark.coverbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 16

# Approximate limit on the versions compared with each row in a point-in-time join.
VERSIONS_PER_PERIOD = 32
# Approximate limit on the matches per row and salt bucket in a one-to-many join.
MATCHES_PER_SALT = 100
# Maximum number of keys, or key ranges, in a filter pushed down for file skipping.
MAX_PUSHDOWN_KEYS = 200

_VALIDITY_ALIASES = {"effective_from": "_from", "effective_to": "_to"}


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether ``rows`` is small enough to broadcast. Assumes no nested columns."""
    dtypes = rows.dtypes
    string_sizes = [
        f"nvl(octet_length(`{name}`), 0)" for name, dtype in dtypes if dtype == "string"
    ]
    row_bytes = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(dtypes)}L", *string_sizes]
    )
    threshold = rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (rows.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= int(threshold)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its measured size is within the threshold.

    The extra job pays off when the input is cheap to compute and Spark greatly overestimates its
    size, such as after a selective filter: broadcasting avoids shuffling the other join side.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    *,
    how: str = "left",
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``other`` on the keys in ``on``, adding the non-key columns of ``other``.

    ``where`` is an additional join condition. Null keys match only if ``nulls_match`` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        other = other.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(
    rows: DataFrame, keys: DataFrame, on: str | Sequence[str], **options
) -> DataFrame:
    """Return the ``rows`` whose key is in ``keys``, which should be distinct."""
    return lookup(rows, keys, on, how="left_semi", **options)


def anti_join(
    rows: DataFrame, keys: DataFrame, on: str | Sequence[str], **options
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``keys``, which should be distinct."""
    return lookup(rows, keys, on, how="left_anti", **options)


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` not in ``existing``, using a null-safe anti join on ``key_cols``."""
    existing = prune_by_keys(existing, rows.select(key_cols[0]))
    existing_keys = broadcast_if_small(existing.select(*key_cols).distinct())
    return anti_join(rows, existing_keys, key_cols, nulls_match=True)


def lookup_many(
    rows: DataFrame, other: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from ``other`` with a one-to-many left join that handles skewed keys.

    AQE can't split the right side of a left join. If ``other`` is too large to broadcast, its
    skewed keys are therefore salted with a hash of the whole row, and the matching left rows are
    replicated to every salt bucket.
    """
    unsalted = other.select(key, *columns)
    if fits_broadcast(unsalted):
        return lookup(rows, broadcast(unsalted), key)
    other = other.filter(isnotnull(key)).selectExpr(
        key, *columns, "xxhash64(*) AS _hash"
    )
    num_salts = ceil(F.count("*") / MATCHES_PER_SALT).alias("_shares")
    skewed_keys = materialize(other.groupBy(key).agg(num_salts).filter("_shares > 1"))
    if skewed_keys.isEmpty():
        return lookup(rows, unsalted, key)

    other = lookup(other, skewed_keys, key).withColumn(
        "_share", expr("pmod(_hash, nvl(_shares, 1))")
    )
    all_salts = expr("explode(sequence(0, nvl(_shares, 1) - 1))")
    rows = lookup(rows, skewed_keys, key).withColumn("_share", all_salts)
    joined = lookup(rows, other.drop("_shares"), [key, "_share"])
    return joined.filter("_shares IS NULL OR _hash IS NOT NULL").drop(
        "_shares", "_share", "_hash"
    )


class IncrementalKeyFilter:
    """Filters a table to the keys present in an incremental batch.

    A small set of ``keys`` is pushed down as a filter for file skipping; a larger set is broadcast.
    A set too large to broadcast needs a shuffle join, which ``shuffles`` reports in advance.
    """

    def __init__(self, keys: DataFrame):
        (self._key,) = keys.columns
        distinct_keys = keys.dropna().distinct()
        self._listed = [row[0] for row in distinct_keys.take(MAX_PUSHDOWN_KEYS + 1)]
        self._are_many = len(self._listed) > MAX_PUSHDOWN_KEYS
        self.shuffles = self._are_many and not fits_broadcast(distinct_keys)
        self._keys = distinct_keys if self.shuffles else broadcast(distinct_keys)

    def affected(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the batch's keys."""
        if not self._are_many:
            return rows.filter(col(self._key).isin(self._listed))
        return semi_join(rows, self._keys, self._key)


def prune_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter ``table`` for a join, keeping rows whose key is in ``keys`` or is null.

    The table is returned unchanged if Spark would broadcast it anyway, which avoids evaluating the
    keys, or if filtering it would require a shuffle.
    """
    conf = table.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(size_bytes)) <= conf.autoBroadcastJoinThreshold():
        return table
    key_filter = IncrementalKeyFilter(keys)
    is_null_key = isnull(keys.columns[0])
    if key_filter.shuffles:
        return table
    return key_filter.affected(table.filter(~is_null_key)).union(
        table.filter(is_null_key)
    )


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a filter of at most `MAX_PUSHDOWN_KEYS` ranges covering the string column ``key``.

    Keys are grouped by the longest prefixes that yield few enough ranges. In files sorted by key,
    an old outlier key then adds only its own range to the scan, rather than every key after it.
    """
    prefixes = [
        expr(f"left({key}, length({key}) - {n})") for n in (0, 1, 2, 3, 4, 6, 8, 12, 16)
    ]
    counts = rows.agg(*map(approx_count_distinct, prefixes)).first()
    candidates = [
        prefix
        for prefix, count in zip(prefixes, counts)
        if count <= MAX_PUSHDOWN_KEYS / 2
    ]
    ranges = rows.groupBy(*candidates[:1]).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    predicates = [col(key).between(row.low, row.high) for row in ranges.collect()] or [
        lit(False)
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def drop_zero_length_versions(versions: DataFrame) -> DataFrame:
    """Keep the versions valid for at least one day, leaving at most one per key and day."""
    return versions.filter("effective_to IS NULL OR effective_from < effective_to")


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each row to the version of its key that is valid on ``date_col``.

    ``versions`` has ``effective_from`` and an exclusive ``effective_to`` (null while open), and its
    intervals must not overlap within a key. Keys with a long history are also joined on calendar
    period, which avoids comparing each of their rows with every version.
    """
    versions = drop_zero_length_versions(versions).withColumnsRenamed(_VALIDITY_ALIASES)
    is_valid = expr(f"_from <= `{date_col}` AND (_to IS NULL OR `{date_col}` < _to)")
    long_histories = _find_long_histories(versions, key)
    no_long_histories, can_broadcast = run_concurrently(
        versions.sparkSession, long_histories.isEmpty, lambda: fits_broadcast(versions)
    )
    if no_long_histories:
        versions = broadcast(versions) if can_broadcast else versions
        return lookup(rows, versions, key, where=is_valid).drop("_from", "_to")

    long_histories = materialize(long_histories)
    versions = _explode_periods(
        versions.filter(isnotnull(key)), long_histories, key, "_from", "_to"
    )
    versions = versions.drop("_first", "_last")
    versions = broadcast_if_small(versions) if can_broadcast else versions
    rows = lookup(rows, long_histories, key).withColumn("_period", _period(date_col))
    joined = lookup(rows, versions, [key, "_period"], nulls_match=True, where=is_valid)
    return joined.drop("_from", "_to", "_first", "_last", "_period")


def join_overlapping_versions(
    rows: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Join each row to every overlapping version of its key, clipping its interval to the overlap.

    Both sides have ``effective_from`` and ``effective_to``, and a key's versions must have no gaps.
    A row whose key has no versions is kept once, with nulls. As in `join_as_of`, long histories are
    also joined on period; each pair is kept only in the period where its overlap starts.
    """
    versions = (
        drop_zero_length_versions(versions)
        .filter(isnotnull(key))
        .withColumnsRenamed(_VALIDITY_ALIASES)
    )
    long_histories = materialize(_find_long_histories(versions, key))
    start = greatest("effective_from", "_from")
    end = least("effective_to", "_to")
    overlaps = end.isNull() | (start < end)
    if long_histories.isEmpty():
        joined = lookup(rows, versions, key, where=overlaps)
    else:
        versions = _explode_periods(versions, long_histories, key, "_from", "_to")
        rows = _explode_periods(
            rows, long_histories, key, "effective_from", "effective_to"
        )
        keys = [key, "_period"]
        versions = versions.drop("_first", "_last")
        joined = lookup(rows, versions, keys, nulls_match=True, where=overlaps)
        joined = joined.filter(col("_period").eqNullSafe(_period(start)))
    clipped = joined.withColumns({"effective_from": start, "effective_to": end})
    return clipped.drop("_from", "_to", "_first", "_last", "_period")


def _find_long_histories(versions: DataFrame, key: str) -> DataFrame:
    """Return keys with over `VERSIONS_PER_PERIOD` versions and their first and last change date."""
    return (
        versions.groupBy(key)
        .agg(
            F.min("_to").alias("_first"),
            F.max("_from").alias("_last"),
            F.count("*").alias("_n"),
        )
        .filter(col("_n") > VERSIONS_PER_PERIOD)
        .drop("_n")
    )


def _explode_periods(
    rows: DataFrame, long_histories: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Explode the rows of long-history keys into one row per ``_period`` of their interval."""
    periods = sequence(_period(start), _period(coalesce(end, "_last")))
    return lookup(rows, long_histories, key).withColumn(
        "_period", explode_outer(periods)
    )


def _period(date_col: Column | str) -> Column:
    """Return a date's period, clamped to the key's change dates; null for short histories."""
    clamped = least(greatest(date_col, "_first"), "_last")
    return when(isnotnull("_last"), floor(unix_date(clamped) / VERSIONS_PER_PERIOD))
