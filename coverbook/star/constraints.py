"""Validate the star schema's stored tables against their declared constraints.

Covers not-null, unique and foreign key constraints, and one current version per business key.
Each rule is first checked on aggregated key values. Rows are looked up only if a rule is violated.
After a load, only rows written since the last validation are checked, as parent keys are stable.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from coverbook.operators.columns import union_all
from coverbook.operators.joins import lookup, semi_join, prune_by_keys
from coverbook.sources.warehouse import Bookmark, Warehouse, rejects_table_name
from coverbook.star.tables import StarTable


class ConstraintError(ValueError):
    """Raised when stored rows violate a declared constraint."""


class TableReport(NamedTuple):
    """Summary counts for a stored table. ``current_rows`` is None for a non-SCD2 table."""

    table_name: str
    row_count: int
    current_rows: int | None
    rejected_rows: int
    violations: int


def _find_violations(
    warehouse: Warehouse, table: StarTable, fresh: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Map each cross-row rule to the distinct key values that violate it."""
    stored = table.read(warehouse)
    rows_to_check = stored if fresh is None else fresh

    def prune_to_new_keys(rows: DataFrame, name: str) -> DataFrame:
        return rows if fresh is None else prune_by_keys(rows, fresh.select(name))

    violations_by_rule = {}
    for name in (table.primary_key, *table.unique):
        key_counts = (
            prune_to_new_keys(stored, name)
            .filter(isnotnull(name))
            .groupBy(name)
            .count()
        )
        violations_by_rule[f"{name} is repeated"] = key_counts.filter(
            "count > 1"
        ).select(name)

    for parent in table.foreign_keys:
        name = parent.primary_key
        child_keys = rows_to_check.select(name).dropna().distinct()
        parent_keys = prune_to_new_keys(parent.read(warehouse), name).selectExpr(
            name, "true AS found"
        )
        orphan_keys = child_keys.join(parent_keys, name, "left").filter("found IS NULL")
        violations_by_rule[f"{name} is not in {parent.name}"] = orphan_keys.select(name)

    if table.business_key:
        key = table.primary_key
        current = prune_to_new_keys(stored.filter("is_current"), table.business_key)
        duplicate_keys = (
            current.groupBy(table.business_key)
            .agg(F.min(key).alias("first"), F.count("*").alias("count"))
            .filter("count > 1")
        )
        extra_versions = semi_join(
            current, duplicate_keys, table.business_key, where=expr(f"{key} > first")
        )
        violations_by_rule["second current version"] = extra_versions.select(
            key
        ).distinct()
    return violations_by_rule


def _null_rules(table: StarTable) -> list[str]:
    return [f"{name} is null" for name in (table.primary_key, *table.required)]


def violations(warehouse: Warehouse, table: StarTable) -> DataFrame:
    """Return each invalid row's primary key, with the violated rules listed in ``broken``."""
    rows = table.read(warehouse)
    violation_columns = [when(expr(rule), rule) for rule in _null_rules(table)]
    for index, (rule, values) in enumerate(_find_violations(warehouse, table).items()):
        rows = lookup(
            rows, values.withColumn(f"_rule_{index}", lit(rule)), values.columns
        )
        violation_columns.append(col(f"_rule_{index}"))
    violated_rules = array_compact(array(*violation_columns)).alias("broken")
    return rows.select(table.primary_key, violated_rules).filter("size(broken) > 0")


def table_report(
    warehouse: Warehouse, table: StarTable, fresh: DataFrame | None = None
) -> TableReport:
    """Count the table's rows, current versions, quarantined rows and `violations`.

    If ``fresh`` is given, only those rows and their keys are checked; the rest are assumed valid.
    """
    rejects = warehouse.read_or_empty(rejects_table_name(table.name), "reason string")
    rows = table.read(warehouse)
    null_violations = (rows if fresh is None else fresh).filter(
        " OR ".join(_null_rules(table))
    )
    violation_dfs = [
        null_violations,
        *_find_violations(warehouse, table, fresh).values(),
    ]
    is_current = "is_current" if table.business_key else "false AS is_current"
    flagged_dfs = [
        rows.selectExpr("true AS is_stored", is_current),
        rejects.selectExpr("true AS is_rejected"),
        *[df.selectExpr("true AS is_wrong") for df in violation_dfs],
    ]
    count_exprs = [
        f"count_if(is_{flag})" for flag in ("stored", "current", "rejected", "wrong")
    ]
    stored, current, rejected, invalid = (
        union_all(flagged_dfs).selectExpr(*count_exprs).first()
    )
    return TableReport(
        table.name,
        row_count=stored,
        current_rows=current if table.business_key else None,
        rejected_rows=rejected,
        violations=violations(warehouse, table).count() if invalid else 0,
    )


def verify_constraints(warehouse: Warehouse, table: StarTable) -> TableReport:
    """Return the table's report if it is valid, or raise `ConstraintError` with the details."""
    bookmark = Bookmark(warehouse, table.name, "constraints")
    is_incremental = bookmark.version and table.foreign_keys
    report = table_report(
        warehouse, table, bookmark.added() if is_incremental else None
    )
    if report.violations:
        rules = violations(warehouse, table).select(explode("broken").alias("rule"))
        counts = sorted(rules.groupBy("rule").count().collect())
        details = "; ".join(f"{rule} ({count} rows)" for rule, count in counts)
        raise ConstraintError(f"{table.name}: {details}")
    bookmark.advance()
    return report


def reports_to_df(spark: SparkSession, reports: Sequence[TableReport]) -> DataFrame:
    """Convert the reports to a DataFrame with one row per report."""
    rows = [
        struct(lit(name), *[lit(count).cast("bigint") for count in counts])
        for name, *counts in reports
    ]
    return spark.tvf.inline(array(*rows)).toDF(*TableReport._fields)
