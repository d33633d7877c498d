"""Data quality checks on the daily file drops."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    length,
    lit,
    nvl,
    when,
)

from coverbook.cleaning import cells
from coverbook.cleaning.drops import Drops
from coverbook.cleaning.layout import DATE, FIELDS, ID, MASTER_WIDTHS, TEXT
from coverbook.operators.joins import lookup
from coverbook.operators.sequences import OrderedGroups, max_before
from coverbook.runtime import materialize

_AMOUNT_TYPE = "decimal(18,2)"


def _is_field_of_kind(*kinds: str) -> Column:
    positions = [
        pos for pos, kind in enumerate(FIELDS.values(), start=1) if kind in kinds
    ]
    return col("field_no").isin(positions)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each field of each valid file.

    Reports counts of the missing and unparseable values that cleaning would fill, the maximum
    length, and whether all amounts are whole numbers.
    """
    records = lines.filter(
        (col("line_no") != 1)
        & (cells.count_fields("line_text", len(FIELDS)) == len(FIELDS))
    )
    field_values = (
        records.select(
            "file_name", cells.split_record("line_text", FIELDS).alias("cells")
        )
        .selectExpr("file_name", "posexplode(array(cells.*))")
        .withColumns(
            {"field_no": col("pos") + 1, "cell": cells.parse_cell("col", TEXT)}
        )
        .withColumn(
            "amount",
            when(
                ~_is_field_of_kind(TEXT, DATE, ID),
                cells.parse_cell("col", _AMOUNT_TYPE),
            ),
        )
    )
    is_parseable = (
        when(_is_field_of_kind(TEXT), isnotnull("cell"))
        .when(_is_field_of_kind(DATE), isnotnull(cells.parse_cell("col", DATE)))
        .when(_is_field_of_kind(ID), isnotnull(cells.parse_cell("col", ID)))
        .otherwise(isnotnull("amount"))
    )
    profile = field_values.groupBy("file_name", "field_no").agg(
        count("*").alias("records"),
        (count("*") - count("cell")).alias("missing_cells"),
        (count("cell") - count_if(is_parseable)).alias("unreadable_cells"),
        F.max(length("cell")).alias("max_chars"),
        bool_and(col("amount") == col("amount").cast("bigint")).alias("all_whole"),
    )
    return lookup(profile, Drops.from_lines(lines).good_files, "file_name", how="inner")


def find_overlong_values(records: DataFrame) -> DataFrame:
    """Find values that exceed their column's declared width in the master table."""
    length_structs = ", ".join(
        f"struct('{name}', length({name}), {width})"
        for name, width in MASTER_WIDTHS.items()
    )
    value_lengths = records.selectExpr(
        "file_name",
        "line_no",
        f"inline(array({length_structs})) AS (column_name, actual_chars, max_chars)",
    )
    return value_lengths.filter("actual_chars > max_chars")


def find_invalid_periods(records: DataFrame) -> DataFrame:
    """Find customer validity periods that are reversed, overlap earlier ones or follow a gap.

    Start and end dates are inclusive, and a period with a null end date is open-ended.
    """
    start_col = "effective_start_dt"
    end_col = "effective_end_dt"
    # Materialize the distinct periods before filtering to avoid parsing each line twice.
    periods = materialize(records.select("customer_id", start_col, end_col).distinct())
    periods = periods.filter(isnotnull(start_col)).withColumn(
        "until", nvl(end_col, lit(date.max))
    )
    is_reversed = col("until") < col(start_col)
    with_prior_end = OrderedGroups(
        "customer_id", [start_col, "until"], like=periods
    ).scan(periods, covered_to=max_before(when(~is_reversed, col("until"))))
    gap_days = datediff(start_col, "covered_to") - 1
    problem = (
        when(is_reversed, "reversed")
        .when(gap_days < 0, "overlap")
        .when(gap_days > 0, "gap")
    )
    return with_prior_end.filter(isnotnull(problem)).select(
        "customer_id",
        start_col,
        end_col,
        problem.alias("problem"),
        when(problem == "gap", gap_days).alias("gap_days"),
    )
