"""Bitsets that pack sets of integers, such as months or installments, into fixed-size blocks.

A range takes one row per block instead of one per integer, and ``bit_or`` unions sets in a plain
hash aggregate. Integer ``n >= 0`` is bit ``n % BITS_PER_BLOCK`` of block ``n div BITS_PER_BLOCK``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

BITS_PER_BLOCK = 62


def block_index(value_expr: str) -> Column:
    """Return the block index of an integer given as a SQL expression."""
    return expr(f"int(({value_expr}) div {BITS_PER_BLOCK})")


def bit_mask(value_expr: str) -> Column:
    """Return the single-bit mask of an integer within its block."""
    return expr(f"shiftleft(1L, int(({value_expr}) % {BITS_PER_BLOCK}))")


def pack_ranges(df: DataFrame, start: str, stop: str) -> DataFrame:
    """Explode each row into one row per ``block``, with ``bits`` set for ``[start, stop)``.

    Rows with an empty range are dropped.
    """

    def boundary_bit(bound: str) -> str:
        return f"shiftleft(1L, int(least(greatest({bound} - block * {BITS_PER_BLOCK}, 0), {BITS_PER_BLOCK})))"

    blocks = sequence(block_index(start), block_index(f"{stop} - 1"))
    exploded_df = df.filter(f"{start} < {stop}").withColumn("block", explode(blocks))
    return exploded_df.withColumn(
        "bits", expr(f"{boundary_bit(stop)} - {boundary_bit(start)}")
    )


def unpack_bits(df: DataFrame, output_col: str) -> DataFrame:
    """Explode to one row per set bit, replacing ``block`` and ``bits`` with the decoded integer."""
    exploded_df = df.filter("bits <> 0").withColumn(
        output_col, expr(f"explode(sequence(0, {BITS_PER_BLOCK - 1}))")
    )
    set_bits_df = exploded_df.filter(f"bit_get(bits, {output_col}) = 1")
    return set_bits_df.withColumn(
        output_col, col("block") * BITS_PER_BLOCK + col(output_col)
    ).drop("block", "bits")
