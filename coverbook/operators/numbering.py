"""Gapless row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from coverbook.runtime import materialize

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition id above.
_PARTITION_ID_SHIFT = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, *, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in ``order_by`` order, from ``after + 1``.

    Rows are range-sorted and numbered within each partition. The result is materialized so that
    task retries can't change it, then each partition is offset by the sizes of those before it.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _PARTITION_ID_SHIFT).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = np.array(
        list(accumulate(preceding_sizes, initial=after + 1)), dtype=np.int64
    )
    row_number = get(lit(offsets), partition_id) + col("_id") % 2**_PARTITION_ID_SHIFT
    return indexed.select(row_number.alias(output_col), *df.columns)
