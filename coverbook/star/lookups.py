"""Load the region and policy type lookup tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_if, isnull, zeroifnull

from coverbook.operators.columns import union_all
from coverbook.operators.joins import lookup, anti_join
from coverbook.sources.warehouse import Warehouse
from coverbook.star.tables import StarTable


def load_lookup(
    warehouse: Warehouse, table: StarTable, entries: DataFrame
) -> DataFrame:
    """Upsert the list of valid ``entries`` into a lookup table.

    Existing codes keep their surrogate key and get updated descriptions; new codes get the next
    keys. Codes removed from the list are retained, because stored rows may still reference them.
    The write is skipped if nothing changed.
    """
    (code,), key = table.unique, table.primary_key
    stored = table.read(warehouse)
    active = lookup(entries, stored.select(code, key, "load_ts"), code)
    retired = anti_join(stored, entries.select(code), code)
    # The lists are maintained by hand and stay small, so an unpartitioned window is safe.
    window = Window.orderBy(asc_nulls_last(key), code)
    running_max_key = zeroifnull(F.max(key).over(window))
    assigned_key = running_max_key + count_if(isnull(key)).over(window)
    rows = table.conform(union_all([active, retired]).withColumn(key, assigned_key))
    if warehouse.folder(table.name).version() and rows.exceptAll(stored).isEmpty():
        return stored
    return table.replace(warehouse, rows)
