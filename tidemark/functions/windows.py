"""Per-symbol time-series window helpers.

Every series window is partitioned by symbol and ordered by trade date, so
one hash exchange on the symbol serves all of them; a symbol's daily history
is bounded by the trading calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def by_symbol(symbol: str = "symbol", order: str = "trade_date") -> WindowSpec:
    """The ordered per-symbol window."""
    return Window.partitionBy(symbol).orderBy(order)


def running(w: WindowSpec) -> WindowSpec:
    """From the first row of the partition to the current row."""
    return w.rowsBetween(Window.unboundedPreceding, 0)


def lagged(x: Column, w: WindowSpec, k: int = 1) -> Column:
    return F.lag(x, k).over(w)


def cumulative(x: Column, w: WindowSpec) -> Column:
    return F.sum(x).over(running(w))


def forward_filled(x: Column, w: WindowSpec) -> Column:
    """Last non-NULL value at or before the current row."""
    return F.last(x, ignorenulls=True).over(running(w))


def ordinal(df: DataFrame, order: str, name: str, start: int = 0, prefix_len: int = 2) -> DataFrame:
    """Number the rows ``start + 1, start + 2, …`` in ascending ``order``
    (a string column with unique values) without a global window.

    Rows are grouped by a short prefix of the key, which preserves order;
    each group is numbered on its own and shifted by the count of all rows
    in earlier groups.  Only the per-prefix count table (bounded by the
    prefix alphabet, not by the data) is summed in one place and broadcast.
    """
    bucket = F.substring(F.col(order), 1, prefix_len)
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = local.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(name, F.lit(start) + F.col("_before") + F.col("_local")).drop(
        "_bucket", "_local", "_before")
