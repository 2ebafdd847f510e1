"""Forward fill and conformance of feature tables to their stored types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_to_scale
from tidemark.functions.windows import by_symbol, forward_filled


def forward_fill(df: DataFrame, columns: list[str], symbol: str = "symbol",
                 order: str = "trade_date") -> DataFrame:
    """Carry each column's last non-NULL value forward within a symbol,
    without limit; leading NULLs stay.  Idempotent."""
    w = by_symbol(symbol, order)
    return df.withColumns({c: forward_filled(F.col(c), w) for c in columns})


def conform(df: DataFrame, scales: dict[str, tuple[int, int]]) -> DataFrame:
    """Non-finite values to NULL, then round half away from zero to each
    column's stored scale; a value too large for its precision is NULL; a
    column the frame lacks is added as NULL (the stored default).
    Integer columns (scale 0 with precision 19) become ``bigint``."""
    whole = {n for n, (precision, scale) in scales.items() if scale == 0 and precision >= 19}
    missing = {n: F.lit(None).cast("bigint" if n in whole else "double") for n in scales if n not in df.columns}
    alike: dict[tuple[int, int], list[str]] = {}
    for name in scales:
        if name not in missing:
            alike.setdefault((38, 0) if name in whole else scales[name], []).append(name)
    # Columns of one scale are rounded as an array.  An expression for each column
    # makes the generated method too long for the JVM to compile to machine code.
    rounded, values = {}, {}
    for (precision, scale), names in alike.items():
        place = f"_rounded_{precision}_{scale}"
        rounded[place] = F.transform(F.array(*[F.col(n).cast("double") for n in names]),
                                     lambda x: round_to_scale(x, scale, precision))
        values |= {n: F.col(place)[i].cast("bigint" if n in whole else "double") for i, n in enumerate(names)}
    return df.withColumns(rounded).withColumns(values | missing).drop(*rounded)


def conform_long(long: DataFrame, scales: dict[str, tuple[int, int]]) -> DataFrame:
    """:func:`conform` for long-form rows ``(…, feature, value)``."""
    expr = F.lit(None).cast("double")
    for name, (precision, scale) in scales.items():
        p = 38 if (scale == 0 and precision >= 19) else precision
        expr = F.when(F.col("feature") == name, round_to_scale(F.col("value"), scale, p)).otherwise(expr)
    return long.withColumn("value", expr)


def to_long(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """One row per (ids, feature) with the value as a double."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(ids, columns, "feature", "value")
