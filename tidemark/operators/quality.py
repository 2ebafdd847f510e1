"""Warehouse constraint checks reported as violation counts per rule.

All row rules of a table are counted in one aggregate, so a table is scanned once for
them.  Each key rule takes one exchange of per-key counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(*cols: str) -> dict[str, Column]:
    return {f"not_null:{c}": F.col(c).isNull() for c in cols}


def max_length(**limits: int) -> dict[str, Column]:
    return {f"max_length:{c}": F.length(c) > n for c, n in limits.items()}


def prob_sum(tol: float = 0.0001) -> dict[str, Column]:
    return {"prob_sum": F.abs(F.col("prob_up") + F.col("prob_flat") + F.col("prob_down") - 1) >= tol}


def row_rules(df: DataFrame, table: str, broken: dict[str, Column]) -> DataFrame:
    """Rows for which each condition holds; a NULL condition is no violation."""
    counts = df.agg(*(F.count_if(condition).alias(f"r{i}") for i, condition in enumerate(broken.values())))
    rows = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations")) for i, rule in enumerate(broken)))
    return counts.select(F.lit(table).alias("table_name"), F.inline(rows))


def _total(counts: DataFrame, table: str, rule: str, violations: Column) -> DataFrame:
    return counts.agg(F.coalesce(F.sum(violations), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _per_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """How often each key occurs; keys with a NULL part pass every key rule."""
    return df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def unique(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Rows beyond the first per key value."""
    return _total(_per_key(df, cols), table, "unique:" + ",".join(cols), F.col("n") - 1)


def foreign_key(df: DataFrame, table: str, col: str, parent: DataFrame) -> DataFrame:
    """Rows whose key has no row in ``parent``, where it has the same name.  Rows are counted
    per key before the join, so a frequent key costs no more than a rare one."""
    return _total(_per_key(df, [col]).join(parent, col, "left_anti"), table, f"foreign_key:{col}", F.col("n"))


def constraint_report(raw_bars: DataFrame, raw_articles: DataFrame, directions: DataFrame,
                      returns: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per (table, rule) checked, zero counts included."""
    parts = [
        row_rules(raw_bars, "raw_bars", not_null("ticker", "trade_date", "open", "high", "low", "close", "volume")),
        row_rules(raw_articles, "raw_articles", not_null("headline", "source") | max_length(lang=8, headline=2000)),
        row_rules(directions, "direction_forecasts", prob_sum()),
        unique(raw_bars, "raw_bars", ["ticker", "trade_date"]),
        unique(raw_articles, "raw_articles", ["article_id"]),
        foreign_key(directions, "direction_forecasts", "model_id", registry),
        foreign_key(returns, "return_forecasts", "model_id", registry),
    ]
    return reduce(DataFrame.unionByName, parts)
