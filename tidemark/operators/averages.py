"""Sliding and exponential averages of each symbol's daily bars.

A sliding window frame adds up all its rows again for every row, and an
exponential average has no window form.  Both are computed here for whole
columns at once, in one grouped pass per symbol over the bar columns.  All
other features are native windows over the result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def lagged(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.nan], x[:-1]])


def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, missing where ``b`` is zero."""
    return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)


def sliding_mean(x: np.ndarray, n: int) -> np.ndarray:
    """The mean of the last ``n`` values, missing unless all of them are there."""
    total = np.zeros(max(len(x) - n + 1, 0))
    for k in range(n):
        total += x[k:k + len(total)]
    return np.concatenate([np.full(len(x) - len(total), np.nan), total / n])


def sliding_std(x: np.ndarray, n: int) -> np.ndarray:
    """The sample deviation of the last ``n`` values, missing unless all of them are there."""
    mean = np.zeros(max(len(x) - n + 1, 0))
    squares = mean.copy()
    for k in range(n):
        off = x[k:k + len(mean)] - mean
        mean += off / (k + 1)
        squares += off * (off - off / (k + 1))
    return np.concatenate([np.full(len(x) - len(mean), np.nan), np.sqrt(squares / (n - 1))])


def smoothed(x: np.ndarray, span: int) -> np.ndarray:
    """``e1 = x1``; ``e_t = (1 - a) e_(t-1) + a x_t`` with ``a = 2 / (span + 1)``."""
    return pd.Series(x).ewm(span=span, adjust=False).mean().to_numpy()


class Bars:
    """The columns of one symbol in date order, and what averages are taken of."""

    def __init__(self, rows: pa.Table):
        self.high, self.low, self.close, self.volume = (
            rows[c].cast(pa.float64(), safe=False).to_numpy() for c in ("high", "low", "close", "volume"))
        before = lagged(self.close)
        self.change = self.close - before
        self.returns = ratio(self.close, before) - 1
        # The first bar has no close before it: its range is that of the day.
        self.true_range = np.fmax(self.high - self.low, np.fmax(abs(self.high - before), abs(self.low - before)))

    def gains(self, sign: int) -> np.ndarray:
        """Rises (``sign`` 1) or falls (-1) from close to close, zero on other days."""
        return np.where(np.isnan(self.change), np.nan, np.maximum(sign * self.change, 0.0))

    def macd(self) -> np.ndarray:
        line = ratio(smoothed(self.close, 12) - smoothed(self.close, 26), self.close)
        return np.where(np.isfinite(line), line, np.nan)


TECHNICAL_AVERAGES = {
    **{f"sma_{n}": lambda b, n=n: sliding_mean(b.close, n) for n in (5, 10, 20, 50)},
    "std_20": lambda b: sliding_std(b.close, 20),
    "gain_14": lambda b: sliding_mean(b.gains(1), 14),
    "loss_14": lambda b: sliding_mean(b.gains(-1), 14),
    "atr_14": lambda b: sliding_mean(b.true_range, 14),
    **{f"ema_{n}": lambda b, n=n: smoothed(b.close, n) for n in (12, 26)},
    "macd": lambda b: lagged(b.macd()),
    "macd_signal": lambda b: lagged(smoothed(b.macd(), 9)),
}
DYNAMICS_AVERAGES = {
    "sma_50": TECHNICAL_AVERAGES["sma_50"],
    "volume_20": lambda b: sliding_mean(b.volume, 20),
    **{f"ma{n}": lambda b, n=n: sliding_mean(b.returns, n) for n in (7, 30)},
    **{f"vol_{n}d": lambda b, n=n: sliding_std(b.returns, n) for n in (5, 7, 20)},
    "vol_of_vol": lambda b: lagged(sliding_std(sliding_std(b.returns, 7), 7)),
}
AVERAGES = TECHNICAL_AVERAGES | DYNAMICS_AVERAGES


def with_averages(series: DataFrame, names: Iterable[str]) -> DataFrame:
    """Adds those of :data:`AVERAGES` that ``series`` lacks, and keeps its other columns.

    A group is one symbol's history, which the trading calendar bounds.
    """
    new = [n for n in dict.fromkeys(names) if n not in series.columns]
    if not new:
        return series

    def one_symbol(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("trade_date")
        with np.errstate(all="ignore"):
            bars = Bars(rows)
            for name in new:
                rows = rows.append_column(name, pa.array(AVERAGES[name](bars), pa.float64(), from_pandas=True))
        return rows

    schema = T.StructType([*series.schema, *(T.StructField(n, T.DoubleType()) for n in new)])
    return series.groupBy("symbol").applyInArrow(one_symbol, schema)
