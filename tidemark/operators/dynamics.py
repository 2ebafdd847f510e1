"""Return, volatility, range and volume features per symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import div
from tidemark.functions.windows import by_symbol, lagged
from tidemark.operators.averages import DYNAMICS_AVERAGES, with_averages


RETURN_FEATURES = ["return_1d", "return_5d", "return_20d", "log_return_1d", "lag_1", "lag_2",
                   "lag_3", "lag_7", "lag_20", "ma7", "ma30", "momentum_3", "momentum_7",
                   "vol_5d", "vol_7d", "vol_20d", "vol_of_vol", "price_vs_sma50"]

RANGE_VOLUME_FEATURES = ["hl_spread", "daily_range", "gap_open", "volume_ratio",
                         "rel_volume", "volume_change"]


# Stored column order of the dynamics table.
DYNAMICS_FEATURES = ["return_1d", "lag_1", "lag_2", "lag_3", "lag_7", "lag_20", "return_5d",
                     "return_20d", "log_return_1d", "ma7", "ma30", "momentum_3", "momentum_7",
                     "vol_5d", "vol_7d", "vol_20d", "vol_of_vol", "price_vs_sma50",
                     "hl_spread", "daily_range", "gap_open", "volume_ratio", "rel_volume",
                     "volume_change"]


def add_dynamics(series: DataFrame) -> DataFrame:
    """Add all 24 dynamics features (before forward fill) to a per-bar frame
    holding open, high, low, close and volume.  Every lag runs on the one
    per-symbol window, so they share the symbol exchange."""
    w = by_symbol()
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    v, usual, sma = F.col("volume").cast("double"), F.col("volume_20"), F.col("sma_50")
    prev_c = lagged(c, w)
    kept = [*series.columns, *(n for n in DYNAMICS_AVERAGES if n not in ("sma_50", "volume_20"))]
    out = with_averages(series, DYNAMICS_AVERAGES).withColumns({
        "return_1d": div(c, prev_c) - 1,
        "return_5d": div(c, lagged(c, w, 5)) - 1,
        "return_20d": div(c, lagged(c, w, 20)) - 1,
        "_ratio": div(c, prev_c),
        "hl_spread": div(h - l, c),
        "daily_range": lagged(div(h - l, l), w),
        "gap_open": div(o - prev_c, prev_c),
        "_vchg": div(v, lagged(v, w)) - 1,
        "price_vs_sma50": div(c - sma, sma),
        "volume_ratio": div(v, usual),
        "rel_volume": div(v - usual, usual),
    })
    r = F.col("return_1d")
    out = out.withColumns({
        "log_return_1d": F.when(F.col("_ratio") > 0, F.log(F.col("_ratio"))),
        "lag_1": lagged(r, w, 1), "lag_2": lagged(r, w, 2), "lag_3": lagged(r, w, 3),
        "lag_7": lagged(r, w, 7), "lag_20": lagged(r, w, 20),
        "momentum_3": r - lagged(r, w, 3), "momentum_7": r - lagged(r, w, 7),
        "volume_change": lagged(F.col("_vchg"), w),
    })
    return out.select(*dict.fromkeys([*kept, *DYNAMICS_FEATURES]))


def dynamics_raw(series: DataFrame) -> DataFrame:
    """The 24 dynamics features before forward fill, one row per bar."""
    return add_dynamics(series).select("symbol", "trade_date", *DYNAMICS_FEATURES)


def return_features(series: DataFrame) -> DataFrame:
    """1/5/20-row returns, log return, return lags, means, momentum and
    volatilities; ``vol_of_vol`` is the lagged 7-row deviation of ``vol_7d``."""
    return add_dynamics(series).select("symbol", "trade_date", *RETURN_FEATURES)


def range_volume_features(series: DataFrame) -> DataFrame:
    """Spread, lagged range, opening gap and volume against its 20-row mean."""
    return add_dynamics(series).select("symbol", "trade_date", *RANGE_VOLUME_FEATURES)


# Every dynamics column is stored as NUMERIC(12,8).
DYNAMICS_SCALES = {name: (12, 8) for name in DYNAMICS_FEATURES}
