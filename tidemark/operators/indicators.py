"""Technical indicators per symbol and trading day.

Sliding and exponential averages come first, from one grouped pass per symbol
(:mod:`tidemark.operators.averages`).  All lagged and running quantities are
native window expressions on one per-symbol window, so they share a single
exchange on the symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import div
from tidemark.functions.windows import by_symbol, cumulative, lagged
from tidemark.operators.averages import TECHNICAL_AVERAGES, with_averages


def price_series(fact: DataFrame) -> DataFrame:
    """Silver bars as doubles (volume as an integer), the input of all
    series features."""
    return fact.select(
        "symbol", "trade_date",
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint").alias("volume"))


def moving_average_bands(series: DataFrame) -> DataFrame:
    """SMA 5/10/20/50 and 20-row Bollinger bands with lagged band position."""
    out = with_averages(series, ["sma_5", "sma_10", "sma_20", "sma_50", "std_20"]).withColumns({
        "boll_mid": F.col("sma_20"),
        "boll_upper": F.col("sma_20") + 2 * F.col("std_20"),
        "boll_lower": F.col("sma_20") - 2 * F.col("std_20"),
    })
    place = div(F.col("close") - F.col("boll_lower"), 4 * F.col("std_20"))
    return out.withColumn("bb_position", lagged(place, by_symbol())).drop("std_20")


def ema_macd(series: DataFrame) -> DataFrame:
    """EMA 12/26 and the price-scaled MACD, signal and histogram, lagged one row."""
    return (with_averages(series, ["ema_12", "ema_26", "macd", "macd_signal"])
            .withColumn("macd_hist", F.col("macd") - F.col("macd_signal")))


def rsi_atr_obv_vwap(series: DataFrame) -> DataFrame:
    """Simple 14-row RSI (lagged), 14-row ATR, lagged OBV and cumulative VWAP."""
    w = by_symbol()
    c, h, l, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    out = with_averages(series, ["gain_14", "loss_14", "atr_14"])
    out = out.withColumn("_d", c - lagged(c, w)).withColumns({
        "_obv": cumulative(v * F.coalesce(F.signum("_d"), F.lit(0.0)).cast("bigint"), w),
        "_pv": cumulative(v * (h + l + c) / 3, w),
        "_v": cumulative(v, w),
    })
    rsi_now = F.lit(100.0) - div(F.lit(100.0), F.lit(1.0) + div(F.col("gain_14"), F.col("loss_14")))
    out = out.withColumns({
        "rsi_14": lagged(rsi_now, w),
        "obv": lagged(F.col("_obv"), w),
        "vwap": div(F.col("_pv"), F.col("_v").cast("double")),
    })
    return out.drop("_d", "gain_14", "loss_14", "_obv", "_pv", "_v")


TECHNICAL_FEATURES = ["sma_5", "sma_10", "sma_20", "sma_50", "ema_12", "ema_26", "rsi_14",
                      "macd", "macd_signal", "macd_hist", "boll_upper", "boll_lower",
                      "boll_mid", "bb_position", "atr_14", "obv", "vwap"]

# Stored scale of each technical column: (precision, scale).  Prices,
# averages, bands, ATR and VWAP are NUMERIC(18,6); RSI NUMERIC(8,4); MACD
# lines NUMERIC(18,8); band position NUMERIC(12,8); OBV an integer.
TECHNICAL_SCALES = {
    "sma_5": (18, 6), "sma_10": (18, 6), "sma_20": (18, 6), "sma_50": (18, 6),
    "ema_12": (18, 6), "ema_26": (18, 6), "rsi_14": (8, 4),
    "macd": (18, 8), "macd_signal": (18, 8), "macd_hist": (18, 8),
    "boll_upper": (18, 6), "boll_lower": (18, 6), "boll_mid": (18, 6),
    "bb_position": (12, 8), "atr_14": (18, 6), "obv": (19, 0), "vwap": (18, 6),
}


def add_technical(series: DataFrame) -> DataFrame:
    """The bar columns plus all 17 technical indicators before forward fill."""
    return rsi_atr_obv_vwap(moving_average_bands(ema_macd(with_averages(series, TECHNICAL_AVERAGES))))


def technical_raw(series: DataFrame) -> DataFrame:
    """All 17 technical indicators before forward fill, one row per bar."""
    return add_technical(series).select("symbol", "trade_date", *TECHNICAL_FEATURES)


def technical_filled(series: DataFrame) -> DataFrame:
    """All 17 technical indicators forward-filled within each symbol."""
    from tidemark.operators.fill import forward_fill
    return forward_fill(technical_raw(series), TECHNICAL_FEATURES)
