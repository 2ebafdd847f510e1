"""Feature jobs: technical indicators and price dynamics per symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dynamics, fill, indicators
from tidemark.plans.layers import Layers


def moving_average_bands(spark: SparkSession, root: str) -> DataFrame:
    """SMA 5/10/20/50 and Bollinger bands with band position, unfilled."""
    out = indicators.moving_average_bands(Layers(spark, root).series)
    return out.select("symbol", "trade_date", "sma_5", "sma_10", "sma_20", "sma_50",
                      "boll_mid", "boll_upper", "boll_lower", "bb_position")


def ema_macd(spark: SparkSession, root: str) -> DataFrame:
    """EMA 12/26 and the price-scaled MACD line, signal and histogram."""
    out = indicators.ema_macd(Layers(spark, root).series)
    return out.select("symbol", "trade_date", "ema_12", "ema_26", "macd", "macd_signal", "macd_hist")


def rsi_atr_obv_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Simple RSI, ATR, on-balance volume and cumulative VWAP, unfilled."""
    out = indicators.rsi_atr_obv_vwap(Layers(spark, root).series)
    return out.select("symbol", "trade_date", "rsi_14", "atr_14", "obv", "vwap")


def return_features(spark: SparkSession, root: str) -> DataFrame:
    """Returns, lags, means, momentum and volatilities, unfilled."""
    return dynamics.return_features(Layers(spark, root).series)


def range_volume_features(spark: SparkSession, root: str) -> DataFrame:
    """Spread, range, gap and volume ratios, unfilled."""
    return dynamics.range_volume_features(Layers(spark, root).series)


def technical_features_build(spark: SparkSession, root: str) -> DataFrame:
    """The technical feature table: 17 indicators, forward-filled, at stored scales."""
    return Layers(spark, root).technical


def price_dynamics_build(spark: SparkSession, root: str) -> DataFrame:
    """The price-dynamics table: 24 features, forward-filled, at 8 places."""
    return Layers(spark, root).price_dynamics


def forward_fill_features(spark: SparkSession, root: str) -> DataFrame:
    """Every raw feature forward-filled within its symbol, in long form."""
    cols = indicators.TECHNICAL_FEATURES + dynamics.DYNAMICS_FEATURES
    raw = Layers(spark, root).features_raw
    filled = fill.forward_fill(raw.select("symbol", "trade_date", *cols), cols)
    return fill.to_long(filled, ["symbol", "trade_date"], cols)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Unfilled technical rows conformed to their stored types, in long form."""
    raw = indicators.technical_raw(Layers(spark, root).series)
    long = fill.to_long(raw, ["symbol", "trade_date"], indicators.TECHNICAL_FEATURES)
    return fill.conform_long(long, indicators.TECHNICAL_SCALES)


def return_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each symbol's daily returns.

    ``percentile_approx`` keeps a mergeable quantile sketch per symbol, so
    the aggregation is partial on the map side; with ``accuracy`` 10000 the
    rank error is at most ``n / 10000``.
    """
    r = dynamics.return_features(Layers(spark, root).series).where(F.col("return_1d").isNotNull())
    qs = [0.01, 0.05, 0.5, 0.95, 0.99]
    agg = r.groupBy("symbol").agg(
        F.count("return_1d").alias("n_returns"),
        F.percentile_approx("return_1d", qs, accuracy).alias("_p"))
    return agg.select("symbol", "n_returns",
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(["p01", "p05", "p50", "p95", "p99"])])
