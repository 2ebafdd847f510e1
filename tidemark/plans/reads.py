"""Read queries for any number of symbols at once: tickers, bars,
technicals, forecasts, the screening panel and the dashboard snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.operators import forecasts, indicators
from tidemark.plans.layers import Layers, date_range, upper_symbols
from tidemark.plans.sentiment import latest_sentiment
from tidemark.sources.landed import Landed
from tidemark.sources.runs import RunStore

TICKER_COLUMNS = ["ticker_id", "symbol", "company", "sector", "industry", "exchange", "currency", "is_active"]


def _page(limit: int, offset: int) -> None:
    if not 1 <= limit <= 500 or offset < 0:
        raise ValueError("limit must be 1-500 and offset >= 0")


def get_ticker(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """Dimension rows for a set of symbols, active or not; without a set,
    every symbol that was ever requested in the landed bars."""
    layers = Layers(spark, root)
    dim = layers.dim_ticker
    if symbols is None:
        wanted = (layers.landed.raw_bars.where(F.col("ticker").isNotNull())
                  .select(F.upper(strip(F.col("ticker"))).alias("symbol")).distinct())
        return dim.join(wanted, "symbol", "left_semi").select(*TICKER_COLUMNS)
    return dim.where(F.col("symbol").isin(upper_symbols(symbols))).select(*TICKER_COLUMNS)


def list_tickers(spark: SparkSession, root: str, sector=None, exchange=None, is_active: bool = True,
                 limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of ticker rows in symbol order with the total before paging."""
    _page(limit, offset)
    rows = Layers(spark, root).dim_ticker.where(F.col("is_active") == F.lit(is_active))
    if sector is not None:
        rows = rows.where(F.col("sector") == sector)
    if exchange is not None:
        rows = rows.where(F.col("exchange") == exchange)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    ordered = rows.orderBy("symbol")
    page = (ordered.offset(offset) if offset else ordered).limit(limit)
    return page.select(*TICKER_COLUMNS).crossJoin(F.broadcast(total))


def list_prices(spark: SparkSession, root: str, symbols=None, start="1900-01-01", end=None,
                store: str | None = None) -> DataFrame:
    """Daily bars between two dates in symbol and date order (``start`` is
    required).  With the folder of a run store they come from its stored fact."""
    if start is None:
        raise ValueError("a start date is required")
    syms = upper_symbols(symbols)
    rows = RunStore(spark, store).of_symbols("fact_daily_prices", syms) if store else Layers(spark, root).bars
    if syms is not None:
        rows = rows.where(F.col("symbol").isin(syms))
    rows = rows.where(date_range("trade_date", start, end))
    return rows.orderBy("symbol", "trade_date").select(
        "symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume", "vwap")


def list_technicals(spark: SparkSession, root: str, symbols=None, start=None, end=None,
                    store: str | None = None) -> DataFrame:
    """Technical indicators except band position, by symbol and date.  With the
    folder of a run store they come from its stored table."""
    syms = upper_symbols(symbols)
    rows = RunStore(spark, store).of_symbols("feat_technical", syms) if store else Layers(spark, root).technical
    if syms is not None:
        rows = rows.where(F.col("symbol").isin(syms))
    rows = rows.where(date_range("trade_date", start, end))
    cols = [c for c in indicators.TECHNICAL_FEATURES if c != "bb_position"]
    return rows.orderBy("symbol", "trade_date").select("symbol", "trade_date", *cols)


def list_predictions(spark: SparkSession, root: str, symbols=None, horizon_days=None, model_type=None,
                     start=None, end=None, limit: int = 50) -> DataFrame:
    """Per symbol and forecast type, the ``limit`` newest forecasts."""
    _page(limit, 0)
    t = Landed(spark, root)
    rows = forecasts.both_types(t.return_forecasts, t.direction_forecasts)
    syms = upper_symbols(symbols)
    if syms is not None:
        rows = rows.where(F.col("symbol").isin(syms))
    if horizon_days is not None:
        rows = rows.where(F.col("horizon_days") == horizon_days)
    if model_type is not None:
        rows = rows.where(F.col("model_type") == model_type)
    rows = rows.where(date_range("prediction_date", start, end))
    return forecasts.newest(rows, ["symbol", "model_type"], limit)


def latest_predictions(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """Per symbol, type and horizon, the newest forecast from any model."""
    t = Landed(spark, root)
    rows = forecasts.both_types(t.return_forecasts, t.direction_forecasts)
    syms = upper_symbols(symbols)
    if syms is not None:
        rows = rows.where(F.col("symbol").isin(syms))
    return forecasts.newest(rows, ["symbol", "model_type", "horizon_days"], 1)


def price_technical_panel(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """One wide screening row per bar: close, volume, RSI, MACD, return,
    20-day volatility and that day's sentiment.  Technical and dynamics
    columns come from one plan over the bars (no join between them); only
    the daily sentiment is joined."""
    layers = Layers(spark, root)
    feats = layers.features.where(date_range("trade_date", start, end))
    senti = layers.daily_sentiment.select("symbol", "trade_date", "sentiment_score", "sentiment_label")
    return feats.join(senti, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", F.col("close").cast("decimal(18,6)").alias("close"), "volume",
        "rsi_14", "macd", "return_1d", "vol_20d",
        F.col("sentiment_score").cast("double").alias("sentiment_score"), "sentiment_label")


def symbol_snapshot(spark: SparkSession, root: str, headlines: int = 6) -> DataFrame:
    """One dashboard row per active symbol: profile, latest forecast per
    horizon, latest sentiment and the newest headlines."""
    layers = Layers(spark, root)
    active = layers.dim_ticker.where(F.col("is_active")).select("symbol", "company", "sector")
    latest = latest_predictions(spark, root)
    maps = latest.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.when(
            F.col("model_type") == "regression",
            F.struct(F.col("horizon_days").cast("string"), F.col("pred_return"))))).alias("forecasts"),
        F.map_from_entries(F.collect_list(F.when(
            F.col("model_type") == "classification",
            F.struct(F.col("horizon_days").cast("string"), F.col("pred_direction"))))).alias("direction"))
    senti = latest_sentiment(spark, root).select("symbol", "sentiment_label", "sentiment_score")
    w = Window.partitionBy("symbol").orderBy(F.col("published_at").desc(), "article_id")
    top = (layers.promoted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= headlines)
           .groupBy("symbol")
           .agg(F.array_sort(F.collect_list(F.struct("_r", "headline"))).alias("_h")))
    out = (active.join(maps, "symbol", "left").join(senti, "symbol", "left").join(top, "symbol", "left"))
    empty_d = F.create_map().cast("map<string,double>")
    empty_s = F.create_map().cast("map<string,smallint>")
    return out.select(
        "symbol", "company", "sector",
        F.coalesce("forecasts", empty_d).alias("forecasts"),
        F.coalesce("direction", empty_s).alias("direction"),
        "sentiment_label", "sentiment_score",
        F.coalesce(F.transform("_h", lambda x: x["headline"]), F.array().cast("array<string>")).alias("headlines"))
