"""Typed readers for the landed tables.

Each landed table has a declared schema; nothing is inferred.  Reads are
plain Parquet scans, so filters and projections applied later reach the
scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

RAW_BARS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ingested_at", TS),
])

TICKER_PROFILES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("long_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("fetched_at", TS),
])

NEWS_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("requested_ticker", T.StringType()),
    T.StructField("request_pos", T.IntegerType()),
    T.StructField("fetched_at", TS),
    T.StructField("payload", T.StringType()),
])

RAW_ARTICLES = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("headline", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("published_at", TS),
    T.StructField("lang", T.StringType()),
    T.StructField("ingested_at", TS),
])

SCORER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("requested_at", TS),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

MODEL_CATALOG = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("training_start_date", T.DateType()),
    T.StructField("training_end_date", T.DateType()),
    T.StructField("is_champion", T.BooleanType()),
    T.StructField("registered_at", TS),
])

_FORECAST_KEYS = [
    T.StructField("pred_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("prediction_date", T.DateType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("predicted_at", TS),
]

RETURN_FORECASTS = T.StructType(_FORECAST_KEYS + [
    T.StructField(name, T.DoubleType()) for name in (
        "pred_close", "pred_return", "pred_log_return", "confidence_lo",
        "confidence_hi", "confidence_level", "actual_close", "actual_return",
        "mae")
])

DIRECTION_FORECASTS = T.StructType(_FORECAST_KEYS + [
    T.StructField("pred_direction", T.ShortType()),
    T.StructField("prob_up", T.DoubleType()),
    T.StructField("prob_flat", T.DoubleType()),
    T.StructField("prob_down", T.DoubleType()),
    T.StructField("pred_confidence", T.DoubleType()),
    T.StructField("is_high_confidence", T.BooleanType()),
    T.StructField("actual_direction", T.ShortType()),
    T.StructField("is_correct", T.BooleanType()),
])

MODEL_EVALUATIONS = T.StructType([
    T.StructField("perf_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("eval_start_date", T.DateType()),
    T.StructField("eval_end_date", T.DateType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("n_samples", T.IntegerType()),
    T.StructField("evaluated_at", TS),
] + [T.StructField(name, T.DoubleType()) for name in (
    "accuracy", "precision_score", "recall", "f1_score", "auc_roc",
    "log_loss", "mae", "rmse")])

SCHEMAS: dict[str, T.StructType] = {
    "raw_bars": RAW_BARS,
    "ticker_profiles": TICKER_PROFILES,
    "news_payloads": NEWS_PAYLOADS,
    "raw_articles": RAW_ARTICLES,
    "scorer_replies": SCORER_REPLIES,
    "model_catalog": MODEL_CATALOG,
    "return_forecasts": RETURN_FORECASTS,
    "direction_forecasts": DIRECTION_FORECASTS,
    "model_evaluations": MODEL_EVALUATIONS,
}


def table_path(root: str, name: str) -> str:
    """Location of landed table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Landed:
    """Lazy accessors for every landed table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_landed(self.spark, self.root, name)
        raise AttributeError(name)
