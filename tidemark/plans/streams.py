"""Streaming jobs over a landed folder, run until every available file is
processed; each returns the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.layers import Layers
from tidemark.session import scratch_path
from tidemark.sources.landed import table_path
from tidemark.sources.tables import VersionedTable
from tidemark.streaming import streams


def _finish(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def bar_stream_latest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Latest complete fetch per symbol and day, maintained from the stream."""
    work = work or scratch_path(spark, "bar-stream")
    src = streams.landed_stream(spark, table_path(root, "raw_bars"), "raw_bars")
    _finish(streams.latest_bars_stream(src, f"{work}/table", f"{work}/checkpoint"))
    return VersionedTable(spark, f"{work}/table").read().select(*streams.BAR_COLUMNS)


def news_payload_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The strict bronze article set maintained from the payload stream."""
    work = work or scratch_path(spark, "payload-stream")
    src = streams.landed_stream(spark, table_path(root, "news_payloads"), "news_payloads")
    _finish(streams.strict_articles_stream(src, f"{work}/table", f"{work}/checkpoint"))
    return VersionedTable(spark, f"{work}/table").read().select(*streams.ITEM_COLUMNS)


def sentiment_reply_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily sentiment maintained from the scorer-reply stream."""
    work = work or scratch_path(spark, "reply-stream")
    layers = Layers(spark, root)
    promoted = layers.promoted.checkpoint()
    src = streams.landed_stream(spark, table_path(root, "scorer_replies"), "scorer_replies")
    _finish(streams.daily_sentiment_stream(src, promoted, f"{work}/pairs", f"{work}/table",
                                           f"{work}/checkpoint"))
    return VersionedTable(spark, f"{work}/table").read()


def forecast_outcome_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running accuracy per model and horizon from the forecast stream."""
    work = work or scratch_path(spark, "outcome-stream")
    src = streams.landed_stream(spark, table_path(root, "direction_forecasts"), "direction_forecasts")
    _finish(streams.outcome_accuracy_stream(src, f"{work}/table", f"{work}/checkpoint"))
    return VersionedTable(spark, f"{work}/table").read()
