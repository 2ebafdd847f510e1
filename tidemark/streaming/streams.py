"""Structured Streaming jobs that keep warehouse tables current as landed
files arrive.

Each job is a stateful streaming aggregation in update mode: Spark's state
store keeps one entry per key, the checkpoint makes restarts resume without
loss or double counting, and ``foreachBatch`` upserts only the changed keys
into a versioned table.  Results are independent of arrival order and batch
boundaries because every aggregate is an order-free extremum or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import prices, sentiment
from tidemark.sources import news_feed
from tidemark.sources.landed import SCHEMAS
from tidemark.sources.tables import VersionedTable, upsert


def landed_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A landed table (one file or a folder of files) read as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet"):
        # A single landed file: the file source watches folders, so match
        # the file by a one-name glob (a folder of files also matches).
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def _run(changes: DataFrame, out: VersionedTable, key: list[str], checkpoint: str,
         on_batch=None) -> StreamingQuery:
    def merge(batch: DataFrame, epoch: int) -> None:
        base = out.read(out.latest_version(below=epoch + 1))
        rows = batch if on_batch is None else on_batch(batch)
        if out.latest_version() is not None and out.latest_version() >= epoch + 1:
            return
        out.write(upsert(base, rows, key), epoch + 1)
    return (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


BAR_COLUMNS = ["ticker", "trade_date", "id", "open", "high", "low", "close", "volume", "ingested_at"]


def latest_bars_stream(bars: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the latest complete fetch per (ticker, trade_date): the greatest
    ``(ingested_at, id)`` wins whenever it arrives; no watermark drops late
    rows and verbatim repeats change nothing."""
    spark = bars.sparkSession
    latest = prices.latest_fetch(bars)
    typed = latest.withColumns({
        **{c: F.col(c).cast(prices.PRICE) for c in ("open", "high", "low", "close")},
        "volume": F.col("volume").cast("bigint")}).select(*BAR_COLUMNS)
    return _run(typed, VersionedTable(spark, out_path), ["ticker", "trade_date"], checkpoint)


ITEM_COLUMNS = ["payload_id", "item_pos", "url", "tickers", "headline", "body", "source",
                "published_at", "lang"]


def strict_articles_stream(payloads: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the strict bronze article set: one item per non-empty URL (the
    first by request position, payload and item position, even when it
    arrives after a copy) and every item without a URL; a payload arriving
    twice has no extra effect."""
    spark = payloads.sparkSession
    items = news_feed.strict_items(payloads)
    has_url = F.coalesce(F.length("url"), F.lit(0)) > 0
    slot = F.when(has_url, F.concat(F.lit("u:"), F.col("url"))).otherwise(
        F.concat(F.lit("i:"), F.col("payload_id").cast("string"), F.lit(":"), F.col("item_pos").cast("string")))
    best = F.min(F.struct("request_pos", "payload_id", "item_pos", *[c for c in ITEM_COLUMNS
                                                                     if c not in ("payload_id", "item_pos")]))
    winners = items.withColumn("_slot", slot).groupBy("_slot").agg(best.alias("w"))
    flat = winners.select("_slot", *[F.col(f"w.{c}").alias(c) for c in ITEM_COLUMNS])
    return _run(flat, VersionedTable(spark, out_path), ["_slot"], checkpoint)


def daily_sentiment_stream(replies: DataFrame, promoted: DataFrame, pairs_path: str, out_path: str,
                           checkpoint: str) -> StreamingQuery:
    """Keep daily sentiment current as scorer replies arrive.

    The state store keeps each (article, ticker) pair's lowest non-NULL
    attempt; each micro-batch upserts the changed pairs, then recomputes
    only the (symbol, day) rows those pairs touch from all stored pairs and
    the static promoted mentions, and upserts them.
    """
    spark = replies.sparkSession
    has = F.col("reply").isNotNull()
    used = replies.where(has).groupBy("article_id", "ticker").agg(
        F.min_by("reply", "attempt").alias("reply"), F.min("attempt").alias("attempt"))
    pairs = VersionedTable(spark, pairs_path)
    daily = VersionedTable(spark, out_path)
    key = ["symbol", "trade_date"]

    def merge(batch: DataFrame, epoch: int) -> None:
        if daily.latest_version() is not None and daily.latest_version() >= epoch + 1:
            return
        base = pairs.read(pairs.latest_version(below=epoch + 1))
        all_pairs = upsert(base, batch.select("article_id", "ticker", "reply", "attempt"),
                           ["article_id", "ticker"])
        pairs.write(all_pairs, epoch + 1)
        stored = pairs.read(epoch + 1)
        accepted = sentiment.parse_strict(stored.withColumn("error", F.lit(None).cast("string")))[0]
        scored = sentiment.scored_mentions(accepted, promoted)
        touched = (sentiment.scored_mentions(batch.select("article_id", "ticker").withColumn("x", F.lit(1)),
                                             promoted).select(*key).distinct())
        fresh = sentiment.daily(scored.join(touched, key, "left_semi")).select(*sentiment.DAILY_COLUMNS)
        old = daily.read(daily.latest_version(below=epoch + 1))
        # Touched days are replaced as a whole: a day whose only accepted
        # reply was superseded by a failing lower attempt disappears.
        kept = None if old is None else old.join(touched, key, "left_anti")
        daily.write(fresh if kept is None else kept.unionByName(fresh), epoch + 1)
    return (used.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


def outcome_accuracy_stream(forecasts: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running accuracy per (model, horizon) over forecasts with a realised
    direction; a forecast delivered twice counts once (de-duplicated on
    ``pred_id`` in the state store)."""
    spark = forecasts.sparkSession
    scored = forecasts.where(F.col("actual_direction").isNotNull()).dropDuplicates(["pred_id"])
    agg = scored.groupBy("model_id", "horizon_days").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("pred_direction") == F.col("actual_direction")).alias("n_correct"))
    agg = agg.withColumn("accuracy", F.col("n_correct") / F.col("n_scored"))
    return _run(agg, VersionedTable(spark, out_path), ["model_id", "horizon_days"], checkpoint)
