"""News jobs: payload ingest (strict and lenient), cleaning, promotion and
the read views over promoted articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import market_session
from tidemark.operators import news as ops
from tidemark.plans.layers import Layers, upper_symbols
from tidemark.sources import news_feed
from tidemark.sources.landed import Landed

STRICT_COLUMNS = ["payload_id", "item_pos", "article_id", "url", "tickers", "headline", "body",
                  "source", "published_at", "lang"]


def news_ingest_strict(spark: SparkSession, root: str) -> DataFrame:
    """Bronze articles from landed payloads: strict validation, requested
    ticker first in the list, first item per URL."""
    items = news_feed.strict_items(Landed(spark, root).news_payloads)
    return news_feed.first_per_url(items).select(*STRICT_COLUMNS)


def news_fetch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per payload: status and valid/skipped item counts before de-duplication."""
    return news_feed.fetch_counts(Landed(spark, root).news_payloads)


def news_feed_window_daily(spark: SparkSession, root: str, day=None, cap: int = 100) -> DataFrame:
    """Per requested ticker, the ``cap`` newest strict items published on
    ``day``; without a day, every publish day is its own window."""
    items = news_feed.strict_items(Landed(spark, root).news_payloads)
    items = items.withColumn("_day", F.to_date("published_at"))
    if day is not None:
        items = items.where(F.col("_day") == F.to_date(F.lit(str(day))))
    top = news_feed.newest_per_group(items, ["requested_ticker", "_day"], cap)
    return top.select("requested_ticker", "payload_id", F.col("item_pos").cast("int").alias("item_pos"),
                      "published_at", "headline", "url")


def news_ingest_lenient(spark: SparkSession, root: str, run_date=None, lookback_days: int = 1,
                        cap: int = 50) -> DataFrame:
    """The scheduled fetch: every item kept with lenient defaults, the
    ``cap`` newest per requested ticker inside the run window.  With no
    ``run_date`` each payload belongs to the nightly run of its fetch date,
    so the whole landed history is processed run by run."""
    items = news_feed.lenient_items(Landed(spark, root).news_payloads)
    if run_date is None:
        run = F.to_date("fetched_at")
    else:
        run = F.to_date(F.lit(str(run_date)))
    items = items.withColumn("_run", run).where(news_feed.in_run_window(F.col("_run"), lookback_days))
    top = news_feed.newest_per_group(items, ["requested_ticker", "_run"], cap)
    return top.select("payload_id", F.col("item_pos").cast("int").alias("item_pos"), "requested_ticker",
                      "tickers", "headline", "body", "source", "published_at", "lang")


def news_clean_promote(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned raw articles promoted to one fact row per active mention."""
    return Layers(spark, root).promoted


def news_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Counters of the promotion run, one row per counter."""
    layers = Layers(spark, root)
    return ops.funnel(layers.landed.raw_articles, layers.dim_ticker, layers.dim_date)


def market_session_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each raw article tagged with its trading session."""
    return ops.session_tags(Landed(spark, root).raw_articles)


def mention_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct articles per symbol and month."""
    return ops.mention_counts_approx(Landed(spark, root).raw_articles)


ARTICLE_COLUMNS = ["article_id", "symbol", "headline", "body_clean", "published_at", "source",
                   "market_session", "word_count"]


def _article_rows(layers: Layers) -> DataFrame:
    src = layers.landed.raw_articles.select("article_id", F.coalesce("source", F.lit("unknown")).alias("source"))
    return (layers.promoted.join(src, "article_id", "left")
            .withColumn("market_session", market_session(F.col("published_at"))))


def list_articles(spark: SparkSession, root: str, symbol=None, start=None, end=None,
                  session=None, limit: int = 50, offset: int = 0) -> DataFrame:
    """A newest-first page of promoted articles with the total before paging.

    The page is a top-(offset + limit) sort, taken per partition before a
    final merge; the total is a one-row aggregate joined to the page.
    """
    if not 1 <= limit <= 500 or offset < 0:
        raise ValueError("limit must be 1-500 and offset >= 0")
    rows = _article_rows(Layers(spark, root))
    syms = upper_symbols(symbol)
    if syms is not None:
        rows = rows.where(F.col("symbol").isin(syms))
    day = F.to_date("published_at")
    if start is not None:
        rows = rows.where(day >= F.to_date(F.lit(str(start))))
    if end is not None:
        rows = rows.where(day <= F.to_date(F.lit(str(end))))
    if session is not None:
        rows = rows.where(F.col("market_session") == session)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    page = (rows.orderBy(F.col("published_at").desc(), "article_id", "symbol")
            .offset(offset).limit(limit) if offset else
            rows.orderBy(F.col("published_at").desc(), "article_id", "symbol").limit(limit))
    return page.select(*ARTICLE_COLUMNS).crossJoin(F.broadcast(total))


def get_article(spark: SparkSession, root: str, article_ids=None) -> DataFrame:
    """Promoted articles by id (all raw article ids when none are given):
    the mention with the lowest ticker position supplies the symbol."""
    layers = Layers(spark, root)
    rows = _article_rows(layers)
    if article_ids is None:
        ids = layers.landed.raw_articles.select("article_id")
        rows = rows.join(ids, "article_id", "left_semi")
    elif isinstance(article_ids, DataFrame):
        rows = rows.join(article_ids.select("article_id"), "article_id", "left_semi")
    else:
        rows = rows.where(F.col("article_id").isin(list(article_ids)))
    first = rows.groupBy("article_id").agg(
        F.min_by(F.struct(*[c for c in ARTICLE_COLUMNS if c != "article_id"]), F.col("ticker_pos")).alias("m"))
    return first.select("article_id", *[F.col(f"m.{c}").alias(c) for c in ARTICLE_COLUMNS if c != "article_id"])


# Reference SQL (DuckDB) for the session tag of every raw article.
MARKET_SESSION_SQL = """
SELECT article_id, published_at,
  CASE WHEN hour(published_at) * 60 + minute(published_at) < 570 THEN 'pre_market'
       WHEN hour(published_at) * 60 + minute(published_at) < 960 THEN 'intraday'
       WHEN hour(published_at) * 60 + minute(published_at) < 1200 THEN 'after_hours'
       ELSE 'overnight' END AS market_session
FROM raw_articles
"""
