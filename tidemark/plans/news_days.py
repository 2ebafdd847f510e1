"""The news chain with a publish day as its unit of work.

A day's articles are promoted, its sentiment is aggregated, and both results replace
that day's partition.  Days can run in any order, together, or again after a stop:
the stored tables end up the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import news, sentiment
from tidemark.plans.layers import Layers
from tidemark.session import scratch_path
from tidemark.sources.tables import DayTable

DAY = "publish_day"
FACT = """article_id string, symbol string, ticker_pos int, date_id int, headline string, body_clean string,
          published_at timestamp_ntz, lang string, word_count int, publish_day date"""
DAILY = """symbol string, article_id string, sentiment_score double, sentiment_label string, relevance int,
           analysis_summary string, article_count int, trade_date date"""


def news_tables(spark: SparkSession, store: str) -> tuple[DayTable, DayTable]:
    """The article-mention fact by publish day and the daily sentiment by trade date."""
    return (DayTable(spark, f"{store}/fact_news_articles", FACT, DAY),
            DayTable(spark, f"{store}/daily_sentiment", DAILY, "trade_date"))


def news_backfill_by_day(spark: SparkSession, root: str, day=None, store: str | None = None) -> DataFrame:
    """Runs the news chain for the articles published on ``day`` (None: on every day) and counts per day.

    Articles with a stored mention are not promoted again.  Articles without a publish
    time belong to no day.  Without a ``store`` the tables start empty.
    """
    layers = Layers(spark, root)
    fact, daily = news_tables(spark, store or scratch_path(spark, "news"))
    on_day = lambda column: F.lit(True) if day is None else F.col(column) == F.lit(str(day)).cast("date")
    articles = layers.landed.raw_articles.where("published_at is not null")
    if day is not None:  # bounds on the landed column itself reach the scan
        start = F.lit(str(day)).cast("timestamp_ntz")
        articles = articles.where((F.col("published_at") >= start) & (F.col("published_at") < start + F.expr("interval 1 day")))

    # Both read the stored fact, so they are computed before it is written.
    stored = fact.read().where(on_day(DAY))
    counts = news.day_counts(articles, layers.dim_ticker, layers.dim_date, stored).checkpoint()
    new = (news.promote(articles, layers.dim_ticker, layers.dim_date, stored)
           .withColumn(DAY, F.to_date("published_at")).checkpoint())
    changed = new.select(DAY).distinct()
    fact.replace_days(new.unionByName(stored.join(changed, DAY, "left_semi")).checkpoint())

    mentions, replies = fact.read().where(on_day(DAY)), layers.landed.scorer_replies
    if day is not None:
        replies = replies.join(mentions.select("article_id").distinct(), "article_id", "left_semi")
    scored = sentiment.scored_mentions(sentiment.parse_strict(replies)[0], mentions)
    daily.replace_days(sentiment.daily(scored).select(*sentiment.DAILY_COLUMNS))

    per_day = lambda rows, column, name: rows.groupBy(F.col(column).alias(DAY)).agg(F.count(F.lit(1)).alias(name))
    out = (articles.select(F.to_date("published_at").alias(DAY)).distinct().join(counts, DAY, "left")
           .join(per_day(new, DAY, "mentions_written"), DAY, "left")
           .join(per_day(daily.read(), "trade_date", "sentiment_rows"), DAY, "left"))
    names = ["input_articles", "validation_failed", "missing_date", "mentions_written", "sentiment_rows"]
    return out.select(DAY, *(F.coalesce(name, F.lit(0)).alias(name) for name in names))
