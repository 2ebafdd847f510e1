"""Per-article sentiment scores and their daily aggregation.

Scorer replies are JSON text per (article, ticker) and attempt.  The used
reply of a pair is its lowest attempt with a reply; it is parsed strictly
(the daily job) or leniently (the scheduled variant).  Daily rows are one
per (symbol, trade_date).
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.calendar import market_session
from tidemark.functions.text import strip

KEYS = ["sentiment_label", "sentiment_score", "relevance", "analysis_summary"]
AS_TEXT = T.StructType([T.StructField(k, T.StringType()) for k in KEYS])
AS_NUMBER = T.StructType([T.StructField("sentiment_score", T.DoubleType()),
                          T.StructField("relevance", T.DoubleType())])
LABELS = ["UP", "DOWN", "CONSTANT"]
INT_TEXT = r"^(?U)\s*[+-]?\d+\s*$"


def used_replies(replies: DataFrame) -> DataFrame:
    """Per (article_id, ticker): the reply of the lowest attempt whose reply
    is not NULL (NULL when every attempt failed).  A grouped ``min_by`` that
    pre-aggregates retries on the map side."""
    has = F.col("reply").isNotNull()
    return replies.groupBy("article_id", "ticker").agg(
        F.min_by(F.when(has, F.col("reply")), F.when(has, F.col("attempt"))).alias("reply"),
        F.max_by("error", "attempt").alias("error"))


def _typed(reply: Column) -> dict[str, Column]:
    """Typed views of one reply: key list, text of each field, and whether
    score and relevance were JSON numbers."""
    keys = F.json_object_keys(reply)
    text = F.from_json(reply, AS_TEXT)
    num = F.from_json(reply, AS_NUMBER)
    rel_text = text["relevance"]
    rel_num = num["relevance"]
    relevance = (F.when(rel_num.isNotNull(), F.when(F.abs(rel_num) < 2147483648.0, rel_num.cast("int")))
                 .when(F.regexp_like(rel_text, F.lit(INT_TEXT)), strip(rel_text).try_cast("int")))
    return {
        "keys": keys,
        "label": text["sentiment_label"],
        "score": F.coalesce(num["sentiment_score"], strip(text["sentiment_score"]).try_cast("double")),
        "relevance": relevance,
        "summary": text["analysis_summary"],
        "has": lambda k: F.coalesce(F.array_contains(keys, k), F.lit(False)),
    }


def parse_strict(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted per-article scores and the rejected pairs with a reason.

    A reply must be a JSON object with all four keys; the label exactly
    UP, DOWN or CONSTANT; the score a number or numeric text in [-1, 1];
    relevance an integer, a number truncated toward zero or integer text,
    in [0, 100].
    """
    u = used_replies(replies)
    t = _typed(F.col("reply"))
    reason = (F.when(F.col("reply").isNull(), "no_reply")
              .when(t["keys"].isNull(), "not_json_object")
              .when(~(t["has"]("sentiment_label") & t["has"]("sentiment_score")
                      & t["has"]("relevance") & t["has"]("analysis_summary")), "missing_key")
              .when(~F.coalesce(t["label"].isin(*LABELS), F.lit(False)), "bad_label")
              .when(~F.coalesce(t["score"].between(-1.0, 1.0), F.lit(False)), "bad_score")
              .when(~F.coalesce(t["relevance"].between(0, 100), F.lit(False)), "bad_relevance"))
    scored = u.select("article_id", "ticker", "reply",
                      t["label"].alias("sentiment_label"), t["score"].alias("sentiment_score"),
                      t["relevance"].alias("relevance"), t["summary"].alias("analysis_summary"),
                      reason.alias("reason"))
    ok = scored.where(F.col("reason").isNull()).select(
        "article_id", "ticker", "sentiment_label", "sentiment_score", "relevance", "analysis_summary")
    bad = scored.where(F.col("reason").isNotNull()).select("article_id", "ticker", "reason")
    return ok, bad


def reject_counts(replies: DataFrame) -> DataFrame:
    """How many (article, ticker) pairs the strict parser rejects, per
    reason: the failure report of a scoring run."""
    bad = parse_strict(replies)[1]
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def parse_lenient(replies: DataFrame) -> DataFrame:
    """One score per pair: defaults for missing fields (0, CONSTANT, 50,
    empty summary), the label upper-cased, no range checks; a pair with no
    reply, unparsable JSON or a non-numeric value gets 0, CONSTANT,
    relevance 0 and the error as summary."""
    u = used_replies(replies)
    t = _typed(F.col("reply"))
    score = F.when(~t["has"]("sentiment_score"), F.lit(0.0)).otherwise(t["score"])
    rel = F.when(~t["has"]("relevance"), F.lit(50)).otherwise(t["relevance"])
    failed = (F.col("reply").isNull() | t["keys"].isNull() | score.isNull() | rel.isNull())
    error = (F.when(F.col("reply").isNull(), F.concat(F.lit("scorer failed: "),
                                                      F.coalesce(F.col("error"), F.lit("no reply"))))
             .when(t["keys"].isNull(), F.lit("scorer reply is not a JSON object"))
             .otherwise(F.lit("scorer reply has a non-numeric value")))
    return u.select(
        "article_id", "ticker",
        F.when(failed, "CONSTANT").otherwise(F.upper(F.coalesce(t["label"], F.lit("CONSTANT")))).alias("sentiment_label"),
        F.when(failed, 0.0).otherwise(score).alias("sentiment_score"),
        F.when(failed, 0).otherwise(rel).cast("int").alias("relevance"),
        F.when(failed, error).otherwise(
            F.when(t["has"]("analysis_summary"), t["summary"]).otherwise(F.lit(""))).alias("analysis_summary"),
    )


def scored_mentions(scores: DataFrame, promoted: DataFrame) -> DataFrame:
    """Per-article scores matched to promoted mentions; the trade date is
    the publish date."""
    p = promoted.select("article_id", F.col("symbol").alias("ticker"), "published_at")
    return (scores.join(p, ["article_id", "ticker"])
            .withColumn("trade_date", F.to_date("published_at"))
            .withColumnRenamed("ticker", "symbol"))


DAILY_COLUMNS = ["symbol", "trade_date", "article_id", "sentiment_score", "sentiment_label",
                 "relevance", "analysis_summary", "article_count"]


def daily(scored: DataFrame, up: float = 0.05, down: float = -0.05) -> DataFrame:
    """One row per (symbol, trade_date): mean score to 4 places, label from
    the unrounded mean, mean relevance rounded half to even, and the most
    relevant article (lowest id on ties) as representative."""
    g = scored.groupBy("symbol", "trade_date").agg(
        F.avg("sentiment_score").alias("_mean"),
        F.avg("relevance").alias("_rel"),
        F.count(F.lit(1)).alias("article_count"),
        F.min_by(F.struct("article_id", "analysis_summary"),
                 F.struct((-F.col("relevance")).alias("r"), F.col("article_id").alias("a"))).alias("_top"))
    n = F.col("article_count")
    summary = F.when(n > 1, F.concat(F.coalesce(F.col("_top.analysis_summary"), F.lit("None")),
                                     F.lit(" [Aggregated from "), n.cast("string"), F.lit(" articles]"))
                     ).otherwise(F.col("_top.analysis_summary"))
    return g.select(
        "symbol", "trade_date", F.col("_top.article_id").alias("article_id"),
        F.round("_mean", 4).alias("sentiment_score"),
        F.when(F.col("_mean") > up, "UP").when(F.col("_mean") < down, "DOWN").otherwise("CONSTANT").alias("sentiment_label"),
        F.bround("_rel", 0).cast("int").alias("relevance"),
        summary.alias("analysis_summary"),
        n.cast("int").alias("article_count"))


def last_wins(scored: DataFrame) -> DataFrame:
    """Per (symbol, trade_date) in (published_at, article_id) order: the last
    article's values with the first article's id; no averaging."""
    order = F.struct("published_at", "article_id")
    g = scored.groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct("sentiment_score", "sentiment_label", "relevance", "analysis_summary"), order).alias("_last"),
        F.min_by("article_id", order).alias("article_id"))
    return g.select("symbol", "trade_date", "article_id",
                    F.round("_last.sentiment_score", 4).alias("sentiment_score"),
                    F.col("_last.sentiment_label").alias("sentiment_label"),
                    F.col("_last.relevance").cast("int").alias("relevance"),
                    F.col("_last.analysis_summary").alias("analysis_summary"))


def unscored(promoted: DataFrame, accepted: DataFrame, day=None) -> DataFrame:
    """Promoted mentions with no accepted score yet (optionally one day)."""
    m = promoted
    if day is not None:
        m = m.where(F.to_date("published_at") == F.to_date(F.lit(str(day))))
    a = accepted.select("article_id", F.col("ticker").alias("symbol"))
    return (m.join(a, ["article_id", "symbol"], "left_anti")
            .select("article_id", "symbol", "headline", "body_clean", "published_at"))


BODY_CAP = 1500
# Marker appended to a body cut at the cap: an ellipsis, a space, "[truncated]".
TRUNCATION_MARK = "… [truncated]"


def prompts(mentions: DataFrame, cap: int = BODY_CAP, style: str = "script") -> DataFrame:
    """The scorer input per mention.  ``script``: ticker, headline and the
    stripped body cut at ``cap`` characters with a marker, omitted when
    empty.  ``task``: the headline and the whole body."""
    if style == "task":
        text = F.concat_ws("\n\n", F.col("headline"), F.coalesce(F.col("body_clean"), F.lit("")))
        return mentions.select("article_id", "symbol", text.alias("prompt"))
    b = strip(F.coalesce(F.col("body_clean"), F.lit("")))
    b = F.when(F.length(b) > cap, F.concat(F.substring(b, 1, cap), F.lit(TRUNCATION_MARK))).otherwise(b)
    head = F.concat(F.lit("Ticker: "), F.col("symbol"), F.lit("\n\nHeadline: "), F.col("headline"))
    prompt = F.when(F.length(b) > 0, F.concat(head, F.lit("\n\nArticle body:\n"), b)).otherwise(head)
    return mentions.select("article_id", "symbol", prompt.alias("prompt"))


REPLY_SCHEMA = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])


def apply_scorer(prompted: DataFrame, scorer: Callable[[str], str], attempts: int = 3,
                 backoff_seconds: float = 1.0) -> DataFrame:
    """Send each prompt to ``scorer`` (prompt text to reply text), retrying
    up to ``attempts`` times with linear back-off; a failure stays on its
    row.  Runs in Arrow batches per partition, so concurrency is bounded by
    the partition count.  Scoring has side effects: write the result before
    reusing it, since Spark may recompute a partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for aid, sym, prompt in zip(pdf["article_id"], pdf["symbol"], pdf["prompt"]):
                reply, error, n = None, None, 0
                for n in range(1, attempts + 1):
                    try:
                        reply, error = scorer(prompt), None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if n < attempts and backoff_seconds:
                            time.sleep(backoff_seconds * n)
                out.append((aid, sym, n, reply, error))
            yield pd.DataFrame(out, columns=[f.name for f in REPLY_SCHEMA.fields])
    return prompted.mapInPandas(run, REPLY_SCHEMA)


# Small offline word lexicon for the default scorer (not a language model):
# words that lean positive and words that lean negative in market news.
POSITIVE_WORDS = ["beat", "beats", "growth", "gain", "gains", "rally", "record", "profit",
                  "upgrade", "surge", "strong", "dividend", "launch", "outperform", "raise"]
NEGATIVE_WORDS = ["miss", "misses", "loss", "losses", "lawsuit", "recall", "downgrade", "fall",
                  "falls", "drop", "weak", "inflation", "cut", "decline", "probe"]


def lexicon_replies(prompted: DataFrame) -> DataFrame:
    """The default scorer as native expressions: count lexicon words in the
    prompt and emit a reply JSON per mention (attempt 1, no error)."""
    words = F.split(F.lower(F.regexp_replace("prompt", r"[^A-Za-z]+", " ")), " ")
    pos = F.size(F.filter(words, lambda w: w.isin(*POSITIVE_WORDS)))
    neg = F.size(F.filter(words, lambda w: w.isin(*NEGATIVE_WORDS)))
    total = pos + neg
    score = F.when(total > 0, F.round((pos - neg) / total, 3)).otherwise(F.lit(0.0))
    label = F.when(score > 0.05, "UP").when(score < -0.05, "DOWN").otherwise("CONSTANT")
    reply = F.to_json(F.struct(label.alias("sentiment_label"), score.alias("sentiment_score"),
                               F.least(total * 10, F.lit(100)).alias("relevance"),
                               F.concat(F.lit("lexicon: "), pos.cast("string"), F.lit(" positive, "),
                                        neg.cast("string"), F.lit(" negative")).alias("analysis_summary")))
    return prompted.select("article_id", F.col("symbol").alias("ticker"), F.lit(1).alias("attempt"),
                           reply.alias("reply"), F.lit(None).cast("string").alias("error"))


def json_scorer(func: Callable[[str], dict]) -> Callable[[str], str]:
    """Wrap a scorer returning a dict into one returning reply JSON text."""
    return lambda prompt: json.dumps(func(prompt))


def session_counts(keys: DataFrame, promoted: DataFrame) -> DataFrame:
    """Per (symbol, trade_date) of ``keys``: promoted mentions published that
    day, and those in the pre-market and after-hours sessions (0 if none).
    Mentions are pre-aggregated per symbol and day before the join."""
    m = promoted.select("symbol", F.to_date("published_at").alias("trade_date"),
                        market_session(F.col("published_at")).alias("s"))
    c = m.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count_if(F.col("s") == "pre_market").alias("pre_market_count"),
        F.count_if(F.col("s") == "after_hours").alias("after_hours_count"))
    out = keys.join(c, ["symbol", "trade_date"], "left")
    return out.withColumns({k: F.coalesce(F.col(k), F.lit(0)).cast("bigint")
                            for k in ("article_count", "pre_market_count", "after_hours_count")})
