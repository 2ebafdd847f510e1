"""News cleaning and promotion to the article-mention fact.

Raw articles are cleaned per row (tags, entities, white space), validated,
and exploded into one mention per normalised symbol.  Mentions are kept for
active known symbols on price dates; the dimensions are small lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import market_session
from tidemark.functions.text import blank_to_null, clean_markup, strip

PROMOTED_COLUMNS = ["article_id", "symbol", "ticker_pos", "date_id", "headline", "body_clean",
                    "published_at", "lang", "word_count"]


def cleaned_articles(raw: DataFrame) -> DataFrame:
    """Per raw article: cleaned headline and body, word count, language,
    normalised ticker list and the validation outcome.

    ``valid`` is false when the cleaned headline is empty, the publish time
    is missing, or the ticker list is NULL or empty; ``errors`` lists the
    reasons.
    """
    body = blank_to_null(clean_markup(F.col("body")))
    lang = F.col("lang")
    norm = F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("tickers"), F.array().cast("array<string>")),
                    lambda t: F.upper(strip(t))),
        lambda t: t.isNotNull() & (F.length(t) > 0)))
    out = raw.select(
        "article_id", "published_at", "source", "tickers",
        clean_markup(F.col("headline")).alias("headline"),
        body.alias("body_clean"),
        F.when(lang.isNull() | (lang == ""), F.lit("en"))
         .otherwise(F.substring(F.lower(strip(lang)), 1, 8)).alias("lang"),
        norm.alias("symbols"),
    )
    valid = ((F.coalesce(F.length("headline"), F.lit(0)) > 0) & F.col("published_at").isNotNull()
             & F.col("tickers").isNotNull() & (F.size(F.col("tickers")) > 0))
    errors = F.array_compact(F.array(
        F.when(F.coalesce(F.length("headline"), F.lit(0)) == 0, F.lit("empty_headline")),
        F.when(F.col("published_at").isNull(), F.lit("missing_published_at")),
        F.when(F.col("tickers").isNull() | (F.size(F.col("tickers")) == 0), F.lit("no_tickers"))))
    return out.withColumns({
        "word_count": F.when(F.col("body_clean").isNotNull(),
                             F.size(F.split("body_clean", " "))).cast("int"),
        "valid": valid,
        "errors": errors,
    })


def mentions(raw: DataFrame) -> DataFrame:
    """One row per valid article and symbol that it mentions, known or not: the fact's columns but the date key."""
    rows = cleaned_articles(raw).where("valid").select("*", F.posexplode("symbols").alias("ticker_pos", "symbol"))
    return rows.select(*(c for c in PROMOTED_COLUMNS if c != "date_id"))


def unpromoted(raw: DataFrame, fact: DataFrame | None) -> DataFrame:
    """Raw articles whose id is not yet in the fact."""
    if fact is None:
        return raw
    return raw.join(fact.select("article_id").distinct(), "article_id", "left_anti")


def _classified(raw: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame,
                existing: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Every article (``status`` set when it fails before the mention stage)
    and every mention of the rest, with the first failing check as status."""
    arts = cleaned_articles(unpromoted(raw, existing))
    dates = F.broadcast(dim_date.select(F.col("trade_date").alias("_d"), "date_id"))
    arts = arts.join(dates, F.to_date(arts["published_at"]) == dates["_d"], "left").drop("_d")
    arts = arts.withColumn(
        "article_status",
        F.when(~F.col("valid"), "validation_failed").when(F.col("date_id").isNull(), "missing_date"))
    mentions = (arts.where(F.col("article_status").isNull())
                .select("*", F.posexplode("symbols").alias("ticker_pos", "symbol")))
    active = dim_ticker.where(F.col("is_active")).select(F.col("symbol").alias("_s"))
    mentions = mentions.join(active, mentions["symbol"] == active["_s"], "left")
    seen = None
    if existing is not None:
        seen = existing.select(F.col("article_id").alias("_a"), F.col("symbol").alias("_sy"), F.lit(True).alias("_seen"))
        mentions = mentions.join(seen, (mentions["article_id"] == seen["_a"]) & (mentions["symbol"] == seen["_sy"]), "left")
    else:
        mentions = mentions.withColumn("_seen", F.lit(None).cast("boolean"))
    status = (F.when(F.col("_s").isNull(), "unknown_ticker")
              .when(F.col("_seen").isNotNull(), "duplicate").otherwise("output"))
    return arts, mentions.withColumn("mention_status", status)


def promote(raw: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame,
            existing: DataFrame | None = None) -> DataFrame:
    """New fact rows: one per (article, active known symbol) on a price date."""
    _, mentions = _classified(raw, dim_ticker, dim_date, existing)
    out = mentions.where(F.col("mention_status") == "output")
    return out.withColumn("ticker_pos", F.col("ticker_pos").cast("int")).select(*PROMOTED_COLUMNS)


FUNNEL_COUNTERS = ["input_articles", "validation_failed", "missing_date", "unknown_ticker",
                   "duplicate", "output"]


def funnel(raw: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame,
           existing: DataFrame | None = None) -> DataFrame:
    """Counters of one promotion run, one row per counter (zeros included)."""
    arts, mentions = _classified(raw, dim_ticker, dim_date, existing)
    a = arts.agg(F.count(F.lit(1)).alias("input_articles"),
                 F.count_if(F.col("article_status") == "validation_failed").alias("validation_failed"),
                 F.count_if(F.col("article_status") == "missing_date").alias("missing_date"))
    m = mentions.agg(*[F.count_if(F.col("mention_status") == s).alias(s)
                       for s in ("unknown_ticker", "duplicate", "output")])
    both = a.crossJoin(m)
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("counter"), F.col(c).cast("bigint").alias("n")) for c in FUNNEL_COUNTERS
    ])).alias("r")).select("r.*")


def day_counts(raw: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame,
               existing: DataFrame | None = None) -> DataFrame:
    """The article counters of one promotion run, per publish day."""
    arts, _ = _classified(raw, dim_ticker, dim_date, existing)
    return arts.groupBy(F.to_date("published_at").alias("publish_day")).agg(
        F.count(F.lit(1)).alias("input_articles"),
        F.count_if(F.col("article_status") == "validation_failed").alias("validation_failed"),
        F.count_if(F.col("article_status") == "missing_date").alias("missing_date"))


def session_tags(raw: DataFrame) -> DataFrame:
    """Each article's trading session by publish time of day."""
    return raw.select("article_id", "published_at",
                      market_session(F.col("published_at")).alias("market_session"))


def mention_counts_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct articles per symbol and calendar month.

    HyperLogLog++ sketches merge on the map side, so a symbol mentioned in a
    third of all articles costs one sketch per task, not its article list.
    """
    syms = F.filter(F.transform(F.coalesce(F.col("tickers"), F.array().cast("array<string>")),
                                lambda t: F.upper(strip(t))),
                    lambda t: t.isNotNull() & (F.length(t) > 0))
    m = raw.select("article_id", F.trunc(F.col("published_at").cast("date"), "month").alias("month"),
                   F.explode(F.array_distinct(syms)).alias("symbol"))
    return (m.groupBy("symbol", "month")
            .agg(F.greatest(F.approx_count_distinct("article_id", rsd), F.lit(1)).cast("bigint").alias("n_articles")))
