"""Lazy warehouse layers derived from one folder of landed tables.

Each property is a DataFrame plan built on first use and shared by every
job that needs it, so one job plan references each layer once and Spark can
reuse identical exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import averages, dynamics, fill, indicators, news, prices, sentiment, training
from tidemark.sources.landed import Landed


class Layers:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landed = Landed(spark, root)

    # silver -------------------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        """One bar per symbol and day; the dimensions are derived from the
        same plan (its key set is exactly the complete rows' key set), so
        Spark reuses one exchange instead of rescanning the bars."""
        return prices.latest_fetch(self.landed.raw_bars)

    @cached_property
    def dim_ticker(self) -> DataFrame:
        return prices.refresh_dim_ticker(self.latest, self.landed.ticker_profiles)

    @cached_property
    def dim_date(self) -> DataFrame:
        return prices.refresh_dim_date(self.latest)

    @cached_property
    def fact(self) -> DataFrame:
        return prices.fact_from_latest(self.latest, self.dim_ticker, self.dim_date)

    @cached_property
    def bars(self) -> DataFrame:
        """The fact's rows without its dimension keys.  Every de-duplicated
        bar's symbol and date are in the dimensions by construction, so the
        two key joins never drop a row; jobs that do not need the keys skip
        them (and the dimension scans a filtered read would otherwise pay)."""
        return prices.keyless_bars(self.latest)

    @cached_property
    def series(self) -> DataFrame:
        return indicators.price_series(self.bars)

    # gold ---------------------------------------------------------------
    @cached_property
    def features_raw(self) -> DataFrame:
        """Bars with all 41 features before filling, computed on one plan."""
        return self._with_features(self.series)

    @staticmethod
    def _with_features(series: DataFrame) -> DataFrame:
        return dynamics.add_dynamics(indicators.add_technical(averages.with_averages(series, averages.AVERAGES)))

    @cached_property
    def features(self) -> DataFrame:
        """Bars with all 41 features forward-filled and at stored scales."""
        return self._stored(self.features_raw)

    @cached_property
    def news_features(self) -> DataFrame:
        """:attr:`features` with the day's sentiment score and relevance."""
        return self._stored(self._with_features(training.with_news(self.series, self.daily_sentiment)))

    @staticmethod
    def _stored(raw: DataFrame) -> DataFrame:
        filled = fill.forward_fill(raw, indicators.TECHNICAL_FEATURES + dynamics.DYNAMICS_FEATURES)
        return fill.conform(filled, {**indicators.TECHNICAL_SCALES, **dynamics.DYNAMICS_SCALES})

    # news and sentiment ---------------------------------------------------
    @cached_property
    def promoted(self) -> DataFrame:
        """The article-mention fact promoted from every raw article."""
        return news.promote(self.landed.raw_articles, self.dim_ticker, self.dim_date)

    @cached_property
    def strict_scores(self) -> DataFrame:
        return sentiment.parse_strict(self.landed.scorer_replies)[0]

    @cached_property
    def lenient_scores(self) -> DataFrame:
        return sentiment.parse_lenient(self.landed.scorer_replies)

    @cached_property
    def daily_sentiment(self) -> DataFrame:
        """Daily sentiment of one full run; every row shares ``computed_at``."""
        scored = sentiment.scored_mentions(self.strict_scores, self.promoted)
        return sentiment.daily(scored).withColumn("computed_at", F.localtimestamp())

    @cached_property
    def technical(self) -> DataFrame:
        """The technical table alone (no dynamics columns in the plan)."""
        filled = indicators.technical_filled(self.series)
        return fill.conform(filled, indicators.TECHNICAL_SCALES)

    @cached_property
    def price_dynamics(self) -> DataFrame:
        """The dynamics table alone (no technical columns in the plan)."""
        raw = dynamics.dynamics_raw(self.series)
        filled = fill.forward_fill(raw, dynamics.DYNAMICS_FEATURES)
        return fill.conform(filled, dynamics.DYNAMICS_SCALES)


def upper_symbols(symbols) -> list[str] | None:
    """Strip and upper-case a symbol argument; ``None`` means all symbols."""
    if symbols is None:
        return None
    if isinstance(symbols, str):
        symbols = [symbols]
    return sorted({s.strip().upper() for s in symbols if s is not None})


def date_range(col: str, start=None, end=None):
    """Inclusive date bounds; a ``None`` bound disables its side."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col(col) <= F.to_date(F.lit(str(end))))
    return cond
