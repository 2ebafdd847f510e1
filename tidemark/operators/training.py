"""Training matrices, the time splits and the standard scaler.

Targets are ``lead`` windows on the per-symbol window, computed for every
horizon in one pass.  The pooled split compares each row's key with the last
key that trains, which counts per symbol lead to; no window numbers the rows.
Only then does each bar become one row per horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.windows import by_symbol, running
from tidemark.operators.dynamics import DYNAMICS_FEATURES
from tidemark.operators.indicators import TECHNICAL_FEATURES

HORIZONS = (1, 5, 20)
PRICE_FEATURES = TECHNICAL_FEATURES + DYNAMICS_FEATURES
NEWS_FEATURES = ["sentiment_score", "relevance"]
FLAT_BAND = 0.005


def _complete(features: F.Column) -> F.Column:
    return F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x))


def _finite(x: F.Column) -> F.Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def pooled_matrix(features: DataFrame, horizons=HORIZONS, train_share: float = 0.8,
                  order: str = "symbol") -> DataFrame:
    """The pooled matrix: 41 features as an array, next-period targets per
    horizon (the one-day return ``h`` rows ahead, as the pooled script
    defines it), incomplete rows dropped, and the coded split: the first
    ``floor(share * n)`` rows of each horizon in (symbol, date) order train.
    With ``order="date"`` whole days train, from the first on, as long as they
    hold no more than that many rows."""
    w = by_symbol()
    leads = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("return_1d", h).over(w).alias("return_next"),
                               F.lead(F.col("close").cast("double"), h).over(w).alias("price_next")) for h in horizons])
    bars = features.withColumn("_t", leads).select(
        "symbol", "trade_date", F.col("close").cast("double").alias("close"),
        F.array(*[F.col(c).cast("double") for c in PRICE_FEATURES]).alias("features"),
        F.filter("_t", lambda t: _finite(t["return_next"]) & _finite(t["price_next"])).alias("_t"))
    # The split and the matrix both read the bars; cut the lineage once, while
    # each has a single row, so the feature plan is not computed twice.
    bars = bars.where(_complete(F.col("features")) & (F.size("_t") > 0)).checkpoint()
    keys = bars.select("symbol", "trade_date", F.explode("_t.horizon").alias("horizon"))
    last = last_train_day(keys, train_share) if order == "date" else last_train_row(keys, train_share)
    rows = bars.select("symbol", "trade_date", "close", "features", F.inline("_t")).join(F.broadcast(last), "horizon", "left")
    key = [c.removeprefix("last_") for c in last.columns if c != "horizon"]
    trains = F.struct(*key) <= F.struct(*[F.col(f"last_{c}").alias(c) for c in key])
    return rows.select("horizon", "symbol", "trade_date", "close", "features", "return_next", "price_next",
                       (F.col("return_next") > 0).cast("int").alias("target"),
                       (F.col("last_trade_date").isNotNull() & trains).alias("is_train"))


def last_train_day(keys: DataFrame, train_share: float) -> DataFrame:
    """Per horizon, the last day on which rows train.  Only counts per day are put in order."""
    per_day = keys.groupBy("horizon", "trade_date").agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy("horizon")
    run = per_day.select("horizon", "trade_date", F.sum("n").over(every.orderBy("trade_date")).alias("upto"),
                         F.floor(F.sum("n").over(every) * F.lit(train_share)).alias("cut"))
    return run.where("upto <= cut").groupBy("horizon").agg(F.max("trade_date").alias("last_trade_date"))


def last_train_row(keys: DataFrame, train_share: float) -> DataFrame:
    """Per horizon, the key of the last row in (symbol, date) order that trains.

    Counts per symbol tell which symbol holds it; then only that symbol's dates are numbered."""
    per_symbol = keys.groupBy("horizon", "symbol").agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy("horizon")
    run = per_symbol.select("horizon", "symbol", "n", F.sum("n").over(every.orderBy("symbol")).alias("upto"),
                            F.floor(F.sum("n").over(every) * F.lit(train_share)).alias("cut"))
    holder = run.where("upto >= cut and upto - n < cut").select("horizon", "symbol", (F.col("cut") - F.col("upto") + F.col("n")).alias("place"))
    dates = keys.join(F.broadcast(holder), ["horizon", "symbol"]).withColumn("pos", F.row_number().over(every.orderBy("trade_date")))
    return dates.where("pos = place").select("horizon", F.col("symbol").alias("last_symbol"), F.col("trade_date").alias("last_trade_date"))


def with_news(bars: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Adds the day's sentiment score and relevance to each bar, 0 when absent.

    Done before the features are computed, while rows are short: later, all
    features would be shuffled to meet the news."""
    s = daily_sentiment.select("symbol", "trade_date", *[F.col(n).cast("double").alias(n) for n in NEWS_FEATURES])
    return bars.join(s, ["symbol", "trade_date"], "left").withColumns(
        {n: F.coalesce(n, F.lit(0.0)) for n in NEWS_FEATURES})


def per_ticker_matrix(features: DataFrame, dim_date: DataFrame, daily_sentiment: DataFrame | None,
                      cutoff=None, horizons=HORIZONS, min_rows: int = 100,
                      split_ratio: float = 0.8) -> DataFrame:
    """The per-ticker matrix: one row for each horizon of :func:`per_ticker_bars`."""
    bars = per_ticker_bars(features, dim_date, daily_sentiment, cutoff, horizons, min_rows, split_ratio)
    return bars.select("symbol", "trade_date", "features", F.inline("targets")).select(
        "horizon", "symbol", "trade_date", "features", "target_reg",
        F.when(F.col("target_reg") > FLAT_BAND, 1).when(F.col("target_reg") < -FLAT_BAND, -1).otherwise(0).alias("target_cls"),
        "is_train")


def per_ticker_bars(features: DataFrame, dim_date: DataFrame, daily_sentiment: DataFrame | None = None,
                    cutoff=None, horizons=HORIZONS, min_rows: int = 100,
                    split_ratio: float = 0.8) -> DataFrame:
    """Trading days up to ``cutoff`` with 41 price features plus same-day
    sentiment score and relevance, and ``targets``: for each horizon ``h`` that
    has one, the cumulative ``h``-row return.  (symbol, horizon) groups with
    fewer than ``min_rows`` rows are dropped; the earliest ``floor(ratio * n)``
    rows of each are train.  ``daily_sentiment`` is None where ``features``
    went through :func:`with_news`."""
    days = F.broadcast(dim_date.where(F.col("is_trading_day")).select("trade_date"))
    f = features.join(days, "trade_date", "left_semi")
    if cutoff is not None:
        f = f.where(F.col("trade_date") <= F.to_date(F.lit(str(cutoff))))
    if daily_sentiment is not None:
        f = with_news(f, daily_sentiment)
    # Rows are counted and numbered on the window that finds the targets, before
    # they are repeated for each horizon: no further sort of the feature arrays.
    w, c = by_symbol(), F.col("close").cast("double")
    feats = F.array(*[F.col(x).cast("double") for x in PRICE_FEATURES + NEWS_FEATURES])
    f = f.select("symbol", "trade_date", feats.alias("features"),
                 *[(F.try_divide(F.lead(c, h).over(w), c) - 1).alias(f"_t{h}") for h in horizons])
    f = f.withColumns({f"_ok{h}": F.when(_complete(F.col("features")) & _finite(F.col(f"_t{h}")), 1) for h in horizons})
    per = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_t{h}").alias("target_reg"), F.col(f"_ok{h}").alias("ok"),
                             F.count(f"_ok{h}").over(running(w)).alias("pos"),
                             F.count(f"_ok{h}").over(Window.partitionBy("symbol")).alias("n")) for h in horizons])
    kept = F.filter("_per", lambda t: t["ok"].isNotNull() & (t["n"] >= min_rows))
    targets = F.transform(kept, lambda t: F.struct(
        t["horizon"].alias("horizon"), t["target_reg"].alias("target_reg"),
        (t["pos"] <= F.floor(t["n"] * F.lit(split_ratio))).alias("is_train")))
    return (f.select("symbol", "trade_date", "features", per.alias("_per"))
            .select("symbol", "trade_date", "features", targets.alias("targets")).where(F.size("targets") > 0))


def scaler_stats(matrix: DataFrame, width: int = len(PRICE_FEATURES)) -> DataFrame:
    """Per horizon: mean and population deviation of every feature over the
    train rows (a deviation of 0 becomes 1).  One grouped aggregate with
    ``2 * width`` partial sums; the result has one row per horizon."""
    train = matrix.where(F.col("is_train"))
    aggs = []
    for k in range(width):
        aggs += [F.avg(F.col("features")[k]).alias(f"m{k}"), F.stddev_pop(F.col("features")[k]).alias(f"s{k}")]
    stats = train.groupBy("horizon").agg(*aggs)
    sd = [F.when(F.col(f"s{k}") == 0, F.lit(1.0)).otherwise(F.col(f"s{k}")) for k in range(width)]
    return stats.select("horizon", F.array(*[F.col(f"m{k}") for k in range(width)]).alias("mean"),
                        F.array(*sd).alias("sd"))


def scale(matrix: DataFrame, stats: DataFrame) -> DataFrame:
    """Z-score every row's features with its horizon's statistics (one row
    per horizon, broadcast)."""
    j = matrix.join(F.broadcast(stats), "horizon")
    scaled = F.zip_with(F.col("features"), F.arrays_zip("mean", "sd"),
                        lambda x, ms: (x - ms["mean"]) / ms["sd"])
    return j.withColumn("scaled", scaled).drop("mean", "sd")


def pooled_matrix_rows_on(features: DataFrame, day) -> DataFrame:
    """Feature rows of one day for inference: the pooled feature array and
    close, rows with a NULL or non-finite feature skipped."""
    rows = features.where(F.col("trade_date") == day).select(
        "symbol", "trade_date", F.col("close").cast("double").alias("close"),
        F.array(*[F.col(c).cast("double") for c in PRICE_FEATURES]).alias("features"))
    return rows.where(_complete(F.col("features")))
