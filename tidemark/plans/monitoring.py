"""Jobs that watch over data and forecasts: gaps to fetch again, outcomes, drift, and the worth of features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import gaps, outcomes, ranking, training
from tidemark.operators.training import NEWS_FEATURES, PRICE_FEATURES
from tidemark.plans.layers import Layers
from tidemark.session import scratch_path
from tidemark.sources.landed import Landed
from tidemark.sources.tables import VersionedTable, upsert_columns


def price_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges in which a symbol lacks usable bars, to be fetched again."""
    layers = Layers(spark, root)
    return gaps.price_gaps(layers.landed.raw_bars, layers.dim_ticker, layers.dim_date)


def model_drift_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each model's forecast quality over 30, 90 and 252 days, and whether it drifts."""
    landed = Landed(spark, root)
    return outcomes.drift(landed.return_forecasts, landed.direction_forecasts, as_of)


def feature_return_correlation(spark: SparkSession, root: str, min_symbols: int = 5) -> DataFrame:
    """Mean daily rank correlation of every model feature with the return that follows."""
    names = ["vwap_tech" if n == "vwap" else n for n in PRICE_FEATURES + NEWS_FEATURES]
    layers = Layers(spark, root)
    return ranking.daily_correlations(training.per_ticker_bars(layers.news_features, layers.dim_date), names, min_symbols)


def forecast_actuals_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fills in the outcomes of stored forecasts that have become known.

    ``store`` holds both forecast tables; one that isn't there yet starts as a copy of the
    landed table.  Only outcome columns of newly known forecasts change.  A run that finds
    none writes nothing.
    """
    layers, place, found = Layers(spark, root), store or scratch_path(spark, "forecasts"), []
    for model_type, name, fill, columns in (("regression", "return_forecasts", outcomes.return_outcomes, outcomes.RETURN_OUTCOMES),
                                            ("classification", "direction_forecasts", outcomes.direction_outcomes, outcomes.DIRECTION_OUTCOMES)):
        table = VersionedTable(spark, f"{place}/{name}")
        rows = table.read()
        stored = getattr(layers.landed, name) if rows is None else rows
        filled = fill(stored, layers.bars).checkpoint()
        if rows is None or not filled.isEmpty():
            table.write(upsert_columns(stored, filled, ["pred_id"], columns), table.next_version())
        new = filled.select("pred_id", F.lit(True).alias("newly_filled"))
        found.append(table.read().join(new, "pred_id", "left").select(
            F.lit(model_type).alias("model_type"), "pred_id", "symbol", "horizon_days", *columns, F.coalesce("newly_filled", F.lit(False)).alias("newly_filled")))
    both = found[0].unionByName(found[1], allowMissingColumns=True)
    return both.select("model_type", "pred_id", "symbol", "horizon_days", *outcomes.RETURN_OUTCOMES, *outcomes.DIRECTION_OUTCOMES, "newly_filled")
