"""Model-layer jobs over the registry and the stored forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import forecasts, quality, registry
from tidemark.sources.landed import Landed


def champion_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Latest flagged champion and its artefact path per type and horizon."""
    return registry.champions(Landed(spark, root).model_catalog)


def model_registry_promote(spark: SparkSession, root: str) -> DataFrame:
    """The registry with champion flags recomputed (newest per scope)."""
    out = registry.promote(Landed(spark, root).model_catalog)
    return out.select("model_id", "model_type", "horizon_days", "registered_at", "is_champion")


def list_models(spark: SparkSession, root: str, model_type: str | None = None) -> DataFrame:
    """The registry, champions first, newest first."""
    return registry.listing(Landed(spark, root).model_catalog, model_type)


def model_performance_report(spark: SparkSession, root: str, model_id: str | None = None,
                             horizon_days: int | None = None,
                             eval_window_days: int | None = None) -> DataFrame:
    """Evaluation history with both metric kinds (all models without an id)."""
    return registry.performance_report(Landed(spark, root).model_evaluations, model_id,
                                       horizon_days, eval_window_days)


def return_forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Backtest bounds from each model's residual spread."""
    return forecasts.intervals(Landed(spark, root).return_forecasts)


def direction_forecast_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Confidence, high-confidence flag and correctness under the backtest rule."""
    return forecasts.direction_confidence(Landed(spark, root).direction_forecasts)


def forecast_direction_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, weighted F1 and weighted AUC per model."""
    return forecasts.direction_metrics(Landed(spark, root).direction_forecasts)


def forecast_return_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE and RMSE per model and horizon."""
    return forecasts.return_metrics(Landed(spark, root).return_forecasts)


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and rule."""
    t = Landed(spark, root)
    return quality.constraint_report(t.raw_bars, t.raw_articles, t.direction_forecasts,
                                     t.return_forecasts, t.model_catalog)


# Reference SQL (DuckDB): latest flagged champion per type and horizon.
CHAMPION_SQL = """
SELECT model_type, horizon_days, model_id, registered_at,
       nullif(regexp_extract(notes, 'artefact=(\\S+)', 1), '') AS artefact_path
FROM (SELECT *, row_number() OVER (PARTITION BY model_type, horizon_days
                                   ORDER BY registered_at DESC, model_id DESC) AS rn
      FROM model_catalog WHERE is_champion)
WHERE rn = 1
"""

# Reference SQL (DuckDB): recomputed champion flags.
PROMOTE_SQL = """
SELECT model_id, model_type, horizon_days, registered_at,
       row_number() OVER (PARTITION BY model_type, horizon_days
                          ORDER BY registered_at DESC, model_id DESC) = 1 AS is_champion
FROM model_catalog
"""

# Reference SQL (DuckDB): return forecast errors per model and horizon.
RETURN_METRICS_SQL = """
SELECT model_id, horizon_days, count(*) AS n,
       avg(abs(pred_return - actual_return)) AS mae,
       sqrt(avg((pred_return - actual_return) * (pred_return - actual_return))) AS rmse
FROM return_forecasts WHERE actual_return IS NOT NULL
GROUP BY model_id, horizon_days
"""

# Reference SQL (DuckDB): backtest bounds from the per-model residual spread.
INTERVALS_SQL = """
WITH f AS (SELECT * FROM return_forecasts WHERE actual_return IS NOT NULL),
s AS (SELECT model_id, stddev_pop(actual_return - pred_return) AS s FROM f GROUP BY model_id)
SELECT pred_id, f.model_id, pred_return - 1.96 * s AS lo, pred_return + 1.96 * s AS hi,
       CASE WHEN pred_return > -1 THEN ln(1 + pred_return) END AS log_return,
       abs(pred_return - actual_return) AS abs_error
FROM f JOIN s USING (model_id)
"""

# Reference SQL (DuckDB): backtest confidence of direction forecasts.
DIRECTION_CONFIDENCE_SQL = """
SELECT pred_id, greatest(prob_down, prob_flat, prob_up) AS confidence,
       greatest(prob_down, prob_flat, prob_up) > 0.70 AS is_high_confidence,
       CAST(CASE WHEN prob_down = greatest(prob_down, prob_flat, prob_up) THEN -1
                 WHEN prob_flat = greatest(prob_down, prob_flat, prob_up) THEN 0 ELSE 1 END AS SMALLINT)
         AS predicted_class,
       CASE WHEN actual_direction IS NULL THEN NULL
            ELSE (CASE WHEN prob_down = greatest(prob_down, prob_flat, prob_up) THEN -1
                       WHEN prob_flat = greatest(prob_down, prob_flat, prob_up) THEN 0 ELSE 1 END)
                 = actual_direction END AS is_correct
FROM direction_forecasts
"""
