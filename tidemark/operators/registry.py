"""The model registry: champion flags, champion lookup and listings.

The registry holds one row per trained model, so it is small; its
operators are still plain DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def promote(registry: DataFrame, scope: tuple[str, ...] = ("model_type", "horizon_days")) -> DataFrame:
    """Recompute champion flags: the newest model of each scope (latest
    ``registered_at``, ties by greater ``model_id``) is the sole champion."""
    w = Window.partitionBy(*scope).orderBy(F.col("registered_at").desc(), F.col("model_id").desc())
    return registry.withColumn("is_champion", F.row_number().over(w) == 1)


def artefact_path(notes) -> F.Column:
    """The text after ``artefact=`` up to the next white space; NULL when
    absent."""
    return F.nullif(F.regexp_extract(notes, r"artefact=(\S+)", 1), F.lit(""))


def champions(registry: DataFrame) -> DataFrame:
    """Per (model_type, horizon_days): the latest flagged champion, even when
    a stale flag leaves two, with its artefact path."""
    c = registry.where(F.col("is_champion"))
    best = F.max_by(F.struct("model_id", "registered_at", "notes"),
                    F.struct("registered_at", "model_id"))
    out = c.groupBy("model_type", "horizon_days").agg(best.alias("c"))
    return out.select("model_type", "horizon_days", F.col("c.model_id").alias("model_id"),
                      F.col("c.registered_at").alias("registered_at"),
                      artefact_path(F.col("c.notes")).alias("artefact_path"))


def require_champions(registry: DataFrame, pairs: list[tuple[str, int]]) -> DataFrame:
    """The champions of the requested (type, horizon) pairs; an error names
    any pair without one."""
    found = champions(registry)
    have = {(r["model_type"], r["horizon_days"]) for r in found.select("model_type", "horizon_days").collect()}
    missing = [p for p in pairs if p not in have]
    if missing:
        raise LookupError(f"no champion model for {missing}")
    return found


def listing(registry: DataFrame, model_type: str | None = None) -> DataFrame:
    """The registry, champions first, then newest first."""
    r = registry if model_type is None else registry.where(F.col("model_type") == model_type)
    return (r.orderBy(F.col("is_champion").desc(), F.col("registered_at").desc(), "model_id")
            .select("model_id", "model_name", "model_type", "version", "horizon_days", "is_champion",
                    "registered_at", F.lit(None).cast("string").alias("val_metric_name"),
                    F.lit(None).cast("double").alias("val_metric_value")))


PERFORMANCE_COLUMNS = ["perf_id", "model_id", "model_type", "symbol", "horizon_days", "n_samples",
                       "eval_window_days", "evaluated_at", "accuracy", "precision_score", "recall",
                       "f1_score", "auc_roc", "log_loss", "mae", "rmse", "mape", "r2_score",
                       "directional_accuracy", "matthews_corr", "drift_flag", "drift_severity"]


def performance_report(evals: DataFrame, model_id=None, horizon_days=None,
                       eval_window_days=None) -> DataFrame:
    """Evaluations with both metric kinds, newest first.  The evaluation
    window is ``end - start + 1`` days (NULL unless both dates exist)."""
    e = evals
    if model_id is not None:
        e = e.where(F.col("model_id") == model_id)
    if horizon_days is not None:
        e = e.where(F.col("horizon_days") == horizon_days)
    e = e.withColumn("eval_window_days",
                     (F.datediff("eval_end_date", "eval_start_date") + 1).cast("int"))
    if eval_window_days is not None:
        e = e.where(F.col("eval_window_days") == eval_window_days)
    nulls = {c: F.lit(None).cast("double") for c in ("mape", "r2_score", "directional_accuracy", "matthews_corr")}
    e = e.withColumns({**nulls, "model_type": F.lower("model_type"),
                       "drift_flag": F.lit(False), "drift_severity": F.lit("none")})
    return e.orderBy(F.col("evaluated_at").desc(), "perf_id").select(*PERFORMANCE_COLUMNS)
