"""What became of stored forecasts: realised outcomes and recent quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.windows import by_symbol
from tidemark.operators.training import FLAT_BAND

RETURN_OUTCOMES = ["actual_close", "actual_return", "mae"]
DIRECTION_OUTCOMES = ["actual_direction", "is_correct"]
WINDOWS = (30, 90, 252)


def realised(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Forecasts whose outcome is known, with ``first`` and ``later``: the closes on the
    prediction date and ``horizon_days`` bars after it.

    Bars are numbered within their symbol, so any horizon is one join on that number.
    """
    closes = bars.select("symbol", "trade_date", F.col("close").cast("double").alias("close"), F.row_number().over(by_symbol()).alias("n"))
    start = closes.select("symbol", F.col("trade_date").alias("prediction_date"), F.col("close").alias("first"), "n")
    end = closes.select("symbol", F.col("close").alias("later"), F.col("n").alias("at"))
    return (forecasts.join(start, ["symbol", "prediction_date"]).withColumn("at", F.col("n") + F.col("horizon_days"))
            .join(end, ["symbol", "at"]).where("first <> 0").drop("n", "at"))


def return_outcomes(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """(pred_id, actual_close, actual_return, mae) for return forecasts that lack a known outcome."""
    rows = realised(forecasts.where("actual_return is null").select("pred_id", "symbol", "prediction_date", "horizon_days", "pred_return"), bars)
    actual = F.round(F.col("later") / F.col("first") - 1, 6)
    return rows.select("pred_id", F.round("later", 4).alias("actual_close"), actual.alias("actual_return"),
                       F.round(F.abs(F.col("pred_return") - actual), 6).alias("mae"))


def direction_outcomes(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """(pred_id, actual_direction, is_correct) for direction forecasts that lack a known outcome."""
    rows = realised(forecasts.where("actual_direction is null").select("pred_id", "symbol", "prediction_date", "horizon_days", "pred_direction"), bars)
    moved = F.col("later") / F.col("first") - 1
    actual = F.when(moved > FLAT_BAND, 1).when(moved < -FLAT_BAND, -1).otherwise(0).cast("smallint")
    return rows.select("pred_id", actual.alias("actual_direction"), (F.col("pred_direction") == actual).alias("is_correct"))


def matthews(predicted: Column, actual: Column, classes=(-1, 0, 1)) -> Column:
    """Multi-class Matthews coefficient as an aggregate over counts; 0 where it is undefined."""
    count = lambda which: F.count_if(which).cast("double")
    total, right = F.count("*").cast("double"), count(predicted == actual)
    pairs = [(count(predicted == c), count(actual == c)) for c in classes]
    spread = lambda i: total * total - sum(p[i] * p[i] for p in pairs)
    scale = F.sqrt(spread(0)) * F.sqrt(spread(1))
    return F.when(scale > 0, (right * total - sum(p * a for p, a in pairs)) / scale).otherwise(0.0)


def drift(returns: DataFrame, directions: DataFrame, as_of=None, windows=WINDOWS) -> DataFrame:
    """Quality of each model's forecasts over the last ``windows`` calendar days up to ``as_of``.

    A forecast counts in every window that holds its date, so one aggregation serves
    them all.  A model drifts when it does no better than guessing: that is, when the
    share of right signs is at most a half, or the Matthews coefficient at most 0.
    It is ``critical`` when that is two standard errors below, else a ``warning``.
    """
    returns, directions = returns.where("actual_return is not null"), directions.where("actual_direction is not null")
    if as_of is None:
        dates = returns.select("prediction_date").unionByName(directions.select("prediction_date"))
        as_of = dates.agg(F.max("prediction_date")).first()[0]
    age = F.datediff(F.lit(as_of).cast("date"), "prediction_date")
    keys = ["model_id", "horizon_days", "eval_window_days"]

    def windowed(rows: DataFrame) -> DataFrame:
        holds = F.filter(F.array(*map(F.lit, windows)), lambda days: (age >= 0) & (age < days))
        return rows.withColumn("eval_window_days", F.explode(holds)).groupBy(*keys)

    p, a = F.col("pred_return"), F.col("actual_return")
    off = 100 * F.abs(F.col("pred_close") - F.col("actual_close")) / F.abs(F.nullif("actual_close", F.lit(0.0)))
    none = lambda name: F.lit(None).cast("double").alias(name)
    regression = windowed(returns).agg(
        F.count("*").alias("n_samples"), F.avg(off).alias("mape"),
        F.when(F.min(a) < F.max(a), 1 - F.avg((a - p) * (a - p)) / F.var_pop(a)).alias("r2_score"),
        F.avg((F.signum(p) == F.signum(a)).cast("double")).alias("directional_accuracy"))
    classes = windowed(directions).agg(F.count("*").alias("n_samples"), matthews(F.col("pred_direction"), F.col("actual_direction")).alias("matthews_corr"))
    rows = (regression.select(F.lit("regression").alias("model_type"), "*", none("matthews_corr"))
            .unionByName(classes.select(F.lit("classification").alias("model_type"), "*", none("mape"), none("r2_score"), none("directional_accuracy"))))
    edge = F.coalesce(2 * F.col("directional_accuracy") - 1, "matthews_corr")
    severity = F.when(edge > 0, "none").when(edge < -2 / F.sqrt("n_samples"), "critical").otherwise("warning")
    return rows.select("model_type", *keys, "n_samples", "mape", "r2_score", "directional_accuracy", "matthews_corr",
                       (severity != "none").alias("drift_flag"), severity.alias("drift_severity"))
