import datetime as dt
import math
import re
import statistics

import numpy as np
import pandas as pd
import pytest
from tidemark.operators import averages, dynamics, fill, indicators
from tidemark.plans import features

ALL = indicators.TECHNICAL_FEATURES + dynamics.DYNAMICS_FEATURES


def _series(spark, rows):
    pdf = pd.DataFrame(rows, columns=["open", "high", "low", "close", "volume"])
    pdf = pdf.astype({"open": float, "high": float, "low": float, "close": float, "volume": "int64"})
    pdf.insert(0, "trade_date", [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(pdf))])
    pdf.insert(0, "symbol", "AAA")
    return spark.createDataFrame(pdf, "symbol string, trade_date date, open double, high double, "
                                      "low double, close double, volume bigint")


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


def test_worked_example(spark):
    s = _series(spark, [(10, 11, 9, 10, 100), (10, 12, 10, 11, 200), (12, 14, 12, 13, 0),
                        (13, 13, 11, 12, 300), (12, 13, 11, 12, 100)])
    raw = dynamics.add_dynamics(indicators.add_technical(s)).orderBy("trade_date").collect()
    assert [round(r["ema_12"], 6) for r in raw] == [10, 10.153846, 10.591716, 10.808375, 10.991702]
    assert [r["obv"] for r in raw] == [None, 0, 200, 200, -100]
    assert [round(r["vwap"], 6) for r in raw] == [10, 10.666667, 10.666667, 11.333333, 11.428571]
    assert [r["volume_change"] for r in raw] == [None, None, 1, -1, None]
    assert [None if r["gap_open"] is None else round(r["gap_open"], 8) for r in raw] == \
        [None, 0, 0.09090909, 0, 0]
    assert raw[3]["sma_5"] is None and raw[4]["sma_5"] == pytest.approx(11.6)
    filled = fill.forward_fill(dynamics.dynamics_raw(s), ["volume_change"]).orderBy("trade_date").collect()
    assert filled[4]["volume_change"] == -1


def test_rsi_null_while_rising_and_flat_bands(spark):
    rising = _series(spark, [(c, c, c, c, 1) for c in range(1, 21)])
    assert all(r["rsi_14"] is None for r in indicators.rsi_atr_obv_vwap(rising).collect())
    flat = _series(spark, [(5, 5, 5, 5, 1)] * 21)
    out = indicators.moving_average_bands(flat).orderBy("trade_date").collect()
    assert out[20]["boll_upper"] == 5 and out[20]["boll_lower"] == 5 and out[20]["bb_position"] is None


def test_sliding_averages_need_every_value():
    values = [3.0, 5.5, math.nan, 1.25, 7.0, 7.0, 2.0]
    for n in (2, 3, 9):
        whole = [values[i - n + 1:i + 1] if i >= n - 1 else [math.nan] for i in range(len(values))]
        for found, usual in ((averages.sliding_mean, statistics.fmean), (averages.sliding_std, statistics.stdev)):
            want = [math.nan if any(map(math.isnan, x)) else usual(x) for x in whole]
            assert found(np.array(values), n).tolist() == pytest.approx(want, nan_ok=True)


def test_features_have_no_sliding_frames(spark):
    s = _series(spark, [(5, 5, 5, 5, 1)] * 3)
    plan = dynamics.add_dynamics(indicators.add_technical(s))._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RowFrame, unboundedpreceding" in plan
    assert not re.search(r"(avg|stddev_samp|count)\(.{0,200}RowFrame, -\d+, currentrow", plan)


def test_forward_fill_idempotent_and_local(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), v) for d, v in [(1, None), (2, 1.0), (3, None), (4, None), (5, 2.0)]]
        + [("B", dt.date(2024, 1, 3), None)],
        "symbol string, trade_date date, x double")
    once = fill.forward_fill(df, ["x"])
    twice = fill.forward_fill(once, ["x"])
    got = sorted((r["symbol"], r["trade_date"].day, r["x"]) for r in twice.collect())
    assert got == [("A", 1, None), ("A", 2, 1.0), ("A", 3, 1.0), ("A", 4, 1.0), ("A", 5, 2.0), ("B", 3, None)]


def test_conform_rounds_columns_of_a_scale_together(spark):
    names = [f"x{i}" for i in range(40)]
    df = spark.createDataFrame([(*[i + 0.12345 for i in range(39)], float("nan"), 7.5)], ", ".join(f"{n} double" for n in [*names, "whole"]))
    out = fill.conform(df, {**{n: (5, 4) for n in names}, "whole": (19, 0), "absent": (8, 4)})
    assert out.columns == [*names, "whole", "absent"] and out.schema["whole"].dataType.simpleString() == "bigint"
    assert tuple(out.first()) == (*[round(i + 0.1235, 4) if i < 10 else None for i in range(39)], None, 8, None)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("transform(array(") == 2


def test_conform_long_rules(spark):
    long = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), "rsi_14", 12.34565), ("A", dt.date(2024, 1, 1), "macd", float("inf")),
         ("A", dt.date(2024, 1, 1), "bb_position", 12345.6), ("A", dt.date(2024, 1, 1), "obv", 12.5),
         ("A", dt.date(2024, 1, 1), "sma_5", None)],
        "symbol string, trade_date date, feature string, value double")
    got = {r["feature"]: r["value"] for r in fill.conform_long(long, indicators.TECHNICAL_SCALES).collect()}
    assert got == {"rsi_14": 12.3457, "macd": None, "bb_position": None, "obv": 13.0, "sma_5": None}


def test_percentiles_within_rank_error(spark, sf001):
    out = {r["symbol"]: r for r in features.return_percentiles_approx(spark, sf001).collect()}
    rets = dynamics.return_features(
        __import__("tidemark.plans.layers", fromlist=["Layers"]).Layers(spark, sf001).series
    ).where("return_1d is not null").select("symbol", "return_1d").toPandas()
    for sym, g in rets.groupby("symbol"):
        vals = sorted(g["return_1d"])
        n = len(vals)
        assert out[sym]["n_returns"] == n
        for q, name in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
            exact = math.ceil(q * n)
            v = out[sym][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.001 * n)
