"""Gaps, outcomes, drift and feature ranking against direct computations on small rows."""

import datetime as dt
import random
import tempfile
from statistics import correlation, mean, stdev

import pytest

from tidemark.operators import gaps, outcomes, ranking
from tidemark.sources import landed

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40) if i % 7 < 5]
BARS = "id long, ticker string, trade_date date, open double, high double, low double, close double, volume double, ingested_at timestamp_ntz"


def bar(ticker, day, close=10.0):
    return (1, ticker, day, 1.0, 1.0, 1.0, close, 5.0, dt.datetime(2024, 5, 1))


def test_price_gaps(spark):
    draw = random.Random(1)
    state = {(s, d): draw.choice(["bar", "bar", "bar", "none", "none", "part"]) for s in "ABCDE" for d in range(len(DAYS))}
    state |= {("ALL", d): "bar" for d in range(len(DAYS))} | {("NEVER", 3): "part"}
    rows = [bar(s, DAYS[d], None if x == "part" else 10.0) for (s, d), x in state.items() if x != "none"]
    rows += [bar("A", DAYS[0] - dt.timedelta(days=2), None)] + rows[:40]  # no market day; repeated fetches
    tickers = spark.createDataFrame([(s, s != "B") for s in "ABCDE"] + [("ALL", True)], "symbol string, is_active boolean")
    dates = spark.createDataFrame([(d,) for d in DAYS], "trade_date date")
    want = []
    for s in "ABCDE":
        bars = [d for d in range(len(DAYS)) if state[s, d] == "bar"]
        bounds = bars + ([] if s == "B" else [len(DAYS)])
        want += [(s, DAYS[a + 1], DAYS[b - 1], b - a - 1, sum(state[s, d] == "part" for d in range(a + 1, b)), b == len(DAYS))
                 for a, b in zip(bounds, bounds[1:]) if b > a + 1]
    found = gaps.price_gaps(spark.createDataFrame(rows, BARS), tickers, dates).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_rank_correlations(spark):
    draw = random.Random(2)
    rows = [(h, DAYS[d], [float(draw.randrange(4)), 1.0 if d % 2 else draw.random(), float(s)], 0.5 if d == 3 else float(draw.randrange(3)))
            for h in (1, 5) for d in range(8) for s in range(4 if d == 5 else 9)]
    matrix = spark.createDataFrame(rows, "horizon int, trade_date date, features array<double>, target_reg double")
    rank = lambda values: [mean(i for i, x in enumerate(sorted(values)) if x == v) for v in values]
    want = {}
    for h in (1, 5):
        for k, name in enumerate("abc"):
            days = [[(r[2][k], r[3]) for r in rows if r[:2] == (h, DAYS[d])] for d in range(8)]
            good = [correlation(*map(rank, zip(*x))) for x in days if len(x) >= 5 and all(len(set(c)) > 1 for c in zip(*x))]
            want[h, name] = (len(good), pytest.approx(mean(good)), pytest.approx(stdev(good)))
    assert {(r.horizon, r.feature): (r.n_days, r.mean_corr, r.sd_corr) for r in ranking.rank_correlations(matrix, [*"abc"]).collect()} == want


def test_daily_correlations_take_one_row_a_bar(spark):
    draw = random.Random(3)
    bars = [(DAYS[d], [draw.random(), float(s)], [(h, draw.random()) for h in (1, 5) if s < 7 or h == 1]) for d in range(4) for s in range(9)]
    bars = spark.createDataFrame(bars, "trade_date date, features array<double>, targets array<struct<horizon int, target_reg double>>")
    found, long = (sorted(map(tuple, x.collect())) for x in (
        ranking.daily_correlations(bars, [*"ab"]), ranking.rank_correlations(bars.selectExpr("trade_date", "features", "inline(targets)"), [*"ab"])))
    assert [x[:3] for x in found] == [x[:3] for x in long] == [(h, f, 4) for h in (1, 5) for f in "ab"]
    assert [v for x in found for v in x[3:]] == pytest.approx([v for x in long for v in x[3:]])


def forecasts(spark, name, rows):
    schema = landed.SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_drift_metrics(spark):
    draw = random.Random(3)
    last, rows = dt.date(2024, 6, 30), []
    for i in range(300):
        a, p = draw.choice([-0.02, 0.0, 0.01]), draw.choice([-0.01, 0.0, 0.02])
        rows.append({"pred_id": str(i), "model_id": draw.choice("mn"), "horizon_days": 5, "prediction_date": last - dt.timedelta(days=i), "pred_return": p,
                     "actual_return": None if i % 10 == 9 else a, "pred_close": 9.0, "actual_close": draw.choice([None, 0.0, 10.0]),
                     "pred_direction": (p > 0) - (p < 0), "actual_direction": None if i % 10 == 9 else (a > 0) - (a < 0)})
    found = outcomes.drift(forecasts(spark, "return_forecasts", rows), forecasts(spark, "direction_forecasts", rows)).collect()
    assert len(found) == 12
    for r in found:
        own = [x for x in rows if x["model_id"] == r.model_id and x["actual_return"] is not None and (last - x["prediction_date"]).days < r.eval_window_days]
        assert r.n_samples == len(own) and r.drift_flag == (r.drift_severity != "none")
        if r.model_type == "regression":
            actual = [x["actual_return"] for x in own]
            rest = sum((x["actual_return"] - x["pred_return"]) ** 2 for x in own)
            assert r.r2_score == pytest.approx(1 - rest / sum((a - mean(actual)) ** 2 for a in actual)) and r.mape == pytest.approx(10.0)
            assert r.directional_accuracy == pytest.approx(mean(x["pred_direction"] == x["actual_direction"] for x in own))
        else:
            # The coefficient is the correlation of the two sets of class indicators.
            spread = lambda a, b: sum(sum((x[a] == k) * (x[b] == k) for x in own) / len(own) - mean(x[a] == k for x in own) * mean(x[b] == k for x in own) for k in (-1, 0, 1))
            p, a = "pred_direction", "actual_direction"
            assert r.matthews_corr == pytest.approx(spread(p, a) / (spread(p, p) * spread(a, a)) ** 0.5)
