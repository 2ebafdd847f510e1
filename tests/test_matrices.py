"""Training matrices and the scaler against plain Python, on made-up bars."""

import datetime as dt
import math
import random

import pytest

from tidemark.operators import training

FIRST = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def bars():
    """Symbols of unequal length, with gaps in one feature, missing returns and a zero close."""
    draw, rows = random.Random(5), []
    for symbol, days in {"AA": 30, "B": 12, "CÉ": 1, "a": 25, "é": 17}.items():
        for day in range(days):
            row = {"symbol": symbol, "trade_date": FIRST + dt.timedelta(day * 2), "close": draw.choice([0.0, 1.5, 2.0, 2.003, 3.25]),
                   **{name: draw.uniform(-1, 1) for name in training.PRICE_FEATURES}, "vol_5d": 4.0}
            if draw.random() < 0.1:
                row["rsi_14"] = None
            if draw.random() < 0.1:
                row["return_1d"] = None
            rows.append(row)
    return rows


def frame(spark, rows):
    columns = ["symbol", "trade_date", "close", *training.PRICE_FEATURES]
    schema = ", ".join(f"{c} {'string' if c == 'symbol' else 'date' if c == 'trade_date' else 'double'}" for c in columns)
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema).repartition(3)


def later(rows, row, steps):
    """The symbol's row ``steps`` rows on, or None."""
    own = sorted((r for r in rows if r["symbol"] == row["symbol"]), key=lambda r: r["trade_date"])
    place = own.index(row) + steps
    return own[place] if place < len(own) else None


def complete(row):
    return all(row[name] is not None for name in training.PRICE_FEATURES)


def pooled(rows, horizon):
    """(symbol bytes, date) of every kept row with its next return and close, in order."""
    kept = []
    for row in rows:
        then = later(rows, row, horizon)
        if complete(row) and then and then["return_1d"] is not None:
            kept.append((row["symbol"].encode(), row["trade_date"], then["return_1d"], then["close"]))
    return sorted(kept)


@pytest.mark.parametrize("share", [0.8, 0.5, 0.0, 1.0])
def test_pooled_split(spark, bars, share):
    found = training.pooled_matrix(frame(spark, bars), train_share=share).collect()
    for horizon in training.HORIZONS:
        want = pooled(bars, horizon)
        assert sorted((r["symbol"].encode(), r["trade_date"], r["return_next"], r["price_next"], r["target"], r["is_train"])
                      for r in found if r["horizon"] == horizon) == [
            (*row, int(row[2] > 0), place < math.floor(share * len(want))) for place, row in enumerate(want)]


def test_split_by_date_keeps_days_whole(spark, bars):
    found = training.pooled_matrix(frame(spark, bars), order="date").collect()
    for horizon in training.HORIZONS:
        days = sorted(row[1] for row in pooled(bars, horizon))
        most = math.floor(0.8 * len(days))
        for r in found:
            if r["horizon"] == horizon:
                assert r["is_train"] == (sum(day <= r["trade_date"] for day in days) <= most)


def test_per_ticker_matrix(spark, bars):
    closed, scored = FIRST + dt.timedelta(4), FIRST + dt.timedelta(6)
    days = sorted({r["trade_date"] for r in bars})
    dim_date = spark.createDataFrame([(d, d != closed) for d in days], "trade_date date, is_trading_day boolean")
    news = spark.createDataFrame([("AA", scored, 0.5, 70)], "symbol string, trade_date date, sentiment_score double, relevance int")
    found = training.per_ticker_matrix(frame(spark, bars), dim_date, news, min_rows=8).collect()
    open_days = [r for r in bars if r["trade_date"] != closed]
    want = {}
    for horizon in training.HORIZONS:
        for symbol in {r["symbol"] for r in bars}:
            kept = [(r, later(open_days, r, horizon)) for r in open_days if r["symbol"] == symbol and complete(r) and r["close"]]
            kept = sorted(((r["trade_date"], then["close"] / r["close"] - 1) for r, then in kept if then))
            for place, (day, change) in enumerate(kept if len(kept) >= 8 else []):
                label = 1 if change > 0.005 else -1 if change < -0.005 else 0
                want[horizon, symbol, day] = change, label, place < math.floor(0.8 * len(kept))
    assert want and {(r["horizon"], r["symbol"], r["trade_date"]): (r["target_reg"], r["target_cls"], r["is_train"]) for r in found} == want
    assert {tuple(r["features"][-2:]) for r in found if (r["symbol"], r["trade_date"]) == ("AA", scored)} <= {(0.5, 70.0)}
    assert {tuple(r["features"][-2:]) for r in found if r["trade_date"] != scored} == {(0.0, 0.0)}


def test_scaled_train_rows(spark, bars):
    matrix = training.pooled_matrix(frame(spark, bars))
    rows = training.scale(matrix, training.scaler_stats(matrix)).collect()
    for horizon in training.HORIZONS:
        train = [r for r in rows if r["horizon"] == horizon and r["is_train"]]
        for k, name in enumerate(training.PRICE_FEATURES):
            values = [r["features"][k] for r in train]
            mean = sum(values) / len(values)
            spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values)) if name != "vol_5d" else 1.0
            for r in rows:
                if r["horizon"] == horizon:
                    assert r["scaled"][k] == pytest.approx((r["features"][k] - mean) / spread, abs=1e-9)


def test_matrices_without_rows(spark):
    assert training.pooled_matrix(frame(spark, [])).count() == 0
