import datetime as dt

import pytest
from pyspark.sql import Row
from tidemark.operators import prices as ops


def test_equal_ingest_time_takes_higher_id(spark):
    t = dt.datetime(2024, 1, 2, 3, 0)
    rows = [Row(id=1, ticker="A", trade_date=dt.date(2024, 1, 2), open=1.0, high=2.0, low=0.5,
                close=1.5, volume=10.7, ingested_at=t),
            Row(id=2, ticker="A", trade_date=dt.date(2024, 1, 2), open=1.0, high=2.0, low=0.5,
                close=1.9, volume=11.2, ingested_at=t),
            # an incomplete later fetch never wins
            Row(id=3, ticker="A", trade_date=dt.date(2024, 1, 2), open=None, high=2.0, low=0.5,
                close=9.9, volume=11.2, ingested_at=t + dt.timedelta(days=3))]
    raw = spark.createDataFrame(rows, schema=ops.complete_bars.__globals__["T"].StructType(
        __import__("tidemark.sources.landed", fromlist=["RAW_BARS"]).RAW_BARS.fields))
    out = ops.latest_fetch(raw).collect()
    assert len(out) == 1 and out[0]["id"] == 2 and out[0]["close"] == 1.9


def test_calendar_parts_of_new_year_2021(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 3, 31),)], "trade_date date")
    got = {r["trade_date"]: r for r in ops.calendar_rows(df).collect()}
    ny = got[dt.date(2021, 1, 1)]
    assert (ny["year"], ny["week_of_year"], ny["day_of_week"], ny["is_trading_day"]) == (2021, 53, "Friday", True)
    assert ny["date_id"] == 20210101
    q = got[dt.date(2021, 3, 31)]
    assert q["is_month_end"] and q["is_quarter_end"]


def test_unpivot_single_and_wide(spark):
    panel = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10.9, None, 3.0, 1.0, 2.0, 5.0)],
        "Date date, `AB Open` double, AB_High double, AB_Low double, AB_Close double, AB_Volume double, "
        "CD_Open double, CD_High double, CD_Low double, CD_Close double, CD_Volume double")
    out = ops.unpivot_panel(panel).collect()
    assert [(r["ticker"], r["volume"]) for r in out] == [("AB", 10)]
    flat = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 7.5)],
                                 "Date date, Open double, High double, Low double, Close double, Volume double")
    one = ops.unpivot_single(flat, "XYZ").collect()
    assert one[0]["ticker"] == "XYZ" and one[0]["volume"] == 7


def test_unpivot_takes_any_ticker_text(spark):
    tickers = ["A`B", "it's", "back\\slash", "ÄÖ", "BRK.B"]  # made up for the test
    panel = spark.createDataFrame([(dt.date(2024, 1, 2), *[float(i) for i in range(1, 26)])],
                                  ["Date"] + [f"{t}_{f}" for t in tickers for f in ("open", "high", "low", "close", "volume")])
    got = {r["ticker"]: (r["open"], r["volume"]) for r in ops.unpivot_panel(panel).collect()}
    assert got == {t: (5 * i + 1.0, 5 * i + 5) for i, t in enumerate(tickers)}


def test_ordinal_matches_sorted_positions(spark):
    from tidemark.functions.windows import ordinal
    # made-up keys: one prefix holds most rows, plus one-character and non-ASCII keys
    keys = [f"AA{i:04d}" for i in range(300)] + ["A", "B", "Z9", "ÄX", "a", "BRK.B", "0"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "symbol string, payload int")
    got = {r["symbol"]: r["n"] for r in ordinal(df.repartition(5), "symbol", "n", start=10).collect()}
    expected = {k: 10 + i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    assert got == expected
