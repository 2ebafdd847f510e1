import json
import math

import pytest
from tidemark.operators import sentiment as ops
from tidemark.plans.layers import Layers
from tidemark.sources.landed import SCORER_REPLIES


def used(replies):
    best = {}
    for r in replies:
        if r["reply"] is None:
            continue
        k = (r["article_id"], r["ticker"])
        if k not in best or r["attempt"] < best[k]["attempt"]:
            best[k] = r
    return best


def py_strict(reply):
    try:
        d = json.loads(reply)
    except ValueError:
        return None
    if not isinstance(d, dict) or not all(k in d for k in ops.KEYS):
        return None
    if d["sentiment_label"] not in ("UP", "DOWN", "CONSTANT"):
        return None
    try:
        score = float(d["sentiment_score"])
        rel = int(d["relevance"])
    except (TypeError, ValueError):
        return None
    if not (-1 <= score <= 1) or not (0 <= rel <= 100):
        return None
    s = d["analysis_summary"]
    return (d["sentiment_label"], score, rel, s if s is None else str(s))


def py_lenient(reply):
    fail = ("CONSTANT", 0.0, 0)
    if reply is None:
        return fail
    try:
        d = json.loads(reply)
        if not isinstance(d, dict):
            return fail
        return (str(d.get("sentiment_label", "CONSTANT")).upper(), float(d.get("sentiment_score", 0)),
                int(d.get("relevance", 50)))
    except (TypeError, ValueError):
        return fail


def test_empty_object_reply(spark):
    # made-up scorer replies for the test
    df = spark.createDataFrame([("a", "X", 1, "{}", None), ("b", "X", 1, None, "timeout"),
                                ("b", "X", 2, '{"sentiment_label": "up", "relevance": 85.7}', None)],
                               "article_id string, ticker string, attempt int, reply string, error string")
    strict, bad = ops.parse_strict(df)
    assert strict.count() == 0 and bad.count() == 2
    got = {r["article_id"]: r for r in ops.parse_lenient(df).collect()}
    assert (got["a"]["sentiment_label"], got["a"]["sentiment_score"], got["a"]["relevance"]) == ("CONSTANT", 0.0, 50)
    assert (got["b"]["sentiment_label"], got["b"]["relevance"]) == ("UP", 85)


def test_daily_rules(spark):
    import datetime as dt
    d = dt.date(2024, 1, 2)
    rows = [("A", d, "a2", 0.05, 82, "s2"), ("B", d, "b1", 0.1, 82, "x"), ("B", d, "b0", 0.2, 83, "y"),
            ("C", d, "c1", 0.0, 10, "only")]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, article_id string, sentiment_score double, "
                                     "relevance int, analysis_summary string")
    got = {r["symbol"]: r for r in ops.daily(df).collect()}
    assert got["A"]["sentiment_label"] == "CONSTANT"
    assert got["B"]["relevance"] == 82 and got["B"]["article_id"] == "b0"
    assert got["B"]["analysis_summary"] == "y [Aggregated from 2 articles]"
    assert got["C"]["analysis_summary"] == "only" and got["C"]["article_count"] == 1


def test_prompt_truncation(spark):
    body = "é" * 1600
    df = spark.createDataFrame([("a", "ABC", "Head", body), ("b", "ABC", "Head", "  ")],
                               "article_id string, symbol string, headline string, body_clean string")
    got = {r["article_id"]: r["prompt"] for r in ops.prompts(df).collect()}
    assert got["a"] == "Ticker: ABC\n\nHeadline: Head\n\nArticle body:\n" + "é" * 1500 + "… [truncated]"
    assert got["b"] == "Ticker: ABC\n\nHeadline: Head"


def test_scorer_isolates_failures(spark):
    df = spark.createDataFrame([("a", "X", "good"), ("b", "X", "bad")], "article_id string, symbol string, prompt string")

    def scorer(prompt):
        if prompt == "bad":
            raise RuntimeError("boom")
        return '{"sentiment_label": "UP", "sentiment_score": 0.5, "relevance": 50, "analysis_summary": ""}'

    got = {r["article_id"]: r for r in ops.apply_scorer(df, scorer, attempts=2, backoff_seconds=0).collect()}
    assert got["a"]["reply"] is not None and got["a"]["attempt"] == 1
    assert got["b"]["reply"] is None and got["b"]["attempt"] == 2 and "boom" in got["b"]["error"]


def test_reject_counts_per_reason(spark):
    import datetime as dt

    from tidemark.operators.sentiment import reject_counts
    from tidemark.sources.landed import SCORER_REPLIES
    t0 = dt.datetime(2024, 1, 2, 9, 0)
    good = '{"sentiment_label": "UP", "sentiment_score": 0.5, "relevance": 80, "analysis_summary": "s"}'
    # made-up scorer replies: one pair per rejection reason, plus a retried pair that ends accepted
    replies = [
        ("a1", "X", 1, None, "timeout"),
        ("a2", "X", 1, "[1, 2]", None),
        ("a3", "X", 1, '{"sentiment_label": "UP"}', None),
        ("a4", "X", 1, good.replace('"UP"', '"up"'), None),
        ("a5", "X", 1, good.replace("0.5", "1.5"), None),
        ("a6", "X", 1, good.replace("80", "101"), None),
        ("a7", "X", 1, None, "timeout"), ("a7", "X", 2, good, None),
        ("a8", "X", 1, good, None), ("a8", "X", 1, good, None),
    ]
    rows = [(i, a, tk, t0, att, rep, err) for i, (a, tk, att, rep, err) in enumerate(replies)]
    df = spark.createDataFrame(rows, SCORER_REPLIES)
    got = {r["reason"]: r["n"] for r in reject_counts(df).collect()}
    assert got == {"no_reply": 1, "not_json_object": 1, "missing_key": 1, "bad_label": 1,
                   "bad_score": 1, "bad_relevance": 1}
