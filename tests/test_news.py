import datetime as dt
import html
import json
import re
from html.entities import html5

import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.functions.text import clean_markup, unescape_html
from tidemark.operators import news as news_ops
from tidemark.plans import news
from tidemark.plans.layers import Layers
from tidemark.sources.landed import Landed


def py_clean(s):
    if s is None:
        return None
    return re.sub(r"\s+", " ", html.unescape(re.sub(r"<[^>]+>", " ", s))).strip()


def test_only_character_references_go_to_python(spark):
    texts = ["plain " * 50, "a&amp;b", "&lt&gt;", "&notit; &#65;&#x42 &#0;", "&", "& x &&amp;;", "&nbsp;end", "", None, "&bogus; ü &eacute;", "x&#32;y\n&NewLine;"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "&amp; &lt", None])], "i int, s string")
    out = df.select("i", unescape_html(df["s"])).orderBy("i")
    got = [r[1] for r in out.collect()]
    assert got[:-2] == [None if t is None else html.unescape(t) for t in texts]
    assert got[-2:] == ["& <", None]
    # By now not even the references go there.
    assert "EvalPython" not in out._jdf.queryExecution().executedPlan().toString()


def test_every_reference_is_decoded_as_html_defines_it(spark):
    names = [f"&{name}{end}" for name in html5 for end in ("", "x", ";")]
    numbers = [*range(300), 0xD7FF, 0xD800, 0xDFFF, 0xFDD0, 0xFDEF, 0xFEFF, 0xFFFD, 0xFFFE, 0x1F600, 0x1FFFF, 0x10FFFD, 0x110000, 10 ** 20]
    texts = [*names, *(f"a&#{n};" for n in numbers), *(f"&#x00{n:x}b" for n in numbers), "&#;", "&#x;", "AT&T"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    wrong = [r for r in df.select("s", unescape_html(df["s"])).collect() if r[1] != html.unescape(r[0])]
    assert not wrong, wrong[:5]


def test_articles_are_looked_up_without_python(spark, sf001):
    plan = news.get_article(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_clean_markup_edge_cases(spark):
    df = spark.createDataFrame([("<p>a&nbsp;&amp;lt; &lt;b&gt;</p>",), ("<br/>",), ("x   y\x1c",)], "s string")
    got = [r[0] for r in df.select(clean_markup(df["s"])).collect()]
    assert got == ["a &lt; <b>", "", "x y"]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_promotion_matches_python_model(spark, sample):
    root = data_dir(sample)
    layers = Layers(spark, root)
    raw = layers.landed.raw_articles.toPandas()
    active = {r["symbol"] for r in layers.dim_ticker.where("is_active").collect()}
    dates = {r["trade_date"]: r["date_id"] for r in layers.dim_date.collect()}
    expect = {}
    for a in raw.itertuples():
        head = py_clean(a.headline)
        tickers = list(a.tickers) if a.tickers is not None else []
        if not head or a.published_at is None or len(tickers) == 0:
            continue
        d = a.published_at.date()
        if d not in dates:
            continue
        body = py_clean(a.body) or None
        lang = "en" if not a.lang else a.lang.strip().lower()[:8]
        seen = []
        for t in tickers:
            t = (t or "").strip().upper()
            if t and t not in seen:
                seen.append(t)
        for pos, sym in enumerate(seen):
            if sym in active:
                expect[(a.article_id, sym)] = (pos, dates[d], head, body, lang,
                                              len(body.split(" ")) if body else None)
    got = {(r["article_id"], r["symbol"]): (r["ticker_pos"], r["date_id"], r["headline"], r["body_clean"],
                                            r["lang"], r["word_count"])
           for r in layers.promoted.collect()}
    assert got == expect


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_funnel_adds_up(spark, sample):
    root = data_dir(sample)
    c = {r["counter"]: r["n"] for r in news.news_funnel_report(spark, root).collect()}
    assert set(c) == set(news_ops.FUNNEL_COUNTERS)
    assert c["output"] == news.news_clean_promote(spark, root).count()
    assert c["input_articles"] >= c["validation_failed"] + c["missing_date"]


def test_rerun_promotes_nothing_new(spark, sf001):
    layers = Layers(spark, sf001)
    first = layers.promoted
    again = news_ops.promote(layers.landed.raw_articles, layers.dim_ticker, layers.dim_date, existing=first)
    assert again.count() == 0


def _py_strict(payloads):
    """Strict item model over landed payload rows."""
    out = []
    for p in payloads:
        try:
            doc = json.loads(p["payload"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or any(k in doc for k in ("Information", "Note", "Error Message")):
            continue
        req = p["requested_ticker"].strip().upper()
        for pos, it in enumerate(doc.get("feed") or []):
            title = (it.get("title") or "").strip()
            source = (it.get("source") or "").strip()
            try:
                ts = dt.datetime.strptime(it.get("time_published") or "", "%Y%m%dT%H%M%S")
            except ValueError:
                ts = None
            if not title or not source or ts is None:
                continue
            tick = [e["ticker"] for e in it.get("ticker_sentiment") or [] if e.get("ticker") is not None]
            if req not in tick:
                tick = [req] + tick
            body = (it.get("summary") or "").strip() or None
            out.append(dict(payload_id=p["payload_id"], item_pos=pos, request_pos=p["request_pos"],
                            url=it.get("url"), tickers=tuple(tick), headline=title, body=body,
                            source=source, published_at=ts,
                            lang=(it.get("language") or "en")[:8]))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_strict_ingest_matches_python_model(spark, sample):
    root = data_dir(sample)
    payloads = Landed(spark, root).news_payloads.collect()
    items = _py_strict(payloads)
    first = {}
    for it in sorted(items, key=lambda i: (i["request_pos"], i["payload_id"], i["item_pos"])):
        if it["url"]:
            first.setdefault(it["url"], (it["payload_id"], it["item_pos"]))
    expect = {(i["payload_id"], i["item_pos"]): i for i in items
              if not i["url"] or first[i["url"]] == (i["payload_id"], i["item_pos"])}
    got = {(r["payload_id"], r["item_pos"]): r for r in news.news_ingest_strict(spark, root).collect()}
    assert set(got) == set(expect)
    for k, e in expect.items():
        g = got[k]
        for c in ("url", "headline", "body", "source", "published_at", "lang"):
            assert g[c] == e[c], (k, c, g[c], e[c])
        assert tuple(g["tickers"]) == e["tickers"]
    counts = {r["payload_id"]: r for r in news.news_fetch_counts(spark, root).collect()}
    for pid, n in {}.items():
        assert counts[pid]["valid_items"] == n
    per_payload = {}
    for i in items:
        per_payload[i["payload_id"]] = per_payload.get(i["payload_id"], 0) + 1
    for pid, r in counts.items():
        assert r["valid_items"] == per_payload.get(pid, 0)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_session_tags_match_reference(spark, sample):
    root = data_dir(sample)
    assert_same(news.market_session_tag(spark, root), duck(root).sql(news.MARKET_SESSION_SQL).df(),
                ["article_id"])


def test_list_articles_page_and_total(spark, sf001):
    page = news.list_articles(spark, sf001, limit=7, offset=3).collect()
    allrows = news.list_articles(spark, sf001, limit=500).collect()
    assert len(page) == 7 and page[0]["total"] == len(allrows) or len(allrows) == 500
    keys = [(r["article_id"], r["symbol"]) for r in allrows]
    assert [(r["article_id"], r["symbol"]) for r in page] == keys[3:10]


def test_mention_counts_close_to_exact(spark, sf001):
    got = {(r["symbol"], r["month"]): r["n_articles"] for r in news.mention_counts_approx(spark, sf001).collect()}
    raw = Landed(spark, sf001).raw_articles.collect()
    exact = {}
    for a in raw:
        syms = {t.strip().upper() for t in (a["tickers"] or []) if t and t.strip()}
        m = a["published_at"].date().replace(day=1)
        for s in syms:
            exact.setdefault((s, m), set()).add(a["article_id"])
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in exact.items())
