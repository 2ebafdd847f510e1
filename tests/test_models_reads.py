import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.plans import models, reads
from tidemark.sources.landed import Landed


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_registry_and_forecast_queries_match_reference(spark, sample):
    root = data_dir(sample)
    con = duck(root)
    assert_same(models.champion_lookup(spark, root), con.sql(models.CHAMPION_SQL).df(),
                ["model_type", "horizon_days"])
    assert_same(models.model_registry_promote(spark, root), con.sql(models.PROMOTE_SQL).df(), ["model_id"])
    assert_same(models.forecast_return_metrics(spark, root), con.sql(models.RETURN_METRICS_SQL).df(),
                ["model_id", "horizon_days"])
    assert_same(models.return_forecast_intervals(spark, root), con.sql(models.INTERVALS_SQL).df(), ["pred_id"])
    assert_same(models.direction_forecast_confidence(spark, root),
                con.sql(models.DIRECTION_CONFIDENCE_SQL).df(), ["pred_id"])


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_direction_metrics_brute_force(spark, sample):
    root = data_dir(sample)
    rows = [r for r in Landed(spark, root).direction_forecasts.collect() if r["actual_direction"] is not None]
    got = {r["model_id"]: r for r in models.forecast_direction_metrics(spark, root).collect()}
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model_id"], []).append(r)
    assert set(got) == set(by_model)
    for m, rs in by_model.items():
        y = [r["actual_direction"] for r in rs]
        p = [r["pred_direction"] for r in rs]
        n = len(rs)
        f1w, aucs = 0.0, []
        for c, col in [(-1, "prob_down"), (0, "prob_flat"), (1, "prob_up")]:
            tp = sum(1 for a, b in zip(y, p) if a == c and b == c)
            fp = sum(1 for a, b in zip(y, p) if a != c and b == c)
            fn = sum(1 for a, b in zip(y, p) if a == c and b != c)
            f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
            f1w += f1 * y.count(c) / n
            a = _auc([r[col] for r in rs], [v == c for v in y])
            if a is not None:
                aucs.append((a, y.count(c)))
        g = got[m]
        assert g["n"] == n
        assert g["accuracy"] == pytest.approx(sum(a == b for a, b in zip(y, p)) / n)
        assert g["f1_weighted"] == pytest.approx(f1w)
        if aucs:
            assert g["auc_weighted"] == pytest.approx(sum(a * w for a, w in aucs) / sum(w for _, w in aucs))
        else:
            assert g["auc_weighted"] is None


def test_constraint_report_counts(spark, sf001):
    rep = {(r["table_name"], r["rule"]): r["violations"] for r in models.constraint_report(spark, sf001).collect()}
    con = duck(sf001)
    assert rep[("raw_bars", "not_null:close")] == con.sql("select count(*) from raw_bars where close is null").fetchall()[0][0]
    dup = con.sql("select coalesce(sum(k - 1), 0) from (select count(*) k from raw_bars "
                  "where ticker is not null and trade_date is not null group by ticker, trade_date)").fetchall()[0][0]
    assert rep[("raw_bars", "unique:ticker,trade_date")] == dup
    ps = con.sql("select count(*) from direction_forecasts where abs(prob_up + prob_flat + prob_down - 1) >= 0.0001").fetchall()[0][0]
    assert rep[("direction_forecasts", "prob_sum")] == ps
    assert len(rep) == 16


def test_reads(spark, sf001):
    page = reads.list_tickers(spark, sf001, limit=3, offset=1).collect()
    allrows = reads.list_tickers(spark, sf001, limit=500).collect()
    assert [r["symbol"] for r in page] == [r["symbol"] for r in allrows][1:4]
    assert page[0]["total"] == len(allrows)
    one = reads.get_ticker(spark, sf001, [" zqqq", "NOPE"]).collect()
    assert [r["symbol"] for r in one] == ["ZQQQ"]
    p = reads.list_prices(spark, sf001, symbols=["zqqq"], start="2020-01-01", end="2020-01-31").collect()
    assert p and all(r["symbol"] == "ZQQQ" and str(r["trade_date"]).startswith("2020-01") for r in p)
    preds = reads.list_predictions(spark, sf001, limit=2).collect()
    per = {}
    for r in preds:
        per[(r["symbol"], r["model_type"])] = per.get((r["symbol"], r["model_type"]), 0) + 1
    assert max(per.values()) <= 2
    latest = reads.latest_predictions(spark, sf001).collect()
    assert len({(r["symbol"], r["model_type"], r["horizon_days"]) for r in latest}) == len(latest)


def test_snapshot_headlines_newest_first(spark, sf001):
    snap = {r["symbol"]: r for r in reads.symbol_snapshot(spark, sf001).collect()}
    from tidemark.plans.layers import Layers
    promoted = Layers(spark, sf001).promoted.collect()
    for sym, r in snap.items():
        mine = sorted([m for m in promoted if m["symbol"] == sym],
                      key=lambda m: (-m["published_at"].timestamp(), m["article_id"]))[:6]
        assert list(r["headlines"]) == [m["headline"] for m in mine]
