"""Verdicts on addresses against a look at every rule."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import queries, url_filter

LISTED = "host string, path string, verdict string"
PAGES = "page_id long, url string, html string, host string, rule string, row int"


def rule_by_rule(url, listed):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if c < "\x80" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in listed if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_pages(spark, folder):
    root = data_dir(folder)
    want = sorted((r.page_id, *map(str, rule_by_rule(r.url, queries.LISTED))) for r in spark.read.parquet(f"{root}/pages.parquet").collect())
    assert sorted((r[0], *map(str, r[1:])) for r in queries.page_verdicts(spark, root).collect()) == want


def test_odd_addresses(spark):
    # Made-up addresses.
    urls = [None, "", "no mark", "://", "http://", "HTTP://A.Com", "http://a.com/", "http://b.a.COM/x?y=/z", "http://xa.com/x", "http://a.com:80/x", "x://y://a.com/x",
            "http://a.com#/x", "http://É.com/x", "http://a.com/x\ny", "http://c." + "d." * 20_000 + "com/x", "http://a.com/" + "x" * 50_000, "http://.com/x", "http://com./x", "http://a.com/x"]
    listed = [("a.com", "/x", "block"), ("com", "/", "allow"), ("com", "/x", "review"), ("b.a.com", "", "allow"), ("É.com", "/x", "block")]
    pages = spark.createDataFrame([(i // 2, u, None, "h", None, 0) for i, u in enumerate(urls)] * 2 + [(None, "http://a.com/x", None, None, None, None)], PAGES)
    rules = spark.createDataFrame(listed + [("", "/", "block"), (None, "/", "block"), ("a.com", "/x", "allow")], LISTED)
    found = url_filter.judge(pages, rules).collect()
    want = [(i // 2, *rule_by_rule(u, listed)) for i, u in enumerate(urls)] * 2 + [(None, *rule_by_rule("http://a.com/x", listed))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0), unlisted="block").collect()} == {"block"}
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_a_small_filter_gives_the_same_verdicts(spark):
    draw = random.Random(3)
    listed = [(f"h{i}.org", "/", draw.choice(["allow", "block"])) for i in range(0, 3000, 3)]
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.format_string("http://www.h%d.org/p", "id").alias("url"))
    rules = spark.createDataFrame(listed, LISTED)
    large, small = ({tuple(r) for r in url_filter.judge(pages, rules, max_blocks=n).collect()} for n in (500_000, 1))
    assert large == small and sum(r[3] is not None for r in large) == 1000
    digests = rules.select(F.xxhash64("host").alias("d"))
    own = np.array([r.d for r in digests.collect()])
    blocks = url_filter.bloom_filter(digests, "d", 500_000)
    assert url_filter.may_be_listed(own, blocks).all()
    assert url_filter.may_be_listed(np.random.default_rng(0).integers(-2**63, 2**63 - 1, 100_000), blocks).mean() < 0.02
