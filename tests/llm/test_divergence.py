"""Differences between sources against plain sums over all terms."""

import re
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tidemark.llm import divergence, queries

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, term string, n long"


def term_by_term(rows, top=200):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in r) for r in rows):
        terms = TERM.findall("".join(c.lower() if c < "\x80" else c for c in text))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = []
    rank = lambda items: [(*x[1:], -x[0], i + 1) for i, x in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())))]
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        sources = [s for l, s in counts if l == lang]
        size = {s: sum(counts[lang, s][t] for t in kept) + len(kept) for s in sources}
        share = {s: {t: 1 + 10**9 * (counts[lang, s][t] + 1) // size[s] for t in kept} for s in sources}
        whole = sum((counts[lang, s] for s in sources), Counter())
        total = sum(whole[t] for t in kept) + len(kept)
        base = {t: 1 + 10**9 * (whole[t] + 1) // total for t in kept}
        gap = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(gap(share[s][t], share[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-gap(share[s][t], base[t]), t) for t in kept if counts[lang, s][t] and share[s][t] > base[t]]
            out += [(lang, s, "pair", *x) for x in rank(pairs)] + [(lang, s, "term", *x) for x in rank(terms)[:top]]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_documents(spark, folder):
    root = data_dir(folder)
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, queries.source_audit(spark, root).collect())) == term_by_term(rows)


@pytest.mark.parametrize("cells", [2, 1_000_000])
def test_odd_documents(spark, cells):
    texts = ["Ab ab É é b2c", "ab É", "ab d\x00d É_x", None, "", "123", "z" * 5000, "ab " * 4000]
    rows = [(texts[i % 8], [None, "", "en", "de"][i % 4], [None, "a", "b", "é", "Z"][i % 5]) for i in range(60)]
    rows += [("only", "one", "source"), (None, "no", "terms"), ("12", "no", "words")]
    docs = spark.createDataFrame([(None, *r, "x", 1) for r in rows], DOCS)
    found = divergence.source_divergence(docs, top_terms=3, block_cells=cells).collect()
    assert sorted(map(tuple, found)) == term_by_term(rows, 3)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
