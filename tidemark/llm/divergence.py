"""Audit of how far the word use of sources differs, over run-length encoded columns.

A source's share of a term is compared with another source's share, or with that
of its whole language.  Most terms are rare, so their counts are mostly equal: the
vocabulary is put in an order that clusters equal counts, and each source's column
of counts becomes a few runs.  Two sources are compared run by run: where the runs of
both overlap, all terms have the same difference, which is multiplied by their number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import cut

# Lower-cases A-Z and turns every other ASCII character into a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
STEPS = (100_000, 10_000)  # shares are whole numbers of a billion parts: the product of these
COUNTS = ["lang", "source", "term", "n", "docs"]


def count_terms(docs: DataFrame, block_words: int = 3_000_000) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, and a row with an empty term for each group."""
    def counted(groups: dict, owners: list[int], words: list[np.ndarray], vocabulary: dict) -> pa.RecordBatch:
        owner, word = np.array(owners), np.concatenate(words)
        doc = np.repeat(np.arange(len(words)), [*map(len, words)])
        keys, n = np.unique(owner[doc] << 32 | word, return_counts=True)
        once = np.unique(doc << 32 | word)
        _, in_docs = np.unique(owner[once >> 32] << 32 | once & 0xFFFFFFFF, return_counts=True)
        own = np.append(keys >> 32, np.arange(len(groups)))
        term = np.append(keys & 0xFFFFFFFF, np.full(len(groups), len(vocabulary)))
        empty = np.zeros(len(groups), np.int64)
        lang, source = (pa.array(x, pa.string()).take(pa.array(own)) for x in zip(*groups))
        terms = pa.array([*vocabulary, b""], pa.binary()).cast(pa.string()).take(pa.array(term))
        return pa.RecordBatch.from_arrays([lang, source, terms, pa.array(np.append(n, empty)), pa.array(np.append(in_docs, empty))], COUNTS)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda: defaultdict(count().__next__)
        groups, owners, words, vocabulary, held = numbers(), [], [], numbers(), 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                found = text.translate(LETTERS).split()
                owners.append(groups[lang, source])
                words.append(np.fromiter(map(vocabulary.__getitem__, found), np.int64, len(found)))
                held += len(found)
                if held > block_words:
                    yield counted(groups, owners, words, vocabulary)
                    groups, owners, words, vocabulary, held = numbers(), [], [], numbers(), 0
        if owners:
            yield counted(groups, owners, words, vocabulary)

    return (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
            .mapInArrow(counts, "lang string, source string, term string, n bigint, docs bigint")
            .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n, total):
    """1 + a billion * (n + 1) // total, in two steps so that products fit 64 bits; for arrays of numbers."""
    first = (n + 1) * STEPS[0]
    return 1 + first // total * STEPS[1] + first % total * STEPS[1] // total


def share_sql(n: str, total: str) -> Column:
    """The same for columns."""
    first = f"({n} + 1) * {STEPS[0]}L"
    return F.expr(f"1 + ({first}) div {total} * {STEPS[1]} + ({first}) % {total} * {STEPS[1]} div {total}")


def runs(column: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the runs of equal counts, and the share of a term in each."""
    ends = np.append(np.flatnonzero(np.diff(column)) + 1, len(column))
    return ends, share(column[ends - 1], total)


def difference(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum over all terms of the squared difference of two shares, in units of the other's share."""
    ends = np.union1d(one[0], other[0])
    p, q = (shares[np.searchsorted(own, ends)] for own, shares in (one, other))
    return int(((p - q) ** 2 // q * np.diff(ends, prepend=0)).sum())


def compared(block: pd.DataFrame) -> pd.DataFrame:
    """(lang, source, item, value) for pairs of sources, over the terms of one block."""
    heads = block[block["term"] == ""].sort_values("source")
    own = block[block["term"] != ""]
    at, terms = pd.factorize(own["term"])
    names = heads["source"].to_numpy()
    counts = np.zeros((len(names), len(terms)), np.int64)
    counts[pd.Index(names).get_indexer(own["source"]), at] = own["n"]
    columns: list = [(np.empty(0, np.int64),) * 2] * len(names)
    if len(terms):
        # Sorted first by the column with the fewest different counts, which keeps the runs long.
        kinds = [len(np.unique(c)) for c in counts]
        order = np.lexsort(counts[np.argsort(kinds, kind="stable")[::-1]])
        columns = [runs(c[order], total) for c, total in zip(counts, heads["total"])]
    first, step = int(block["slice"].iat[0]), int(block["slices"].iat[0])
    rows = [(names[a], names[b], difference(columns[a], columns[b]) if len(terms) else 0)
            for a in range(first, len(names), step) for b in range(len(names)) if a != b]
    return pd.DataFrame(rows, columns=["source", "item", "value"]).assign(lang=block["lang"].iat[0])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", *, least_docs: int = 3,
                      top_terms: int = 200, block_cells: int = 200_000) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks the other sources by their difference from this one; part
    ``term`` has the ``top_terms`` terms that the source uses more than its language
    does.  Terms are runs of letters (any non-ASCII character counts as one) that occur
    in at least ``least_docs`` documents of the language.  Shares count one more
    occurrence of each term than there are.

    Null texts, languages and sources count as empty.  A source without terms is
    compared too; a language without terms has differences of 0, one with a single
    source no pairs.  A block of terms holds at most about ``block_cells`` counts.
    """
    whole = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((text, "text"), (lang, "lang"), (source, "source"))))
    term = Window.partitionBy("lang", "term")
    kept = cut(count_terms(whole).withColumns({"in_lang": F.sum("n").over(term), "in_docs": F.sum("docs").over(term), "nth": F.row_number().over(term.orderBy("source"))})
               .filter((F.col("in_docs") >= least_docs) | (F.col("term") == "")).drop("docs", "in_docs"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count_if((F.col("nth") == 1) & (F.col("term") != "")).alias("terms"),
                                     F.count_if(F.col("term") == "").alias("sources"))
    groups = (kept.groupBy("lang", "source").agg(F.sum("n").alias("group_n")).join(langs, "lang")
              .withColumns({"total": F.col("group_n") + F.col("terms"), "lang_total": F.col("lang_n") + F.col("terms"),
                            "blocks": F.expr(f"1 + terms * sources div {block_cells}"), "slices": F.expr(f"1 + sources * sources div {block_cells}")}))
    rows = kept.join(groups, ["lang", "source"])

    # Every block has the empty term of every source, and so knows all sources.
    place = F.when(F.col("term") == "", F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("term"), "blocks")))
    placed = (rows.select("lang", "source", "term", "n", "total", "slices", F.explode(place).alias("block"))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")))
    pairs = (placed.groupBy("lang", "block", "slice").applyInPandas(compared, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    terms = (rows.filter("n > 0").withColumns({"p": share_sql("n", "total"), "q": share_sql("in_lang", "lang_total")}).filter("p > q")
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda items: items.withColumn("rank", F.row_number().over(best))
    return (ranked(pairs).unionByName(ranked(terms).filter(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))
