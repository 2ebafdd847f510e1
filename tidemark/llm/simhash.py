"""Near-duplicate search over 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits share at least
``8 - max_bits`` of their eight bytes at the same positions.  An inverted index
over byte positions finds the candidates, the bytes each pair shares are
tallied, pairs below the guaranteed minimum go, and the bits of the rest are
compared.

A posting holds four byte positions and their values, not one: one byte alone
would list every 256th fingerprint.  The eight bytes form four neighbouring
couples, and two differing bytes always leave two couples whole, so no link is
missed.  Posting lists over ``long_list`` (dense groups of near copies) are not
paired up; their fingerprints meet at the values one bit away from them, which
two fingerprints share exactly when they differ in two bits or fewer.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut
from tidemark.llm.components import connected_components


def fingerprint_text(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    Words are split at ASCII white space after lower-casing A-Z; a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, 42) for g in grams), dtype="<u8")
    # Bits of all hashes in blocks of 255, so that a byte can hold each count.
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint_text(t, shingle)).astype("int64")

    return prints(text)


def shared_bytes(a: str, b: str) -> Column:
    """How many of the eight bytes of two fingerprints agree, position by position."""
    return sum((F.expr(f"(shiftrightunsigned({a} ^ {b}, {8 * i}) & 255) = 0").cast("int") for i in range(8)), F.lit(0))


def links(prints: DataFrame, max_bits: int = 2, long_list: int = 64) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` values ``max_bits`` (1 or 2) or fewer bits apart."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    couples = [0xFFFF << (16 * i) for i in range(4)]
    masks = [(x | y) - (1 << 64) * ((x | y) >> 63) for x, y in combinations(couples, 2)]
    postings = prints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks)))
                             .alias("slot", "value"))
    sizes = postings.groupBy("slot", "value").count().filter("count > 1")
    postings = cut(postings.join(sizes, ["slot", "value"]))
    short = postings.filter(F.col("count") <= long_list)
    pairs = (short.select("slot", "value", F.col("fp").alias("a"))
             .join(short.select("slot", "value", F.col("fp").alias("b")), ["slot", "value"]).filter("a < b")
             .filter(shared_bytes("a", "b") >= 8 - max_bits)
             .filter(F.expr("bit_count(a ^ b)") <= max_bits).select("a", "b"))
    dense = postings.filter(F.col("count") > long_list).select("fp").distinct()
    ones = F.expr("transform(sequence(0, 63), i -> shiftleft(1L, i))")
    if max_bits == 2:  # the value itself and all values one bit away
        meets = F.concat(F.transform(ones, lambda x: F.struct(F.lit(0).alias("i"), F.col("fp").bitwiseXOR(x).alias("v"))),
                         F.array(F.struct(F.lit(0).alias("i"), F.col("fp").alias("v"))))
    else:  # the value with one bit left out
        meets = F.transform(ones, lambda x, i: F.struct(i.alias("i"), F.col("fp").bitwiseAND(F.bitwise_not(x)).alias("v")))
    hubs = dense.select("fp", F.explode(meets).alias("hub"))
    least = hubs.groupBy("hub").agg(F.min("fp").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return pairs.unionByName(hubs.join(least, "hub").filter("fp <> b").select(F.col("fp").alias("a"), "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(key, fp, component_id) per row: the smallest key among all rows linked to it, directly or not.

    Null and empty texts have fingerprint 0 and are linked like any other.  Rows
    with a null key get a component too but never name it; a component of such
    rows alone is null.  Repeated rows are returned as often as they come.
    """
    rows = cut(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fp")))
    prints = cut(rows.groupBy("fp").agg(F.min("key").alias("least")))
    roots = connected_components(links(prints, max_bits)).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(rooted.join(named, "root").select("fp", "component_id"), "fp")
            .select(F.col("key").alias(key), "fp", "component_id"))
