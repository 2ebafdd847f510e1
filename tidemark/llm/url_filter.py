"""URL rules found through a blocked Bloom filter and confirmed by an exact join.

A listed address is a host and the beginning of a path.  It covers that host with
all its subdomains, for all paths that begin so.  The longest listed address that
covers a URL decides about it.

Each URL is cut into the addresses that could cover it.  A Bloom filter of the list
drops nearly all that are not listed: every address has one bit in each of the eight
words of a single block, so a test reads 32 neighbouring bytes.  What is left goes to
an exact join with the list, which removes the false hits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut

WORDS = 8  # 32-bit words of a block
SPREAD = 16  # copies of the list in the exact join, so that an address that covers most URLs is not one group


def lowered(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z lower-cased; empty without one."""
    return F.coalesce(lowered(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without a host mark."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bits_of(digest: Column) -> list[Column]:
    """The bit of an address in each word of its block: five bits of its hash a word."""
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(digest, 5 * i).bitwiseAND(31).cast("int")) for i in range(WORDS)]


def bloom_filter(addresses: DataFrame, digest: str, max_blocks: int) -> np.ndarray:
    """Blocks of the filter, one row of words each, with about 16 bits an address.

    It never has more than ``max_blocks`` blocks (32 bytes each): a longer list only lets more false hits pass.
    """
    blocks = min(max_blocks, addresses.count() // 16 + 1)
    words = [F.bit_or(b).alias(f"w{i}") for i, b in enumerate(bits_of(F.col(digest)))]
    rows = addresses.groupBy(F.pmod(F.shiftright(digest, 40), F.lit(blocks)).alias("block")).agg(*words).toPandas()
    out = np.zeros((blocks, WORDS), np.uint32)
    out[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.uint32).reshape(-1, WORDS)
    return out


def may_be_listed(digests: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    own = blocks[(digests >> 40) % len(blocks)]
    bits = (digests[:, None] >> (5 * np.arange(WORDS)) & 31).astype(np.uint32)
    return ((own >> bits & 1) == 1).all(axis=1)


def judge(urls: DataFrame, listed: DataFrame, key: str = "page_id", url: str = "url", *, unlisted: str = "allow",
          max_blocks: int = 500_000) -> DataFrame:
    """(key, host, path, rule, verdict) for each row of ``urls``.

    ``listed`` has the columns host, path and verdict.  Of addresses that cover a URL
    the longest decides, of equally long ones that with the longer host; ``rule`` names
    it.  Without one, ``rule`` is null and the verdict is ``unlisted``.

    Null URLs and those without ``://`` have an empty host and path; no listed address
    covers them.  Listed rows with a null count as absent; of those that repeat an
    address, the greatest verdict stays.  Repeated rows of ``urls`` are judged each.
    """
    rules = cut(listed.dropna(subset=["host", "path", "verdict"]).filter("host <> ''").withColumn("host", lowered(F.col("host")))
                .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
                .withColumn("address", F.concat(F.col("host"), F.lit("\n"), F.col("path"))).withColumn("digest", F.xxhash64("address")))
    blocks = urls.sparkSession.sparkContext.broadcast(bloom_filter(rules, "digest", max_blocks))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    most_labels = rules.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 0

    @F.pandas_udf("array<int>")
    def hits(digests: pd.Series) -> pd.Series:
        """Places of the addresses that pass the filter."""
        sizes = digests.map(len).to_numpy()
        passed = may_be_listed(np.concatenate([*digests, np.empty(0, np.int64)]).astype(np.int64), blocks.value)
        return pd.Series([np.flatnonzero(x).astype(np.int32) for x in np.split(passed, np.cumsum(sizes)[:-1])], index=digests.index)

    # The last labels of the host, as many as a listed host may have, with each length of path that the list has.
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))), lambda i: F.array_join(F.slice(labels, -i, i), "."))
    begins = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    addresses = F.flatten(F.transform(hosts, lambda h: F.transform(begins, lambda p: F.concat(h, F.lit("\n"), p))))
    rows = (urls.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
            .withColumn("addresses", F.when((F.col("host") == "") | F.lit(most_labels == 0), F.array().cast("array<string>")).otherwise(addresses))
            .withColumn("hits", hits(F.transform("addresses", lambda a: F.xxhash64(a))))
            .select("key", "host", "path", F.transform("hits", lambda i: F.get("addresses", i)).alias("hits"), F.monotonically_increasing_id().alias("row")))
    rows = cut(rows)

    spread = rules.select("address", F.concat("host", "path").alias("rule"), "verdict", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy"))
    found = (rows.filter(F.size("hits") > 0).select("key", "host", "path", "row", F.explode("hits").alias("address"), (F.col("row") % SPREAD).alias("copy"))
             .join(spread, ["address", "copy"], "left"))
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("address").alias("n"), F.instr("address", "\n").alias("host_n"), "rule", "verdict")))
    found = (found.groupBy("row").agg(F.first("key").alias("key"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
             .select("key", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))
    free = rows.filter(F.size("hits") == 0).select("key", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    return free.unionByName(found).withColumnRenamed("key", key)
