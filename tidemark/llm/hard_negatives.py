"""Hard-negative mining over R-trees packed by sort-tile-recursion.

An anchor's positives are the rows of its label with the highest scores.  For
each positive, the hard negatives are the best rows of other labels that score a
little lower than it.  A score is the inner product of vectors rounded to whole
numbers, so results are exact.

Rows are dealt out to parts by their first coordinate, and each part is packed
into a tree of bounding boxes.  A box limits every coordinate, and with it the
scores of its rows.  A best-first queue opens the boxes with the highest possible
scores and drops those outside a query's window or strictly below its kth best
row.  Queries pass each part in batches, so memory holds one part and one batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import cut

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    lengths = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.concatenate([*vectors, np.empty(0, np.int64)])
    return out


def between(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest inner product that each query can have in each box."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


class BoxTree:
    """Rows under nested bounding boxes.

    Node ``i`` of a level holds ``fan`` nodes of the level below from ``i * fan`` on;
    at the lowest level it holds ``leaf`` rows.
    """

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 256, fan: int = 8):
        self.leaf, self.fan = leaf, fan
        order = self.packed(vectors)
        self.keys, self.labels, self.vectors = keys[order], labels[order], vectors[order]
        low = high = self.vectors
        self.levels, size = [], leaf
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), size)
            low, high, size = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), fan
            self.levels.append((low, high))
        self.length = float(np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1).max()))

    def packed(self, vectors: np.ndarray) -> np.ndarray:
        """Order of the rows: sorted by the widest coordinate and cut into slabs, each sorted by the next, and so on."""
        axes = np.argsort(-vectors.astype(float).std(axis=0), kind="stable")

        def tiled(rows: np.ndarray, depth: int) -> np.ndarray:
            if len(rows) <= self.leaf or depth == len(axes):
                return rows
            rows = rows[np.argsort(vectors[rows, axes[depth]], kind="stable")]
            slab = self.leaf
            while slab * self.fan < len(rows):
                slab *= self.fan
            return np.concatenate([tiled(rows[i:i + slab], depth + 1) for i in range(0, len(rows), slab)])

        return tiled(np.arange(len(vectors)), 0)

    def search(self, keys: np.ndarray, labels: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, key, score) of each query's ``k`` best rows with a score from ``low`` to ``high``.

        Only rows with the query's label count, or only others, and never the query's own key.
        """
        length = float(np.sqrt((queries.astype(float) ** 2).sum(axis=1).max()))
        # Float products are exact up to 2^53; beyond that, Python's whole numbers are.
        kind = float if length * self.length * math.sqrt(queries.shape[1] or 1) < 1 << 52 else object
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        levels = [(a.astype(kind), b.astype(kind)) for a, b in self.levels]
        reach, best = low.copy(), [np.empty(0, np.int64)] * 3
        queue = [(0, len(levels) - 1, 0)]
        while queue:
            _, level, node = heappop(queue)
            least, most = between(queries, *(side[node:node + 1] for side in levels[level]))
            open_ = np.flatnonzero((most[:, 0] >= reach) & (least[:, 0] <= high))
            if not len(open_):
                continue
            if level:
                children = slice(node * self.fan, (node + 1) * self.fan)
                least, most = between(queries[open_], *(side[children] for side in levels[level - 1]))
                useful = (most >= reach[open_, None]) & (least <= high[open_, None])
                for child in np.flatnonzero(useful.any(axis=0)):
                    heappush(queue, (-most[useful[:, child], child].max(), level - 1, children.start + int(child)))
                continue
            rows = slice(node * self.leaf, (node + 1) * self.leaf)
            scores = (queries[open_] @ vectors[rows].T).astype(np.int64)
            fits = ((scores >= reach[open_, None]) & (scores <= high[open_, None])
                    & ((self.labels[rows] == labels[open_, None]) == same) & (self.keys[rows] != keys[open_, None]))
            who, which = np.nonzero(fits)
            if len(who):
                best = [np.concatenate(x) for x in zip(best, (open_[who], self.keys[rows][which], scores[who, which]))]
                order = np.lexsort((best[1], -best[2], best[0]))
                owner = best[0][order]
                rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
                best = [x[order[rank < k]] for x in best]
                rank = rank[rank < k]
                reach[best[0][rank == k - 1]] = best[2][rank == k - 1]
        return best[0], best[1], best[2]


def best_rows(rows: DataFrame, queries: DataFrame, parts: int, width: int, same: bool, k: int) -> DataFrame:
    """(anchor, high, key, score, rank): the ``k`` best of all rows for each query (anchor, label, vector, low, high)."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, tree = None, [], None
        for batch in batches:
            for (number, asks), own in batch.groupby(["part", "asks"]):
                if number != part:
                    part, held, tree = number, [], None
                if not asks:
                    held.append(own)
                    continue
                if held:
                    all_rows = pd.concat(held)
                    held, tree = [], BoxTree(all_rows["key"].to_numpy(), all_rows["label"].to_numpy(), stacked(all_rows["vector"], width))
                if tree:
                    who, keys, scores = tree.search(own["key"].to_numpy(), own["label"].to_numpy(), stacked(own["vector"], width),
                                                    own["low"].to_numpy(), own["high"].to_numpy(), same, k)
                    yield pd.DataFrame({"anchor": own["key"].to_numpy()[who], "high": own["high"].to_numpy()[who], "key": keys, "score": scores})

    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"),
                           F.col("anchor").alias("key"), "label", "vector", "low", "high")
    held = rows.select("part", F.lit(False).alias("asks"), "key", "label", "vector", F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high"))
    found = (held.unionByName(asked).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "asks")
             .mapInPandas(search, "anchor bigint, high bigint, key bigint, score bigint"))
    order = Window.partitionBy("anchor", "high").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", *,
                   positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, part_rows: int = 16_384) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that meet ``anchors``.

    Components are multiplied by ``scale`` and rounded down.  An anchor has up to
    ``positives`` positives, each with up to ``negatives`` negatives that score at least
    ``percent`` percent of the positive's score and at most as much.  Ties go to the
    smaller key, a whole number.  A positive below zero has no negatives.

    Rows without a key, label or vector, or with a missing or infinite component, take
    no part, nor do those whose score with themselves exceeds 2^62.  Shorter vectors
    count as if they ended in zeros.  Rows that repeat a key are candidates of their
    own, but not for each other, and only the first of them (by label and vector) is an anchor.
    """
    scaled = lambda v: F.transform(v, lambda x: x.cast("double") * scale)
    usable = lambda v: (F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                        & (F.aggregate(scaled(v), F.lit(0.0), lambda total, x: total + x * x) < float(1 << 62)))
    whole = (rows.select(F.col(key).cast("bigint").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                         F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
             .dropna(subset=["key", "label", "vector"]).filter(usable("vector")).withColumn("vector", F.transform(scaled("vector"), lambda x: F.floor(x))))
    count, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    placed = cut(whole.repartitionByRange(count // part_rows + 1, F.get("vector", F.lit(0)), "key").withColumn("part", F.spark_partition_id()))
    parts = 1 + (placed.agg(F.max("part")).first()[0] or 0)

    wanted = placed.filter("is_anchor").groupBy(F.col("key").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("row"))
    wanted = wanted.select("anchor", "row.label", "row.vector")
    unbounded = wanted.withColumns({"low": F.lit(LOWEST), "high": F.lit(HIGHEST)})
    liked = cut(best_rows(placed, unbounded, parts, width or 0, True, positives)
                .select("anchor", F.col("key").alias("positive_id"), F.col("score").alias("positive_score")))
    # The least score in a window, rounded up, in steps that fit 64 bits.
    low = F.expr(f"positive_score - {100 - percent} * (positive_score div 100) - ({100 - percent} * (positive_score % 100)) div 100")
    windows = liked.filter("positive_score >= 0").select("anchor", low.alias("low"), F.col("positive_score").alias("high")).distinct()
    mined = best_rows(placed, windows.join(wanted, "anchor"), parts, width or 0, False, negatives)
    return (mined.withColumnsRenamed({"high": "positive_score", "key": "negative_id", "score": "negative_score"})
            .join(liked, ["anchor", "positive_score"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
