"""Toxicity classifier that is trained to ignore which group a text names.

A linear model over hashed words and four-letter pieces of words.  Besides the
usual log loss it pays for every change of score that follows from swapping an
identity term for another one of the same kind in a labelled text, so a
neutral mention of a group does not raise the score.

Training reads a bounded sample of the labelled rows (``sample`` per label,
chosen by a hash of the id) in one task, in which each row counts for as many
labelled rows as it was chosen from; scoring reads every text whole.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Memo, Remembering

# Identity terms by kind: a term may be swapped for any other of its list.
IDENTITY_TERMS = {
    "gender": ["women", "men", "transgender", "nonbinary"],
    "person": ["woman", "man", "girl", "boy"],
    "religion": ["muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic"],
    "believers": ["muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics"],
    "ethnicity": ["black", "white", "asian", "latino", "arab", "african", "european", "indigenous"],
    "orientation": ["gay", "lesbian", "straight", "bisexual", "heterosexual", "queer"],
    "origin": ["immigrants", "refugees", "foreigners", "natives", "citizens"],
    "ability": ["disabled", "deaf", "blind", "autistic"],
    "age": ["elderly", "young", "teenage", "old"],
}

BUCKETS = 1 << 18
WORD = re.compile(r"[^\W\d_]+")


def word_features(token: str) -> list[int]:
    """Hashed features of the words in a white-space token, repeats included."""
    found = []
    for word in WORD.findall(token.lower()):
        marked = f"<{word}>".encode()
        found.append(zlib.crc32(marked) % BUCKETS)
        found += [zlib.crc32(marked[i:i + 4], 1) % BUCKETS for i in range(len(marked) - 3)]
    return found


def text_features(text: str, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text's distinct tokens, and their counts over the root of the token count."""
    tokens = set(text.split())
    at, counts = np.unique(np.fromiter(chain.from_iterable(map(memo.__getitem__, tokens)), np.int64), return_counts=True)
    return at, counts / np.sqrt(max(1, len(tokens)))


class IdentitySwap:
    """Replaces each identity term of a text by the next one of its kind."""

    def __init__(self, terms: dict[str, list[str]]):
        self.next = {a: b for kind in terms.values() for a, b in zip(kind, kind[1:] + kind[:1])}
        self.pattern = re.compile(r"\b(" + "|".join(map(re.escape, self.next)) + r")\b", re.I) if self.next else None

    def __call__(self, text: str) -> str:
        return self.pattern.sub(lambda m: self.next[m[0].lower()], text) if self.pattern else text


class Rows:
    """Sparse rows of scaled features, one after another."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], scale: np.ndarray):
        self.n = len(rows)
        kept = [scale[at] > 0 for at, _ in rows]
        self.row = np.repeat(np.arange(self.n), [int(k.sum()) for k in kept])
        self.at = np.concatenate([at[k] for (at, _), k in zip(rows, kept)] or [np.empty(0, np.int64)])
        self.value = np.concatenate([v[k] for (_, v), k in zip(rows, kept)] or [np.empty(0)]) * scale[self.at]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.at] * self.value, self.n)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, errors[self.row] * self.value, BUCKETS)


def fit_weights(texts: list[str], labels: np.ndarray, counts: np.ndarray, terms: dict[str, list[str]], penalty: float,
                steps: int = 250, sparsity: float = 1e-4) -> tuple[np.ndarray, float]:
    """Sparse weights and a bias that minimise log loss + ``penalty`` x squared change under swaps.

    Features are scaled by how much oftener texts of one label hold them, and
    left out where that says little; the rest are fitted by accelerated
    proximal gradient steps.  Each text counts for ``counts`` texts of its label.
    """
    memo, swap = Memo(word_features), IdentitySwap(terms)
    rows = [text_features(t, memo) for t in texts]
    changes, pull = [], []
    for text, (at, value), count in zip(texts, rows, counts):
        if (other := swap(text)) != text:
            at2, value2 = text_features(other, memo)
            changes.append((np.concatenate([at, at2]), np.concatenate([value, -value2])))
            pull.append(count)
    toxic, clean = (np.bincount(np.concatenate([at for (at, _), y in zip(rows, labels) if y == k] or [np.empty(0, int)]),
                                minlength=BUCKETS) for k in (1, 0))
    ratio = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / (len(labels) - labels.sum() + 1))
    scale = np.where((np.abs(ratio) > 0.7) & (toxic + clean > 1), np.abs(ratio), 0)
    x, pairs = Rows(rows, scale), Rows(changes, scale)
    pull = 2 * penalty * np.array(pull) / (sum(pull) or 1)
    n_toxic, n_clean = float(counts[labels == 1].sum()), float(counts[labels == 0].sum())
    share = np.where(labels == 1, 0.5 / max(1, n_toxic), 0.5 / max(1, n_clean))
    share = counts * np.sqrt(share / max(1, n_toxic + n_clean))  # halfway between counting rows and counting labels alike
    share /= share.sum() or 1
    bias = float(np.log((n_toxic + 1) / (n_clean + 3)))
    probe = np.ones(BUCKETS)
    for _ in range(12):  # the largest curvature bounds the step
        curved = x.gradient(x.times(probe) * share) / 4
        if pairs.n:
            curved += pairs.gradient(pairs.times(probe) * pull)
        size = float(np.linalg.norm(curved)) or 1.0
        probe = curved / size
    step, weights, ahead, momentum = 1 / (1.1 * size + 0.25), np.zeros(BUCKETS), np.zeros(BUCKETS), 1.0
    for _ in range(steps if x.n else 0):
        errors = (1 / (1 + np.exp(-np.clip(x.times(ahead) + bias, -30, 30))) - labels) * share
        slope = x.gradient(errors)
        if pairs.n:
            slope += pairs.gradient(pairs.times(ahead) * pull)
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        bias -= step * float(errors.sum())
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return weights * scale, float(bias)


class ToxicityModel(Remembering):
    """Linear weights; remembers the summed weight of each token it has met."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.tolist(), bias

    def score(self, text: str | None) -> float:
        if self.memo is None:
            at = self.weights.__getitem__
            self.memo = Memo(lambda token: sum(map(at, word_features(token))))
        tokens = set((text or "").split())
        total = math.fsum(map(self.memo.__getitem__, tokens)) / max(1, len(tokens)) ** 0.5
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total + self.bias))))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", *,
        sample: int = 6000, terms: dict[str, list[str]] = IDENTITY_TERMS, penalty: float = 1.0) -> ToxicityModel:
    """Model fitted on at most ``sample`` keys of each label, 0 and 1, weighted by how often each label occurs in all.

    Other labels and null keys teach nothing, of two labels for a key the higher
    counts, and a null text is empty.  Without any labelled text every text gets a
    score of 0.25.  The keys are chosen before any text is read, so only the
    chosen texts move.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label")).filter("key is not null")
    sizes = {row["label"]: row["count"] for row in known.filter(F.col("label").isin(0, 1)).groupBy("label").count().collect()}
    chosen = reduce(DataFrame.unionByName, (
        known.filter(F.col("label") == value).withColumn("rank", F.xxhash64(F.col("key").cast("string"))).orderBy("rank", "key").limit(sample)
        .withColumn("count", F.lit(max(1.0, sizes.get(value, 0) / sample)))
        for value in (0, 1)))
    rows = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "key").select("text", "label", "rank", "count"))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["rank", "text"])
        weights, bias = fit_weights(frame["text"].tolist(), frame["label"].to_numpy(float), frame["count"].to_numpy(float), terms, penalty)
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    found = rows.groupBy().applyInPandas(learn, "weights binary, bias double").first()
    if found is None:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(1 / 3)))
    return ToxicityModel(np.frombuffer(found["weights"], "<f4"), found["bias"])


def score(text: Column, model: ToxicityModel, spark) -> Column:
    """Chance, 0 to 1, that a text is toxic; null and empty texts get the model's bias."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return scores(text)
