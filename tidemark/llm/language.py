"""Language identification by known words, backing off to character n-grams.

A word that the training texts hold often enough is scored by its log
frequency in each language.  Any other word is scored by its longest n-grams,
of four letters down to one, of which at least one is known.

All words of all training texts are counted in Spark.  The model keeps what
makes up at least ``least`` of a language's words or n-grams, so it has at most
1 / ``least`` entries a language and table, however large the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Memo, Remembering

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4  # letters of an n-gram
UNKNOWN = "und"
PART = 64  # letters at which n-grams begin in one part of a longer word


def count_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, word, whole, n): how often each lower-case word occurs in each language.

    Words of more than ``PART`` letters (passages in scripts without spaces) come in
    parts that overlap, so that each of their n-grams begins in exactly one part.
    """
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                tokens = Counter()
                for t in texts:
                    tokens.update(t.split())
                words, parts = Counter(), Counter()
                for token, n in tokens.items():
                    for word in WORD.findall(token.lower()):
                        if len(word) <= PART:
                            words[word] += n
                        else:
                            for at in range(0, len(word), PART):
                                parts[word[at:at + PART + LONGEST - 1]] += n
                for found, whole in ((words, True), (parts, False)):
                    if found:
                        yield pd.DataFrame({"lang": name, "word": list(found), "whole": whole, "n": list(found.values())})

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    return (rows.mapInPandas(counts, "lang string, word string, whole boolean, n bigint")
            .groupBy("lang", "word", "whole").agg(F.sum("n").alias("n")))


class LanguageModel(Remembering):
    """Log frequencies of frequent words and n-grams, where a language has them.

    They are kept as what they add to ``floor``, the value of an unknown one: that part
    is the same for all languages, so it never decides.
    """

    def __init__(self, languages: list[str], entries: list[tuple[str, str, float]], floor: float):
        self.languages = languages
        at = {name: i for i, name in enumerate(languages)}
        self.known: dict[str, dict[int, float]] = {}
        for name, piece, share in entries:
            self.known.setdefault(piece, {})[at[name]] = math.log(share) - floor

    def word_scores(self, word: str) -> dict[int, float]:
        """What a word adds to each language; nothing without any known letter."""
        if (found := self.known.get(f"<{word}>")) is not None:
            return found
        for size in range(min(LONGEST, len(word)), 0, -1):
            grams = [g for i in range(len(word) - size + 1) if (g := self.known.get(word[i:i + size])) is not None]
            if grams:
                total: dict[int, float] = {}
                for i, x in chain.from_iterable(map(dict.items, grams)):
                    total[i] = total.get(i, 0.0) + x
                return {i: x / len(grams) for i, x in total.items()}
        return {}

    def token_scores(self, token: str) -> tuple[tuple[int, float], ...] | None:
        words = WORD.findall(token.lower())
        return tuple(chain.from_iterable(self.word_scores(w).items() for w in words)) if words else None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood per root of the word count."""
        if self.memo is None:
            self.memo = Memo(self.token_scores, 700_000)
        memo, totals, words = self.memo, [0.0] * len(self.languages), 0
        for token, n in Counter((text or "").split()).items():
            if (found := memo[token]) is not None:
                words += n
                for i, x in found:
                    totals[i] += n * x
        if not words or not self.languages:
            return UNKNOWN, 0.0
        most, scale = max(totals), math.sqrt(words)
        return self.languages[totals.index(most)], 1 / sum(math.exp((x - most) / scale) for x in totals)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", *, least: float = 2e-5) -> LanguageModel:
    """Model of all rows with a text and a language; without any, every text is ``und``."""
    words = count_words(docs, text, lang)
    # Size 0 stands for the word itself.
    sizes = F.explode(F.sequence(F.when(F.col("whole"), 0).otherwise(1), F.least(F.lit(LONGEST), F.length("word")))).alias("size")
    found = F.when(F.col("size") == 0, F.array(F.concat(F.lit("<"), "word", F.lit(">")))).otherwise(F.expr(
        f"transform(sequence(1, least({PART}, length(word) - size + 1)), i -> substring(word, i, size))"))
    pieces = (words.select("lang", "word", "n", sizes).select("lang", "size", "n", F.explode(found).alias("piece"))
              .groupBy("lang", "size", "piece").agg(F.sum("n").alias("n")))
    totals = pieces.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    kept = (pieces.join(F.broadcast(totals), ["lang", "size"]).filter(F.col("n") >= least * F.col("total"))
            .select("lang", "piece", (F.col("n") / F.col("total")).alias("share")).toPandas())
    entries = sorted(kept.itertuples(index=False, name=None))
    return LanguageModel(sorted(set(kept["lang"])), entries, math.log(least / 4))


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """Struct of lang_pred and score (0 to 1); ``und`` and 0 for null texts and texts without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predictions(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predictions(text)
