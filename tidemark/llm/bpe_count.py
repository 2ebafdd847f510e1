"""Token counts by byte-pair merging, without building any token ids.

A word's bytes form a linked list and its mergeable neighbours a heap by merge
rank.  The lowest pair is popped and merged again and again; the number of
tokens is the number of bytes less the merges done.
"""

from __future__ import annotations

import heapq
import json

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.common import Memo, Remembering

# The split pattern of byte-level tokenizers: contractions, words, numbers and signs with a space before, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class TokenCounter(Remembering):
    """Counts the tokens that a byte-level tokenizer file gives a text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        ids: dict[str, int] = {}
        number = lambda s: ids.setdefault(s, len(ids))
        self.letters = [number(x) for x in byte_letters()]
        self.merges = {(number(a), number(b)): (rank, number(a + b)) for rank, (a, b) in reversed([*enumerate(merges)])}
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count_word(self, word: str) -> int:
        symbols: list[int | None] = [self.letters[b] for b in word.encode("utf-8", "surrogatepass")]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*found, i, pair[0], pair[1]) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (found := self.merges.get(pair))]
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, whole, i, left, right = heapq.heappop(heap)
            j = after[i] if symbols[i] == left else n
            if j >= n or symbols[j] != right:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j], merged = whole, None, merged + 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := self.merges.get((whole, symbols[k])):
                    heapq.heappush(heap, (*found, i, whole, symbols[k]))
            if (h := before[i]) >= 0 and (found := self.merges.get((symbols[h], whole))):
                heapq.heappush(heap, (*found, h, symbols[h], whole))
        return n - merged

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's string counts as that one token."""
        if self.memo is None:
            self.memo = Memo(self.count_word)
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.memo.__getitem__, SPLIT.findall(p))) for p in parts)


def token_count(text: Column, tokenizer_file: str, spark) -> Column:
    """Number of tokens of a text; 0 for null and empty ones."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(TokenCounter(file.read()))

    @F.pandas_udf("bigint")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.count).astype("int64")

    return counts(text)
