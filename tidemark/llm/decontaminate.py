"""Benchmark decontamination with one Aho-Corasick automaton.

Texts are lower-cased (A-Z) and cut into words of ASCII letters, digits and any
non-ASCII character.  A window is ``window`` consecutive words of a benchmark
item, or the whole item if it is shorter.  A document word inside any
occurrence of a window is hit.

The automaton holds each item once, cut into runs of ``(window + 1) // 2`` words:
every window contains a whole run.  Each text is scanned once, and each run found is
grown word by word in both directions as far as a window around it can reach.
Places in the benchmark with the same words around a run are tried together, so
repeated words take no more time than others.  Hits are mapped back to code points
of the original text.

Items are spread over blocks of ``block_chars`` characters; a task holds the
automaton of one block at a time, so a benchmark of any size fits in memory.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
NORMAL = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in bytes(range(256)).lower())
RESULT = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean, hits array<struct<start:int,end:int>>"


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL)


def offsets(normal: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First code point of each word in the original text, and the one after its last.

    Normalising keeps every byte in its place, so the original need not be searched."""
    signs = np.frombuffer(normal, np.uint8)
    before = np.concatenate([[0], np.cumsum(signs & 0xC0 != 0x80)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], signs != 32, [False]])))
    return before[edges[::2]], before[edges[1::2]]


class Block:
    """Some benchmark items and their automaton, built where it is first used."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.items, self.window, self.automaton = items, window, None

    def build(self) -> None:
        # For each run: the words around it that can share a window with it, and the items that have them there.
        where: dict[str, dict[tuple, set[str]]] = {}
        for item_id, words in self.items:
            size = min(self.window, len(words))
            run = (self.window + 1) // 2 if len(words) >= self.window else size
            for at in range(0, len(words) - run + 1, run):
                text = (b" " + b" ".join(words[at:at + run]) + b" ").decode("latin-1")
                around = tuple(words[max(0, at - size + run):at][::-1]), tuple(words[at + run:at + size]), run, size
                where.setdefault(text, {}).setdefault(around, set()).add(item_id or "")
        self.automaton = ahocorasick.Automaton()
        for text, places in where.items():
            self.automaton.add_word(text, (len(text), [(*around, frozenset(ids)) for around, ids in places.items()]))
        self.automaton.make_automaton()

    def scan(self, words: list[bytes], joined: str) -> Iterator[tuple[int, int, frozenset[str]]]:
        """(first word, end word, items) of stretches that hold a window of these items."""
        if self.automaton is None:
            self.build()
        if not self.items:
            return
        starts = None
        for last, (length, places) in self.automaton.iter(joined):
            if starts is None:  # offsets of the words in the joined text
                starts = list(accumulate((len(w) + 1 for w in words), initial=1))
            at = bisect_right(starts, last - length + 2) - 1
            for before, after, run, size, items in places:
                low, high = at, at + run
                for word in before:
                    if not low or words[low - 1] != word:
                        break
                    low -= 1
                for word in after:
                    if high == len(words) or words[high] != word:
                        break
                    high += 1
                if high - low >= size:
                    yield low, high, items


def blocks_of(benchmark: DataFrame, item: str, text: str, window: int, block_chars: int) -> list:
    """Broadcast blocks of items, read one partition at a time."""
    context, blocks, held, size = benchmark.sparkSession.sparkContext, [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        if words := normalised(row[1]).split():
            held.append((row[0], words))
            size += sum(map(len, words))
        if size >= block_chars:
            blocks.append(context.broadcast(Block(held, window)))
            held, size = [], 0
    return [*blocks, context.broadcast(Block(held, window))]


def contamination(text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text", *,
                  window: int = 13, share: int = 20, block_chars: int = 4_000_000) -> Column:
    """Struct of what a text shares with the benchmark.

    ``n_words``, ``n_hit``, ``n_items`` (items with a window in the text), ``items_sha256``
    of their sorted ids, comma-joined, ``contaminated`` (``share`` x n_hit >= n_words, and a
    hit at all) and ``hits``, the merged stretches in code points of ``text``, end exclusive.  Null and empty texts have no
    words; items without words never match; an item whose id is null counts under "".
    """
    blocks = blocks_of(benchmark, item, item_text, window, block_chars)

    @F.pandas_udf(RESULT)
    def scans(texts: pd.Series) -> pd.DataFrame:
        normal = [normalised(t) for t in texts]
        split = [t.split() for t in normal]
        found: list[list] = [[] for _ in split]
        for block in blocks:
            for words, own in zip(split, found):
                own += block.value.scan(words, f" {b' '.join(words).decode('latin-1')} ")
            if len(blocks) > 1:
                block.value.automaton = None
        rows = []
        for whole, words, own in zip(normal, split, found):
            merged: list[list[int]] = []
            for low, high, _ in sorted(own, key=lambda x: x[:2]):
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            hit, items = sum(b - a for a, b in merged), sorted(set().union(*{ids for _, _, ids in own}))
            first, end = offsets(whole) if merged else ((), ())
            rows.append((len(words), hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(),
                         hit > 0 and share * hit >= len(words), [{"start": int(first[a]), "end": int(end[b - 1])} for a, b in merged]))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hits"])

    return scans(text)
