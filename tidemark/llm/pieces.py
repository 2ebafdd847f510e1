"""Sampled subword segmentation over a SentencePiece vocabulary.

Each word's possible pieces form a lattice.  Forward filtering sums the weight
of all ways to reach every position; backward sampling then draws pieces from
the end, so every segmentation comes with its probability.  The draws are
seeded by the row's key: a row gets the same pieces wherever and however often
it is computed.  Decoding gives back the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.common import mixed

# Runs of letters or of anything else, with the spaces before them.  The few pieces
# that mix letters and other signs are not used.
WORD = re.compile(r" *[^\W\d_]+| *(?:[^\w ]|[\d_])+| +")
BETWEEN = 0x1FFFFF  # stands between two words; no character has this code


class PieceSampler:
    """Pieces of a model file, with spaces for its space marks.

    The model ranks its pieces; the chance of one falls with its rank to the
    power ``sharpness``, so higher values keep closer to the largest pieces.
    Characters without a piece become byte pieces, the space mark itself too.
    """

    def __init__(self, model: bytes, sharpness: float, seed: int):
        pieces = SentencePieceProcessor(model_proto=model)
        self.seed, self.size = seed, pieces.get_piece_size()
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of: list[bytes] = []
        nodes, self.piece_at, steps = {"": 0}, [-1], []
        for i in range(self.size):
            text = pieces.id_to_piece(i).replace("▁", " ")
            if pieces.is_byte(i):
                self.bytes_of.append(bytes([int(text[3:5], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(text.encode())
                for n in range(1, len(text) + 1):
                    if text[:n] not in nodes:
                        nodes[text[:n]] = len(nodes)
                        self.piece_at.append(-1)
                        steps.append((nodes[text[:n - 1]] << 21 | ord(text[n - 1]), nodes[text[:n]]))
                self.piece_at[nodes[text]] = i
        self.steps, self.after = np.array(sorted(steps)).T.copy()
        self.piece_at = np.array(self.piece_at)
        self.weight = -sharpness * np.log(np.arange(1, self.size + 1))

    def lattice(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """All pieces in all words: (first and end character, piece), sorted by the end's place in its word.

        Characters are numbered through all words, with one between two words.
        A piece of ``size`` + a character's code stands for that character's bytes.
        """
        chars = np.frombuffer(chr(BETWEEN & 0x10FFFF).join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<i4").astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        chars[ends] = BETWEEN
        depth = np.arange(len(chars)) - np.repeat(ends - lengths, lengths + 1)
        start, node, found = np.flatnonzero(chars != BETWEEN), 0, []
        single = np.zeros(len(chars), bool)
        for size in range(1, len(chars) + 1):
            wanted = node << 21 | chars[start + size - 1]
            at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            goes_on = self.steps[at] == wanted
            start, node = start[goes_on], self.after[at[goes_on]]
            if not len(start):
                break
            whole = self.piece_at[node] >= 0
            found.append((start[whole], start[whole] + size, self.piece_at[node[whole]]))
            if size == 1:
                single[start[whole]] = True
        spelled = np.flatnonzero(~single & (chars != BETWEEN))
        found.append((spelled, spelled + 1, self.size + chars[spelled]))
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(depth[end] * len(chars) + end, kind="stable")
        return start[order], end[order], piece[order], depth[end[order]], ends - lengths, ends

    def draw(self, words: list[str], at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the words numbered ``at``, drawn by one random key each; how many each has."""
        start, end, piece, depth, firsts, ends = self.lattice(words)
        weight = np.where(piece < self.size, self.weight[np.minimum(piece, self.size - 1)],
                          self.weight[-1] * (1 + (piece >= self.size + 0x80) + (piece >= self.size + 0x800)))
        # Forward: the log weight of all ways to each character, one place in the words after another.
        groups = np.flatnonzero(np.diff(end, prepend=-1))
        reach, group_of = np.zeros(len(words) + int(ends[-1]) + 1), np.zeros(len(words) + int(ends[-1]) + 1, np.int64)
        group_of[end[groups]] = np.arange(len(groups))
        running, levels = np.empty(len(end)), np.flatnonzero(np.diff(depth, prepend=-1))
        for low, high in zip(levels, [*levels[1:], len(end)]):
            here = groups[np.searchsorted(groups, low):np.searchsorted(groups, high)] - low
            total = reach[start[low:high]] + weight[low:high]
            most = np.maximum.reduceat(total, here)
            sizes = np.diff(here, append=high - low)
            chance = np.exp(total - np.repeat(most, sizes))
            sums = np.add.reduceat(chance, here)
            reach[end[low:high][here]] = most + np.log(sums)
            running[low:high] = chance / np.repeat(sums, sizes)
        running = np.cumsum(running)  # each group adds one
        last = np.append(groups[1:], len(end)) - 1
        # Backward: a piece for every word at once, until all have reached their first character.
        place, first, open_, drawn = ends[at], firsts[at], np.arange(len(at)), []
        while len(open_):
            group = group_of[place]
            chance = (mixed(keys[open_], len(drawn)) >> np.uint64(11)) * 2.0 ** -53
            edge = np.clip(np.searchsorted(running, group + chance, side="right"), groups[group], last[group])
            drawn.append((open_, piece[edge]))
            place = start[edge]
            going = place > first[open_]
            open_, place = open_[going], place[going]
        counts = np.bincount(np.concatenate([o for o, _ in drawn]), minlength=len(at))
        out, until = np.empty(int(counts.sum()), np.int64), np.cumsum(counts)
        for step, (words_open, pieces) in enumerate(drawn):
            out[until[words_open] - 1 - step] = pieces
        return out, counts

    def encode(self, keys: list[str], texts: list[str | None]) -> list[np.ndarray]:
        """Sampled piece ids of texts, each with the usual extra space first; none for an empty one."""
        split = [WORD.findall(f" {t}") if t else [] for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        numbers: dict[str, int] = {}
        at = np.array([numbers.setdefault(w, len(numbers)) for own in split for w in own], np.int64)
        if not len(at):
            return [np.empty(0, np.int32) for _ in texts]
        seeds = np.array([xxhash.xxh64_intdigest(k.encode(), self.seed) for k in keys], np.uint64)
        within = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pieces, counts = self.draw([*numbers], at, mixed(np.repeat(seeds, sizes) ^ mixed(within, 1), 2))
        owner = np.repeat(np.repeat(np.arange(len(texts)), sizes), counts)
        codes = {int(c): chr(c - self.size).encode("utf-8", "surrogatepass") for c in np.unique(pieces[pieces >= self.size])}
        if codes:
            longer = np.ones(len(pieces), np.int64)
            for code, spelled in codes.items():
                longer[pieces == code] = len(spelled)
            pieces, owner = np.repeat(pieces, longer), np.repeat(owner, longer)
            nth = np.arange(len(pieces)) - np.repeat(np.cumsum(longer) - longer, longer)
            plain = pieces.copy()
            for code, spelled in codes.items():
                own = np.flatnonzero(plain == code)
                pieces[own] = np.array([self.byte_ids[b] for b in spelled])[nth[own]]
        return np.split(pieces.astype(np.int32), np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def blocks(texts: pd.Series, chars: int) -> list[slice]:
    """Neighbouring rows of about ``chars`` characters together."""
    number = texts.str.len().fillna(0).cumsum() // chars
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(texts)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


class PieceCodec:
    """Encoding and decoding of text columns with one model file."""

    def __init__(self, spark, model_file: str, sharpness: float = 2.0, seed: int = 0):
        with open(model_file, "rb") as file:
            self.shared = spark.sparkContext.broadcast(PieceSampler(file.read(), sharpness, seed))

    def encode(self, key: Column, text: Column) -> Column:
        """Struct of ``ids``, the piece ids, and ``lossless``, whether they decode to the text.

        Null and empty texts have no ids.  Rows with equal key and text get equal pieces.
        """
        shared = self.shared

        @F.pandas_udf("ids array<int>, lossless boolean")
        def encoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            codec = shared.value
            for keys, texts in batches:
                for own in blocks(texts, 1_000_000):
                    found = codec.encode([*keys[own]], [*texts[own]])
                    same = [codec.decode(ids) == (t or "") for ids, t in zip(found, texts[own])]
                    yield pd.DataFrame({"ids": found, "lossless": same})

        return encoded(F.coalesce(key.cast("string"), F.lit("")), text)

    def decode(self, ids: Column) -> Column:
        """The text that was encoded; no ids (or null) give an empty one."""
        shared = self.shared

        @F.pandas_udf("string")
        def texts(rows: pd.Series) -> pd.Series:
            return rows.map(shared.value.decode)

        return texts(F.coalesce(ids, F.array().cast("array<int>")))
