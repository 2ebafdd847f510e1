"""Token ids in raw binary shards with constant-time access by document key.

A shard file holds, little-endian:

* nine 8-byte numbers: format mark, bytes per id (2 or 4), shard number,
  documents, documents without a key, distinct keys, levels and bits of the
  hash, ids;
* the first id of each document, then the total (8 bytes each);
* by hash slot: key, first document, documents with that key (8 bytes each);
* bits per hash level (8 bytes each), then the bits;
* the ids of all documents, back to back, and a closing line feed.

Each shard lies in a folder that names its number, first and last key and number of
ids, so the list of folders is the directory that leads from a key to its shard.
The minimal perfect hash in the shard sets each key's bit at the first level at which no
other key wants it; a key's slot is the number of bits set before its own.  The
key kept there is an exact fingerprint, so a missing key is never found.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from string import punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import Memo, Remembering, mixed

PLACE = ["shard", "first_key", "last_key", "n_ids"]  # what a shard's folder tells
MARK = 0x3153444954  # "TIDS1" read as a number
ENDINGS = "".join(set(punctuation) - set("'<|>"))  # signs that neither contractions nor special tokens hold
# How a tokenizer file must split texts for its words to be encoded one by one.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


class PartEncoder(Remembering):
    """Packed ids of texts, remembered by word from one task to the next.

    A tokenizer that drops white space, lowers letters and never joins a letter and a
    sign after it gives a word the same ids in any case and before any signs.  What
    counts is the word's last character after normalising: some letters come apart
    into a letter and a mark, which does join a sign.  Tokenizers that split texts in
    another way get them whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.width = tokenizer, 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        rules = json.loads(tokenizer.to_str())
        steps, splits = ((rules[k] or {}).get(own, []) for k, own in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
        self.by_word = [x["type"] for x in steps] == WORD_NORMALIZERS and bool(splits) and splits[0].get("pattern") == {"Regex": WORD_PATTERN}

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def part(self, part: str) -> bytes:
        word = part.rstrip(ENDINGS)
        last = word[-1:]
        if word != part and not last.isascii():
            last = self.tokenizer.normalizer.normalize_str(word)[-1:]
        if word != part and last.isalpha():
            return self.memo[word] + self.memo[part[len(word):]]
        if part.isascii() and part.isalpha() and part != (lower := part.lower()):
            return self.memo[lower]
        return self.packed(self.tokenizer.encode(part, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.memo is None:
            self.memo = Memo(self.part, 1_000_000)
        return b"".join(map(self.memo.__getitem__, text.replace("\n", " ").split(" ")))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits per level, all bits) of a minimal perfect hash of distinct keys."""
    sizes, levels = [], []
    while len(keys):
        size = 2 * len(keys) + 1
        at = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[at]]
    return np.array(sizes, "<i8"), np.concatenate(levels or [np.empty(0, bool)])


def slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Slot of each key; -1 for keys that certainly aren't there."""
    ranks, found, open_, first = np.cumsum(bits), np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = first + (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
        hit = bits[at]
        found[open_[hit]] = ranks[at[hit]] - 1
        open_, first = open_[~hit], first + size
    return found


def pack(number: int, keys: list[int | None], documents: list[bytes], width: int) -> bytes:
    """One shard of documents in key order, those without a key first."""
    unkeyed = sum(k is None for k in keys)
    bounds = np.cumsum([0, *(len(d) // width for d in documents)]).astype("<i8")
    distinct, first, copies = np.unique(np.array(keys[unkeyed:], "<i8"), return_index=True, return_counts=True)
    sizes, bits = perfect_hash(distinct)
    order = np.argsort(slots(distinct, sizes, bits))
    index = np.stack([distinct, first + unkeyed, copies])[:, order].astype("<i8")
    head = np.array([MARK, width, number, len(documents), unkeyed, len(distinct), len(sizes), len(bits), bounds[-1]], "<i8")
    return b"".join([head.tobytes(), bounds.tobytes(), index.tobytes(), sizes.tobytes(), np.packbits(bits).tobytes(), *documents])


class Shard:
    """A shard file opened for reading."""

    def __init__(self, content: bytes):
        head = np.frombuffer(content, "<i8", 9)
        if head[0] != MARK:
            raise ValueError("not a token shard")
        _, width, self.number, n, self.unkeyed, distinct, levels, bits, self.total = map(int, head)
        at = 72
        self.bounds = np.frombuffer(content, "<i8", n + 1, at)
        at += 8 * (n + 1)
        self.keys, self.first, self.copies = np.frombuffer(content, "<i8", 3 * distinct, at).reshape(3, distinct)
        at += 24 * distinct
        self.sizes = np.frombuffer(content, "<i8", levels, at)
        at += 8 * levels
        packed = np.frombuffer(content, np.uint8, (bits + 7) // 8, at)
        self.bits = np.unpackbits(packed, count=bits).astype(bool)
        self.ids = np.frombuffer(content, f"<u{width}", self.total, at + len(packed))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document of each key and how many have it; 0 documents for unknown keys."""
        slot = slots(keys, self.sizes, self.bits)
        known = (slot >= 0) & (self.keys[slot] == keys) if len(self.keys) else np.zeros(len(keys), bool)
        return np.where(known, self.first[slot] if len(self.keys) else 0, 0), np.where(known, self.copies[slot] if len(self.keys) else 0, 0)

    def document(self, number: int) -> np.ndarray:
        return self.ids[self.bounds[number]:self.bounds[number + 1]]


def write(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", *,
          end_id: int | None = None, shard_ids: int = 16_000_000) -> None:
    """Writes the token ids of all documents in ascending key order, as shards below ``path``.

    ``key`` must be a whole number; documents without one come first and repeated
    keys stay together.  Null and empty texts have no ids but ``end_id``.  A shard
    is closed once it holds ``shard_ids`` ids; a longer document is never split.  Shards are written through Spark's
    committed output, so a lost executor leaves no half file behind.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PartEncoder(Tokenizer.from_file(tokenizer_file)))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared.value
        width, end = encoder.width, b"" if end_id is None else encoder.packed([end_id])
        keys, documents, held, number = [], [], 0, TaskContext.get().partitionId() << 32

        def shard() -> pd.DataFrame:
            known = [k for k in keys if k is not None]
            row = (pack(number, keys, documents, width), number, known[0] if known else None, known[-1] if known else None, held)
            return pd.DataFrame([row], columns=["content", *PLACE]).astype({"first_key": "Int64", "last_key": "Int64"})

        for batch in batches:
            for k, missing, t in zip(batch["key"], batch["missing"], batch["text"]):
                keys.append(None if missing else k)
                documents.append(encoder.encode(t) + end)
                held += len(documents[-1]) // width
                if held >= shard_ids:
                    yield shard()
                    keys, documents, held, number = [], [], 0, number + 1
        if keys:
            yield shard()

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    parts = ordered.select(F.coalesce("key", F.lit(0)).alias("key"), F.col("key").isNull().alias("missing"), "text")
    # A text file takes any bytes; with one row a folder, it is the shard and a line feed.
    (parts.mapInPandas(shards, "content binary, shard bigint, first_key bigint, last_key bigint, n_ids bigint")
     .withColumn("content", F.col("content").cast("string")).write.partitionBy(*PLACE).text(path))


def shard_files(spark: SparkSession, path: str) -> DataFrame:
    """One row a shard; its content is only read where it is asked for."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content", *(F.col(c).cast("bigint").alias(c) for c in PLACE)))


def lookup(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """(key, ids) of all documents with one of ``keys``; only shards that may hold one are opened."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in map(Shard, batch["content"]):
                found = zip(keys, *(x.tolist() for x in shard.find(np.array(keys, np.int64))))
                yield pd.DataFrame([(k, shard.document(first + i).astype(np.int64)) for k, first, copies in found for i in range(copies)], columns=["key", "ids"])

    holds = F.exists(F.array(*map(F.lit, keys)).cast("array<bigint>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    return shard_files(spark, path).filter(holds).select("content").mapInPandas(documents, "key bigint, ids array<bigint>")


def read(spark: SparkSession, path: str, summary: Callable[[np.ndarray], tuple], fields: str) -> DataFrame:
    """(key, start, n_tokens, *fields) of every document below ``path``.

    ``start`` counts the ids of all documents before it.  ``summary(ids)`` gives
    the values of ``fields``.  Every document is looked up by its key.
    """
    files = shard_files(spark, path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                shard = Shard(content)
                first, copies = shard.find(shard.keys)
                keys = np.repeat(shard.keys, copies)
                numbers = np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(len(keys))
                rows = [(None, i) for i in range(shard.unkeyed)] + list(zip(keys.tolist(), numbers.tolist()))
                yield pd.DataFrame([(shard.number, k, int(shard.bounds[i]), int(shard.bounds[i + 1] - shard.bounds[i]),
                                     *summary(shard.document(i))) for k, i in rows],
                                   columns=names).astype({"key": "Int64"})

    schema = f"shard bigint, key bigint, start bigint, n_tokens bigint, {fields}"
    names = [x.split()[0] for x in schema.split(",")]
    before = files.selectExpr("shard", "sum(n_ids) over (order by shard) - n_ids as before")
    return (files.select("content").mapInPandas(documents, schema).join(before, "shard")
            .withColumn("start", F.col("start") + F.col("before")).drop("shard", "before"))
