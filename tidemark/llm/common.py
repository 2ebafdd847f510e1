"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Memo(dict):
    """``fn`` remembered for short keys.

    Words repeat, so most lookups never reach ``fn``.  The table is emptied
    when it holds ``limit`` entries and keys over ``longest`` are not kept,
    which bounds its memory whatever the texts hold.
    """

    def __init__(self, fn: Callable, limit: int = 400_000, longest: int = 48):
        super().__init__()
        self.fn, self.limit, self.longest = fn, limit, longest

    def __missing__(self, key):
        value = self.fn(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class Remembering:
    """A model with a ``memo`` that fills up where it is used and stays there when the model is sent."""

    memo: Memo | None = None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "memo"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def use_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors see.

    Only a session that names none (a local one) gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir().rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder: later reads survive a lost executor."""
    use_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder."""
    return f"{use_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys fall in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another well-spread hash of 64-bit keys for each level."""
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
